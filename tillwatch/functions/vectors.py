"""Matrix operations on a column of fixed-length vectors, applied per Arrow batch."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.columns import expand_struct_once
from tillwatch.schema import column_names


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one vector per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _as_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    if isinstance(values, np.ndarray) and values.ndim == 2:
        dim, n_vectors = values.shape
        return pa.ListArray.from_arrays(
            np.arange(n_vectors + 1, dtype=np.int32) * dim, values.T.ravel()
        )
    return pa.array(values)


def map_vectors(
    vectors: Column, dim: int, func: Callable[[np.ndarray], Mapping], schema: str
) -> Column:
    """Compute the columns of ``schema`` once per row. Null vectors produce null outputs.

    ``func`` receives a matrix with one vector per column. For each output it returns either one value per
    vector or a matrix with one column per vector.
    """
    output_names = column_names(schema)

    @F.arrow_udf(f"struct<{schema}>")
    def vector_batch(batch: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            results = func(np.ascontiguousarray(as_matrix(batch, dim).T))
        outputs = [_as_arrow(results[name]) for name in output_names]
        if batch.null_count:
            null_mask = batch.is_null().to_numpy(zero_copy_only=False)
            indices = pa.array(np.cumsum(~null_mask) - 1, mask=null_mask)
            outputs = [output.take(indices) for output in outputs]
        return pa.StructArray.from_arrays(outputs, output_names)

    return expand_struct_once(vector_batch(vectors))
