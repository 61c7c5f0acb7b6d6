"""DataFrame and Arrow helpers that the corpus operators use to run their kernels on Spark."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwatch.llm.kernels.ragged import CHUNK_BYTES, text_slices
from tillwatch.workspace import session_settings, get_shuffle_partitions

MAX_BROADCAST_IDS = 500_000

_FAN_IN = 8


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    nested_df = df.withColumn(temp_col, struct)
    return (
        nested_df.drop(*nested_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def map_texts(
    map_fn: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a struct column with ``schema``, computed once per row from ``inputs``. The first input must be text.

    ``map_fn`` receives Arrow arrays with about ``chunk_bytes`` of whole texts and returns one array per field.
    """
    fields = list(to_arrow_type(StructType.fromDDL(schema)))

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in text_slices(columns[0], chunk_bytes):
                results = map_fn(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    arguments = F.struct(
        *[column.alias(f"input{i}") for i, column in enumerate(inputs)]
    )
    # Mark the UDF as nondeterministic so Catalyst does not re-evaluate it in every filter on its result.
    return F.arrow_udf(compute_in_chunks, schema).asNondeterministic()(arguments)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` in their ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of runs of rows with equal ``keys``, using null-safe equality."""
    return np.unique(
        np.concatenate([[0], *(pc.run_end_encode(batch[key]).run_ends for key in keys)])
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_group_start = group_offsets(rows, keys)[-2]
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending


def sum_over_texts(
    docs: DataFrame, add: Callable[[np.ndarray, pa.Array], None], shape: Sequence[int]
) -> np.ndarray:
    """Aggregate all texts into a zero-initialised array of ``shape``, which ``add(total, texts)`` updates in place.

    Each task keeps one partial sum. These are merged by tree aggregation, so only one array reaches the driver.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for chunk in iter_text_chunks(batches):
            add(total, chunk["text"])
        if total.any():
            yield pa.record_batch({"total": [total.tobytes()]})

    def merge_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"total": [sum_batches(batches).tobytes()]})

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        partials = (
            np.frombuffer(value.as_buffer()).reshape(shape)
            for batch in batches
            for value in batch["total"]
        )
        return sum(partials, np.zeros(shape))

    totals = docs.select(text_or_empty()).mapInArrow(
        aggregate_partition, "total binary"
    )
    n_tasks = max(get_shuffle_partitions(docs), _FAN_IN)
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _FAN_IN)
        totals = totals.repartition(n_tasks).mapInArrow(merge_totals, "total binary")
    return sum_batches(totals.toArrow().to_batches())


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep rows whose ``doc_id`` has a null-safe match in the staged table ``ids``, or drop them with ``left_anti``.

    Uses a broadcast join for up to ``MAX_BROADCAST_IDS`` ids. Above that, the join shuffles the documents.
    """
    join_key = temp_column_name()
    lookup_df = ids.select(F.col("doc_id").alias(join_key))
    lookup_df = (
        F.broadcast(lookup_df) if ids.count() <= MAX_BROADCAST_IDS else lookup_df
    )
    return docs.join(lookup_df, F.col("doc_id").eqNullSafe(F.col(join_key)), how)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def low_footprint_config(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which jobs use small Arrow batches and delete their shuffle files on completion."""
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return session_settings(spark, settings)
