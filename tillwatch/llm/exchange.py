"""Shuffle fixed-width records in packed blocks to avoid creating a Spark row for every token in a corpus.

Records are stored in a uint64 array of shape (n_fields, n_records). Packing and unpacking are vectorised over whole
batches, so the cost per record stays constant even when a high shard count makes the blocks very small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.frames import iter_text_chunks, text_or_empty
from tillwatch.llm.kernels.ragged import Ragged, from_binary, concat_ranges, run_offsets

BLOCK_SCHEMA = "shard int, block binary"

# Bytes of input text per map-side combine.
_COMBINE_THRESHOLD_BYTES = 4 << 20
# Bytes of records to buffer before combining again on the reduce side.
_MAX_BUFFERED_BYTES = 24 << 20


def shard_count(df: DataFrame, total_size: float, shard_size: int) -> int:
    """Return the number of shards needed for the target ``shard_size``, at least the default parallelism."""
    return max(
        math.ceil(total_size / shard_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def group_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, Ragged]:
    """Partition hashed ``keys`` and return the sorted ids of the non-empty shards, with each shard's key positions."""
    shards = (keys % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    offsets = run_offsets(shards[order])
    return shards[order[offsets[:-1]]].astype(np.int32), Ragged(order, offsets)


def _field_positions(offsets: np.ndarray, n_fields: int) -> Iterator[np.ndarray]:
    """Yield the positions of each field's values in the concatenated blocks. Each block has a columnar layout."""
    sizes = np.diff(offsets)
    return (
        concat_ranges(offsets[:-1] * n_fields + field * sizes, sizes)
        for field in range(n_fields)
    )


def pack_blocks(records: np.ndarray, keys: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Partition records by key and pack them into one ``BLOCK_SCHEMA`` row per non-empty shard."""
    (shards, positions), values = group_by_shard(keys, n_shards), np.empty(
        records.size, np.uint64
    )
    for field, field_positions in zip(
        records, _field_positions(positions.offsets, len(records))
    ):
        values[field_positions] = field.take(positions.values)
    blocks = Ragged(
        values.view(np.uint8), positions.offsets * len(records) * values.itemsize
    )
    return pa.record_batch({"shard": shards, "block": blocks.to_binary()})


def unpack_blocks(blocks: pa.Array, n_fields: int) -> np.ndarray:
    """Unpack all blocks into a single array of records."""
    data = from_binary(blocks)
    values = data.values.view(np.uint64)
    records = np.empty((n_fields, len(values) // n_fields), np.uint64)
    for field, positions in zip(
        records,
        _field_positions(data.offsets // (n_fields * values.itemsize), n_fields),
    ):
        field[:] = values.take(positions)
    return records


def blocks_from_texts(
    docs: DataFrame, map_fn: Callable[[pa.Array], pa.RecordBatch]
) -> DataFrame:
    """Apply ``map_fn`` to each chunk of texts and return the packed blocks it produces."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            map_fn(chunk["text"])
            for chunk in iter_text_chunks(batches, _COMBINE_THRESHOLD_BYTES)
        )

    return docs.select(text_or_empty()).mapInArrow(map_partition, BLOCK_SCHEMA)


def reduce_blocks(
    blocks: DataFrame,
    n_fields: int,
    combine_fn: Callable[[np.ndarray], np.ndarray],
    finalize_fn: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Aggregate each shard's records incrementally with ``combine_fn``, then build its rows with ``finalize_fn``."""

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        records, buffered = np.zeros((n_fields, 0), np.uint64), []
        for batch in batches:
            if sum(block.nbytes for block in buffered) > max(
                records.nbytes, _MAX_BUFFERED_BYTES
            ):
                records, buffered = combine_fn(np.hstack([records, *buffered])), []
            buffered.append(unpack_blocks(batch["block"], n_fields))
        return combine_fn(np.hstack([records, *buffered]))

    def reduce_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield finalize_fn(key[0].as_py(), combine_batches(batches))

    return blocks.groupBy("shard").applyInArrow(reduce_shard, schema)
