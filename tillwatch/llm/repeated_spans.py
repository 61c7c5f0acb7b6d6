"""Exact substring deduplication of a corpus, by merging the Burrows-Wheeler transforms (BWTs) of its shards.

A single BWT of the whole corpus would need a shuffle for every merge round. Instead, texts are first split into
content-defined segments so that identical windows fall in segments with the same anchor. An anchor that occurs only
once has no repeats. The remaining segments are bucketed by anchor and deduplicated, keeping an occurrence count.
One stage computes the BWT of each shard of a bucket, and the next merges them and extracts the repeated ranges.

A passage of many short words can be shorter than a window. The same search can find these too: a window's anchor is
then computed from its leading words only, so that identical passages also land in the same bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import (
    MAX_BROADCAST_IDS,
    low_footprint_config,
    map_texts,
    temp_column_name,
    iter_text_chunks,
    with_struct_fields,
)
from tillwatch.llm.kernels import burrows_wheeler
from tillwatch.llm.kernels.minimizers import Segments, split_passages, split_segments
from tillwatch.llm.kernels.ragged import (
    Ragged,
    from_binary,
    from_lists,
    lengths_to_offsets,
)
from tillwatch.operators.skew import HotKeys
from tillwatch.workspace import get_shuffle_partitions, stage_to_parquet

_SEGMENT_SCHEMA = (
    "parent binary, copies bigint, start bigint, length bigint, n_starts bigint, anchor bigint, periodic boolean, "
    "key binary"
)
_SHARD_SCHEMA = (
    "bucket bigint, preceding binary, first_rows array<bigint>, lengths array<bigint>, keys array<binary>, "
    "copies array<bigint>, n_starts array<bigint>"
)
_RANGE_SCHEMA = "key binary, start bigint, end bigint, removed boolean"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = f"kept_bytes binary, n_removed bigint, removed_spans {_SPANS_TYPE}"
_SEGMENT_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum repeat length and partitioning settings. Only ``window`` and ``passage_words`` affect the result."""

    window: int = 400
    bucket_bytes: int = 1 << 18
    shards_per_bucket: int = 4
    # If an anchor's distinct segments exceed this many bytes in total, they are re-split with one anchor per window.
    anchor_bytes: int = 1 << 20
    # Repeated substrings with this many words are reported even if they are too short to be removed.
    passage_words: int | None = None

    def __post_init__(self) -> None:
        if self.passage_words is not None and self.passage_words < 2:
            raise ValueError("A passage has two words or more.")

    @property
    def shortest_stem(self) -> int:
        """The minimum number of bytes an anchor is derived from, which is a lower bound on repeat length."""
        return (
            min(self.window, 2 * (self.passage_words - 1))
            if self.passage_words
            else self.window
        )


def _segment_chunk(
    chunk: pa.RecordBatch, settings: RepeatSettings, singly: bool
) -> tuple[Segments, np.ndarray]:
    """Split texts into segments and return them with their ``n_starts``.

    With ``singly``, re-split existing segments into individual windows and passages. Segments overlap, so each is
    responsible only for the passages that begin in its first ``n_starts`` bytes.
    """
    texts = from_binary(chunk["text"])
    window = settings.window
    passage_words = settings.passage_words
    if not singly:
        segments = split_segments(
            texts,
            window,
            min(math.ceil(window / 3), settings.shortest_stem),
            passage_words,
        )
        lengths = np.minimum(
            segments.lengths, texts.lengths[segments.owners] - segments.starts
        )
        return segments._replace(lengths=lengths), segments.lengths - window + 1
    segments = split_segments(texts, window, window)
    if passage_words:
        passages = split_passages(
            texts, chunk["n_starts"].to_numpy(), window, passage_words
        )
        segments = Segments(*map(np.concatenate, zip(segments, passages)))
    return segments, (segments.lengths < window).astype(np.int64)


def _split_into_segments(
    strings: DataFrame, settings: RepeatSettings, singly: bool
) -> DataFrame:
    """Split (``key``, ``text``, ``copies``) rows into segments keyed by a 128-bit hash of bytes and ``n_starts``."""

    def split_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        (row_ids, starts, lengths, anchors, periodic), n_starts = _segment_chunk(
            chunk, settings, singly
        )
        substrings = from_binary(chunk["text"]).excerpts(row_ids, starts, lengths)
        keys = list(map(xxhash.xxh3_128_digest, substrings, n_starts.tolist()))
        parent_columns = {
            "parent": chunk["key"].take(row_ids),
            "copies": chunk["copies"].take(row_ids),
        }
        columns = {
            "start": starts,
            "length": lengths,
            "n_starts": n_starts,
            "anchor": anchors,
            "periodic": periodic,
        }
        return pa.record_batch(
            {**parent_columns, **columns, "key": pa.array(keys, pa.binary())}
        )

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.concat_batches(
                list(map(split_chunk, iter_text_chunks([chunk], _SEGMENT_CHUNK_BYTES)))
            )
            for chunk in iter_text_chunks(batches)
        )

    return strings.mapInArrow(split_batches, _SEGMENT_SCHEMA)


def _transform_shard(shard: pa.Table) -> pa.Table:
    preceding, first_rows, lengths = burrows_wheeler.transform(
        from_binary(shard["text"])
    )
    transform = {
        "preceding": [preceding.tobytes()],
        "first_rows": [first_rows],
        "lengths": [lengths],
    }
    counts = {name: [shard[name].to_numpy()] for name in ("copies", "n_starts")}
    return pa.table(
        {
            "bucket": shard["bucket"][:1],
            **transform,
            "keys": [shard["key"].to_pylist()],
            **counts,
        }
    )


def _merge_bucket(bucket: pa.Table, settings: RepeatSettings) -> pa.Table:
    fields = (
        from_binary(bucket["preceding"]),
        from_lists(bucket["first_rows"]),
        from_lists(bucket["lengths"]),
    )
    shards = [
        burrows_wheeler.BurrowsWheelerTransform(*(field.row(i) for field in fields))
        for i in range(len(bucket))
    ]
    counts = from_lists(bucket["copies"]).values, from_lists(bucket["n_starts"]).values
    row_ids, *ranges = burrows_wheeler.find_repeated_ranges(
        shards, *counts, settings.window, settings.passage_words
    )
    return pa.table(
        [pc.list_flatten(bucket["keys"]).take(row_ids), *ranges],
        ["key", "start", "end", "removed"],
    )


def _search_segments(
    segments: DataFrame, total_bytes: int, settings: RepeatSettings
) -> DataFrame:
    """Find repeated ranges in distinct segments by computing a BWT per shard and merging them per bucket."""
    bucket = f"pmod(anchor, {math.ceil((total_bytes + 1) / settings.bucket_bytes)}) AS bucket"
    shard = f"pmod(xxhash64(key), {settings.shards_per_bucket}) AS shard"
    # These stages cost far more per byte than Spark assumes, so prevent it from coalescing their small partitions.
    n_partitions = get_shuffle_partitions(segments)
    bucketed = segments.selectExpr(bucket, shard, "key", "copies", "n_starts", "text")
    partitioned = bucketed.repartition(n_partitions, "bucket", "shard")
    shards = partitioned.groupBy("bucket", "shard").applyInArrow(
        _transform_shard, _SHARD_SCHEMA
    )
    buckets = shards.repartition(n_partitions, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        lambda group: _merge_bucket(group, settings), _RANGE_SCHEMA
    )


def _distinct_segments(
    strings: DataFrame, candidates: DataFrame, hot_parents: HotKeys
) -> DataFrame:
    """Deduplicate segments, returning each with its ``anchor``, its total ``copies`` and its bytes as ``text``."""
    source = F.expr("min(struct(parent, start)) AS source")
    group_cols = ["key", "anchor", "length", "n_starts"]
    deduplicated = candidates.groupBy(*group_cols).agg(
        F.expr("sum(copies) AS copies"), source
    )
    locations = deduplicated.select(*group_cols, "copies", "source.*")
    joined = hot_parents.join(strings.selectExpr("key AS parent", "text"), locations)
    texts = joined.selectExpr(
        *group_cols, "copies", "substring(text, start + 1, length) AS text"
    )
    return texts.distinct()


def _find_repeated_ranges(
    strings: DataFrame, settings: RepeatSettings, singly: bool = False
) -> DataFrame:
    """Find the repeated ranges in (``key``, ``text``, ``copies``) rows and return them as ``_RANGE_SCHEMA`` rows."""
    all_segments = stage_to_parquet(_split_into_segments(strings, settings, singly))
    recurs = F.expr("sum(copies) > 1 OR bool_or(periodic) AS recurs")
    anchors = stage_to_parquet(
        all_segments.groupBy("anchor")
        .agg(F.expr("count(*) AS count"), recurs)
        .where("recurs")
    )
    hot_anchors = HotKeys(anchors, "anchor")
    candidates = stage_to_parquet(hot_anchors.join(all_segments, anchors, "left_semi"))
    hot_parents = HotKeys(
        candidates.where("start = 0").groupBy("parent").count(), "parent"
    )
    segments = stage_to_parquet(_distinct_segments(strings, candidates, hot_parents))

    limit = math.inf if singly else settings.anchor_bytes
    sizes = segments.groupBy("anchor").agg(F.expr("sum(length) AS load"))
    total_bytes, max_bytes = sizes.agg(
        F.expr("coalesce(sum(load), 0)"), F.expr("coalesce(max(load), 0)")
    ).first()
    if max_bytes <= limit:
        ranges = _search_segments(segments, total_bytes, settings)
    else:
        oversized = stage_to_parquet(sizes.where(F.col("load") > limit))
        can_broadcast = oversized.count() <= MAX_BROADCAST_IDS
        skewed, unskewed = (
            (
                segments.join(F.broadcast(oversized), "anchor", how)
                if can_broadcast
                else hot_anchors.join(segments, oversized, how)
            )
            for how in ("left_semi", "left_anti")
        )
        ranges = _search_segments(unskewed, total_bytes, settings).union(
            _find_repeated_ranges(stage_to_parquet(skewed), settings, singly=True)
        )

    locations = candidates.selectExpr("key", "parent", "start AS origin")
    occurrences = HotKeys(segments, "key", "copies").join(
        locations, stage_to_parquet(ranges)
    )
    return occurrences.selectExpr(
        "parent AS key", "origin + start AS start", "origin + end AS end", "removed"
    )


def _merge_ranges(data: Ragged, ranges: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Merge each text's ranges, which must be sorted by start. Return offsets into ``data`` and per-text span lists."""
    flat = pc.list_flatten(ranges)
    row_ids = pc.list_parent_indices(ranges).to_numpy()
    starts = data.offsets[row_ids] + flat.field("start").to_numpy()
    max_ends = np.maximum.accumulate(
        data.offsets[row_ids] + flat.field("end").to_numpy()
    )
    is_new_span = (starts[1:] > max_ends[:-1]) | (row_ids[1:] != row_ids[:-1])
    runs = np.unique(
        np.concatenate([[0, len(row_ids)], np.flatnonzero(is_new_span) + 1])
    )
    bounds = np.stack([starts[runs[:-1]], max_ends[runs[1:] - 1]])
    row_ids = row_ids[runs[:-1]]
    spans = pa.StructArray.from_arrays(bounds - data.offsets[row_ids], ["start", "end"])
    return bounds, pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(data.n_rows + 1)), spans
    )


def _remove_spans(texts: pa.Array, to_remove: pa.Array, *to_report: pa.Array) -> tuple:
    """Delete the ``to_remove`` ranges. Return the ``_RESULT_SCHEMA`` fields, then any merged ``to_report`` spans."""
    data = from_binary(texts)
    bounds, spans = _merge_ranges(data, to_remove)
    n_removed = Ragged(bounds[1] - bounds[0], spans.offsets.to_numpy()).sums()

    run_lengths = np.diff(bounds.T.ravel(), prepend=0, append=len(data.values))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    kept_bytes = Ragged(
        data.values[keep_mask], lengths_to_offsets(data.lengths - n_removed)
    )
    return (
        kept_bytes.to_binary(),
        n_removed,
        spans,
        *(_merge_ranges(data, ranges)[1] for ranges in to_report),
    )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    Adds ``kept_bytes``, ``n_removed`` and ``removed_spans``, the merged half-open byte ranges that were removed.
    All occurrences are removed, including overlapping ones within a text, and matches never cross document
    boundaries. A span may split a multi-byte character, so ``kept_bytes`` is not guaranteed to be valid UTF-8.

    With ``passage_words``, also adds ``repeated_spans``, the merged ranges that are removed or lie in a repeated
    passage. A passage has that many ASCII-whitespace-delimited words, runs from the last byte of the first word to
    the first byte of the last, and is compared byte by byte. Passages are only reported and do not affect removal.

    A null text is treated as empty, and a text shorter than the window is unchanged. Duplicate rows are preserved
    and count as repeats of each other. Only the text is used, so other columns may be null. Empty input produces
    empty output.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    key = F.unhex(F.md5(data))
    eligible_docs = docs.where(F.length(data) >= settings.shortest_stem)
    strings = eligible_docs.select(
        key.alias("key"), data.alias("text"), F.expr("1L AS copies")
    )
    with low_footprint_config(docs.sparkSession):
        grouped = _find_repeated_ranges(strings, settings).groupBy("key")
        by_key = stage_to_parquet(
            grouped.agg(
                F.expr("sort_array(collect_set(struct(start, end, removed))) AS ranges")
            )
        )
    key_name = temp_column_name()
    ranges_name = temp_column_name()
    keyed = docs.withColumn(key_name, key)
    ranges = F.col(ranges_name)
    joined = HotKeys(keyed.groupBy(key_name).count(), key_name).join(
        keyed, by_key.toDF(key_name, ranges_name), "left"
    )
    to_remove = F.filter(ranges, lambda span: span["removed"])
    if settings.passage_words:
        result = map_texts(
            _remove_spans,
            f"{_RESULT_SCHEMA}, repeated_spans {_SPANS_TYPE}",
            data,
            to_remove,
            ranges,
        )
    else:
        result = map_texts(_remove_spans, _RESULT_SCHEMA, data, to_remove)
    return with_struct_fields(joined, result).drop(key_name, ranges_name)
