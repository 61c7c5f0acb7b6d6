"""An exact Jaccard similarity self-join on word shingles, using signature trees.

All links (similar pairs) come from dual-tree traversal. These steps assign sets to trees without losing any links:

1. Deduplication: documents with identical shingle sets are treated as one set.
2. Pruning: a set is dropped if too many of its shingles are unique to it for it to reach the threshold.
3. Prefix filtering: with shingles ordered from rare to common, two similar sets share one in their prefixes. Sets
   that share a prefix shingle form a block. Boilerplate is common, so merely containing it does not create a block.
4. Tiling: large blocks are split into slices, and each tree holds at most two slices.

Shingles and sets are identified by 64-bit hashes. With a billion sets, the probability of any collision is 3%.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import exchange
from tillwatch.llm.frames import (
    group_offsets,
    low_footprint_config,
    map_texts,
    filter_by_ids,
    text_or_empty,
    rebatch_by_group,
    with_struct_fields,
)
from tillwatch.llm.kernels.counting import add_up
from tillwatch.llm.kernels.hashing import GOLDEN_RATIO_64, mix64, word_hashes
from tillwatch.llm.kernels.ragged import (
    Ragged,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    text_slices,
)
from tillwatch.llm.kernels.signature_tree import SignatureTree
from tillwatch.operators.components import connected_components
from tillwatch.operators.skew import HotKeys
from tillwatch.workspace import stage_to_parquet, make_stager_for

# A probe is packed into one uint64: the high bits of a shingle followed by the low bits of its set key.
_OWNER_MASK = np.uint64(2**40 - 1)
_MULTIPLE_OWNERS = 0
_PROBES_PER_SHARD = 1_000_000
_TILE_KEYS = ("block", "low_slice", "high_slice")


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and tree size limits. ``slice_sets`` and ``slice_shingles`` never affect the result."""

    shingle_words: int = 5
    min_percent: int = 75
    slice_sets: int = 256
    slice_shingles: int = 1 << 19


class SimilarPairs(NamedTuple):
    """The ``links`` between representatives, and ``members`` mapping each document to its set's representative."""

    links: DataFrame
    members: DataFrame


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct ``width``-word shingle hashes. A shorter, non-empty text is one shingle."""
    words = word_hashes(texts)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        hashes = hashes * GOLDEN_RATIO_64 + padded[step : step + len(hashes)]

    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = concat_ranges(words.offsets[:-1] + width * np.arange(len(texts)), counts)
    shingles = Ragged(mix64(hashes[starts]), lengths_to_offsets(counts))
    for i in range(len(texts)):
        shingles.row(i).sort()
    is_first = shingles.values != np.roll(shingles.values, 1)
    is_first[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(is_first)


def _summarize_shingles(
    docs: DataFrame, width: int, with_shingles: bool = False
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, ``set_key`` (null for an empty set) and optionally ``shingles``."""

    def summarize(texts: pa.Array) -> list:
        sets = shingle_sets(texts, width)
        fields = [
            sets.lengths,
            pa.array(sets.sums().view(np.int64), mask=sets.lengths == 0),
        ]
        return (
            [*fields, Ragged(sets.values.view(np.int64), sets.offsets).to_lists()]
            if with_shingles
            else fields
        )

    schema = "n_shingles bigint, set_key bigint" + (
        ", shingles array<bigint>" if with_shingles else ""
    )
    return with_struct_fields(docs, map_texts(summarize, schema, text_or_empty())).drop(
        "text"
    )


def _reduce_shingle_owners(records: np.ndarray) -> np.ndarray:
    """Deduplicate (shingle, set) records by shingle, marking shingles in several sets with ``_MULTIPLE_OWNERS``."""
    shingles, owners = records.take(np.argsort(records[0]), axis=1)
    starts = run_offsets(shingles)[:-1]
    conflicts = np.flatnonzero(
        (shingles[1:] == shingles[:-1]) & (owners[1:] != owners[:-1])
    )
    owners[starts[np.searchsorted(starts, conflicts, "right") - 1]] = _MULTIPLE_OWNERS
    return np.stack([shingles[starts], owners[starts]])


def _pack_probes(records: np.ndarray) -> np.ndarray:
    return records[:1] & ~_OWNER_MASK | records[1:]


def _merge_probes(probes: np.ndarray) -> np.ndarray:
    return _pack_probes(
        _reduce_shingle_owners(np.vstack([probes & ~_OWNER_MASK, probes & _OWNER_MASK]))
    )


def _count_private_shingles(
    docs: DataFrame, n_shingles: int, settings: JoinSettings
) -> DataFrame:
    """Compute ``n_private``, a lower bound on the number of shingles unique to each ``owner``.

    Sampling any part of the hash range gives a valid bound. Twice the allowed mismatch fraction is enough to prune
    most isolated sets. Collisions between truncated shingle hashes can only lower the bound.
    """
    sample_fraction = min(2 * (100 - settings.min_percent), 100) / 100
    n_shards = exchange.shard_count(
        docs, sample_fraction * n_shingles, _PROBES_PER_SHARD
    )

    def sample_shingles(texts: pa.Array) -> np.ndarray:
        sets = shingle_sets(texts, settings.shingle_words)
        sampled = sets.where(sets.values >> 32 < round(sample_fraction * 2**32))
        return np.stack(
            [sampled.values, np.repeat(sets.sums() & _OWNER_MASK, sampled.lengths)]
        )

    def emit_probes(texts: pa.Array) -> pa.RecordBatch:
        records = _reduce_shingle_owners(
            np.hstack([sample_shingles(texts[rows]) for rows in text_slices(texts)])
        )
        return exchange.pack_blocks(_pack_probes(records), records[0], n_shards)

    def count_by_owner(_: int, probes: np.ndarray) -> pa.RecordBatch:
        owners = probes[0] & _OWNER_MASK
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return exchange.pack_blocks(
            np.stack([owners, counts.view(np.uint64)]), owners, n_shards
        )

    def to_batch(_: int, totals: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(totals.view(np.int64)), ["owner", "n_private"])

    blocks = exchange.blocks_from_texts(docs, emit_probes)
    counts = exchange.reduce_blocks(
        blocks, 1, _merge_probes, count_by_owner, exchange.BLOCK_SCHEMA
    )
    return exchange.reduce_blocks(
        counts, 2, partial(add_up, n_keys=1), to_batch, "owner bigint, n_private bigint"
    )


def _find_candidate_sets(
    docs: DataFrame, set_groups: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return ``set_key``, ``n_shingles`` and ``shingles`` for each distinct set that may be similar to another."""
    counts = _count_private_shingles(
        docs, set_groups.agg(F.sum("n_shingles")).first()[0] or 0, settings
    )
    can_reach_threshold = f"100 * (n_shingles - coalesce(n_private, 0)) >= {settings.min_percent} * n_shingles"
    # If several sets collide on the same owner key, its count cannot be used to prune any of them.
    keyed = set_groups.where("set_key IS NOT NULL").withColumn(
        "owner", F.expr(f"set_key & {_OWNER_MASK}")
    )
    set_stats = keyed.join(counts, "owner", "left").withColumn(
        "n_sets", F.expr("count(*) OVER (PARTITION BY owner)")
    )
    candidate_ids = set_stats.where(f"n_sets > 1 OR {can_reach_threshold}").selectExpr(
        "first_id AS doc_id"
    )
    texts = filter_by_ids(
        docs.select("doc_id", "text"), make_stager_for(set_groups)(candidate_ids)
    ).drop("doc_id")
    sets = _summarize_shingles(texts, settings.shingle_words, with_shingles=True)
    return stage_to_parquet(
        sets.where("set_key IS NOT NULL").dropDuplicates(["set_key"])
    )


def _assign_blocks(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the sets in each ``block``, with each set's ``load`` (fraction of a slice) and the block's ``n_slices``.

    The block id is the smallest key of any set containing the shingle, so the many shingles shared by near-duplicates
    collapse into a few blocks.
    """
    shingles = sets.selectExpr("set_key", "n_shingles", "explode(shingles) AS shingle")
    frequencies = shingles.groupBy("shingle").agg(
        F.expr("count(*) AS n_sets"), F.expr("min(set_key) AS block")
    )
    shared_shingles = stage_to_parquet(frequencies.where("n_sets > 1"))
    postings = HotKeys(shared_shingles, "shingle", "n_sets").join(
        shingles, shared_shingles
    )
    counts = postings.groupBy("set_key", "n_shingles", "n_sets", "block").count()
    # Prefix filter: a shingle can be the first one two similar sets share only if the suffix it starts is long enough.
    suffix_length = F.expr(
        "sum(count) OVER (PARTITION BY set_key ORDER BY n_sets DESC, block DESC)"
    )
    prefixes = counts.withColumn("n_left", suffix_length).where(
        f"100 * n_left >= {settings.min_percent} * n_shingles"
    )
    load_expr = f"greatest(1 / {settings.slice_sets}, n_shingles / {settings.slice_shingles}) AS load"
    stage = make_stager_for(sets)
    members = stage(prefixes.selectExpr("block", "set_key", load_expr).distinct())
    block_sizes = members.groupBy("block").agg(
        F.expr("ceil(sum(load)) AS n_slices"), F.expr("count(*) AS n_sets")
    )
    shared_blocks = stage(block_sizes.where("n_sets > 1"))
    return stage(HotKeys(shared_blocks, "block", "n_sets").join(members, shared_blocks))


def _assign_tiles(
    members: DataFrame, settled: str = "false", n_open: str = "n_slices"
) -> DataFrame:
    """Split each block into two-slice tiles so that every pair of its sets shares a tile, unless both are ``settled``.

    Sets that do not satisfy the ``settled`` predicate are assigned to the first ``n_open`` slices.
    """
    set_hash = "xxhash64(set_key)"
    own_slice = f"if({settled}, {n_open} + pmod({set_hash}, n_slices - {n_open}), pmod({set_hash}, {n_open})) AS own"
    other_slice = (
        f"explode(sequence(0, if({settled}, {n_open}, n_slices) - 1)) AS other"
    )
    tiles = members.selectExpr("block", "set_key", own_slice, other_slice)
    return tiles.selectExpr(
        "block",
        "set_key",
        "least(own, other) AS low_slice",
        "greatest(own, other) AS high_slice",
    )


def _find_links_in_tiles(
    tiles: DataFrame, sets: DataFrame, min_percent: int, all_links: bool
) -> DataFrame:
    """Build a tree per tile and return all its links (``node`` to smaller ``parent``), or just enough to connect it."""

    def find_links(tile: pa.RecordBatch) -> np.ndarray:
        keys = tile["set_key"].to_numpy()
        tree = SignatureTree(from_lists(tile["shingles"]), min_percent)
        if all_links:
            return np.sort(keys[np.array(tree.all_links(), np.int64).reshape(-1, 2)]).T
        roots = tree.leaders(keys)
        return np.stack([roots, keys])[:, roots != keys]

    def process_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            links = np.hstack(
                [
                    find_links(batch[lo:hi])
                    for lo, hi in pairwise(group_offsets(batch, _TILE_KEYS))
                ]
            )
            yield pa.record_batch({"node": links[1], "parent": links[0]})

    tile_sets = (
        tiles.join(sets, "set_key")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "n_shingles")
    )
    return tile_sets.mapInArrow(process_tiles, "node bigint, parent bigint").distinct()


def _connect(blocks: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Compute the connected components of similar sets, in time linear in the size of a near-duplicate cluster.

    The first pass assigns each set in a block to two random slices, whose trees connect such clusters. The second
    compares sets outside the block's largest component with all others, finding every link that could merge components.
    """
    salts = "explode(array_distinct(transform(array(0, 1), draw -> pmod(xxhash64(block, set_key, draw), n_slices))))"
    slices = blocks.selectExpr("block", "set_key", f"{salts} AS low_slice").withColumn(
        "high_slice", F.col("low_slice")
    )
    stage = make_stager_for(sets)
    components = connected_components(
        stage(_find_links_in_tiles(slices, sets, min_percent, all_links=False))
    )

    large_blocks = blocks.where("n_slices > 1").join(
        components, F.col("set_key") == F.col("node"), "left"
    )
    members = large_blocks.selectExpr(
        "block", "n_sets", "set_key", "load", "coalesce(parent, set_key) AS component"
    )
    loads = (
        members.groupBy("block", "n_sets", "component")
        .agg(F.expr("sum(load) AS load"))
        .groupBy("block", "n_sets")
    )
    summary = loads.agg(
        F.expr("max(struct(load, component)) AS main"),
        F.expr("ceil(sum(load) - max(load)) AS n_open"),
    )
    unresolved_blocks = stage(
        summary.where("n_open > 0").withColumn(
            "n_slices", F.expr("n_open + ceil(main.load)")
        )
    )
    if unresolved_blocks.isEmpty():
        return components
    members = HotKeys(unresolved_blocks, "block", "n_sets").join(
        members.drop("n_sets"), unresolved_blocks
    )
    tiles = _assign_tiles(
        members, settled="component = main.component", n_open="n_open"
    )
    additional_links = _find_links_in_tiles(tiles, sets, min_percent, all_links=False)
    return connected_components(
        stage(components.unionByName(additional_links).distinct())
    )


def _group_identical_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set summary, and each distinct set with its document ``count`` and ``first_id``."""
    doc_sets = stage_to_parquet(
        _summarize_shingles(docs.select("doc_id", "text"), settings.shingle_words)
    )
    by_set = doc_sets.groupBy("set_key", "n_shingles")
    set_groups = by_set.agg(
        F.expr("min(doc_id) AS first_id"), F.expr("count(*) AS count")
    )
    return doc_sets, make_stager_for(doc_sets)(set_groups)


def find_similar_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard similarity
    of their shingles is at least ``min_percent`` (inclusive). Null or blank texts have no shingles and are never
    linked. Texts are not truncated, and duplicate rows are preserved. Rows with a null ``doc_id`` are linked as usual
    but never supply a component id. Other columns are ignored. Empty input produces an empty result.
    """
    with low_footprint_config(docs.sparkSession):
        doc_sets, set_groups = _group_identical_sets(docs, settings)
        sets = _find_candidate_sets(docs, set_groups, settings)
        links = _connect(_assign_blocks(sets, settings), sets, settings.min_percent)
        linked_sets = set_groups.where("set_key IS NOT NULL").join(
            links, F.col("set_key") == F.col("node"), "left"
        )
        roots = linked_sets.selectExpr(
            "set_key", "first_id", "coalesce(parent, set_key) AS root"
        )
        by_root = roots.groupBy("root").agg(
            F.expr("min(first_id) AS component_id"), F.expr("count(*) AS count")
        )
        labels = make_stager_for(set_groups)(by_root)
    doc_labels = HotKeys(set_groups, "set_key").join(
        doc_sets, HotKeys(labels, "root").join(roots, labels), "left"
    )
    return doc_labels.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarPairs:
    """Return all similar pairs of distinct sets (``first_id``, ``second_id``) and each row's ``representative_id``.

    Each set is represented by its smallest document id, so exact duplicates are not expanded into pairs.
    Near-duplicates are, which can make the output large; use ``find_similar_components`` to avoid that. Both
    functions handle edge cases the same way.
    """
    with low_footprint_config(docs.sparkSession):
        doc_sets, set_groups = _group_identical_sets(docs, settings)
        sets = _find_candidate_sets(docs, set_groups, settings)
        links = _find_links_in_tiles(
            _assign_tiles(_assign_blocks(sets, settings)),
            sets,
            settings.min_percent,
            all_links=True,
        )
    for endpoint in ("node", "parent"):
        links = links.join(
            set_groups.selectExpr(
                f"set_key AS {endpoint}", f"first_id AS {endpoint}_id"
            ),
            endpoint,
        )
    members = HotKeys(set_groups, "set_key").join(doc_sets, set_groups, "left")
    return SimilarPairs(
        links.selectExpr(
            "least(node_id, parent_id) AS first_id",
            "greatest(node_id, parent_id) AS second_id",
        ),
        members.selectExpr("doc_id", "coalesce(first_id, doc_id) AS representative_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Rows with the same id, including null, are kept or dropped together. Those kept are deduplicated by id and text.
    """
    by_id = find_similar_components(docs, settings).groupBy("doc_id")
    id_status = by_id.agg(
        F.expr("bool_or(doc_id <=> component_id) AS stays"),
        F.expr("count(*) AS n_rows"),
    )
    duplicate_ids = stage_to_parquet(id_status.where("NOT stays OR n_rows > 1"))
    unique_docs = filter_by_ids(docs, duplicate_ids, "left_anti")
    ids_to_deduplicate = duplicate_ids.where("stays")
    if ids_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, ids_to_deduplicate).dropDuplicates(["doc_id", "text"])
    )
