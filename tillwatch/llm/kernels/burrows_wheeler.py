"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The interleave maps each row of the merged BWT to its source row in a shard. Rows whose suffixes match up to the
current depth form a block. Each round sorts the unresolved blocks by more symbols, and splitting a block gives the
longest common prefix (LCP) of its rows (Holt and McMillan, 2014; Egidi and Manzini, 2017). Those papers add one
symbol per round. This implementation uses prefix doubling, so 400 symbols take six rounds. Rows from the same shard
keep their relative order, so each round only merges sorted runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from tillwatch.llm.kernels.minimizers import doubling_steps
from tillwatch.llm.kernels.passages import find_short_passages
from tillwatch.llm.kernels.ragged import Ragged, lengths_to_offsets

# Bytes are encoded as their value plus 1. Symbol 0 is the string terminator, and terminators sort by string index.
_SYMBOL_BITS = 9
_HEAD_SYMBOLS = 7


class BurrowsWheelerTransform(NamedTuple):
    """The byte preceding each suffix in sorted order. ``first_rows`` locates the full strings, which have none."""

    preceding: np.ndarray
    first_rows: np.ndarray
    lengths: np.ndarray


class SuffixArray(NamedTuple):
    """Concatenated strings encoded as symbols, with the start position of each row's suffix."""

    strings: Ragged
    order: np.ndarray


def _prefix_sort_keys(strings: Ragged, width: int) -> np.ndarray:
    """Pack the first ``width`` symbols of each suffix into an integer sort key. Terminators sort first."""
    keys = strings.values.astype(np.int64)
    ends = strings.offsets[1:] - 1
    shifted = strings.values
    for _ in range(width - 1):
        shifted = np.roll(shifted, -1)
        shifted[ends] = 0
        keys <<= _SYMBOL_BITS
        keys |= shifted
    keys[ends] = np.arange(-len(ends), 0)
    return keys


def _refine_suffix_order(
    suffixes: SuffixArray, prefix_keys: np.ndarray, depth: int, max_depth: float
) -> np.ndarray:
    """Extend a suffix order sorted by ``prefix_keys`` of ``depth`` symbols to ``max_depth`` symbols, in place.

    Return, for each row, the last depth at which it still matched the previous row.
    """
    strings, order = suffixes
    ends = np.repeat((strings.offsets[1:] - 1).astype(np.int32), strings.lengths)
    ranks = np.empty(len(order), np.int32)
    lcp = np.zeros(len(order), np.int32)
    rows = np.arange(len(order))
    positions = order
    keys = prefix_keys.take(order)
    for step in doubling_steps(depth, max_depth):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[positions] = block_starts = np.maximum.accumulate(rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        if not len(tied):
            return lcp
        rows = rows.take(tied)
        positions = positions.take(tied)
        block_starts = block_starts.take(tied)
        lcp[rows.compress(rows != block_starts)] = depth

        keys = block_starts << 32 | ranks.take(
            np.minimum(positions + step, ends.take(positions))
        )
        key_order = np.argsort(keys, kind="stable")
        keys = keys.take(key_order)
        positions = positions.take(key_order)
        depth = depth + step
        order[rows] = positions
    lcp[rows[1:][keys[1:] == keys[:-1]]] = depth
    return lcp


def transform(strings: Ragged) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard's byte strings by suffix sorting."""
    symbols = np.insert(strings.values.astype(np.uint16) + 1, strings.offsets[1:], 0)
    terminated = Ragged(symbols, lengths_to_offsets(strings.lengths + 1))
    prefix_keys = _prefix_sort_keys(terminated, _HEAD_SYMBOLS)
    order = np.argsort(prefix_keys)
    _refine_suffix_order(
        SuffixArray(terminated, order), prefix_keys, _HEAD_SYMBOLS, math.inf
    )
    preceding = symbols.take(order - 1)
    first_rows = np.flatnonzero(preceding == 0)
    return BurrowsWheelerTransform(
        (preceding - 1).astype(np.uint8),
        first_rows[np.argsort(order[first_rows])],
        strings.lengths,
    )


def _concat_shards(shards: Sequence[BurrowsWheelerTransform]) -> SuffixArray:
    """Concatenate the shards into the initial interleave, inverting each BWT to recover its suffix positions."""
    symbols = []
    next_rows = []
    first_rows = []
    n_rows = 0
    for shard in shards:
        preceding = shard.preceding.astype(np.uint16) + 1
        preceding[shard.first_rows] = 0
        inverse_lf = np.argsort(preceding, kind="stable")
        symbols.append(preceding.take(inverse_lf))
        next_rows.append(inverse_lf + n_rows)
        first_rows.append(shard.first_rows + n_rows)
        n_rows += len(preceding)

    next_row = np.concatenate(next_rows)
    lengths = np.concatenate([shard.lengths for shard in shards]) + 1
    offsets = lengths_to_offsets(lengths)
    by_length = np.argsort(-lengths)
    order = np.empty(n_rows, np.int64)
    rows = np.concatenate(first_rows)[by_length]
    starts = offsets[by_length]
    for position, n_active in enumerate(
        np.searchsorted(-lengths[by_length], -np.arange(lengths.max())).tolist()
    ):
        order[rows[:n_active]] = starts[:n_active] + position
        rows = next_row.take(rows[:n_active])
    text = np.empty(n_rows, np.uint16)
    text[order] = np.concatenate(symbols)
    return SuffixArray(Ragged(text, offsets), order)


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[SuffixArray, np.ndarray]:
    """Merge the shards into a suffix array sorted by the first ``depth`` bytes, and return it with its LCP array.

    Each LCP value is the last depth confirmed by a round, so it is a lower bound unless it reaches the ``depth`` cap.
    """
    strings, order = _concat_shards(shards)
    width = min(_HEAD_SYMBOLS, depth)
    prefix_keys = _prefix_sort_keys(strings, width)
    suffixes = SuffixArray(
        strings, order.take(np.argsort(prefix_keys.take(order), kind="stable"))
    )
    lcp = _refine_suffix_order(suffixes, prefix_keys, width, depth)
    return suffixes, np.minimum(lcp, _remaining_bytes(strings).take(suffixes.order))


def _remaining_bytes(strings: Ragged) -> np.ndarray:
    return np.repeat(strings.offsets[1:] - 1, strings.lengths) - np.arange(
        len(strings.values)
    )


def _find_repeated_passages(
    merged: SuffixArray,
    copy_counts: np.ndarray,
    n_starts: np.ndarray,
    window: int,
    n_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of duplicated short passages. Duplicates are adjacent in suffix order."""
    encoded, order = merged
    strings = Ragged(
        (encoded.values[encoded.values > 0] - 1).astype(np.uint8),
        lengths_to_offsets(encoded.lengths - 1),
    )
    string_ids, starts, lengths = find_short_passages(
        strings, n_starts, window, n_words
    )
    flat_starts = encoded.offsets[string_ids] + starts
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    by_rank = np.argsort(ranks[flat_starts])

    neighbours = pairwise(
        chain(
            [b""],
            strings.excerpts(string_ids[by_rank], starts[by_rank], lengths[by_rank]),
        )
    )
    interval_ids = np.cumsum(
        [previous != current for previous, current in neighbours], dtype=np.int64
    )
    repeated = np.sort(
        by_rank[
            (np.bincount(interval_ids, copy_counts[string_ids[by_rank]]) > 1)[
                interval_ids
            ]
        ]
    )
    return flat_starts[repeated], flat_starts[repeated] + lengths[repeated]


def _to_string_ranges(
    strings: Ragged, starts: np.ndarray, ends: np.ndarray, of_windows: bool
) -> tuple[np.ndarray, ...]:
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    string_ids = np.searchsorted(strings.offsets, starts, "right") - 1
    return (
        string_ids,
        starts - strings.offsets[string_ids],
        ends - strings.offsets[string_ids],
        np.full(len(string_ids), of_windows),
    )


def find_repeated_ranges(
    shards: Sequence[BurrowsWheelerTransform],
    copy_counts: np.ndarray,
    n_starts: np.ndarray,
    window: int,
    n_words: int | None,
) -> tuple[np.ndarray, ...]:
    """Return (string index, start, end, window flag) arrays for the ranges of duplicated windows or passages.

    Identical windows occupy a suffix array interval, and are duplicates if the ``copy_counts`` of its rows' strings
    sum to at least two. The same applies to passages of ``n_words`` words that start within the first ``n_starts``
    bytes of their strings.
    """
    merged, lcp = merge(shards, window)
    strings, order = merged
    full_window_rows = np.flatnonzero((_remaining_bytes(strings) >= window).take(order))
    positions = order[full_window_rows]
    interval_ids = np.cumsum(lcp[full_window_rows] < window)
    is_repeated = np.zeros(len(order), bool)
    is_repeated[positions] = (
        np.bincount(interval_ids, copy_counts[strings.owners()[positions]]) > 1
    )[interval_ids]

    starts = np.flatnonzero(is_repeated)
    ranges = [_to_string_ranges(strings, starts, starts + window, of_windows=True)]
    if n_words:
        starts, ends = _find_repeated_passages(
            merged, copy_counts, n_starts, window, n_words
        )
        uncovered = ~is_repeated[starts]
        ranges.append(
            _to_string_ranges(
                strings, starts[uncovered], ends[uncovered], of_windows=False
            )
        )
    return tuple(map(np.concatenate, zip(*ranges)))
