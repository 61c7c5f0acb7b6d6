"""Batched BPE merging with deterministic dropout over independent symbol sequences.

Each sequence has a priority queue of candidate merges, ordered by priority with ties broken by leftmost position.
The top candidate is popped and either dropped permanently or applied, which enqueues its two new adjacent pairs.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np

from tillwatch.llm.kernels.hashing import KeyIndex, pair_keys

GONE = -1

# Length buckets: sequences in a bucket share a matrix of queues. Longer sequences each use a heap.
_WIDTHS = (1, 4, 7, 10, 16, 64)
_PLACE_BITS = 6
_EMPTY = np.iinfo(np.int32).max >> _PLACE_BITS << _PLACE_BITS


class MergeTable:
    """Lookup table from adjacent symbol pairs to their priority and merged piece. Lower values merge first."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        self.merges = merges
        self.index = KeyIndex(pair_keys(*np.array(list(merges), np.int32).T))
        priorities, pieces = np.array(list(merges.values()), np.int32).T
        # Append sentinels for index -1, which the lookup returns for pairs with no merge rule.
        self.priorities = np.append(priorities << _PLACE_BITS, np.int32(_EMPTY))
        self.pieces = np.append(pieces, np.int32(GONE))


def _dropout_hashes(
    position_keys: np.ndarray | int, pieces: np.ndarray | int
) -> np.ndarray | int:
    """Return a 32-bit multiply-shift hash of each candidate piece, seeded with the key of its start position."""
    return position_keys * (pieces * 0x9E3779B97F4A7C16 + 1) >> 32 & 0xFFFFFFFF


class _Merger:
    """Applies merges in place to a batch of symbols stored as a doubly linked list."""

    def __init__(
        self, symbols: np.ndarray, keys: np.ndarray, table: MergeTable, dropout: float
    ):
        self.symbols = symbols
        self.keys = keys
        self.table = table
        self.skip_below = round(dropout * 2**32)
        self.before = np.arange(-1, len(symbols), dtype=np.int32)
        self.after = self.before + 2
        self.candidates = table.index.find(pair_keys(symbols, np.roll(symbols, -1)))

    def merge_in_step(self, starts: np.ndarray, ends: np.ndarray, width: int) -> None:
        """Merge short sequences in lockstep, using a queue matrix of shape (position, sequence)."""
        positions = np.arange(width, dtype=np.int32)[:, None]
        queues = (
            self.table.priorities.take(
                self.candidates.take(starts + positions, mode="clip")
            )
            | positions
        )
        queues[positions >= ends - starts - 1] = _EMPTY
        while len(starts):
            best = queues.min(axis=0)
            active = np.flatnonzero(best < _EMPTY)
            queues = queues.take(active, axis=1)
            starts = starts[active]
            ends = ends[active]
            slots, n_active = queues.reshape(-1), len(active)
            slot_offsets = np.arange(n_active) - starts * n_active
            lefts = starts + (best[active] & (1 << _PLACE_BITS) - 1)
            slots[lefts * n_active + slot_offsets] = _EMPTY

            pieces = self.table.pieces.take(self.candidates[lefts])
            accepted = np.flatnonzero(
                _dropout_hashes(self.keys[lefts], pieces.astype(np.uint64))
                >= self.skip_below
            )
            lefts = lefts[accepted]
            slot_offsets = slot_offsets[accepted]
            rights = self.after[lefts].astype(np.int64)
            nexts = self.after[rights].astype(np.int64)
            self.symbols[lefts], self.symbols[rights] = pieces[accepted], GONE
            self.after[lefts], self.before[nexts] = nexts, lefts
            slots[rights * n_active + slot_offsets] = _EMPTY

            neighbours = (self.before[lefts], lefts, lefts > starts[accepted]), (
                lefts,
                nexts,
                nexts < ends[accepted],
            )
            for pair_lefts, pair_rights, in_bounds in neighbours:
                valid = np.flatnonzero(in_bounds)
                pair_lefts = pair_lefts[valid].astype(np.int64)
                merge_ids = self.table.index.find(
                    pair_keys(
                        self.symbols[pair_lefts], self.symbols[pair_rights[valid]]
                    )
                )
                self.candidates[pair_lefts] = merge_ids
                entries = (
                    self.table.priorities.take(merge_ids)
                    | pair_lefts - starts[accepted[valid]]
                )
                slots[pair_lefts * n_active + slot_offsets[valid]] = entries

    def merge_by_heap(self, start: int, end: int) -> None:
        """Merge one long sequence in near-linear time using a heap."""
        symbols = [*self.symbols[start:end].tolist(), GONE]
        keys = self.keys[start:end].tolist()
        prev_pos = list(range(-1, end - start))
        next_pos = list(range(1, end - start + 2))
        heap: list[tuple] = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if merge := self.table.merges.get(pair):
                heapq.heappush(heap, (merge[0], left, right, pair, merge[1]))

        for left in range(end - start - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, pair, piece = heapq.heappop(heap)
            if (
                pair == (symbols[left], symbols[right])
                and _dropout_hashes(keys[left], piece) >= self.skip_below
            ):
                symbols[left], symbols[right] = piece, GONE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        self.symbols[start:end] = symbols[:-1]


def merge_runs(
    symbols: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    table: MergeTable,
    dropout: float,
) -> None:
    """Apply merges in place to each sequence delimited by ``offsets``.

    A merged piece replaces its first symbol, and the rest are set to ``GONE``. ``keys`` holds a random 64-bit key
    per position. Whether a candidate is dropped depends only on its piece and the key of its start position.
    """
    merger = _Merger(symbols, keys, table, dropout)
    starts = offsets[:-1]
    ends = offsets[1:]
    lengths = np.diff(offsets)
    for prev_width, width in pairwise(_WIDTHS):
        seq_ids = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        merger.merge_in_step(starts[seq_ids], ends[seq_ids], width)
    for seq_id in np.flatnonzero(lengths > _WIDTHS[-1]):
        merger.merge_by_heap(starts[seq_id], ends[seq_id])
