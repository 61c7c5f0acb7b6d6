"""Set similarity self-join using a dual-tree traversal of bitmap signatures."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillwatch.llm.kernels.ragged import Ragged

_BITS_PER_TOKEN = 16
# Limit on the bitmap data the traversal holds at a time, in 64-bit words.
_FRONTIER_WORDS = 1 << 18


class TreeLevel(NamedTuple):
    """The nodes at one level of the tree, each summarizing the sets in its subtree.

    ``bitmaps`` is the union of their signatures, and ``smallest`` and ``largest`` bound their sizes.
    ``hidden`` is the maximum number of tokens that any one set loses to bit collisions with its other tokens.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> TreeLevel:
        """Build the parent level by combining adjacent pairs of nodes."""
        pair_starts = np.arange(0, len(self.bitmaps), 2)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return TreeLevel(
            *(
                reducer.reduceat(field, pair_starts)
                for reducer, field in zip(reducers, self)
            )
        )

    def may_link(
        self, lefts: np.ndarray, rights: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Return a mask of the node pairs whose upper bound on Jaccard similarity meets the threshold."""
        common_bits = np.bitwise_count(self.bitmaps[lefts] & self.bitmaps[rights]).sum(
            axis=1, dtype=np.int64
        )
        bitmap_bound = common_bits + np.minimum(self.hidden[lefts], self.hidden[rights])
        overlap = np.minimum(
            bitmap_bound, np.minimum(self.largest[lefts], self.largest[rights])
        )
        union = (
            np.maximum(self.smallest[lefts], overlap)
            + np.maximum(self.smallest[rights], overlap)
            - overlap
        )
        return 100 * overlap >= threshold_pct * union


class SignatureTree:
    """Binary tree for finding sets of hashed tokens with a Jaccard similarity of at least ``threshold_pct`` percent.

    Each set must be sorted and non-empty. Size bounds are tightest when the sets are ordered by size.
    """

    def __init__(self, sets: Ragged, threshold_pct: int):
        self.sets, self.percent = sets, threshold_pct
        n_bits = (
            64
            << (_BITS_PER_TOKEN * len(sets.values) // sets.n_rows // 128).bit_length()
        )
        bits = np.zeros((sets.n_rows, n_bits), bool)
        bits[sets.owners(), sets.values & n_bits - 1] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        sizes = sets.lengths
        self.levels = [
            TreeLevel(
                bitmaps,
                sizes,
                sizes,
                sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64),
            )
        ]
        while len(self.levels[-1].bitmaps) > 1:
            self.levels.append(self.levels[-1].parents())

    def candidates(self) -> Iterator[np.ndarray]:
        """Yield batches of candidate pairs left after pruning, as (2, n) arrays with the lower set index first."""
        batch_size = max(_FRONTIER_WORDS // self.levels[0].bitmaps.shape[1], 4)
        stack = [(len(self.levels) - 1, np.zeros((2, 1), np.int64))]
        while stack:
            height, pairs = stack.pop()
            if height == 0:
                yield pairs[:, pairs[0] < pairs[1]]
                continue
            child_level = self.levels[height - 1]
            children = (
                2 * pairs[:, :, None] + [[[0, 0, 1, 1]], [[0, 1, 0, 1]]]
            ).reshape(2, -1)
            children = children[
                :,
                (children[0] <= children[1]) & (children[1] < len(child_level.bitmaps)),
            ]
            for start in range(0, children.shape[1], batch_size):
                batch = children[:, start : start + batch_size]
                stack.append(
                    (height - 1, batch[:, child_level.may_link(*batch, self.percent)])
                )

    def are_linked(self, left: int, right: int) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        tokens = np.sort(
            np.concatenate([self.sets.row(left), self.sets.row(right)]), kind="stable"
        )
        overlap = np.count_nonzero(tokens[1:] == tokens[:-1])
        return 100 * overlap >= self.percent * (len(tokens) - overlap)

    def all_links(self) -> list[tuple[int, int]]:
        """Return all pairs of sets that meet the similarity threshold."""
        return [
            pair
            for pairs in self.candidates()
            for pair in zip(*pairs.tolist())
            if self.are_linked(*pair)
        ]

    def leaders(self, ranks: np.ndarray) -> np.ndarray:
        """Label each set with the lowest rank in its connected component, skipping pairs already connected."""
        labels = ranks.copy()
        for pairs in self.candidates():
            for left, right in zip(
                *pairs[:, labels[pairs[0]] != labels[pairs[1]]].tolist()
            ):
                if labels[left] != labels[right] and self.are_linked(left, right):
                    lower, higher = sorted((labels[left], labels[right]))
                    labels[labels == higher] = lower
            if (labels == labels[0]).all():
                break
        return labels
