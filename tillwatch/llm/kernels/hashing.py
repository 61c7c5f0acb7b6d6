"""64-bit hashing of words and word sequences, and a hash table for vectorized lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.kernels.ragged import (
    Ragged,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

SPACE = ord(" ")
# Byte translation table that lowercases A-Z and maps whitespace bytes 0x09 to 0x0D to spaces.
LOWER_CASE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(earlier * GOLDEN_RATIO_64 + later)


def hash_fields(fields: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each record, given one array per field. A single field is returned unchanged."""
    return reduce(chain, fields)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def word_hashes(texts: pa.Array, translation: bytes = LOWER_CASE) -> Ragged:
    """Apply the byte translation to each text, split on spaces and hash each word."""
    padded = from_binary(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = padded.values.tobytes().translate(translation)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = sliding_uint64(data)
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )

    long_ids = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_ids] - 1) >> 3
    word_ids = np.repeat(long_ids, n_tail_blocks)
    offsets = concat_ranges(1, n_tail_blocks) * 8
    tails = blocks[starts[word_ids] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[word_ids] - offsets, mode="clip"
    )
    hashes[long_ids] = chain(
        hashes[long_ids],
        Ragged(
            chain(offsets.view(np.uint64), tails), lengths_to_offsets(n_tail_blocks)
        ).sums(),
    )
    return Ragged(hashes, np.searchsorted(starts, padded.offsets))


def pair_keys(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """Pack pairs of 32-bit symbols into uint64 keys."""
    pairs = np.empty((len(lefts), 2), np.int32)
    pairs[:, 0], pairs[:, 1] = lefts, rights
    return pairs.view(np.uint64)[:, 0]


class KeyIndex:
    """Open-addressing hash table with a low load factor that maps distinct uint64 keys to their indices."""

    def __init__(self, keys: np.ndarray):
        n_bits = (8 * len(keys) + 1).bit_length()
        self._shift = 64 - n_bits
        self._keys = np.append(keys, np.uint64(0))
        home_slots = self._homes(keys)
        order = np.argsort(home_slots, kind="stable")
        ranks = np.arange(len(keys))
        self._slots = np.full((1 << n_bits) + len(keys), -1, np.int32)
        self._slots[np.maximum.accumulate(home_slots[order] - ranks) + ranks] = order

    def __len__(self) -> int:
        return len(self._keys) - 1

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_RATIO_64 >> self._shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the array passed to the constructor, or -1 if it is missing."""
        slots = self._homes(keys)
        indices = self._slots.take(slots)
        collisions = np.flatnonzero((self._keys.take(indices) != keys) & (indices >= 0))
        while len(collisions):
            slots[collisions] += 1
            indices[collisions] = probed = self._slots[slots[collisions]]
            collisions = collisions[
                (self._keys[probed] != keys[collisions]) & (probed >= 0)
            ]
        return indices
