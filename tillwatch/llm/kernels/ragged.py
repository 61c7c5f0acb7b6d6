"""Ragged arrays stored as flat values and offsets, with conversions to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of about this size so that temporary arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 20


class Ragged(NamedTuple):
    """Ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def excerpts(
        self, row_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[bytes]:
        """Iterate over the byte slices given by row index, start and length."""
        data = self.values.tobytes()
        flat_starts = self.offsets[row_ids] + starts
        return (
            data[start:end]
            for start, end in zip(
                flat_starts.tolist(), (flat_starts + lengths).tolist()
            )
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(0, self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros(
            self.n_rows, np.result_type(self.values.dtype, np.uint8).kind + "8"
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by ``mask``, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array without copying the values."""
        buffers = [
            None,
            pa.array(self.offsets, pa.int32()).buffers()[1],
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), self.n_rows, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def from_binary(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert an Arrow string or binary array to a ragged byte array. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert a numeric Arrow list array to a ragged array. Null lists become empty rows."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return Ragged(
        pc.list_flatten(lists).to_numpy(zero_copy_only=False),
        lengths_to_offsets(lengths),
    )


def code_points(texts: pa.Array) -> Ragged:
    """Decode valid UTF-8 Arrow strings into code points. Nulls become empty rows."""
    utf32 = from_binary(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32, "<i4"),
        lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy()),
    )


def chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of whole rows. A chunk may exceed ``chunk_size``, but by less than the size of its last row."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes + 1)[:-1] // chunk_size)
    ):
        yield slice(start, end)


def text_slices(texts: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group texts into chunks of about ``chunk_size`` bytes."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_size)
