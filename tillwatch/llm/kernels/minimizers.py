"""Content-defined chunking of byte strings, so that identical windows fall in segments with the same minimizer."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from tillwatch.llm.kernels.hashing import GOLDEN_RATIO_64, sliding_uint64, mix64
from tillwatch.llm.kernels.passages import find_short_passages, stem_ends
from tillwatch.llm.kernels.ragged import Ragged, run_offsets

# Periodic text has the same minimizer throughout, so force a split after this many windows.
_MAX_WINDOWS = 512
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Byte ranges of strings. Each window belongs to exactly one; ``periodic`` ones may contain duplicate windows."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def doubling_steps(size: int, target: float) -> Iterator[int]:
    """Yield increments that grow ``size`` to ``target``, at most doubling it each time."""
    while size < target:
        yield (step := min(size, target - size))
        size += step


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    hashes = mix64(sliding_uint64(data.tobytes()) << 8 * max(8 - gram_size, 0))
    for step in doubling_steps(8, gram_size):
        shifted = hashes[step:]
        hashes = hashes[:-step] * GOLDEN_RATIO_64
        hashes ^= shifted
    return hashes


def _sliding_min(keys: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Return the minimum of ``keys[i:i + widths[i]]`` for each index ``i`` of ``widths``."""
    max_width = widths.max(initial=1)
    width = widths.min(initial=max_width)
    for step in doubling_steps(1, width):
        keys = np.minimum(keys[:-step], keys[step:])
    minima = keys[: len(widths)].copy()
    while width < max_width:
        indices = np.flatnonzero((widths > width) & (widths <= 2 * width))
        minima[indices] = np.minimum(
            keys.take(indices), keys.take(indices + widths.take(indices) - width)
        )
        keys = np.minimum(keys[:-width], keys[width:])
        width = 2 * width
    return minima


def split_segments(
    strings: Ragged, window: int, gram_size: int, n_words: int | None = None
) -> Segments:
    """Group each string's consecutive windows into segments by minimizer.

    The minimizer (anchor) is the smallest hash of any ``gram_size`` bytes in the window's stem (see ``stem_ends``).
    A window is included if its stem is complete, so with ``n_words`` a string's last segments may extend past its end.
    """
    hashes = _gram_hashes(strings.values, gram_size)
    stem_limits = stem_ends(strings.values, window, n_words)
    n_stems = np.searchsorted(stem_limits, strings.offsets, "right")
    n_grams = stem_limits[: n_stems[-1]] - np.arange(
        gram_size - 1, n_stems[-1] + gram_size - 1
    )
    minima = _sliding_min(
        hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64), n_grams
    )

    window_ends = np.maximum(n_stems[1:], strings.offsets[:-1])
    boundaries = np.unique(
        np.concatenate([run_offsets(minima), strings.offsets, window_ends])
    )
    string_ids = np.searchsorted(strings.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[string_ids]
    flat_starts = boundaries[:-1][in_bounds]
    flat_ends = boundaries[1:][in_bounds]
    string_ids = string_ids[in_bounds]
    anchors = hashes[minima[flat_starts] & _POSITION_MASK].view(np.int64)
    starts = flat_starts - strings.offsets[string_ids]

    runs = run_offsets(string_ids, anchors)
    periodic = np.repeat(np.diff(runs) > 1, np.diff(runs))
    runs = run_offsets(string_ids, anchors, starts // _MAX_WINDOWS)
    run_starts = runs[:-1]
    lengths = flat_ends[runs[1:] - 1] - flat_starts[runs[:-1]] + window - 1
    return Segments(
        string_ids[run_starts],
        starts[run_starts],
        lengths,
        anchors[run_starts],
        periodic[run_starts],
    )


def split_passages(
    strings: Ragged, n_starts: np.ndarray, window: int, n_words: int
) -> Segments:
    """Return one segment per short passage, using the passage's hash as its anchor."""
    spans = find_short_passages(strings, n_starts, window, n_words)
    anchors = np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.excerpts(*spans)), np.uint64
    ).view(np.int64)
    return Segments(*spans, anchors, np.zeros(len(anchors), bool))
