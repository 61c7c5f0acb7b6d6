"""Find passages: minimal byte ranges spanning N words, from the first word's last byte to the last word's first."""

from __future__ import annotations

import numpy as np

from tillwatch.llm.kernels.hashing import SPACE
from tillwatch.llm.kernels.ragged import Ragged


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != SPACE) & ((data < 0x09) | (data > 0x0D))


def stem_ends(data: np.ndarray, window: int, n_words: int | None) -> np.ndarray:
    """Return the end offset of the stem (window prefix) at each position.

    A stem ends after ``window`` bytes, or as soon as ``n_words - 1`` more words have started. Identical windows have
    identical stems, and a passage shorter than a window is its own stem.
    """
    ends = np.arange(window, len(data) + window)
    if n_words:
        in_word = _is_word_byte(data)
        word_starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
        passage_ends = word_starts[n_words - 2 :] + 1
        word_limits = np.repeat(
            passage_ends, np.diff(word_starts[: len(passage_ends)], prepend=0)
        )
        np.minimum(ends[: len(word_limits)], word_limits, out=ends[: len(word_limits)])
    return ends


def find_short_passages(
    strings: Ragged, n_starts: np.ndarray, window: int, n_words: int
) -> tuple[np.ndarray, ...]:
    """Return (string index, start, length) arrays for passages shorter than ``window``.

    Only passages that start within the first ``n_starts`` bytes of their string are included.
    """
    in_word = _is_word_byte(strings.values)
    flat_starts = np.flatnonzero(in_word[:-1] > in_word[1:])
    flat_ends = stem_ends(strings.values, window, n_words)[flat_starts]
    string_ids = Ragged(
        flat_starts, np.searchsorted(flat_starts, strings.offsets)
    ).owners()
    starts = flat_starts - strings.offsets[string_ids]
    lengths = flat_ends - flat_starts
    is_valid = (
        (lengths < window)
        & (starts < n_starts[string_ids])
        & (flat_ends <= strings.offsets[string_ids + 1])
    )
    return string_ids[is_valid], starts[is_valid], lengths[is_valid]
