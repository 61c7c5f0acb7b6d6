"""The character-level PII tagger: training on labelled spans, and inference on texts of any length.

Each text is decoded in overlapping windows. Their Viterbi paths are spliced where they agree into a single path for
the whole text before spans are extracted, so a span that crosses a window boundary is not split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwatch.llm.kernels import tagger
from tillwatch.llm.kernels.ragged import Ragged, code_points, concat_ranges, run_offsets
from tillwatch.llm.pii.examples import LabelledText
from tillwatch.llm.pii.patterns import KINDS, Span

# Each window tags WINDOW_CORE characters and reads MARGIN characters of context on each side.
WINDOW_CORE, MARGIN = 320, 32

# Symbols: 0 for padding, then ASCII, then one symbol shared by all non-ASCII characters.
_N_SYMBOLS = 130
# BIO tags: 0 for outside, then a begin tag and an inside tag for each kind.
_N_TAGS = 1 + 2 * len(KINDS)
_WINDOWS_PER_BATCH = 1280


@dataclass(frozen=True)
class TaggerSettings:
    """Hyperparameters for the network size and for Adam training on windows sampled from the examples."""

    n_embedded: int = 8
    n_hidden: int = 12
    n_steps: int = 600
    batch_size: int = 32
    window: int = 64
    learning_rate: float = 0.03
    seed: int = 42


def _encode_symbols(chars: Ragged, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated symbols, with at least ``padding`` zeros around each, and their start offsets."""
    starts = chars.offsets[:-1] + padding * np.arange(1, chars.n_rows + 1)
    symbols = np.zeros(len(chars.values) + padding * (chars.n_rows + 1), np.uint8)
    symbols[concat_ranges(starts, chars.lengths)] = np.minimum(
        chars.values + 1, _N_SYMBOLS - 1
    )
    return symbols, starts


def _initial_weights(
    settings: TaggerSettings, rng: np.random.Generator
) -> tagger.Weights:
    """Initialise random weights, with identical embeddings within each of the classes 0-9, a-z and A-Z."""
    weights = tagger.initial_weights(
        _N_SYMBOLS, settings.n_embedded, settings.n_hidden, _N_TAGS, rng
    )
    for first, last in ("09", "az", "AZ"):
        weights.embeddings[:, ord(first) + 1 : ord(last) + 2] = weights.embeddings[
            :, [ord(first) + 1]
        ]
    return weights


def train_tagger(
    examples: Sequence[LabelledText], settings: TaggerSettings = TaggerSettings()
) -> tagger.Weights:
    """Train the network on one or more labelled texts. Deterministic for the same examples and settings."""
    chars = code_points(pa.array([example.text for example in examples], pa.string()))
    symbols, starts = _encode_symbols(chars, settings.window // 8)
    tags = np.zeros_like(symbols)
    for offset, example in zip(starts, examples):
        for kind, start, end in example.spans:
            tags[offset + start : offset + end] = 2 + 2 * KINDS.index(kind)
            tags[offset + start] -= 1

    rng = np.random.default_rng(settings.seed)
    weights = _initial_weights(settings, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, settings.n_steps + 1):
        positions = (
            rng.integers(len(symbols), size=settings.batch_size)
            + np.c_[: settings.window]
        ) % len(symbols)
        _, grads = tagger.loss_and_gradient(
            weights, symbols[positions], tags[positions]
        )
        # Scale the gradient to unit norm so that one hard batch cannot destabilise training.
        norm = math.hypot(*map(np.linalg.norm, grads)) or 1.0
        lr = settings.learning_rate * min(1, 2 - 2 * step / (settings.n_steps + 1))
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * ((grad / norm) ** 2 - second_moment)
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return weights


def _reconcile_overlaps(paths: np.ndarray, left_windows: np.ndarray) -> None:
    """Splice the path of each of ``left_windows`` with the next window's, in place, so that their overlaps match.

    The splice point is the most central position where both paths agree, or the overlap's centre if there is none.
    """
    tails = paths[-2 * MARGIN :, left_windows]
    heads = paths[: 2 * MARGIN, left_windows + 1]
    positions = np.c_[: 2 * MARGIN]
    splice_points = (np.abs(positions - MARGIN) + 2 * MARGIN * (tails != heads)).argmin(
        axis=0
    )
    paths[-2 * MARGIN :, left_windows] = paths[: 2 * MARGIN, left_windows + 1] = (
        np.where(positions < splice_points, tails, heads)
    )


def predict_spans(texts: pa.Array, weights: tagger.Weights) -> dict[int, list[Span]]:
    """Return the predicted spans keyed by text index, omitting texts that have none."""
    chars = code_points(texts)
    symbols, starts = _encode_symbols(chars, MARGIN)
    n_windows = -(-chars.lengths // WINDOW_CORE)
    text_ids = np.repeat(np.arange(len(texts)), n_windows)
    window_starts = concat_ranges(0, n_windows) * WINDOW_CORE

    paths = np.empty((WINDOW_CORE + 2 * MARGIN, len(text_ids)), np.int8)
    for batch in np.array_split(
        np.arange(len(text_ids)), len(text_ids) // _WINDOWS_PER_BATCH + 1
    ):
        positions = np.minimum(
            window_starts[batch] + np.c_[-MARGIN : WINDOW_CORE + MARGIN],
            chars.lengths[text_ids[batch]],
        )
        scores = tagger.tag_scores(
            weights, symbols.take(starts[text_ids[batch]] + positions)
        )
        paths[:, batch] = tagger.viterbi_decode(scores, weights.transitions)
    _reconcile_overlaps(paths, np.flatnonzero(text_ids[:-1] == text_ids[1:]))

    window_ids, core_offsets = np.nonzero(paths[MARGIN:-MARGIN].T)
    tags = paths[MARGIN + core_offsets, window_ids]
    text_ids = text_ids[window_ids]
    positions = window_starts[window_ids] + core_offsets
    kind_ids, spans = (tags - 1) // 2, {}
    for start, end in pairwise(
        run_offsets(
            text_ids,
            positions - np.arange(len(positions)),
            kind_ids,
            np.cumsum(tags % 2),
        )
    ):
        span = Span(
            KINDS[kind_ids[start]], int(positions[start]), int(positions[end - 1]) + 1
        )
        spans.setdefault(int(text_ids[start]), []).append(span)
    return spans
