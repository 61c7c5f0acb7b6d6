"""BiLSTM-CRF sequence tagger (Huang, Xu and Yu, 2015), with gradient computation and Viterbi decoding.

Arrays are laid out as (time, direction, feature, sequence), so one matrix product advances both directions a step.
Gates and cells use the softsign activation, which is much cheaper than tanh. Tag 0 is the background tag.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Model parameters.

    ``gates`` maps (hidden state, embedding, 1) to the input, forget and output gates and the candidate cell state.
    """

    embeddings: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray
    transitions: np.ndarray

    @property
    def n_hidden(self) -> int:
        return self.outputs.shape[2]


def initial_weights(
    n_symbols: int,
    embedding_dim: int,
    n_hidden: int,
    n_tags: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialize random weights, biasing the forget gates to start nearly open."""
    gates = rng.normal(
        0,
        (n_hidden + embedding_dim) ** -0.5,
        (2, 4 * n_hidden, n_hidden + embedding_dim + 1),
    )
    gates[:, n_hidden : 2 * n_hidden, -1] = 3
    embeddings = rng.normal(0, 1, (embedding_dim, n_symbols))
    outputs = rng.normal(0, 1, (2, n_tags, n_hidden))
    arrays = (
        embeddings,
        gates,
        outputs,
        np.zeros((n_tags, 1)),
        np.zeros((n_tags, n_tags)),
    )
    return Weights(*(array.astype(np.float32) for array in arrays))


def _softsign(values: np.ndarray) -> np.ndarray:
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=denominator)


class _LstmStep(NamedTuple):
    """Inputs, activations and states of both directions at one time step."""

    inputs: np.ndarray
    squashed: np.ndarray
    gates: np.ndarray
    earlier_cell: np.ndarray
    shown: np.ndarray
    hidden: np.ndarray


def _run_bilstm(weights: Weights, symbols: np.ndarray) -> Iterator[_LstmStep]:
    """Run the forward and backward LSTMs over symbols of shape (time, sequence), yielding each step."""
    n_hidden = weights.n_hidden
    n_sequences = symbols.shape[1]
    embedding_table = np.ascontiguousarray(weights.embeddings.T)
    hidden = cell = np.zeros((2, n_hidden, n_sequences), weights.gates.dtype)
    ones = np.ones_like(hidden[:, :1])
    for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
        inputs = np.concatenate(
            [hidden, embedding_table.take(step_symbols, axis=0).mT, ones], axis=1
        )
        activations = _softsign(weights.gates @ inputs).reshape(
            2, 4, n_hidden, n_sequences
        )
        gates = activations[:, :3] * 0.5
        gates += 0.5
        prev_cell = cell
        cell = gates[:, 0] * activations[:, 3] + gates[:, 1] * cell
        cell_activation = _softsign(cell)
        hidden = gates[:, 2] * cell_activation
        yield _LstmStep(inputs, activations, gates, prev_cell, cell_activation, hidden)


def tag_scores(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Compute emission scores of shape (time, tag, sequence)."""
    scores = np.empty(
        (len(symbols), len(weights.biases), symbols.shape[1]), weights.gates.dtype
    )
    scores[:] = weights.biases
    for t, step in enumerate(_run_bilstm(weights, symbols)):
        forward_scores, backward_scores = weights.outputs @ step.hidden
        scores[t] += forward_scores
        scores[-1 - t] += backward_scores
    return scores


def _crf_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple:
    """Return the negative log-likelihood of ``tags`` and its score and transition gradients, using forward-backward."""
    max_scores = scores.max(axis=1, keepdims=True)
    potentials = np.exp(scores - max_scores, dtype=float)
    exp_trans = np.exp(transitions, dtype=float)
    alpha = potentials.copy()
    beta = np.ones_like(potentials)
    scales = np.empty(max_scores.shape)
    for t in range(len(scores)):
        if t:
            alpha[t] *= exp_trans.T @ alpha[t - 1]
        scales[t] = alpha[t].sum(axis=0)
        alpha[t] /= scales[t]
    messages = potentials / scales
    for t in range(len(scores) - 1, 0, -1):
        messages[t] *= beta[t]
        beta[t - 1] = exp_trans @ messages[t]

    one_hot = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(float)
    trans_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    loss = (
        (np.log(scales) + max_scores).sum()
        - (one_hot * scores).sum()
        - (trans_counts * transitions).sum()
    )
    return (
        loss,
        alpha * beta - one_hot,
        exp_trans * (alpha[:-1] @ messages[1:].mT).sum(axis=0) - trans_counts,
    )


def loss_and_gradient(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the total loss of a (time, sequence) batch and its gradient by backpropagation through time."""
    inputs, activations, gates, prev_cells, cell_activation, hidden = map(
        np.stack, zip(*_run_bilstm(weights, symbols))
    )
    direction_scores = weights.outputs @ hidden
    scores = direction_scores[:, 0] + direction_scores[::-1, 1] + weights.biases
    loss, d_scores, d_transitions = _crf_gradient(scores, weights.transitions, tags)
    d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(
        hidden.dtype
    )
    d_hidden = weights.outputs.mT @ d_direction_scores

    # Derivative of the cell state (hidden state for the output gate) with respect to each gate's pre-activation.
    gate_factors = np.stack(
        [activations[:, :, 3] / 2, prev_cells / 2, cell_activation / 2, gates[:, :, 0]],
        axis=2,
    )
    d_preact = gate_factors * (1 - np.abs(activations)) ** 2
    d_hidden_d_cell = gates[:, :, 2] * (1 - np.abs(cell_activation)) ** 2
    d_preact_flat = d_preact.reshape(len(symbols), 2, -1, symbols.shape[1])
    recurrent = weights.gates[..., : weights.n_hidden]
    d_cell = d_hidden_next = 0
    for t in reversed(range(len(symbols))):
        d_state = d_hidden[t] + d_hidden_next
        d_cell = d_cell + d_state * d_hidden_d_cell[t]
        d_preact[t] *= np.stack([d_cell, d_cell, d_state, d_cell], axis=1)
        d_cell = d_cell * gates[t, :, 1]
        d_hidden_next = recurrent.mT @ d_preact_flat[t]

    d_embedded = weights.gates[..., weights.n_hidden : -1].mT @ d_preact_flat
    d_features = (d_embedded[:, 0] + d_embedded[::-1, 1]).transpose(1, 0, 2)
    n_symbols = weights.embeddings.shape[1]
    d_embeddings = np.stack(
        [
            np.bincount(symbols.ravel(), d_feature.ravel(), n_symbols)
            for d_feature in d_features
        ]
    )
    d_gates = (d_preact_flat @ inputs.mT).sum(axis=0)
    d_outputs = (d_direction_scores @ hidden.mT).sum(axis=0)
    return loss, Weights(
        d_embeddings,
        d_gates,
        d_outputs,
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path of each sequence, as tags of shape (time, sequence)."""
    # Score relative to the background tag, so an all-background path scores exactly 0 and needs no backtracking.
    trellis = scores - scores[:, :1]
    relative_trans = transitions - transitions[0, 0]
    for t in range(1, len(trellis)):
        trellis[t] += (trellis[t - 1, :, None] + relative_trans[:, :, None]).max(axis=0)

    tags = np.zeros(trellis.shape[::2], np.int8)
    tagged_seq_ids = np.flatnonzero(trellis[-1].max(axis=0) > 0)
    next_trans = 0
    for t in reversed(range(len(trellis) if len(tagged_seq_ids) else 0)):
        tags[t, tagged_seq_ids] = best_tags = (
            trellis[t].take(tagged_seq_ids, axis=1) + next_trans
        ).argmax(axis=0)
        next_trans = relative_trans.take(best_tags, axis=1)
    return tags
