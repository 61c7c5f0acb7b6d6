"""Distributed autoencoder training using model averaging.

An epoch is one pass over all training rows; batch size and learning rate are independent of dataset size.
Shards are processed in waves. Shards in the same wave start from the same weights and run Adam over their own
shuffled rows, and the results are averaged, weighted by row count (Zinkevich et al. 2010; McMahan et al. 2017).
This takes one Spark job per wave instead of one per batch, and any number of models can share the job.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.model.detector import Detector, Scaler
from tillwatch.model.network import LATENT_DIM, NORM_MOMENTUM, Adam, Network
from tillwatch.operators.scaling import collect_moments, pool_moments, type_moments
from tillwatch.operators.shards import (
    DEFAULT_COHORT,
    SHARD_VALUES,
    Shard,
    ShardedDataset,
)
from tillwatch.operators.splitting import SEED

_CHUNK_ROWS = 4096


class TrainingSettings(NamedTuple):
    """Training hyperparameters. Scheduled retraining uses the defaults."""

    epochs: int = 5
    batch_size: int = 2048
    patience: int = 2
    learning_rate: float = 0.001
    # Multiplicative learning rate decay, applied after each epoch.
    decay: float = 1.0
    norm_momentum: float = NORM_MOMENTUM
    # Weight averaging rounds per epoch. With at most this many shards, training is fully sequential.
    n_waves: int = 16
    shard_values: int = SHARD_VALUES
    seed: int = SEED


# The default five epochs give too few optimizer steps without millions of rows. These give many more at any size.
THOROUGH_SETTINGS = TrainingSettings(
    epochs=6, batch_size=64, learning_rate=0.02, decay=0.6, norm_momentum=0.9
)


class Run(NamedTuple):
    """Configuration for training one model on a cohort, from scratch or warm-started from ``start``."""

    scaler: Scaler
    code_width: int = LATENT_DIM
    cohort: str = DEFAULT_COHORT
    start: Network | None = None


class EpochResult(NamedTuple):
    """Network weights and mean losses after ``number`` epochs."""

    number: int
    network: Network
    train_loss: float
    validation_loss: float | None

    @property
    def loss(self) -> float:
        """The early stopping metric: validation loss, or training loss if there are no validation rows."""
        return self.train_loss if self.validation_loss is None else self.validation_loss


class FitResult(NamedTuple):
    """Training history for a run, with the initial network as epoch 0."""

    scaler: Scaler
    n_train: int
    n_validation: int
    # Validation loss of a baseline that always predicts the mean.
    baseline_loss: float | None
    epochs: list[EpochResult]

    @property
    def best(self) -> EpochResult:
        """The first trained epoch with the lowest loss."""
        return min(self.epochs[1:] or self.epochs, key=lambda epoch: epoch.loss)

    @property
    def model(self) -> Detector:
        """The model with the best epoch's weights."""
        return Detector(self.scaler, self.best.network)

    def improved_in(self, epoch: EpochResult) -> bool:
        """Return True if the epoch's loss is strictly lower than that of every earlier trained epoch."""
        return all(
            epoch.loss < earlier.loss for earlier in self.epochs[1 : epoch.number]
        )

    def is_finished(self, settings: TrainingSettings) -> bool:
        """Return True at the epoch limit or after ``patience`` consecutive epochs without improvement."""
        completed_epochs = self.epochs[-1].number
        return (
            completed_epochs >= settings.epochs
            or completed_epochs - self.best.number >= settings.patience
        )


class _TrainingState(NamedTuple):
    """A run's network and optimizer state, shared by all shards at the start of a wave."""

    run: Run
    network: Network
    adam: Adam

    def as_vector(self) -> np.ndarray:
        """Flatten the network and optimizer state into a vector for averaging across shards."""
        return np.concatenate([self.network.values, *self.adam], axis=None)

    def with_vector(self, vector: np.ndarray) -> _TrainingState:
        """Return a copy with state restored from a vector produced by ``as_vector``."""
        values, moments, steps = np.split(vector, [self.network.values.size, -1])
        return self._replace(
            network=self.network.with_values(values),
            adam=Adam(*np.split(moments, 2), steps.item()),
        )


class _LossTotals(NamedTuple):
    """Row counts and loss sums, additive across shards."""

    n_train: float
    n_validation: float
    train: float
    validation: float
    baseline: float

    def per_validation_row(self, total: float) -> float | None:
        """Divide ``total`` by the number of validation rows, or return None if there are none."""
        return total / self.n_validation if self.n_validation else None


def iter_chunks(z: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over a feature matrix in chunks that fit in the CPU cache."""
    return (
        z[:, start : start + _CHUNK_ROWS] for start in range(0, z.shape[1], _CHUNK_ROWS)
    )


def _round_for_determinism(values: np.ndarray) -> np.ndarray:
    """Round off the low-order bits of distributed sums; they vary with task order, and training amplifies the noise."""
    mantissas, exponents = np.frexp(values)
    return np.ldexp(mantissas.astype(np.float32).astype(float), exponents)


def shuffle_batch_indices(
    shard: Shard, settings: TrainingSettings, completed_epochs: int
) -> list[np.ndarray]:
    """Return the row indices of each mini-batch in a shard, reshuffled every epoch."""
    indices = np.random.default_rng(
        [settings.seed, completed_epochs, shard.number]
    ).permutation(shard.x.shape[1])
    return np.split(
        indices, range(settings.batch_size, len(indices), settings.batch_size)
    )


def _train_on_shard(
    state: _TrainingState, shard: Shard, settings: TrainingSettings, done: int
) -> _TrainingState:
    """Run one training pass over a shard. ``done`` is the number of completed epochs."""
    features = np.subtract(
        shard.x.T, _round_for_determinism(state.run.scaler.means), order="C"
    )
    features /= _round_for_determinism(state.run.scaler.scales)
    network = state.network.with_values(state.network.values)
    adam = state.adam
    for batch_indices in shuffle_batch_indices(shard, settings, done):
        gradient, batch_stats = network.gradient(
            features.take(batch_indices, axis=0).T, batch_statistics=True
        )
        # A partial final batch is noisy, so weight it by its size relative to a full batch.
        batch_weight = len(batch_indices) / settings.batch_size
        network.track_statistics(
            batch_stats, batch_weight * (1 - settings.norm_momentum)
        )
        adam = adam.step(
            network,
            gradient * batch_weight,
            settings.learning_rate * settings.decay**done,
        )
    return state._replace(network=network, adam=adam)


def _evaluate_shard(state: _TrainingState, shard: Shard) -> _LossTotals:
    loss_sum = baseline_sum = 0.0
    for z in map(state.run.scaler.standardize, iter_chunks(shard.x)):
        loss_sum += state.network.total_score(z)
        baseline_sum += np.square(z).sum() / len(z)
    n_rows = shard.x.shape[1]
    return (
        _LossTotals(0, n_rows, 0, loss_sum, baseline_sum)
        if shard.held_out
        else _LossTotals(n_rows, 0, loss_sum, 0, 0)
    )


def _process_shard(
    shard: Shard,
    states: Mapping[int, _TrainingState],
    names: Sequence[str],
    settings: TrainingSettings,
    done: int,
    wave: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Train the cohort's runs on the shard if it belongs to this wave. Wave 0 also evaluates the previous epoch."""
    for run_id, state in states.items():
        if state.run.cohort == shard.cohort:
            projected_shard = shard._replace(
                x=shard.x[state.run.scaler.places_in(names)]
            )
            loss_totals = (
                _evaluate_shard(state, projected_shard)
                if wave == 0
                else np.zeros(len(_LossTotals._fields))
            )
            n_trained = projected_shard.x.shape[1] * (
                projected_shard.wave == wave
                and not projected_shard.held_out
                and done < settings.epochs
            )
            new_state = (
                _train_on_shard(state, projected_shard, settings, done)
                if n_trained
                else state
            )
            yield run_id, np.concatenate(
                [loss_totals, [n_trained], n_trained * new_state.as_vector()]
            )


def _run_wave(
    shards: ShardedDataset,
    states: Mapping[int, _TrainingState],
    settings: TrainingSettings,
    done: int,
    wave: int,
) -> Iterator[tuple[int, _LossTotals, _TrainingState]]:
    """Run a wave as one Spark job, yielding the ID, loss totals and averaged state of each participating run."""
    states_by_latent_dim = defaultdict(dict)
    for run_id, state in states.items():
        if wave < shards.n_waves[state.run.cohort]:
            states_by_latent_dim[state.run.code_width][run_id] = state
    shard_fn = partial(
        _process_shard,
        names=shards.feature_names,
        settings=settings,
        done=done,
        wave=wave,
    )
    packed_shards = shards.read(
        {state.run.cohort for state in states.values()}, wave or None
    )
    for run_id, total in shards.total(
        packed_shards,
        *(partial(shard_fn, states=group) for group in states_by_latent_dim.values()),
    ).items():
        loss_totals, (n_trained,), weighted_sum = np.split(
            total, [len(_LossTotals._fields), len(_LossTotals._fields) + 1]
        )
        averaged_state = (
            states[run_id].with_vector(_round_for_determinism(weighted_sum / n_trained))
            if n_trained
            else states[run_id]
        )
        yield run_id, _LossTotals(*loss_totals.tolist()), averaged_state


def build_shards(
    split_df: DataFrame,
    names: Sequence[str],
    settings: TrainingSettings,
    cohort: str | None = None,
) -> ShardedDataset:
    """Build a sharded dataset of the named features for the given training settings."""
    return ShardedDataset(
        split_df,
        names,
        settings.batch_size,
        settings.n_waves,
        cohort,
        settings.shard_values,
    )


def train(
    shards: ShardedDataset, runs: Sequence[Run], settings: TrainingSettings
) -> list[FitResult]:
    """Train all runs concurrently, with independent early stopping."""
    states, results = {}, {}
    for run_id, run in enumerate(runs):
        network = run.start or Network.untrained(
            len(run.scaler.feature_names), run.code_width, settings.seed
        )
        states[run_id] = _TrainingState(run, network, Adam.at_rest(network))

    completed_epochs = 0
    while states:
        previous_states, states = states, {}
        for run_id, loss_totals, new_state in _run_wave(
            shards, previous_states, settings, completed_epochs, wave=0
        ):
            if not completed_epochs:
                baseline_loss = loss_totals.per_validation_row(loss_totals.baseline)
                results[run_id] = FitResult(
                    runs[run_id].scaler,
                    int(loss_totals.n_train),
                    int(loss_totals.n_validation),
                    baseline_loss,
                    [],
                )
            losses = (
                loss_totals.train / loss_totals.n_train,
                loss_totals.per_validation_row(loss_totals.validation),
            )
            results[run_id].epochs.append(
                EpochResult(completed_epochs, previous_states[run_id].network, *losses)
            )
            if not results[run_id].is_finished(settings):
                states[run_id] = new_state
        for wave in range(
            1,
            max(
                (shards.n_waves[state.run.cohort] for state in states.values()),
                default=0,
            ),
        ):
            states |= {
                run_id: new_state
                for run_id, _, new_state in _run_wave(
                    shards, states, settings, completed_epochs, wave
                )
            }
        completed_epochs += 1
    return [results[run_id] for run_id in range(len(runs))]


def fit_latent_dims(
    split_df: DataFrame, latent_dims: Sequence[int], settings: TrainingSettings
) -> list[FitResult]:
    """Fit a shared scaler on the training split, then train one network per latent dimension."""
    scaler = pool_moments(
        collect_moments(type_moments(split_df, F.expr("split = 'train'")))
    )
    return train(
        build_shards(split_df, scaler.feature_names, settings),
        [Run(scaler, dim) for dim in latent_dims],
        settings,
    )


def fit_model(
    split_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> FitResult:
    """Derive the feature list from all splits, then fit the scaler and network on the training split."""
    return fit_latent_dims(split_df, [LATENT_DIM], settings)[0]
