"""Adapting a saved model with a few exact full-data steps, instead of training from scratch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillwatch.model.detector import Detector
from tillwatch.model.network import Adam
from tillwatch.operators.features import normal
from tillwatch.operators.shards import Shard, ShardedDataset
from tillwatch.operators.splitting import with_split
from tillwatch.operators.training import iter_chunks


class FineTuneResult(NamedTuple):
    """The tuned model, and the loss before the first step and after each one."""

    model: Detector
    n_rows: int
    losses: list[float | None]


def _loss_and_gradient(
    shard: Shard, model: Detector
) -> Iterator[tuple[int, np.ndarray]]:
    for x in iter_chunks(shard.x):
        z = model.scaler.standardize(x)
        gradient, seen = model.network.gradient(z)
        yield 0, z.shape[1] * np.append(
            np.square(z - seen.reconstruction).mean(), gradient
        )


def fine_tune(
    payments: DataFrame, model: Detector, steps: int = 10, rate: float = 0.001
) -> FineTuneResult:
    """Take Adam steps on the mean score of all normal payments.

    The feature list, the scaler and the normalization statistics stay as they were saved.
    """
    tuned = Detector(model.scaler, model.network.with_values(model.network.values))
    n_rows = normal(payments).count()
    if not n_rows:
        return FineTuneResult(tuned, 0, [None] * (steps + 1))
    shards = ShardedDataset(with_split(payments), model.scaler.feature_names)
    adam, losses = Adam.at_rest(tuned.network), []
    for done in range(steps + 1):
        mean = (
            shards.total(shards.read(), partial(_loss_and_gradient, model=tuned))[0]
            / n_rows
        )
        losses.append(float(mean[0]))
        if done < steps:
            adam = adam.step(tuned.network, mean[1:], rate)
    return FineTuneResult(tuned, n_rows, losses)
