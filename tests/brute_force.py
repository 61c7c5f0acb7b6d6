"""Single-machine reference implementations, written independently of the library's algorithms."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tillwatch.schema import NUMERIC_COLUMNS
from tillwatch.sources.tables import table_path


def read_payments(data_dir: str) -> pd.DataFrame:
    """Read the payments table indexed by transaction ID and add ``scorable`` and ``normal`` flags."""
    payments = (
        pd.read_parquet(table_path(data_dir, "payments"))
        .set_index("transaction_id")
        .sort_index()
    )
    payments["scorable"] = np.isfinite(payments[list(NUMERIC_COLUMNS)]).all(axis=1)
    payments["normal"] = payments.scorable & (payments.isfraud == 0)
    return payments


def feature_names(payments: pd.DataFrame) -> list[str]:
    """Return the names of the five numeric features and the one-hot payment type features."""
    return [
        *NUMERIC_COLUMNS,
        *(f"type_{name}" for name in sorted(payments.type.dropna().unique())),
    ]


def features(payments: pd.DataFrame, names: list[str]) -> np.ndarray:
    """Build a feature matrix with one row per payment."""
    columns = [
        payments[name] if name in NUMERIC_COLUMNS else "type_" + payments.type == name
        for name in names
    ]
    return np.column_stack(columns).astype(float)


def scores(model: dict, x: np.ndarray) -> np.ndarray:
    """Compute reconstruction errors from a model table row. Accepts complex weights for complex-step derivatives."""

    def dense(inputs: np.ndarray, layer: int) -> np.ndarray:
        return (
            inputs @ np.reshape(model[f"w{layer}"], (inputs.shape[1], -1))
            + model[f"b{layer}"]
        )

    z = (x - model["means"]) / model["scales"]
    centred = np.tanh(dense(z, 1)) - model["bn_mean"]
    normalized = (
        centred * model["bn_gamma"] / np.sqrt(np.add(model["bn_var"], 0.001))
        + model["bn_beta"]
    )
    return ((z - dense(np.tanh(dense(np.tanh(dense(normalized, 2)), 3)), 4)) ** 2).mean(
        axis=1
    )


def roc_auc(fraud_scores, normal_scores) -> float:
    """Compute ROC AUC as the fraction of (fraud, normal) pairs where the fraud scores higher. Ties count as half."""
    return (
        float(
            np.sign(
                np.subtract.outer(np.asarray(fraud_scores), np.asarray(normal_scores))
            ).mean()
            + 1
        )
        / 2
    )


def rank_error(values, estimate: float, quantile: float) -> float:
    """Return the rank error, in rows, of an estimate of the given ``quantile``."""
    lower_rank, upper_rank = np.searchsorted(
        np.sort(values), [estimate - 1e-12, estimate + 1e-12]
    )
    return max(lower_rank - quantile * len(values), quantile * len(values) - upper_rank)
