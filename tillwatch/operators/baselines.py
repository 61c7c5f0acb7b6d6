"""Baselines for the autoencoder: a PCA model that it should outperform, and a supervised classifier."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROS_PER_DAY
from tillwatch.functions.vectors import map_vectors
from tillwatch.model.network import LATENT_DIM
from tillwatch.operators.features import (
    MAX_TYPES,
    build_feature_names,
    feature_vector,
    is_normal,
    filter_labelled,
    get_indicator_types,
)
from tillwatch.operators.scaling import (
    collect_moments,
    n_fitted,
    pool_moments,
    type_moments,
)
from tillwatch.operators.scoring import scorable_vector
from tillwatch.operators.splitting import SEED
from tillwatch.schema import NUMERIC_COLUMNS
from tillwatch.workspace import collect_at_most

# Additional classifier-only features that capture balance discrepancies and emptied accounts.
_DERIVED_FEATURES = (
    "abs(abs(oldbalanceorg - newbalanceorig) - amount)",
    "abs(abs(newbalancedest - oldbalancedest) - amount)",
    "abs(oldbalanceorg - amount)",
    "amount / (abs(oldbalanceorg) + 1)",
)


def with_linear_score(payments: DataFrame, n_components: int = LATENT_DIM) -> DataFrame:
    """Add ``linear_score``: the mean squared reconstruction error of a PCA fitted on normal payments.

    Indicators are constant within a type, so per-type moments give the full covariance matrix in one pass.
    """
    covariance_sql = ", ".join(
        f"covar_pop({min(a, b)}, {max(a, b)})"
        for a in NUMERIC_COLUMNS
        for b in NUMERIC_COLUMNS
    )
    covariances = F.expr(f"array({covariance_sql}) AS covariances")
    moments = collect_moments(
        type_moments(payments, is_normal(payments), extra=[covariances])
    )
    scaler = pool_moments(moments)
    feature_names = scaler.feature_names
    groups = [row for row in moments if row.n_rows]
    n_numeric = len(NUMERIC_COLUMNS)

    weights = np.array([row.n_rows for row in groups]) / n_fitted(groups)
    types = get_indicator_types(feature_names)
    group_means = scaler.standardize(
        np.array(
            [[*row.means, *(row.type == name for name in types)] for row in groups]
        ).T
    )
    covariance = (group_means * weights) @ group_means.T
    within_group_cov = (
        weights @ np.array([row.covariances for row in groups])
    ).reshape(n_numeric, n_numeric)
    covariance[:n_numeric, :n_numeric] += within_group_cov / np.outer(
        scaler.scales[:n_numeric], scaler.scales[:n_numeric]
    )
    components = np.linalg.eigh(covariance).eigenvectors[:, -n_components:]

    def score_batch(x: np.ndarray) -> dict[str, np.ndarray]:
        z = scaler.standardize(x)
        return {
            "linear_score": np.square(z - components @ (components.T @ z)).mean(axis=0)
        }

    vectors = scorable_vector(payments, feature_names)
    return payments.select(
        "*",
        map_vectors(vectors, len(feature_names), score_batch, "linear_score double"),
    )


def classify_last_days(
    payments: DataFrame, days: int = 7, seed: int = SEED
) -> DataFrame:
    """Return labelled payments from the last ``days`` UTC days, with ``fraud_probability`` fitted on earlier data."""
    latest_micros = payments.agg(F.unix_micros(F.max("created_at"))).first()[0] or 0
    is_test = F.expr(
        f"created_at >= timestamp_micros({(latest_micros // MICROS_PER_DAY - days + 1) * MICROS_PER_DAY})"
    )
    train_df = filter_labelled(payments).where(~is_test)
    test_df = filter_labelled(payments).where(is_test)

    type_label_pairs = collect_at_most(
        train_df.select("type", "isfraud").distinct(),
        2 * MAX_TYPES,
        "labelled payment types",
    )
    labels = {row.isfraud for row in type_label_pairs}
    if len(labels) < 2:
        return test_df.withColumn(
            "fraud_probability", F.lit(float(max(labels, default=0)))
        )
    base_features = feature_vector(
        payments, build_feature_names(row.type for row in type_label_pairs)
    )
    features = array_to_vector(
        F.concat(base_features, F.array(*map(F.expr, _DERIVED_FEATURES)))
    ).alias("features")
    forest = RandomForestClassifier(
        labelCol="isfraud",
        numTrees=10,
        maxDepth=5,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    predictions = forest.fit(train_df.select("isfraud", features)).transform(
        test_df.select("*", features)
    )
    return predictions.select(
        *payments.columns,
        vector_to_array(F.col("probability"))[1].alias("fraud_probability"),
    )
