"""Score payments in batch or streaming DataFrames without a shuffle.

Spark builds the feature vectors, and only the matrix arithmetic runs in NumPy, on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.numbers import exceeds_threshold
from tillwatch.functions.vectors import map_vectors
from tillwatch.model.detector import Detector
from tillwatch.model.network import LATENT_DIM
from tillwatch.operators.features import feature_vector, is_scorable, scorable
from tillwatch.schema import ALERT_THRESHOLD, NUMERIC_COLUMNS

CODE_COLUMNS = tuple(f"code[{index}] AS code_{index}" for index in range(LATENT_DIM))
_OUTPUT_TYPES = {
    "anomaly_score": "double",
    "baseline_score": "double",
    "code": "array<double>",
    "reconstruction": "array<double>",
    "squared_errors": "array<double>",
}


def scorable_vector(payments: DataFrame, feature_names: Sequence[str]) -> Column:
    """Return the feature vector, or null if the payment is not scorable."""
    return F.when(is_scorable(payments), feature_vector(payments, feature_names))


def with_anomaly_flag(
    scored_df: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    name: str = "is_fraud_prediction",
) -> DataFrame:
    """Add a flag that is true if ``anomaly_score`` is strictly above the threshold, and false otherwise."""
    return scored_df.withColumn(name, exceeds_threshold("anomaly_score", threshold))


def score(
    payments: DataFrame,
    model: Detector,
    threshold: float = ALERT_THRESHOLD,
    details: Sequence[str] = (),
) -> DataFrame:
    """Add ``anomaly_score`` and ``is_fraud_prediction``; an unscorable payment gets null and false.

    ``details`` may ask for the arrays ``code``, ``reconstruction`` and ``squared_errors``, and for
    ``baseline_score``, the score of a model that always answers with the mean.
    """
    feature_names = model.scaler.feature_names
    schema = ", ".join(
        f"{name} {_OUTPUT_TYPES[name]}" for name in ("anomaly_score", *details)
    )
    outputs = map_vectors(
        scorable_vector(payments, feature_names),
        len(feature_names),
        model.inspect,
        schema,
    )
    return with_anomaly_flag(payments.select("*", outputs), threshold)


def with_model_version(scored_df: DataFrame, version: str | None) -> DataFrame:
    """Add ``model_version``, the version of the model that produced the scores, or null if unknown."""
    return scored_df.withColumn("model_version", F.lit(version).cast("string"))


def alerts(scored_df: DataFrame) -> DataFrame:
    """Return the rows flagged as fraud."""
    return scored_df.where("is_fraud_prediction")


def _union_feature_names(models: Sequence[Detector]) -> list[str]:
    return list(
        dict.fromkeys(
            [
                *NUMERIC_COLUMNS,
                *(name for model in models for name in model.scaler.feature_names),
            ]
        )
    )


def model_attribute(
    values: list, sql_type: str, model_index: Column | str = "model_index"
) -> Column:
    """Look up the value for each row's model in ``values``, which has one entry per model."""
    return F.get(collection_literal(values, f"array<{sql_type}>"), model_index)


def score_with_models(payments: DataFrame, models: Sequence[Detector]) -> DataFrame:
    """Return the scorable payments with a ``scores`` array, one score per model, computed in a single pass."""
    feature_names = _union_feature_names(models)

    def score_batch(x: np.ndarray) -> dict[str, np.ndarray]:
        scores = [
            model.inspect(x[model.scaler.places_in(feature_names)])["anomaly_score"]
            for model in models
        ]
        return {"scores": np.reshape(scores, (len(models), x.shape[1]))}

    outputs = map_vectors(
        feature_vector(payments, feature_names),
        len(feature_names),
        score_batch,
        "scores array<double>",
    )
    return scorable(payments).select("*", outputs)


def explode_scores(scored_df: DataFrame) -> DataFrame:
    """Explode ``scores`` into rows of ``model_index`` and ``anomaly_score``."""
    return scored_df.selectExpr(
        "* EXCEPT (scores)", "posexplode(scores) AS (model_index, anomaly_score)"
    )


def model_index_as_of(models: Sequence[Detector], time_column: str) -> Column:
    """Return the index of the latest model saved as of ``time_column``, or null. ``models`` must be newest first."""
    cases = [
        f"WHEN unix_micros({time_column}) >= {model.saved_at_micros} THEN {index}"
        for index, model in enumerate(models)
    ]
    return F.expr(f"CASE {' '.join(cases)} END" if cases else "int(NULL)")


def score_as_of(
    payments: DataFrame,
    models: Sequence[Detector],
    time_column: str,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Score each payment with the model that was active at its timestamp, and add that ``model_version``."""
    feature_names = _union_feature_names(models)

    def score_batch(x: np.ndarray) -> dict[str, np.ndarray]:
        scores = np.empty(x.shape[1])
        for model_index in np.unique(x[-1]):
            model = models[int(model_index)]
            mask = x[-1] == model_index
            scores[mask] = model.inspect(
                x[np.ix_(model.scaler.places_in(feature_names), mask)]
            )["anomaly_score"]
        return {"anomaly_score": scores}

    model_index = model_index_as_of(models, time_column)
    vector = F.when(
        model_index.isNotNull(),
        F.concat(
            scorable_vector(payments, feature_names),
            F.array(model_index.cast("double")),
        ),
    )
    version = model_attribute(
        [model.version for model in models], "string", model_index
    ).alias("model_version")
    outputs = map_vectors(
        vector, len(feature_names) + 1, score_batch, "anomaly_score double"
    )
    return with_anomaly_flag(payments.select("*", version, outputs), threshold)


def with_reconstructed_amounts(payments: DataFrame, model: Detector) -> DataFrame:
    """Return the scorable payments with their latent code and reconstructed numeric columns, in currency units."""
    expected_exprs = dict.fromkeys(NUMERIC_COLUMNS, "double(NULL)")
    for index, (name, mean, scale) in reversed(list(enumerate(zip(*model.scaler)))):
        if name in expected_exprs:
            expected_exprs[name] = (
                f"reconstruction[{index}] * double('{scale}') + double('{mean}')"
            )
    scored_df = score(scorable(payments), model, details=["code", "reconstruction"])
    return scored_df.selectExpr(
        *payments.columns,
        *CODE_COLUMNS,
        *[f"{expr} AS expected_{name}" for name, expr in expected_exprs.items()],
    )


def explain_alerts(payments: DataFrame, model: Detector, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` features by squared error for each alert, with their shares of the total error."""
    flagged_df = alerts(score(payments, model, details=["squared_errors"]))
    sorted_errors_sql = "sort_array(transform(squared_errors, (error, at) -> struct(-error AS negated, at)))"
    top_errors = flagged_df.selectExpr(
        "*", f"posexplode(slice({sorted_errors_sql}, 1, {top_n})) AS (rank, worst)"
    )
    feature_names = list(model.scaler.feature_names)
    return top_errors.select(
        *payments.columns,
        F.expr("rank + 1 AS place"),
        F.get(collection_literal(feature_names, "array<string>"), "worst.at").alias(
            "feature_name"
        ),
        F.expr("-worst.negated AS squared_error"),
        F.expr(f"-worst.negated / (anomaly_score * {len(feature_names)}) AS share"),
    )
