"""Data drift metrics for features, anomaly scores and payment types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.numbers import is_finite, total
from tillwatch.functions.times import utc_day
from tillwatch.model.detector import Detector, Scaler
from tillwatch.operators.features import scorable, get_indicator_types
from tillwatch.operators.messages import decode
from tillwatch.operators.ordering import values_at_ranks
from tillwatch.operators.scaling import with_standardized
from tillwatch.operators.scoring import score
from tillwatch.schema import MODEL_INPUTS, get_fields_by_name
from tillwatch.workspace import snapshot, stage_to_parquet

EXTREME_Z = 3


def daily_feature_drift(payments: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute the z-score mean, root mean square and outlier count per day and feature."""
    stats_sql = ", ".join(
        f"""struct(avg(z[{i}]) AS mean_z, sqrt(avg(z[{i}] * z[{i}])) AS rms_z,
            count_if(abs(z[{i}]) > {EXTREME_Z}) AS n_extreme)"""
        for i in range(len(scaler.feature_names))
    )
    by_day = with_standardized(scorable(payments), scaler).groupBy(
        utc_day("created_at").alias("day")
    )
    daily_stats = by_day.agg(
        F.expr("count(*) AS n_rows"), F.expr(f"array({stats_sql}) AS features")
    )
    feature_name = F.get(
        collection_literal(list(scaler.feature_names), "array<string>"), "at"
    ).alias("feature_name")
    return daily_stats.selectExpr("*", "posexplode(features) AS (at, drift)").select(
        "day", feature_name, "n_rows", "drift.*"
    )


def _quantile_bin(scores: DataFrame, n_scores: int, n_bins: int) -> Column:
    """Return each score's bin index: the number of exact interior quantile edges strictly below it."""
    if not n_scores:
        return F.lit(0)
    ranks = [-(-edge * n_scores // n_bins) for edge in range(1, n_bins)]
    edges = values_at_ranks(scores, "anomaly_score", ranks, n_scores)
    return F.expr(
        " + ".join(f"int(anomaly_score > {edges[rank]!r}D)" for rank in ranks)
    )


def daily_score_drift(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the daily population stability index (PSI) over the exact quantile bins of all published scores.

    Add-one smoothing keeps the logarithm defined for empty bins.
    """
    decoded = decode(predictions, get_fields_by_name("anomaly_score")).where(
        is_finite("anomaly_score")
    )
    deduplicated = decoded.select(
        "message_id", utc_day("sent_at").alias("day"), "anomaly_score"
    ).distinct()
    scores = stage_to_parquet(deduplicated.drop("message_id"))
    n_scores = scores.count()
    by_day = scores.withColumn("bin", _quantile_bin(scores, n_scores, n_bins)).groupBy(
        "day"
    )
    bin_counts = [F.expr(f"count_if(bin = {i}) AS bin_{i}") for i in range(n_bins)]
    daily_stats = snapshot(
        by_day.agg(
            F.expr("count(*) AS n_scores"),
            F.expr("avg(anomaly_score) AS mean_score"),
            *bin_counts,
        )
    )

    baseline_counts = daily_stats.select(
        [total(F.col(f"bin_{i}")) for i in range(n_bins)]
    ).first()
    psi_terms = []
    for i, count in enumerate(baseline_counts):
        actual = f"((bin_{i} + 1) / (n_scores + {n_bins}))"
        expected = f"({count + 1} / {n_scores + n_bins})"
        psi_terms.append(f"({actual} - {expected}) * ln({actual} / {expected})")
    return daily_stats.selectExpr(
        "day", "n_scores", "mean_score", f"{' + '.join(psi_terms)} AS stability_index"
    )


def unknown_types(messages: DataFrame, model: Detector) -> DataFrame:
    """Count distinct messages and alerts for each payment type outside the model's vocabulary."""
    decoded = decode(messages, get_fields_by_name(*MODEL_INPUTS)).where(
        "type IS NOT NULL"
    )
    unknown = decoded.where(
        ~F.col("type").isin(get_indicator_types(model.scaler.feature_names))
    )
    deduplicated = unknown.select("message_id", "sent_at", *MODEL_INPUTS).distinct()
    scored = score(deduplicated, model)
    return scored.groupBy("type").agg(
        F.expr("count(*) AS n_messages"),
        F.expr("count_if(is_fraud_prediction) AS n_alerts"),
        F.expr("min(sent_at) AS first_seen"),
        F.expr("max(sent_at) AS last_seen"),
    )
