"""Alert threshold selection. Each operator expects scored payments with ``isfraud`` and non-null scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.ordering import values_at_ranks
from tillwatch.workspace import create_small_dataframe, stage_to_parquet

PERMILLES = (950, 990, 999)
# The quantile sketch's relative rank error is at most 1 / _SKETCH_ACCURACY within each group.
_SKETCH_ACCURACY = 10_000


def exact_thresholds(
    scored: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Compute exact, interpolated quantiles of non-fraud scores and count the fraudulent payments above each."""
    scores = stage_to_parquet(scored.select("anomaly_score", "isfraud"))
    n_normal, n_fraud = scores.selectExpr(
        "count_if(isfraud = 0)", "count_if(isfraud = 1)"
    ).first()
    thresholds, caught_counts = [None] * len(permilles), [0] * len(permilles)
    if n_normal:
        positions = [divmod((n_normal - 1) * permille, 1000) for permille in permilles]
        rank_bounds = [
            (index + 1, min(index + 2, n_normal), remainder / 1000)
            for index, remainder in positions
        ]
        ranks = [rank for low, high, _ in rank_bounds for rank in (low, high)]
        score_by_rank = values_at_ranks(
            scores.where("isfraud = 0"), "anomaly_score", ranks, n_normal
        )
        thresholds = [
            (
                score_by_rank[low] + weight * (score_by_rank[high] - score_by_rank[low])
                if weight
                else score_by_rank[low]
            )
            for low, high, weight in rank_bounds
        ]
        count_exprs = [
            F.count_if(F.col("anomaly_score") > threshold) for threshold in thresholds
        ]
        caught_counts = scores.where("isfraud = 1").agg(*count_exprs).first()
    rows = [
        (permille, n_normal, threshold, n_fraud, n)
        for permille, threshold, n in zip(permilles, thresholds, caught_counts)
    ]
    schema = "permille int, n_normal bigint, threshold double, n_fraud bigint, n_caught bigint"
    return create_small_dataframe(scored.sparkSession, rows, schema)


def approximate_thresholds(
    scored: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate quantiles of non-fraud scores per payment type, using sketches built before the shuffle."""
    quantiles = F.percentile_approx(
        "anomaly_score", [permille / 1000 for permille in permilles], _SKETCH_ACCURACY
    )
    scores = stage_to_parquet(
        scored.where("isfraud = 0").select("type", "anomaly_score")
    )
    # A single task merges each type's sketches, so coalesce to make their count scale with cluster size, not table
    # size. Stage the scores first, or the coalesce would also limit the parallelism of the scan and scoring.
    normal_scores = scores.coalesce(
        4 * scored.sparkSession.sparkContext.defaultParallelism
    )
    by_type = normal_scores.groupBy("type").agg(
        F.expr("count(*) AS n_normal"), quantiles.alias("threshold")
    )
    exploded_quantiles = F.inline(
        F.arrays_zip(F.lit(list(permilles)).alias("permille"), "threshold")
    )
    return by_type.select("type", "n_normal", exploded_quantiles).select(
        "type", "permille", "n_normal", "threshold"
    )


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute alert volume, precision and recall at each threshold from 0.001 to 1.

    Each payment is bucketed by the highest threshold it exceeds, so the cumulative window covers at most 1,001 rows.
    """
    nearest_bucket = "int(rint(least(anomaly_score, 2) * 1000))"
    bucket_expr = f"greatest(least({nearest_bucket} - int(anomaly_score <= {nearest_bucket} / 1000), 1000), 0)"
    bucketed = scored.selectExpr(
        f"{bucket_expr} AS thousandths",
        "1 AS payments",
        "isfraud",
        "amount * isfraud AS stolen",
    )
    threshold_grid = scored.sparkSession.range(1, 1001, numPartitions=1).selectExpr(
        "int(id)", "0", "0", "0D"
    )
    bucket_totals = (
        bucketed.union(threshold_grid)
        .groupBy("thousandths")
        .agg(
            F.expr("sum(payments) AS payments"),
            F.expr("sum(isfraud) AS frauds"),
            F.expr("sum(stolen) AS stolen"),
        )
    )
    desc_window = "OVER (ORDER BY thousandths DESC)"
    return bucket_totals.selectExpr(
        "thousandths",
        f"sum(payments) {desc_window} AS n_flagged",
        f"sum(frauds) {desc_window} AS n_caught",
        f"sum(stolen) {desc_window} AS caught_amount",
        f"try_divide(sum(frauds) {desc_window}, sum(payments) {desc_window}) AS alert_precision",
        f"try_divide(sum(frauds) {desc_window}, sum(frauds) OVER ()) AS fraud_recall",
    ).where("thousandths > 0")
