"""Model evaluation against fraud labels, and comparisons between models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import exceeds_threshold, finite_or_null, total
from tillwatch.model.detector import Detector
from tillwatch.operators.ordering import running_sum, with_running_aggregates
from tillwatch.operators.scoring import (
    model_attribute,
    explode_scores,
    score,
    score_with_models,
)
from tillwatch.operators.subtotals import with_subtotals
from tillwatch.schema import ALERT_THRESHOLD

# Scores that are equal when rounded to this many decimals count as a tie.
RANKING_DECIMALS = 9


def mean_score(payments: DataFrame, model: Detector) -> float | None:
    """Return the mean anomaly score, which is the model's loss on these payments."""
    return score(payments, model).agg(F.avg("anomaly_score")).first()[0]


def confusion_counts(flag_col: str) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates of ``flag_col`` against ``isfraud``."""
    outcomes = {
        "tp": (flag_col, 1),
        "fp": (flag_col, 0),
        "fn": (f"NOT {flag_col}", 1),
        "tn": (f"NOT {flag_col}", 0),
    }
    return [
        F.expr(f"count_if({prediction} AND isfraud = {label}) AS {name}")
        for name, (prediction, label) in outcomes.items()
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to confusion counts; each is null if its denominator is 0."""
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS alert_precision",
        "try_divide(tp, tp + fn) AS fraud_recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def quality_by_type(payments: DataFrame, model: Detector) -> DataFrame:
    """Evaluate the model and the source system's rule against the labels, per payment type and overall."""
    predictions = score(payments.where("isfraud IN (0, 1)"), model).selectExpr(
        "*",
        "stack(2, 'model', is_fraud_prediction, 'rule', isflaggedfraud <=> 1) AS (detector, flagged)",
    )
    missed_amount = total(
        F.when(F.expr("isfraud = 1 AND NOT flagged"), finite_or_null("amount"))
    ).alias("missed_amount")
    by_type = predictions.groupBy("detector", "type").agg(
        *confusion_counts("flagged"), missed_amount
    )
    detectors = payments.sparkSession.range(1).selectExpr(
        "explode(array('model', 'rule')) AS detector"
    )
    aggregates = [
        total(F.col(name)).alias(name)
        for name in ("tp", "fp", "fn", "tn", "missed_amount")
    ]
    grouping_sets = {"type": ["detector", "type"], "all": ["detector"]}
    counts = with_subtotals(by_type, grouping_sets, aggregates, always=detectors)
    return with_rates(counts).selectExpr(
        "detector", "* EXCEPT (detector, missed_amount)", "missed_amount"
    )


def _pad_missing_models(df: DataFrame, n_models: int) -> DataFrame:
    """Add a placeholder row per model so that models without payments still appear in the result."""
    placeholders = df.sparkSession.range(n_models, numPartitions=1).selectExpr(
        "int(id) AS model_index"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def _with_model_versions(
    results: DataFrame, models: Sequence[Detector], output_col: str = "model_version"
) -> DataFrame:
    """Replace ``model_index`` with the model's version."""
    version = model_attribute([model.version for model in models], "string").alias(
        output_col
    )
    return results.select(version, "*").drop("model_index")


def ranking_metrics(scores: DataFrame, n_models: int) -> DataFrame:
    """Compute exact ROC AUC and average precision per ``model_index`` from ``anomaly_score`` and ``isfraud``.

    Both use cumulative counts over the distinct scores in descending order, which avoids pairwise comparisons.
    """
    score_counts = scores.groupBy(
        "model_index",
        F.expr(f"-rint(anomaly_score * 1e{RANKING_DECIMALS}) AS descending"),
    ).agg(
        F.expr("count_if(isfraud = 0) AS normals"),
        F.expr("count_if(isfraud = 1) AS frauds"),
    )
    running_counts = {
        "normals_so_far": running_sum(F.col("normals")),
        "frauds_so_far": running_sum(F.col("frauds")),
    }
    ranked = with_running_aggregates(
        score_counts, running_counts, order=["descending"], groups=["model_index"]
    )
    model_totals = (
        _pad_missing_models(ranked, n_models)
        .groupBy("model_index")
        .agg(
            total(F.col("normals")).alias("n_normal"),
            total(F.col("frauds")).alias("n_fraud"),
            F.expr("sum(frauds * (normals_so_far - normals / 2)) AS pairs_lost"),
            F.expr(
                "sum(frauds * try_divide(frauds_so_far, frauds_so_far + normals_so_far)) AS precisions"
            ),
        )
    )
    return model_totals.selectExpr(
        "model_index",
        "n_normal",
        "n_fraud",
        "1 - try_divide(pairs_lost, double(n_fraud) * n_normal) AS roc_auc",
        "if(n_normal > 0, try_divide(precisions, n_fraud), NULL) AS average_precision",
    )


def rank_models(payments: DataFrame, models: Sequence[Detector]) -> DataFrame:
    """Compute threshold-independent ranking metrics for each model on the labelled payments."""
    scores = explode_scores(
        score_with_models(payments.where("isfraud IN (0, 1)"), models)
    )
    return _with_model_versions(ranking_metrics(scores, len(models)), models)


def held_out_losses(payments: DataFrame, models: Sequence[Detector]) -> DataFrame:
    """Compute each model's mean score on the normal payments created after it was saved."""
    saved_at = [model.saved_at_micros for model in models]
    candidates = payments.where(
        f"isfraud = 0 AND created_at > timestamp_micros({min(saved_at, default=0)})"
    )
    scores = explode_scores(score_with_models(candidates, models))
    held_out = scores.where(
        F.unix_micros("created_at") > model_attribute(saved_at, "bigint")
    )
    by_model = _pad_missing_models(
        held_out.select("model_index", "anomaly_score"), len(models)
    ).groupBy("model_index")
    losses = by_model.agg(
        F.expr("count(anomaly_score) AS n_rows"), F.expr("avg(anomaly_score) AS loss")
    )
    return _with_model_versions(losses, models)


def compare_with_earlier(
    payments: DataFrame, active_model: Detector, earlier_models: Sequence[Detector]
) -> DataFrame:
    """Count the alerts that the active model retains, adds and drops, per earlier model and label."""
    score_pairs = score_with_models(
        payments, [active_model, *earlier_models]
    ).selectExpr(
        "CASE isfraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'normal' ELSE 'unknown' END AS label",
        "scores[0] AS active_score",
        f"posexplode(slice(scores, 2, {len(earlier_models)})) AS (model_index, earlier_score)",
    )
    flags = {
        side: exceeds_threshold(f"{side}_score", ALERT_THRESHOLD)
        for side in ("active", "earlier")
    }
    counts = (
        score_pairs.withColumns(flags)
        .groupBy("model_index", "label")
        .agg(
            F.expr("count_if(active AND earlier) AS n_both"),
            F.expr("count_if(active AND NOT earlier) AS n_active_only"),
            F.expr("count_if(earlier AND NOT active) AS n_earlier_only"),
            F.expr("count_if(NOT active AND NOT earlier) AS n_neither"),
            F.expr("avg(abs(active_score - earlier_score)) AS mean_change"),
        )
    )
    return _with_model_versions(counts, earlier_models, "earlier_version")
