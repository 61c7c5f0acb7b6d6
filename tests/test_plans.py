"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from tillwatch.operators.messages import decode
from tillwatch.plans import (
    alert_log,
    intake,
    investigation,
    preparation,
    quality,
    scoring,
)
from tillwatch.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        tree, _, details = capsys.readouterr().out.partition("\n\n")
        return tree, details

    return explain


@pytest.mark.parametrize(
    "query",
    [
        scoring.filter_alerts,
        scoring.reconstruct,
        intake.decode_transactions,
        intake.validate_transactions,
        intake.cast_feature_errors,
        preparation.align_features,
        preparation.train_validation_split,
        investigation.alert_explanations,
        alert_log.alert_log_version_backfill,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, small_data, plan_of, query):
    tree, _ = plan_of(query(spark, small_data))
    assert "Exchange" not in tree and "BatchEvalPython" not in tree


@pytest.mark.parametrize(
    "query",
    [scoring.filter_alerts, quality.model_comparison, quality.detection_quality],
)
def test_payments_are_read_and_scored_once(spark, small_data, plan_of, query):
    tree, _ = plan_of(query(spark, small_data))
    assert (tree.count("Scan parquet"), tree.count("ArrowEvalPython")) == (1, 1)


def test_scoring_preserves_predicate_pushdown_and_column_pruning(
    spark, small_data, plan_of
):
    _, details = plan_of(
        scoring.filter_alerts(spark, small_data)
        .where("step = 7")
        .select("anomaly_score")
    )
    assert "EqualTo(step,7)" in re.search("PushedFilters.*", details).group()
    assert "nameorig" not in re.search("ReadSchema.*", details).group()


def test_filter_on_decoded_field_does_not_reparse_json(spark, small_data, plan_of):
    decoded = decode(read_table(spark, small_data, "raw_messages"))
    (_, base_plan), (_, filtered_plan) = plan_of(decoded), plan_of(
        decoded.where("amount > 5 AND step > 1")
    )
    assert filtered_plan.count("from_json") == base_plan.count("from_json") > 0


def test_top_n_limit_is_applied_before_shuffle(spark, small_data, plan_of):
    assert (
        "TakeOrderedAndProject"
        in plan_of(alert_log.alert_log_report(spark, small_data))[0]
    )
    assert (
        plan_of(investigation.daily_top_anomalies(spark, small_data))[0].count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_created_at_is_constant_within_batch(spark, awkward_data):
    timestamps_df = alert_log.stamp_created_at(spark, awkward_data).select("created_at")
    assert len({*timestamps_df.collect(), *timestamps_df.collect()}) == 1
