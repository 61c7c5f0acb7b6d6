"""Tests for active model selection and scoring."""

import pytest
from pyspark.sql import functions as F

from tests import brute_force, made_up
from tests.comparison import assert_same_rows
from tests.made_up import INF, NAN, SUSPICIOUS_AMOUNT, make_df, make_payment
from tillwatch.operators.scoring import score
from tillwatch.plans import alert_log, preparation, quality, scoring, streams
from tillwatch.plans.inputs import load_saved_models, load_payments
from tillwatch.sources.models import NoModelError, get_active_model


def test_load_saved_models_orders_by_time_then_version_and_skips_invalid(
    spark, empty_data
):
    assert [model.version for model in load_saved_models(spark, empty_data)] == [
        "b",
        "a",
        "old",
    ]


def test_get_active_model_handles_many_versions(spark):
    models_df = make_df(spark, "saved_models", made_up.models()[1:]).selectExpr(
        "*", "explode(sequence(1, 15000)) AS copy"
    )
    assert (
        get_active_model(
            models_df.withColumn("model_version", F.expr("model_version || copy"))
        ).version
        == "b9999"
    )


def test_scores_match_reference_implementation(spark, awkward_data, model):
    payments = brute_force.read_payments(awkward_data).query("scorable")
    model_row = made_up.models()[1]
    expected = brute_force.scores(
        model_row, brute_force.features(payments, model_row["feature_names"])
    )
    actual = (
        score(load_payments(spark, awkward_data), model)
        .select("transaction_id", "anomaly_score")
        .dropna()
    )
    assert_same_rows(actual, list(zip(payments.index.tolist(), expected.tolist())))


def test_unscorable_payments_get_null_scores_without_affecting_other_rows(spark, model):
    amounts = [10.0, None, NAN, INF, SUSPICIOUS_AMOUNT]
    payments = make_df(
        spark,
        "payments",
        [make_payment(n, amount=amount) for n, amount in enumerate(amounts)],
    ).coalesce(1)
    actual = score(payments, model).selectExpr(
        "transaction_id", "anomaly_score IS NULL", "is_fraud_prediction"
    )
    assert_same_rows(
        actual,
        [
            (0, False, False),
            (1, True, False),
            (2, True, False),
            (3, True, False),
            (4, False, True),
        ],
    )


def test_missing_column_defaults_to_zero_regardless_of_column_order_case_and_type(
    spark, model
):
    full_df = make_df(spark, "payments", [make_payment(1, oldbalancedest=0.0)])
    partial_df = full_df.selectExpr(
        "newbalancedest", "type", "int(amount)", "newbalanceOrig", "oldbalanceOrg"
    )
    assert_same_rows(
        score(partial_df, model).select("anomaly_score"),
        score(full_df, model).select("anomaly_score"),
    )


def test_queries_without_complete_model(spark, tmp_path):
    tables = {
        "payments": [make_payment(1)],
        "fraud_logs": [made_up.make_log_row(1, 1)],
        "raw_messages": [made_up.make_message(1, "{}")],
    }
    data_dir = made_up.write_tables(
        tmp_path, saved_models=made_up.models()[3:], **tables
    )
    for scoring_query in (
        scoring.score_transactions,
        scoring.score_with_saved_model,
        streams.stream_score_and_route,
    ):
        with pytest.raises(NoModelError):
            scoring_query(spark, data_dir)
    for per_model_query in (
        preparation.align_features,
        quality.validation_loss,
        quality.ranking_quality,
    ):
        assert per_model_query(spark, data_dir).collect() == []
    assert_same_rows(
        alert_log.alert_log_version_backfill(spark, data_dir), [(1, None, "unknown")]
    )
    assert_same_rows(
        streams.stream_model_rollover(spark, data_dir), [(1, None, None, False)]
    )


def test_queries_with_single_model_missing_numeric_feature(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, saved_models=made_up.models()[:1], payments=[make_payment(1)]
    )
    assert quality.model_comparison(spark, data_dir).collect() == []
    assert (
        scoring.score_with_saved_model(spark, data_dir).first().model_version == "old"
    )
    assert scoring.reconstruct(spark, data_dir).first().expected_amount is None
