"""Tests comparing fitted and approximate statistics with brute-force reference implementations."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import SECONDS_PER_DAY, make_df, make_payment
from tillwatch.operators.baselines import classify_last_days
from tillwatch.operators.calibration import calibrate
from tillwatch.operators.thresholds import exact_thresholds, sweep_thresholds
from tillwatch.plans import alert_log, quality, scoring, sql, training
from tillwatch.plans.inputs import load_payments
from tillwatch.workspace import create_small_dataframe


def make_scored_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "anomaly_score double, isfraud int"
    ).withColumn("amount", F.lit(1.0))


def compute_reference_scores(data_dir):
    return (
        run_sql(scoring.SCORE_TRANSACTIONS_SQL, data_dir)
        .to_pandas()
        .dropna(subset="anomaly_score")
    )


def test_linear_score_matches_four_component_pca_reconstruction_error(spark, any_data):
    payments = brute_force.read_payments(any_data)
    x = np.where(
        payments[["scorable"]],
        brute_force.features(payments, brute_force.feature_names(payments)),
        np.nan,
    )
    stddevs = x[payments.normal].std(axis=0)
    z = (x - x[payments.normal].mean(axis=0)) / np.where(stddevs > 0, stddevs, 1)
    components = np.linalg.svd(z[payments.normal], full_matrices=False).Vh[:4]
    actual = (
        training.linear_baseline(spark, any_data)
        .toPandas()
        .sort_values("transaction_id")
    )
    np.testing.assert_allclose(
        actual.linear_score,
        np.square(z - z @ components.T @ components).mean(axis=1),
        rtol=1e-9,
    )


def test_classifier_has_high_roc_auc_on_holdout_week(spark, labelled_data):
    payments = brute_force.read_payments(labelled_data)
    days = payments.created_at.dt.date
    last_week = payments[days > days.max() - timedelta(7)].query(
        "scorable and isfraud in (0, 1)"
    )
    predictions = training.supervised_baseline(spark, labelled_data).toPandas()
    assert (
        sorted(predictions.transaction_id) == list(last_week.index)
        and predictions.fraud_probability.between(0, 1).all()
    )
    assert (
        brute_force.roc_auc(
            *(
                predictions.fraud_probability[predictions.isfraud == label]
                for label in (1, 0)
            )
        )
        > 0.9
    )


def test_classifier_has_no_test_label_leakage(spark, awkward_data):
    payments = load_payments(spark, awkward_data)
    label = F.expr(
        "if(created_at < TIMESTAMP '2025-02-04 00:00:00Z', isfraud, 1 - isfraud)"
    )
    flipped = payments.withColumn("isfraud", label)
    assert_same_rows(
        *(classify_last_days(df, days=2).drop("isfraud") for df in (payments, flipped))
    )


def test_classifier_predicts_zero_without_fraud_in_training_data(spark):
    payments = make_df(
        spark,
        "payments",
        [make_payment(1), make_payment(2, 10 * SECONDS_PER_DAY, isfraud=1, type="NEW")],
    )
    assert_same_rows(
        classify_last_days(payments).select("transaction_id", "fraud_probability"),
        [(2, 0.0)],
    )


def test_calibration_converges_to_maximum_likelihood(spark, any_data):
    labelled_df = compute_reference_scores(any_data).query("isfraud in (0, 1)")
    curve = quality.score_calibration(spark, any_data).first()
    log_scores = np.log(labelled_df.anomaly_score)
    p = 1 / (1 + np.exp(-curve.intercept - curve.slope * log_scores))
    assert (curve.n_rows, curve.n_fraud) == (
        len(labelled_df),
        labelled_df.isfraud.sum(),
    )
    assert [
        (labelled_df.isfraud - p).mean(),
        ((labelled_df.isfraud - p) * log_scores).mean(),
    ] == pytest.approx([0, 0], abs=1e-12)
    assert curve.log_loss == pytest.approx(
        -np.log(np.where(labelled_df.isfraud, p, 1 - p)).mean(), rel=1e-10
    )
    assert curve.probability_at_threshold == pytest.approx(
        1 / (1 + np.exp(-curve.intercept) * 0.05**-curve.slope)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0.1, 0), (0.2, 0)],
        [(0.1, 0), (0.2, 1)],
        [(0.0, 1), (0.2, 1), (0.2, 0), (0.3, 0)],
    ],
)
def test_calibration_returns_nulls_for_separable_labels(spark, rows):
    assert calibrate(make_scored_df(spark, rows)).first()[2:] == (None,) * 4


def test_calibration_fits_steep_curve_for_nearly_separable_labels(spark):
    rows = [(score, int(score > 1)) for score in np.linspace(0.5, 1.5, 400)] + [
        (0.99, 1),
        (1.01, 0),
        (0.0, 0),
    ]
    curve, (scores, labels) = calibrate(
        make_scored_df(spark, rows)
    ).first(), np.transpose(rows)
    log_scores = np.log(np.maximum(scores, 1e-12))
    residuals = (
        labels - (1 + np.tanh((curve.intercept + curve.slope * log_scores) / 2)) / 2
    )
    assert curve.slope > 50 and [
        residuals.sum(),
        residuals @ log_scores,
    ] == pytest.approx([0, 0], abs=1e-8)


def test_score_equal_to_threshold_is_not_flagged(spark):
    scores = [
        0.0,
        1e300,
        *(
            np.nextafter(k / 1000, toward)
            for k in range(1, 1001)
            for toward in (0, k / 1000, 2)
        ),
    ]
    actual = sweep_thresholds(
        make_scored_df(spark, [(score, 0) for score in scores])
    ).select("thousandths", "n_flagged")
    assert_same_rows(
        actual, [(k, int((np.array(scores) > k / 1000).sum())) for k in range(1, 1001)]
    )


def test_exact_thresholds_with_zero_or_one_normal_payment(spark):
    assert_same_rows(
        exact_thresholds(make_scored_df(spark, [(0.5, 1)]), [950]),
        [(950, 0, None, 1, 0)],
    )
    assert_same_rows(
        exact_thresholds(make_scored_df(spark, [(0.5, 0), (0.5, 1), (0.6, 1)]), [950]),
        [(950, 1, 0.5, 2, 1)],
    )


def test_approximate_thresholds_are_within_rank_error_bound(spark, any_data):
    normal_df = compute_reference_scores(any_data).query("isfraud == 0")
    actual = quality.approx_type_thresholds(spark, any_data).collect()
    assert len(actual) == 3 * normal_df.type.nunique(dropna=False)
    for row in actual:
        scores = normal_df.anomaly_score[normal_df.type.isin([row.type])]
        assert row.n_normal == len(scores)
        assert (
            brute_force.rank_error(scores, row.threshold, row.permille / 1000)
            <= 0.0002 * len(scores) + 1
        )


def test_approximate_distinct_sender_counts_are_within_tolerance(spark, any_data):
    statement = f"SELECT nameorig, {sql.day('created_at')} AS day, {sql.IS_ALERTED} AS alerted FROM payments"
    payments = run_sql(f"{statement} WHERE nameorig != ''", any_data).to_pandas()
    actual = alert_log.approx_alerted_accounts(spark, any_data).collect()
    assert sorted(row[:2] for row in actual) == [
        (day, span) for day in sorted(set(payments.day)) for span in (1, 7)
    ]
    for row in actual:
        window_payments = payments[
            payments.day.between(row.day - timedelta(row.span_days - 1), row.day)
        ]
        assert row.n_payments == len(window_payments)
        assert row.senders == pytest.approx(
            window_payments.nameorig.nunique(), rel=0.03
        )
        assert row.alerted_senders == pytest.approx(
            window_payments.nameorig[window_payments.alerted].nunique(), rel=0.03
        )
