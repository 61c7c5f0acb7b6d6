"""Tests comparing reports on a small synthetic dataset with hand-calculated values."""

import math
from datetime import date

import pytest

from tests import made_up
from tests.comparison import assert_same_rows
from tests.made_up import (
    SECONDS_PER_DAY,
    INF,
    NAN,
    timestamp_at,
    make_log_row,
    make_message,
    payload,
    make_payment,
)
from tillwatch.plans import alert_log, intake, investigation, quality

FIRST_DAY = date(2025, 1, 30)
SECOND_DAY = date(2025, 1, 31)
FEATURES = ["amount", "oldbalancedest", "type_PAYMENT", "type_TRANSFER"]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write test tables whose model has scales of 10 and all-zero reconstructions, so a score is sum(x * x) / 400."""
    zero_output_params = {
        "means": [0.0] * 4,
        "scales": [10.0] * 4,
        "w4": [0.0] * 32,
        "b4": [0.0] * 4,
    }
    return made_up.write_tables(
        tmp_path_factory.mktemp("by-hand"),
        saved_models=[
            made_up.make_model_row("blind", 0, FEATURES) | zero_output_params
        ],
        payments=[
            make_payment(1, amount=1.0),
            make_payment(2, amount=2.0, isfraud=1),
            make_payment(
                3,
                amount=40.0,
                oldbalancedest=20.0,
                type="TRANSFER",
                isfraud=1,
                isflaggedfraud=1,
            ),
            make_payment(4, SECONDS_PER_DAY, amount=10.0, nameorig="C2", namedest="M2"),
            make_payment(5, SECONDS_PER_DAY, amount=NAN, nameorig="C3", isfraud=None),
        ],
        fraud_logs=[
            make_log_row(1, 3, 2, amount=40.0, model_version="a"),
            make_log_row(2, 3, 3, amount=41.0, anomaly_score=NAN),
            make_log_row(3, 5, SECONDS_PER_DAY - 1, amount=NAN, anomaly_score=1.5),
            make_log_row(4, 2, 0, amount=2.0, is_predicted_fraud=False),
            make_log_row(5, 99, SECONDS_PER_DAY, anomaly_score=0.1),
            make_log_row(6, None, SECONDS_PER_DAY + 60, is_predicted_fraud=None),
        ],
        raw_messages=[
            *[make_message(0, payload(type="NEW"), 4000)] * 2,
            make_message(3, payload(type="NEW", amount="1"), 3940),
            make_message(6, payload(type=7, amount=INF), 3939),
            make_message(9, payload(amount=None), 0),
            make_message(1, payload(without=("amount",)), 5),
            make_message(2, "not JSON"),
        ],
        prediction_messages=[
            *[make_message(1, payload(anomaly_score=1.0))] * 2,
            make_message(2, payload(anomaly_score=3.0), SECONDS_PER_DAY),
            make_message(3, payload(anomaly_score=NAN), SECONDS_PER_DAY),
        ],
    )


# The two scores fall in bins 0 and 5. Bin proportions are 2/12 for those and 1/12 for the rest; per day, 2/11 for one and 1/11 for the rest.
EXPECTED_PSI = sum(
    (p - q) * math.log(p / q)
    for p, q in [(2 / 11, 2 / 12), (1 / 11, 2 / 12), *[(1 / 11, 1 / 12)] * 8]
)

EXPECTED = {
    alert_log.alert_log_reconciliation: [
        (2, "missed_fraud", 1),
        (3, "logged_again", 2),
        (3, "amount_differs", 2),
        (99, "no_payment", 1),
    ],
    alert_log.top_alerted_recipients: [(1, "M1", 4, 2, 0.5, 2, 40.0)],
    alert_log.daily_alert_summary: [
        ("version", FIRST_DAY, "a", 1, 40.0, 0.5, 0.5),
        ("version", FIRST_DAY, None, 1, 41.0, None, None),
        ("version", SECOND_DAY, None, 2, 10.0, 0.8, 1.5),
        ("day", FIRST_DAY, None, 2, 81.0, 0.5, 0.5),
        ("day", SECOND_DAY, None, 2, 10.0, 0.8, 1.5),
        ("all", None, None, 4, 91.0, 0.7, 1.5),
    ],
    alert_log.alerts_with_transactions: [
        (1, 3, 0.5, 40.0, True, "TRANSFER", 40.0, "C1", "M1", 1, 2_000_000),
        (2, 3, NAN, 41.0, True, "TRANSFER", 40.0, "C1", "M1", 1, 3_000_000),
        (3, 5, 1.5, NAN, True, "PAYMENT", NAN, "C3", "M1", None, -1_000_000),
        (4, 2, 0.5, 2.0, True, "PAYMENT", 2.0, "C1", "M1", 1, 0),
        (5, 99, 0.1, 10.0, False, *[None] * 6),
        (6, None, 0.5, 10.0, False, *[None] * 6),
    ],
    alert_log.alert_log_link_recovery: [
        (1, 1, 3, 2_000_000, "confirmed"),
        (2, 0, None, None, "not_found"),
        (3, 0, None, None, "not_found"),
        (4, 1, 2, 0, "confirmed"),
        (5, 1, 4, 0, "differs"),
        (6, 1, 4, 60_000_000, "recovered"),
    ],
    quality.detection_quality: [
        ("model", "type", "PAYMENT", 0, 1, 1, 1, 0.0, 0.0, 0.0, 2.0),
        ("model", "type", "TRANSFER", 1, 0, 0, 0, 1.0, 1.0, 1.0, 0.0),
        ("model", "all", None, 1, 1, 1, 1, 0.5, 0.5, 0.5, 2.0),
        ("rule", "type", "PAYMENT", 0, 0, 1, 2, None, 0.0, 0.0, 2.0),
        ("rule", "type", "TRANSFER", 1, 0, 0, 0, 1.0, 1.0, 1.0, 0.0),
        ("rule", "all", None, 1, 0, 1, 2, 1.0, 0.5, 2 / 3, 2.0),
    ],
    quality.ranking_quality: [("blind", 2, 2, 3 / 4, (1 + 2 / 3) / 2)],
    quality.score_drift: [
        (FIRST_DAY, 1, 1.0, EXPECTED_PSI),
        (SECOND_DAY, 1, 3.0, EXPECTED_PSI),
    ],
    quality.feature_drift: [
        (FIRST_DAY, "amount", 3, 4.3 / 3, math.sqrt(16.05 / 3), 1),
        (FIRST_DAY, "oldbalancedest", 3, 2 / 3, math.sqrt(4 / 3), 0),
        (FIRST_DAY, "type_PAYMENT", 3, 0.2 / 3, math.sqrt(0.02 / 3), 0),
        (FIRST_DAY, "type_TRANSFER", 3, 0.1 / 3, math.sqrt(0.01 / 3), 0),
        *(
            (SECOND_DAY, name, 1, z, z, 0)
            for name, z in zip(FEATURES, [1.0, 0.0, 0.1, 0.0])
        ),
    ],
    quality.unseen_types: [
        ("NEW", 2, 1, timestamp_at(3940), timestamp_at(4000)),
        ("7", 1, 0, timestamp_at(3939), timestamp_at(3939)),
    ],
    intake.late_message_audit: [
        (0, 4, 1, 2, 1, 4_000_000_000),
        (1, 1, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
    ],
    investigation.alert_explanations: [
        (3, 1, "amount", 16.0, 16 / 20.01),
        (3, 2, "oldbalancedest", 4.0, 4 / 20.01),
        (3, 3, "type_TRANSFER", 0.01, 0.01 / 20.01),
        (4, 1, "amount", 1.0, 1 / 1.01),
        (4, 2, "type_PAYMENT", 0.01, 0.01 / 1.01),
        (4, 3, "oldbalancedest", 0.0, 0.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_hand_calculated_values(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), EXPECTED[query])


def test_field_quality_report_counts_each_state_once(spark, data_dir):
    report = intake.field_quality_report(spark, data_dir)
    assert report.count() == 11
    assert_same_rows(
        report.where("n_good != 5"), [(FIRST_DAY, "amount", 1, 1, 1, 1, 1)]
    )
