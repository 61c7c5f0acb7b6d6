"""Tests for alert context, nearest-neighbor search, clustering, account linking and fund tracing."""

import random

import numpy as np
import pytest

from tests.comparison import (
    assert_same_rows,
    largest_task_share,
    get_partition_filters,
    run_sql,
)
from tests.made_up import SECONDS_PER_DAY, NAN, SUSPICIOUS_AMOUNT, make_df, make_payment
from tillwatch.operators.cases import link_accounts
from tillwatch.operators.clusters import cluster_codes
from tillwatch.operators.lookalikes import find_nearest_frauds
from tillwatch.operators.repeats import find_retries
from tillwatch.operators.scoring import score
from tillwatch.operators.trails import FundMovements, trace_funds
from tillwatch.operators.triage import sender_activity
from tillwatch.plans import investigation, sql
from tillwatch.workspace import create_small_dataframe


def make_latent_codes_df(spark, codes):
    return create_small_dataframe(
        spark, enumerate(map(list, codes)), "transaction_id bigint, code array<double>"
    )


def make_transfer(transaction_id, seconds, sender, recipient, payment_type="TRANSFER"):
    return make_payment(
        transaction_id, seconds, type=payment_type, nameorig=sender, namedest=recipient
    )


def test_prior_payments_are_strictly_earlier_by_at_most_a_day(spark, model):
    amount_by_offset = {
        -1e-6: 1e100,
        0: 1.0,
        SECONDS_PER_DAY - 1e-6: 2.0,
        5: None,
        SECONDS_PER_DAY: 4.0,
    }
    rows = [
        make_payment(n, seconds, amount=amount)
        for n, (seconds, amount) in enumerate(amount_by_offset.items())
    ]
    activity_df = sender_activity(
        score(
            make_df(
                spark,
                "payments",
                [*rows, make_payment(9, SECONDS_PER_DAY, amount=SUSPICIOUS_AMOUNT)],
            ),
            model,
        )
    )
    assert_same_rows(
        activity_df.drop("nameorig", "anomaly_score"), [(0, 0, 0, 0.0), (9, 3, 0, 3.0)]
    )


def test_chained_retries_reference_the_same_original_payment(spark):
    rows = [
        make_payment(n, seconds, amount=NAN, type=None)
        for n, seconds in enumerate([0, 0, 60, 120.000001, 121])
    ]
    retries_df = find_retries(make_df(spark, "payments", [*rows, make_payment(9, 1)]))
    assert_same_rows(
        retries_df, [(1, 0, 0, 0), (2, 1, 0, 60_000_000), (4, 3, 3, 999_999)]
    )


@pytest.mark.parametrize(
    "max_sample", [10**6, 600], ids=["many cells", "overfull cells"]
)
def test_nearest_neighbors_are_exact_with_many_cells_salting_and_duplicate_codes(
    spark, monkeypatch, max_sample
):
    monkeypatch.setattr("tillwatch.operators.lookalikes._MAX_SAMPLE", max_sample)
    rng = np.random.default_rng(3)
    fraud_codes = rng.normal(size=(3000, 4))
    query_codes = rng.normal(scale=2, size=(900, 4))
    fraud_codes[::3], query_codes[::3] = fraud_codes[0], fraud_codes[0]
    neighbors = find_nearest_frauds(
        make_latent_codes_df(spark, query_codes),
        make_latent_codes_df(spark, fraud_codes),
        rows_per_task=100,
    ).toPandas()
    neighbors = neighbors.sort_values(["transaction_id", "place"])
    distances = np.linalg.norm(query_codes[:, None] - fraud_codes, axis=2)
    np.testing.assert_allclose(neighbors.distance, np.sort(distances)[:, :3].ravel())
    np.testing.assert_allclose(
        neighbors.distance, distances[neighbors.transaction_id, neighbors.fraud_id]
    )
    assert not neighbors.duplicated(["transaction_id", "fraud_id"]).any()


@pytest.mark.parametrize("n_frauds", [0, 2])
def test_returns_all_known_frauds_when_fewer_than_three_exist(spark, n_frauds):
    assert (
        find_nearest_frauds(
            make_latent_codes_df(spark, np.eye(4)),
            make_latent_codes_df(spark, np.ones((n_frauds, 4))),
        ).count()
        == 4 * n_frauds
    )


def test_every_unconfirmed_alert_is_matched_to_its_nearest_frauds(spark, any_data):
    statement = f"SELECT transaction_id, isfraud, alert, h FROM {sql.SCORED_PAYMENTS} WHERE {sql.SCORABLE} ORDER BY 1"
    rows = run_sql(statement, any_data).to_pandas()
    query_codes, fraud_codes = (
        np.stack(rows.query(condition).h)
        for condition in ("alert and isfraud != 1", "isfraud == 1")
    )
    neighbors = (
        investigation.similar_known_frauds(spark, any_data)
        .toPandas()
        .sort_values(["transaction_id", "place"])
    )
    expected = np.sort(np.linalg.norm(query_codes[:, None] - fraud_codes, axis=2))[
        :, :3
    ]
    np.testing.assert_allclose(neighbors.distance, expected.ravel(), atol=1e-12)


def test_clusters_converge_with_low_inertia(spark, sample_data):
    assignments = (
        investigation.alert_clusters(spark, sample_data)
        .toPandas()
        .sort_values("transaction_id")
    )
    codes = assignments.filter(like="code_")
    distances = np.linalg.norm(
        codes.to_numpy()[:, None]
        - codes.groupby(assignments.cluster).mean().to_numpy(),
        axis=2,
    )
    assert list(assignments.cluster.unique()) == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.cluster],
        atol=1e-12,
    )
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.98
    assert (
        np.square(assignments.distance).sum()
        < np.square(codes - codes.mean()).to_numpy().sum() / 2
    )


def test_clusters_do_not_depend_on_partitioning(spark):
    alerts_df = make_latent_codes_df(
        spark, np.random.default_rng(5).normal(size=(300, 4))
    )
    assert_same_rows(cluster_codes(alerts_df), cluster_codes(alerts_df.repartition(3)))


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 5])
def test_few_distinct_codes_each_get_a_cluster(spark, n_distinct):
    codes = [[1e-4**power, 0.0, 0.0, 0.0] for power in range(n_distinct)] * 20
    assert {
        row.cluster
        for row in cluster_codes(make_latent_codes_df(spark, codes)).collect()
    } == set(range(n_distinct))


def test_long_chain_and_hub_each_form_one_connected_component(spark):
    chain = random.Random(2).sample([f"C{n:03d}" for n in range(200)], 200)
    edges = [*zip(chain, chain[1:]), *(("HUB", f"D{n % 50:02d}") for n in range(100))]
    edges += [("X", "X"), ("X", ""), (None, "X")]
    cases_df = link_accounts(
        make_df(
            spark,
            "payments",
            [make_transfer(n, 0, *edge) for n, edge in enumerate(edges)],
        )
    )
    expected_hub_rows = [
        (name, "D00", 51, 100) for name in ["HUB", *(f"D{n:02d}" for n in range(50))]
    ]
    assert_same_rows(
        cases_df, [(name, "C000", 200, 199) for name in chain] + expected_hub_rows
    )


def test_trace_funds_has_no_hop_limit_and_stops_at_cash_out_or_time_gap(spark):
    rows = [
        make_transfer(n, n * SECONDS_PER_DAY, f"C{n}", f"C{n + 1}") for n in range(10)
    ]
    rows += [
        make_transfer(20, 1, "C1", "AGENT", "CASH_OUT"),
        make_transfer(21, 2, "AGENT", "C5"),
    ]
    rows += [
        make_transfer(22, 0, "C1", "SAME INSTANT"),
        make_transfer(23, SECONDS_PER_DAY + 1e-6, "C1", "TOO LATE"),
    ]
    payments_df = make_df(spark, "payments", rows)
    traced_df = trace_funds(
        payments_df.where("transaction_id = 0"), payments_df
    ).select("transaction_id", "hops")
    assert_same_rows(traced_df, [(20, 1), *((n, n) for n in range(1, 10))])


def test_hop_prunes_period_partitions_and_spreads_skewed_sender_across_tasks(spark):
    payments_df = spark.range(6000).selectExpr(
        "id transaction_id", "if(id % 3 = 0, 'HUB', hex(id)) nameorig", "id % 2 period"
    )
    movements = FundMovements(payments_df, moves_per_lane=20)
    hub_df = spark.sql("SELECT 'HUB' AS nameorig, 1L AS period")
    assert "period" in get_partition_filters(movements.sent_by(hub_df, [1]))
    assert_same_rows(
        movements.sent_by(hub_df, [1]).select("transaction_id"),
        [(n,) for n in range(3, 6000, 6)],
    )
    assert largest_task_share(spark, lambda: movements.sent_by(hub_df, [1])) < 0.3
