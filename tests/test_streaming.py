"""Tests that streaming results are consistent across micro-batch boundaries, restarts and failures."""

import json
import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    largest_task_share,
    get_partition_filters,
    to_tuples,
    run_sql,
)
from tests.made_up import (
    SECONDS_PER_DAY,
    SUSPICIOUS_AMOUNT,
    make_df,
    make_message,
    payload,
    make_request,
)
from tillwatch.jobs.intake import run_end_to_end
from tillwatch.operators.series import SERIES_SCHEMA
from tillwatch.plans import sql, streams
from tillwatch.plans.inputs import create_drain_runner, load_saved_models
from tillwatch.schema import PREDICTION_FIELDS
from tillwatch.sources.site import Site
from tillwatch.sources.tables import read_table, table_path
from tillwatch.sources.topics import replay_capture
from tillwatch.streaming.archiving import start_archiving
from tillwatch.streaming.audit import count_deliveries_per_message
from tillwatch.streaming.enrichment import RecipientHistory
from tillwatch.streaming.monitor import start_series, tail
from tillwatch.streaming.routing import Outputs, start_rolling_scoring, start_scoring
from tillwatch.streaming.runner import LiveTable, Runner
from tillwatch.workspace import session_settings

ALERT_PAYLOAD = payload(amount=SUSPICIOUS_AMOUNT)


def publish_messages(spark, topic, batch_key, *messages):
    topic.relay(make_df(spark, "raw_messages", list(messages)), batch_key)


def drain_and_read_metric(site, metric):
    table = LiveTable(metric, site.path("metric"), consolidate_every=3)
    table.start(create_drain_runner(site)).awaitTermination()
    return table.read()


def stream_one_file_per_trigger(spark, data_dir, table_name):
    return replay_capture(spark, table_path(data_dir, table_name), maxFilesPerTrigger=1)


def make_skewed_predictions(spark, data_dir, n_rows):
    """Write skewed alerts for thousands of recipients: 'big' has a third, 'edge' just over 1%, 'small' under 0.5%."""
    predictions_df = spark.range(n_rows, numPartitions=3).selectExpr(
        "id",
        "if(id % 3 = 0, 'big', if(id % 96 = 1, 'edge', if(id % 210 = 2, 'small', hex(id)))) AS nameDest",
        "true AS is_fraud_prediction",
        "exp(hash(id) / 1e9) AS anomaly_score",
    )
    messages_df = predictions_df.selectExpr(
        "id AS message_id",
        "timestamp_seconds(id % 7200) AS sent_at",
        "to_json(struct(*)) AS payload",
    )
    messages_df.write.parquet(table_path(data_dir, "prediction_messages"))
    return predictions_df.toPandas()


def test_tail_starts_at_latest_and_resumes_from_checkpoint(spark, site):
    series = site.table("series", SERIES_SCHEMA)
    runner = Runner(site.checkpoint("tail"), "100 milliseconds")
    publish_messages(spark, site.predictions, "past", make_message(1, "{}"))
    start_time = time.monotonic()
    tail(
        site.predictions,
        series,
        runner,
        2,
        attached=lambda: publish_messages(
            spark, site.predictions, "live", make_message(2, "{}")
        ),
    )
    assert time.monotonic() - start_time > 2 and not spark.streams.active
    publish_messages(spark, site.predictions, "meanwhile", make_message(3, "{}"))
    tail(site.predictions, series, runner, 2)
    assert_same_rows(series.read().select("seq", "message_id"), [(1, 2), (2, 3)])


@pytest.mark.parametrize(
    ("output", "method"),
    [("alerts", "publish"), ("log", "append"), ("dead_letters", "append")],
)
def test_recovers_from_sink_failure_without_loss_or_duplication(
    spark, site, model, monkeypatch, output, method
):
    outputs = Outputs.of(site)

    def run_scoring():
        start_scoring(
            site.incoming.stream(), model, outputs, create_drain_runner(site)
        ).awaitTermination()

    def simulate_outage(*args):
        raise ConnectionError("made-up outage")

    publish_messages(
        spark,
        site.incoming,
        "first",
        make_message(1, ALERT_PAYLOAD),
        make_message(1, ALERT_PAYLOAD),
        make_message(2, payload()),
        make_message(3, "?"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(getattr(outputs, output), method, simulate_outage)
        run_scoring()
    logged_before_retry = to_tuples(site.alert_log.read())
    assert site.predictions.read().count() == 4
    publish_messages(spark, site.incoming, "meanwhile", make_message(4, ALERT_PAYLOAD))
    run_scoring()
    expected = [(1, 2, 2, 2, 2), (2, 1, 0, 0, 0), (3, 1, 0, 0, 0), (4, 1, 1, 1, 1)]
    assert_same_rows(count_deliveries_per_message(outputs), expected)
    assert_same_rows(
        site.dead_letters.read().select("message_id", "payload"), [(3, "?")]
    )
    assert set(logged_before_retry) <= set(to_tuples(site.alert_log.read()))


def test_running_stream_publishes_all_prediction_fields_and_skips_empty_batches(
    spark, site, model
):
    query = start_scoring(
        site.incoming.stream(),
        model,
        Outputs.of(site),
        Runner(site.checkpoint("live"), "0 seconds"),
    )
    try:
        publish_messages(
            spark, site.incoming, "quiet", make_message(1, payload(nameorig=None))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert list(json.loads(site.predictions.read().first().payload)) == [
        field.key for field in PREDICTION_FIELDS
    ]
    assert not any(
        output.read().inputFiles()
        for output in (site.alerts, site.alert_log, site.dead_letters)
    )


def test_micro_batches_clean_up_staged_tables(spark, site):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    series = site.table("series", SERIES_SCHEMA)
    publish_messages(spark, site.predictions, "only", make_message(1, ALERT_PAYLOAD))
    start_series(
        site.predictions.stream(), series, create_drain_runner(site)
    ).awaitTermination()
    assert (
        series.read().count() == 1
        and set(checkpoint_dir.rglob("part-*")) == files_before
    )


def test_new_checkpoint_is_not_treated_as_replay(spark, site, model):
    publish_messages(spark, site.incoming, "only", make_message(1, payload()))
    for checkpoint_name in ("old", "new"):
        runner = Runner(site.checkpoint(checkpoint_name), interval=None)
        start_scoring(
            site.incoming.stream(), model, Outputs(site.predictions), runner
        ).awaitTermination()
    assert site.predictions.read().count() == 2


def test_deduplicates_across_restarts_and_keeps_late_messages(spark, site, model):
    outputs = Outputs(site.predictions)
    for batch_key, messages in enumerate(
        [
            [make_message(1, ALERT_PAYLOAD)] * 2,
            [
                make_message(1, ALERT_PAYLOAD),
                make_message(2, ALERT_PAYLOAD, -400 * SECONDS_PER_DAY),
            ],
        ]
    ):
        publish_messages(spark, site.incoming, str(batch_key), *messages)
        query = start_scoring(
            site.incoming.stream(),
            model,
            outputs,
            create_drain_runner(site),
            deduplicate=True,
        )
        query.awaitTermination()
    assert_same_rows(site.predictions.read().select("source_id"), [(1,), (2,)])
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


def test_max_bytes_per_trigger_splits_backlog_without_dropping_messages(
    spark, tmp_path, model
):
    site = Site(spark, tmp_path, max_bytes_per_trigger=1)
    for message_id in range(3):
        publish_messages(
            spark,
            site.incoming,
            str(message_id),
            make_message(message_id, ALERT_PAYLOAD),
        )
    query = start_scoring(
        site.incoming.stream(),
        model,
        Outputs(site.predictions),
        create_drain_runner(site),
    )
    query.awaitTermination()
    assert (query.lastProgress.batchId, site.predictions.read().count()) == (2, 3)


def test_shared_topic_preserves_arrival_order_across_producers(spark, awkward_data):
    history_sql = sql.HISTORY.replace(
        "SELECT file_name, TRY", "SELECT file_name, line_no, TRY"
    )
    requests_sql = f"(SELECT request_id, received_at, {sql.PAYMENT_COLUMNS_SQL} FROM {sql.REQUESTS} WHERE accepted)"
    history_rows, accepted_rows = (
        to_tuples(
            run_sql(
                f"SELECT nameorig, amount, score, alert FROM {sql.scored_sql(source_sql)} ORDER BY {order_by}",
                awkward_data,
            )
        )
        for source_sql, order_by in (
            (history_sql, "file_name, line_no"),
            (requests_sql, "received_at, request_id"),
        )
    )
    expected = [
        (run_no, *row)
        for run_no, rows in enumerate([history_rows, accepted_rows, history_rows], 1)
        for row in rows
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        result_df = streams.shared_topic_intake(spark, awkward_data)
    assert_same_rows(
        result_df.drop("topic_position"),
        [(seq, *row) for seq, row in enumerate(expected, 1)],
    )
    assert result_df.select("topic_position").distinct().count() == len(expected)


def test_each_new_alert_references_its_archived_message(spark, awkward_data):
    result_df = streams.stream_archive_and_log(spark, awkward_data)
    expected_sql = f"""
        SELECT id, fraud_logs.amount, anomaly_score, payments.created_at IS NOT NULL, NULL, nameorig, payments.amount
        FROM fraud_logs LEFT JOIN payments USING (transaction_id) UNION ALL
        SELECT NULL, amount, score, true, message_id, nameorig, amount
        FROM {sql.scored_sql(sql.DISTINCT_INCOMING)} WHERE alert"""
    columns = [
        "earlier_id",
        "logged_amount",
        "anomaly_score",
        "matched",
        "message_id",
        "nameorig",
        "amount",
    ]
    assert_same_rows(result_df.select(columns), run_sql(expected_sql, awkward_data))


def test_archive_and_log_stay_consistent_after_partial_failure_and_reprocessing(
    spark, site, model, monkeypatch
):
    def run_archiving(checkpoint_name):
        runner = Runner(site.checkpoint(checkpoint_name), interval=None)
        start_archiving(
            site.incoming.stream(), model, site.archive, site.alert_log, runner
        ).awaitTermination()

    publish_messages(
        spark,
        site.incoming,
        "only",
        make_message(7, payload()),
        make_message(8, ALERT_PAYLOAD),
        make_message(8, ALERT_PAYLOAD),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(
            site.alert_log,
            "append",
            Mock(side_effect=ConnectionError("made-up outage")),
        )
        run_archiving("first")
    run_archiving("first")
    run_archiving("second")
    assert_same_rows(
        site.archive.read().select("transaction_id", "message_id"), [(1, 7), (2, 8)]
    )
    assert_same_rows(site.alert_log.read().select("id", "transaction_id"), [(1, 2)])


def test_enrichment_prunes_buckets_and_avoids_skew_on_hot_recipient(spark):
    name_exprs = "if(id % 3 = 0, 'HUB', 'M' || id) AS namedest", "'C1' AS nameorig"
    history = RecipientHistory(
        spark.range(300).selectExpr(*name_exprs, "0 AS isfraud"), rows_per_bucket=20
    )
    alerts_df = spark.range(3000).selectExpr(
        "id AS message_id", "'HUB' AS namedest", "'C1' AS nameorig"
    )
    pruned_df = history.recipients.buckets_for(alerts_df)
    assert "bucket" in get_partition_filters(pruned_df) and pruned_df.count() < 50
    assert_same_rows(
        history.attach(alerts_df).select("n_received", "n_from_sender").distinct(),
        [(100, 100)],
    )
    assert largest_task_share(spark, lambda: history.attach(alerts_df)) < 0.3


def test_stream_picks_up_new_model_without_restart(spark, site, empty_data):
    latest_model, _, oldest_model = load_saved_models(spark, empty_data)
    site.models.add(oldest_model)
    runner = Runner(site.checkpoint("live"), "0 seconds")
    query = start_rolling_scoring(
        site.incoming.stream(), site.models.table, Outputs(site.predictions), runner
    )
    try:
        publish_messages(
            spark,
            site.incoming,
            "before",
            make_message(1, ALERT_PAYLOAD, 2 * SECONDS_PER_DAY),
        )
        query.processAllAvailable()
        site.models.add(latest_model)
        publish_messages(
            spark,
            site.incoming,
            "after",
            make_message(2, ALERT_PAYLOAD, SECONDS_PER_DAY),
            make_message(3, ALERT_PAYLOAD, SECONDS_PER_DAY - 1),
            make_message(4, ALERT_PAYLOAD, 0),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    versions = {
        row.source_id: json.loads(row.payload)["model_version"]
        for row in site.predictions.read().collect()
    }
    assert versions == {1: "old", 2: "b", 3: "old", 4: None}


def test_end_to_end_run_is_idempotent(spark, site, model):
    requests_df = make_df(
        spark,
        "api_requests",
        [
            make_request(1, ALERT_PAYLOAD),
            make_request(2, payload()),
            make_request(3, payload(amount="?")),
        ],
    )
    for _ in range(2):
        run_end_to_end(requests_df, "monday", model, site)
    assert_same_rows(
        count_deliveries_per_message(Outputs.of(site)),
        [(1, 1, 1, 1, 1), (2, 1, 0, 0, 0)],
    )
    assert_same_rows(
        site.refused.read().drop("received_at"), [(3, payload(amount="?"), ["amount"])]
    )


def test_request_alerts_are_appended_after_existing_log_rows(spark, awkward_data):
    log_df = streams.requests_to_alert_log(spark, awkward_data)
    assert_matches_sql(
        log_df.where("NOT is_new").drop("is_new"),
        f"SELECT * FROM {sql.ALERT_LOG}",
        awkward_data,
    )
    expected_sql = f"""
        SELECT (SELECT max(id) FROM fraud_logs) + row_number() OVER (ORDER BY request_id), request_id, amount, score,
               alert, model_version
        FROM {sql.scored_sql(sql.ACCEPTED_REQUESTS)} WHERE alert"""
    new_alerts_df = log_df.where("is_new AND created_at IS NOT NULL").drop(
        "is_new", "created_at"
    )
    assert_same_rows(new_alerts_df, run_sql(expected_sql, awkward_data))
