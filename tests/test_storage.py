"""Tests for batch tables, the alert log, the archive and the model store."""

import uuid
from functools import partial
from types import SimpleNamespace
from unittest.mock import MagicMock, call

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_tuples, run_sql
from tests.made_up import (
    SECONDS_PER_DAY,
    SUSPICIOUS_AMOUNT,
    make_df,
    make_log_row,
    make_message,
    payload,
    make_payment,
)
from tillwatch import workspace
from tillwatch.jobs.log_upkeep import compact_log, rescore_archive
from tillwatch.operators.log_rows import with_log_ids
from tillwatch.plans import alert_log, sql
from tillwatch.plans.inputs import load_alert_log, load_payments
from tillwatch.sources.alert_log import FolderAlertLog, UnknownSchemaError
from tillwatch.sources.database_log import DatabaseAlertLog
from tillwatch.sources.files import SharedPath
from tillwatch.sources.models import ModelStore, NoModelError, get_active_model
from tillwatch.sources.site import Site
from tillwatch.sources.topics import from_kafka_records, to_kafka_records


def inject_failure(df, column):
    return df.withColumn(
        column,
        F.expr(
            f"if(spark_partition_id() > 0, raise_error('made-up failure'), {column})"
        ),
    )


def make_alerts_df(spark, transaction_ids, **fields):
    return make_df(
        spark,
        "fraud_logs",
        [make_log_row(0, txn_id, **fields) for txn_id in transaction_ids],
    ).drop("id", "created_at")


def memory_database(spark, tmp_path):
    """Return the JDBC URL of a new in-memory database in this JVM, using Spark's bundled Derby."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_batch_append_is_idempotent_and_atomic(spark, site, tmp_path):
    table = site.table("numbers", "id bigint")
    table.append(spark.range(3), "a-1")
    table.append(spark.range(9), "a-1")
    table.append(spark.range(0), "empty")
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        table.append(inject_failure(spark.range(4, numPartitions=2), "id"), "1")
    assert (table.n_batches(), table.read().count()) == (1, 3)
    assert not list(tmp_path.glob("site/numbers/_drafts/*"))
    table.append(spark.range(7, 8), "1")
    assert to_tuples(table.read_last_batch()) == [(7,)]
    with pytest.raises(ValueError, match="batch key"):
        table.append(spark.range(1), "../elsewhere")


def test_append_detects_duplicate_keys_without_listing_earlier_batches(
    spark, site, monkeypatch
):
    listed_paths = []
    original_last_name = SharedPath.last_name
    monkeypatch.setattr("tillwatch.sources.batches.BATCHES_PER_VOLUME", 2)
    monkeypatch.setattr(
        SharedPath,
        "last_name",
        lambda path, glob: listed_paths.append(str(path))
        or original_last_name(path, glob),
    )
    for i in [*range(6), *range(6)]:
        site.table("numbers", "id bigint").append(
            spark.range(i, i + 1, numPartitions=1), f"key-{i}"
        )
    assert all("/_drafts/" in path for path in listed_paths)
    assert_same_rows(
        site.table("numbers", "id bigint").read(), [(i,) for i in range(6)]
    )
    assert to_tuples(site.table("numbers", "id bigint").read_batch("key-2")) == [(2,)]


@pytest.fixture(params=["folder", "database"])
def open_log(request, spark, tmp_path):
    """Return a factory that reopens the same alert log on every call."""
    if request.param == "folder":
        return lambda: FolderAlertLog(spark, tmp_path / "log")
    url = memory_database(spark, tmp_path)
    return lambda: DatabaseAlertLog(spark, url, "fraud_logs")


def test_log_ids_are_sequential_across_batches_and_reopens(spark, open_log):
    assert (open_log().highest_id(), open_log().read().count()) == (0, 0)
    open_log().append(make_alerts_df(spark, [30, 10, 10]), "first")
    open_log().append(make_alerts_df(spark, []), "empty")
    open_log().append(make_alerts_df(spark, [99]), "first")
    open_log().append(make_alerts_df(spark, [20], model_version="it's"), "second")
    log_df = open_log().read()
    expected = [(1, 10, None), (2, 10, None), (3, 30, None), (4, 20, "it's")]
    assert_same_rows(log_df.select("id", "transaction_id", "model_version"), expected)
    timestamps = [row.created_at for row in log_df.orderBy("id").collect()]
    assert timestamps[0] == timestamps[1] == timestamps[2] < timestamps[3]


def test_small_and_large_batches_get_the_same_ids(spark, many_partitions):
    alerts_df = make_alerts_df(spark, [None, *(i * 37 % 50 for i in range(200))])
    assert_same_rows(
        with_log_ids(alerts_df, 10, size=201).rows, with_log_ids(alerts_df, 10).rows
    )


@pytest.mark.parametrize("kind", ["folder", "database"])
@pytest.mark.parametrize(
    "lacking", ["transaction_id", "model_version", "anomaly_score"]
)
def test_log_migrates_legacy_schema_and_rejects_unknown_schema(
    spark, tmp_path, kind, lacking
):
    original_df = make_df(
        spark, "fraud_logs", [make_log_row(4, 40, model_version="old")]
    )
    legacy_df = original_df.drop(lacking).withColumnsRenamed(
        {"created_at": "processed_at"} if lacking == "model_version" else {}
    )
    if kind == "folder":
        legacy_df.write.parquet(path := str(tmp_path / "log"))
        open_legacy_log = partial(FolderAlertLog, spark, path)
        read_raw = partial(spark.read.parquet, path)
    else:
        legacy_df.toDF(*map(str.upper, legacy_df.columns)).write.jdbc(
            url := memory_database(spark, tmp_path), "fraud_logs"
        )
        open_legacy_log = partial(DatabaseAlertLog, spark, url, "fraud_logs")
        read_raw = partial(spark.read.jdbc, url, "fraud_logs")

    if lacking == "anomaly_score":
        with pytest.raises(UnknownSchemaError):
            open_legacy_log()
        assert_same_rows(read_raw(), legacy_df)
    else:
        open_legacy_log().append(
            make_alerts_df(spark, [50], model_version="new"), "batch", size=1
        )
        log_df = open_legacy_log().read()
        assert_same_rows(
            log_df.where("id = 4"),
            original_df.withColumn(lacking, F.expr(f"nullif({lacking}, {lacking})")),
        )
        assert_same_rows(
            log_df.where("id != 4").select("id", "transaction_id", "model_version"),
            [(5, 50, "new")],
        )


def test_rescore_distinguishes_message_ids_from_transaction_ids(spark, site, model):
    site.archive.start_from(make_df(spark, "payments", [make_payment(5)]))
    site.archive.merge(
        make_df(
            spark, "raw_messages", [make_message(5, payload(amount=SUSPICIOUS_AMOUNT))]
        ),
        "batch",
    )
    site.alert_log.append(make_alerts_df(spark, [5]), "of-the-payment", size=1)
    site.alert_log.append(
        make_alerts_df(spark, [5]).withColumn("message_id", F.expr("5L")),
        "of-the-message",
        size=1,
    )
    rescored_df = rescore_archive(site.alert_log, site.archive.read(), model).select(
        "id", "is_predicted_fraud", "action"
    )
    assert_same_rows(rescored_df, [(1, False, "updated"), (2, True, "updated")])


def test_failed_append_writes_no_rows_and_can_be_retried(
    spark, open_log, monkeypatch, many_partitions
):
    log = open_log()
    alerts_df = make_alerts_df(spark, range(40))
    with monkeypatch.context() as patch:
        patch.setattr(
            "tillwatch.sources.alert_log.stamp_write_time",
            lambda df: inject_failure(
                df.withColumn("created_at", F.now()).repartition(2), "amount"
            ),
        )
        with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
            log.append(alerts_df, "batch")
    assert log.read().count() == 0
    log.append(alerts_df, "batch")
    assert_same_rows(log.read().select("id"), [(n,) for n in range(1, 41)])


def test_appends_flagged_predictions_to_log(spark, awkward_data):
    log_df = alert_log.alert_log_append(spark, awkward_data)
    expected_sql = f"""
        SELECT * EXCLUDE (created_at) FROM fraud_logs UNION ALL
        SELECT (SELECT max(id) FROM fraud_logs) + row_number() OVER (ORDER BY message_id), message_id, amount,
               anomaly_score, true, NULL
        FROM {sql.PREDICTIONS} WHERE is_fraud_prediction"""
    assert_same_rows(log_df.drop("created_at"), run_sql(expected_sql, awkward_data))
    timestamps = [
        row.created_at
        for row in log_df.exceptAll(load_alert_log(spark, awkward_data))
        .orderBy("id")
        .collect()
    ]
    assert timestamps == sorted(timestamps) and len(set(timestamps)) == 2


def test_compaction_is_per_day_and_safe_for_readers_and_replays(spark, site, tmp_path):
    log = site.alert_log
    log.rewrite(
        lambda _: make_df(
            spark,
            "fraud_logs",
            [
                make_log_row(1, None),
                make_log_row(2, None),
                make_log_row(3, None, SECONDS_PER_DAY),
            ],
        )
    )
    log.append(make_alerts_df(spark, [7]), "batch")
    snapshot_df = log.read()
    assert_same_rows(
        compact_log(log).select("id", "n_copies"), [(1, 2), (3, 1), (4, 1)]
    )
    assert len(list(tmp_path.glob("site/fraud_logs/*/base/day=*/*.parquet"))) == 3
    log.append(make_alerts_df(spark, [7]), "batch")
    assert_same_rows(
        compact_log(log).select("id", "n_copies"), [(1, 1), (3, 1), (4, 1)]
    )
    assert snapshot_df.count() == 4


def test_repeated_merge_and_failed_rewrite_leave_log_unchanged(
    spark, site, awkward_data, model
):
    log = site.alert_log
    payments_df = load_payments(spark, awkward_data)
    log.rewrite(lambda _: load_alert_log(spark, awkward_data))
    rescore_archive(log, payments_df, model)
    merged_rows = to_tuples(log.read())
    rescore_archive(log, payments_df, model)
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        log.rewrite(lambda df: inject_failure(df.repartition(2), "amount"))
    assert_same_rows(log.read(), merged_rows)


def test_rewrite_fails_on_concurrent_append_without_losing_alerts(spark, site):
    def append_during_rewrite(df):
        site.alert_log.append(make_alerts_df(spark, [7]), "meanwhile", size=1)
        return df

    with pytest.raises(RuntimeError, match="appended meanwhile"):
        site.alert_log.rewrite(append_during_rewrite)
    assert site.alert_log.read().count() == 1


def test_archive_deduplicates_messages_and_partitions_by_event_date(spark, site):
    archive = site.archive
    first_batch = [
        make_message(1, payload()),
        make_message(1, payload()),
        make_message(2, "not JSON"),
    ]
    for _ in range(2):
        archive.start_from(make_df(spark, "payments", [make_payment(50)]))
    archive.merge(make_df(spark, "raw_messages", first_batch), "first")
    archive.merge(make_df(spark, "raw_messages", first_batch), "again")
    archive.merge(
        make_df(
            spark,
            "raw_messages",
            [*first_batch, make_message(3, payload(), -SECONDS_PER_DAY)],
        ),
        "late",
    )
    expected = [(50, None, "2025-01-30"), (51, 1, "2025-01-30"), (52, 3, "2025-01-29")]
    assert_same_rows(
        archive.read().selectExpr("transaction_id", "message_id", "string(day)"),
        expected,
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, model):
    store = ModelStore(spark, tmp_path)
    store.add(model._replace(version="from the future", saved_at_micros=5 * 10**15))
    store.save(model, "a/b: *é")
    assert ModelStore(spark, tmp_path).load("a/b: *é").to_record() == model.to_record()
    assert get_active_model(store.table()).version == "a/b: *é"
    with pytest.raises(FileExistsError):
        store.save(model, "a/b: *é")


def test_missing_or_truncated_model_is_not_loaded(spark, tmp_path, model):
    store = ModelStore(spark, tmp_path)
    store.save(model, "whole")
    truncated_json = (
        (tmp_path / "model-whole.json").read_text().replace("whole", "half")[:900]
    )
    (tmp_path / "model-half.json").write_text(truncated_json)
    for version in ("half", "absent"):
        with pytest.raises(NoModelError):
            store.load(version)
    assert get_active_model(store.table()).version == "whole"


def test_kafka_records_are_keyed_by_source_and_get_ids_from_partition_and_offset(spark):
    sent_df = to_kafka_records(
        spark.sql(
            "SELECT * FROM VALUES (7, 'é'), (NULL, '{}') AS sent(source_id, payload)"
        )
    )
    records_df = sent_df.selectExpr(
        "binary(key)",
        "binary(value)",
        "2 partition",
        "length(value) offset",
        "now() timestamp",
    )
    assert_same_rows(
        from_kafka_records(records_df).drop("sent_at"),
        [(2**16 + 2, 2, "é", 7), (2**17 + 2, 2, "{}", None)],
    )


def test_deployment_passes_options_to_kafka_connector():
    # No broker is needed: the session is a mock that records its calls, and the broker address is a placeholder.
    mock_spark, mock_df = MagicMock(), MagicMock()
    ssl_options = {"kafka.security.protocol": "SSL"}
    topic = Site(
        mock_spark,
        "unused",
        "broker:9092",
        max_bytes_per_trigger=2560,
        kafka_options=ssl_options,
    ).incoming
    topic.publish(mock_df, "key"), topic.read(), topic.stream(), topic.follow("unused")

    base_options = {"kafka.bootstrap.servers": "broker:9092", **ssl_options}
    topic_name = "raw_transactions"
    mock_df.selectExpr().write.assert_has_calls(
        call.format("kafka")
        .options(**base_options, topic=topic_name)
        .save()
        .call_list()
    )
    mock_spark.read.assert_has_calls(
        call.format("kafka")
        .options(**base_options, subscribe=topic_name)
        .load()
        .call_list()
    )
    for starting_offsets in ("earliest", "latest"):
        options = {
            **base_options,
            "subscribe": topic_name,
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": 10,
        }
        mock_spark.readStream.assert_has_calls(
            call.format("kafka").options(**options).load().call_list()
        )


def test_scratch_folders_are_created_under_shared_checkpoint_dir(spark):
    assert spark.conf.get(workspace.CHECKPOINT_SETTING) in str(
        workspace.create_scratch_folder(spark)
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
