"""Streaming jobs that consume the incoming topic, run against captured messages until all are processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null, total
from tillwatch.jobs.intake import ingest, publish_history, run_end_to_end
from tillwatch.operators.log_rows import with_linked_row
from tillwatch.operators.messages import decode
from tillwatch.operators.ordering import assign_row_numbers
from tillwatch.operators.splitting import with_split
from tillwatch.operators.training import THOROUGH_SETTINGS, fit_model
from tillwatch.plans import sql
from tillwatch.plans.inputs import (
    create_drain_runner,
    stage_history_files,
    incoming_stream,
    load_active_model,
    load_payments,
    create_site_with_log,
)
from tillwatch.schema import SCORING_RESULT_COLUMNS, get_fields_by_name
from tillwatch.sources.site import Site
from tillwatch.sources.tables import read_table
from tillwatch.sources.topics import Topic
from tillwatch.streaming.archiving import start_archiving
from tillwatch.streaming.enrichment import (
    ENRICHED_SCHEMA,
    RecipientHistory,
    start_enrichment,
)
from tillwatch.streaming.routing import Outputs, start_rolling_scoring, start_scoring
from tillwatch.workspace import stage_to_parquet


def _read_decoded_messages(topic: Topic, *fields: str) -> DataFrame:
    return decode(topic.read(), get_fields_by_name(*fields)).selectExpr(
        "source_id AS message_id", *fields
    )


def _score_capture(
    spark: SparkSession, data_dir: str, site: Site, outputs: Outputs
) -> None:
    model = load_active_model(spark, data_dir)
    start_scoring(
        incoming_stream(spark, data_dir), model, outputs, create_drain_runner(site)
    ).awaitTermination()


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured messages into the incoming topic and return its contents."""
    site = Site.scratch(spark)
    create_drain_runner(site).start(
        incoming_stream(spark, data_dir), site.incoming.relay
    ).awaitTermination()
    return site.incoming.read().drop("source_id")


STREAM_SOURCE_SQL = (
    f"SELECT * REPLACE ({sql.to_utc('sent_at')} AS sent_at) FROM raw_messages"
)


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the incoming stream and return the prediction published for each delivery."""
    site = Site.scratch(spark)
    _score_capture(spark, data_dir, site, Outputs(site.predictions))
    return _read_decoded_messages(site.predictions, *SCORING_RESULT_COLUMNS)


STREAM_SCORE_SQL = f"""
SELECT message_id, amount, score AS anomaly_score, alert AS is_fraud_prediction FROM {sql.SCORED_INCOMING}"""


def stream_score_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job and return all rows written to the predictions, alerts and log sinks."""
    site = Site.scratch(spark)
    _score_capture(
        spark, data_dir, site, Outputs(site.predictions, site.alerts, site.alert_log)
    )
    result_df = site.alert_log.read().selectExpr(
        "'log' AS sink",
        "transaction_id AS message_id",
        "amount",
        "anomaly_score",
        "is_predicted_fraud AS is_fraud_prediction",
        "model_version",
    )
    for sink, topic in {"predictions": site.predictions, "alerts": site.alerts}.items():
        sink_df = _read_decoded_messages(topic, *SCORING_RESULT_COLUMNS).withColumn(
            "sink", F.lit(sink)
        )
        result_df = result_df.unionByName(sink_df, allowMissingColumns=True)
    return result_df


STREAM_SCORE_AND_ROUTE_SQL = f"""
SELECT sink, message_id, amount, score AS anomaly_score, alert AS is_fraud_prediction,
       CASE WHEN sink = 'log' THEN model_version END AS model_version
FROM (
    SELECT message_id, amount, score, alert, model_version,
           unnest(CASE WHEN alert THEN ['predictions', 'alerts', 'log'] ELSE ['predictions'] END) AS sink
    FROM {sql.SCORED_INCOMING})"""


def stream_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job and return the row count and total amount for each sink."""
    by_sink = stream_score_and_route(spark, data_dir).groupBy("sink")
    return by_sink.agg(
        F.expr("count(*) AS n_rows"),
        total(finite_or_null("amount")).alias("total_amount"),
    )


STREAM_ROUTE_SQL = f"""
SELECT sink, count(*) AS n_rows, {sql.finite_sum("amount")} AS total_amount
FROM ({STREAM_SCORE_AND_ROUTE_SQL}) GROUP BY sink"""


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the incoming stream and return each dead-letter message with the reason it could not be scored."""
    site = Site.scratch(spark)
    _score_capture(
        spark, data_dir, site, Outputs(site.predictions, dead_letters=site.dead_letters)
    )
    return site.dead_letters.read().select("message_id", "payload", "reason", "field")


STREAM_QUARANTINE_SQL = f"""
SELECT message_id, payload,
       CASE WHEN document IS NULL THEN 'unreadable' WHEN lacking > 0 THEN 'missing' ELSE 'non_finite' END AS reason,
       CASE WHEN document IS NOT NULL THEN numbers[coalesce(lacking, unusable)] END AS field
FROM (
    SELECT *, string_split('{sql.NUMERIC_COLUMNS_SQL}', ', ') AS numbers,
           list_position(list_transform([{sql.NUMERIC_COLUMNS_SQL}], lambda v: v IS NULL), true) AS lacking,
           list_position(list_transform([{sql.NUMERIC_COLUMNS_SQL}], lambda v: isfinite(v)), false) AS unusable
    FROM {sql.INCOMING} WHERE NOT {sql.SCORABLE})"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and score the incoming stream, returning one prediction per message."""
    site = Site.scratch(spark)
    messages = incoming_stream(spark, data_dir)
    model = load_active_model(spark, data_dir)
    start_scoring(
        messages,
        model,
        Outputs(site.predictions),
        create_drain_runner(site),
        deduplicate=True,
    ).awaitTermination()
    predictions = decode(
        site.predictions.read(), get_fields_by_name(*SCORING_RESULT_COLUMNS)
    )
    return predictions.selectExpr(
        "source_id AS message_id", "sent_at", *SCORING_RESULT_COLUMNS
    )


STREAM_DEDUPLICATE_SQL = f"""
SELECT message_id, {sql.to_utc("sent_at")} AS sent_at, amount, score AS anomaly_score, alert AS is_fraud_prediction
FROM {sql.scored_sql(sql.DISTINCT_INCOMING)}"""


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the incoming stream across model rollovers and return each prediction with its model version."""
    site = Site.scratch(spark)
    load_models = partial(read_table, spark, data_dir, "saved_models")
    messages = incoming_stream(spark, data_dir)
    start_rolling_scoring(
        messages, load_models, Outputs(site.predictions), create_drain_runner(site)
    ).awaitTermination()
    return _read_decoded_messages(
        site.predictions, "model_version", "anomaly_score", "is_fraud_prediction"
    )


STREAM_MODEL_ROLLOVER_SQL = f"""
WITH assigned AS MATERIALIZED (
    SELECT *, (SELECT min(age) FROM {sql.MODELS} WHERE saved_at <= sent_at) AS in_force FROM {sql.INCOMING})
SELECT message_id, model_version, score AS anomaly_score, alert AS is_fraud_prediction
FROM {sql.scored_sql("assigned", "age = in_force")}
UNION ALL SELECT message_id, NULL, NULL, false FROM assigned WHERE in_force IS NULL"""


def train_then_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an initial model, then reload it from the store and score the incoming stream."""
    site = Site.scratch(spark)
    site.models.save(
        fit_model(with_split(load_payments(spark, data_dir)), THOROUGH_SETTINGS).model,
        "first",
    )
    model = site.models.load("first")
    start_scoring(
        incoming_stream(spark, data_dir),
        model,
        Outputs(site.predictions),
        create_drain_runner(site),
    ).awaitTermination()
    return _read_decoded_messages(
        site.predictions, "isfraud", "anomaly_score", "is_fraud_prediction"
    ).selectExpr(
        "message_id",
        "isfraud",
        "anomaly_score IS NOT NULL AS scorable",
        "anomaly_score",
        "is_fraud_prediction",
    )


def requests_to_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the API requests end to end and return the alert log with new rows flagged."""
    site = create_site_with_log(spark, data_dir)
    previous_max_id = site.alert_log.highest_id()
    run_end_to_end(
        read_table(spark, data_dir, "api_requests"),
        "requests",
        load_active_model(spark, data_dir),
        site,
    )
    return site.alert_log.read().withColumn("is_new", F.col("id") > previous_max_id)


def stream_enrich_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming alerts with the recipient's historical payment counts: total, fraudulent and same-sender."""
    site = Site.scratch(spark)
    model = load_active_model(spark, data_dir)
    enriched_table = site.table("enriched_alerts", ENRICHED_SCHEMA)
    history = RecipientHistory(load_payments(spark, data_dir))
    start_enrichment(
        incoming_stream(spark, data_dir),
        model,
        history,
        enriched_table,
        create_drain_runner(site),
    ).awaitTermination()
    return enriched_table.read()


STREAM_ENRICH_ALERTS_SQL = f"""
WITH live AS MATERIALIZED (SELECT message_id, nameorig, namedest, score FROM {sql.SCORED_INCOMING} WHERE alert),
past AS (SELECT namedest, nullif(nameorig, '') AS nameorig, isfraud FROM payments WHERE namedest != '')
SELECT message_id, namedest, score AS anomaly_score,
       (SELECT count(*) FROM past WHERE namedest = live.namedest) AS n_received,
       (SELECT count(*) FROM past WHERE namedest = live.namedest AND isfraud = 1) AS n_received_fraud,
       (SELECT count(*) FROM past WHERE namedest = live.namedest AND nameorig = live.nameorig) AS n_from_sender
FROM live"""


def transaction_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deduplicated incoming stream into the day-partitioned archive and return daily totals."""
    site = Site.scratch(spark)
    site.archive.start_from(load_payments(spark, data_dir))
    create_drain_runner(site).start(
        incoming_stream(spark, data_dir), site.archive.merge
    ).awaitTermination()
    by_day = site.archive.read().groupBy("day")
    return by_day.agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT transaction_id) AS n_ids"),
        F.expr("count(message_id) AS n_added"),
        F.expr("count_if(isfraud = 1) AS n_fraud"),
        total(finite_or_null("amount")).alias("total_amount"),
    )


TRANSACTION_ARCHIVE_SQL = f"""
SELECT {sql.day("created_at")} AS day, count(*) AS n_rows, count(*) AS n_ids, {sql.count_if("added")} AS n_added,
       {sql.count_if("isfraud = 1")} AS n_fraud, {sql.finite_sum("amount")} AS total_amount
FROM (
    SELECT created_at, isfraud, amount, false AS added FROM payments
    UNION ALL SELECT sent_at, isfraud, amount, true FROM {sql.DISTINCT_INCOMING} WHERE document IS NOT NULL)
GROUP BY ALL"""


def stream_archive_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the archive and alert log from the incoming stream, then join each log row to its archived payment."""
    site = create_site_with_log(spark, data_dir)
    model = load_active_model(spark, data_dir)
    archive, alert_log = site.archive, site.alert_log
    previous_max_id = alert_log.highest_id()
    archive.start_from(load_payments(spark, data_dir))
    start_archiving(
        incoming_stream(spark, data_dir),
        model,
        archive,
        alert_log,
        create_drain_runner(site),
    ).awaitTermination()
    payment_columns = ("message_id", "nameorig", "namedest", "amount")
    return with_linked_row(
        alert_log.read(),
        archive.read().select("transaction_id", *payment_columns),
        "payment",
    ).selectExpr(
        "id",
        f"if(id <= {previous_max_id}, id, NULL) AS earlier_id",
        "transaction_id",
        "amount AS logged_amount",
        "anomaly_score",
        "is_predicted_fraud",
        "model_version",
        "payment IS NOT NULL AS matched",
        *[f"payment.{name}" for name in payment_columns],
    )


def shared_topic_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish history, requests and history again to one topic, and return all predictions in topic order."""
    site = Site.scratch(spark)
    model = load_active_model(spark, data_dir)
    history = stage_history_files(spark, data_dir)

    def get_max_message_id() -> int:
        return site.incoming.read().agg(F.max("message_id")).first()[0] or 0

    publish_history(spark, history, "first-replay", site.incoming)
    history_end_id = get_max_message_id()
    ingest(
        read_table(spark, data_dir, "api_requests"),
        "requests",
        site.incoming,
        site.refused,
    )
    requests_end_id = get_max_message_id()
    publish_history(spark, history, "second-replay", site.incoming)
    start_scoring(
        site.incoming.stream(),
        model,
        Outputs(site.predictions),
        create_drain_runner(site),
    ).awaitTermination()

    predictions = assign_row_numbers(
        stage_to_parquet(
            _read_decoded_messages(
                site.predictions, "nameorig", *SCORING_RESULT_COLUMNS
            )
        ),
        ["message_id"],
        "seq",
    ).rows
    run_no_expr = f"1 + int(message_id > {history_end_id}) + int(message_id > {requests_end_id}) AS run_no"
    return predictions.selectExpr(
        "seq",
        "message_id AS topic_position",
        run_no_expr,
        "nameorig",
        *SCORING_RESULT_COLUMNS,
    )
