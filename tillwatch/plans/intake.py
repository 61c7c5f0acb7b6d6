"""Ingestion and data quality queries for payments from CSV exports, API requests and messages."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.intake import ingest, publish_history, publish_payments
from tillwatch.operators.csv_cells import find_parse_errors
from tillwatch.operators.field_quality import field_quality
from tillwatch.operators.messages import decode, encode
from tillwatch.operators.repeats import lateness_by_shard, find_retries
from tillwatch.operators.requests import REQUEST_DEFAULTS, REQUEST_FIELDS, validate
from tillwatch.plans import sql
from tillwatch.plans.inputs import stage_history_files, load_payments
from tillwatch.schema import PAYMENT_COLUMNS, PAYMENT_FIELDS, get_fields_by_name
from tillwatch.sources.history import filter_data_lines, read_history
from tillwatch.sources.site import Site
from tillwatch.sources.tables import read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed lines from the preferred CSV export directory into typed payments."""
    return read_history(spark, stage_history_files(spark, data_dir))


CSV_SCAN_SQL = f"SELECT * FROM {sql.HISTORY}"


def cast_feature_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines and cells in the CSV history that fail to parse, so the exports can be fixed."""
    lines = filter_data_lines(read_table(spark, data_dir, "history_lines"))
    return find_parse_errors(lines.select("file_name", "line_no", "line_text"))


CAST_FEATURE_ERRORS_SQL = f"""
SELECT file_name, line_no, 'line' AS field, line_text AS found FROM {sql.HISTORY_CELLS} WHERE cells IS NULL
UNION ALL
SELECT file_name, line_no, field, found FROM (
    SELECT *, unnest({list(PAYMENT_COLUMNS)}) AS field, unnest(cells) AS found,
           unnest([{", ".join(map(sql.bad_cell, PAYMENT_FIELDS))}]) AS bad
    FROM {sql.HISTORY_CELLS})
WHERE bad"""


def replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV history to the incoming topic and read the messages back."""
    topic = Site.scratch(spark).incoming
    publish_history(spark, stage_history_files(spark, data_dir), "history", topic)
    return decode(topic.read()).select("payload", *PAYMENT_COLUMNS)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived payment as a JSON message payload."""
    return encode(load_payments(spark, data_dir), "transaction_id").selectExpr(
        "source_id AS transaction_id", "payload"
    )


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the incoming topic from the archive and read it back to show that every field round-trips."""
    topic = Site.scratch(spark).incoming
    publish_payments(load_payments(spark, data_dir), "archive", topic)
    return decode(topic.read()).selectExpr(
        "source_id AS transaction_id",
        "payload",
        "size(json_object_keys(payload)) AS n_keys",
        *PAYMENT_COLUMNS,
    )


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each incoming message into a typed payment, flagging it as corrupt if any part fails to parse."""
    return decode(read_table(spark, data_dir, "raw_messages")).selectExpr(
        "message_id", *PAYMENT_COLUMNS, "corrupt"
    )


DECODE_TRANSACTIONS_SQL = rf"""
SELECT message_id, {sql.PAYMENT_COLUMNS_SQL},
       coalesce(CASE WHEN document IS NULL THEN regexp_matches(payload, '\S')
                ELSE {" OR ".join(f"{sql.json_kind(f)} != 'NULL' AND {f.name} IS NULL" for f in PAYMENT_FIELDS)}
                END, false) AS corrupt
FROM {sql.INCOMING}"""


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation result, including its invalid and defaulted fields."""
    return validate(read_table(spark, data_dir, "api_requests")).select(
        "request_id", "accepted", "errors", "defaulted"
    )


_FAILING = ", ".join(f"{name} IS NULL" for name in PAYMENT_COLUMNS)
_ABSENT = ", ".join(
    f"{sql.json_kind(field)} IS NULL" for field in get_fields_by_name(*REQUEST_DEFAULTS)
)
VALIDATE_TRANSACTIONS_SQL = f"""
SELECT request_id, accepted,
       CASE WHEN document IS NULL THEN ['body'] ELSE list_where({list(PAYMENT_COLUMNS)}, [{_FAILING}]) END AS errors,
       CASE WHEN document IS NULL THEN [] ELSE list_where({list(REQUEST_DEFAULTS)}, [{_ABSENT}]) END AS defaulted
FROM {sql.REQUESTS}"""


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted request's step and labels, defaulting a missing step to 1 and missing labels to 0."""
    validated = validate(read_table(spark, data_dir, "api_requests"))
    return validated.where("accepted").select("request_id", *REQUEST_DEFAULTS)


APPLY_DEFAULTS_SQL = (
    f"SELECT request_id, step, isfraud, isflaggedfraud FROM {sql.ACCEPTED_REQUESTS}"
)


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job, quarantining rejected requests, and return the published payments."""
    deployment = Site.scratch(spark)
    ingest(
        read_table(spark, data_dir, "api_requests"),
        "requests",
        deployment.incoming,
        deployment.refused,
    )
    return decode(deployment.incoming.read(), REQUEST_FIELDS).selectExpr(
        "source_id AS request_id", *PAYMENT_COLUMNS
    )


INGEST_REQUESTS_SQL = f"SELECT * FROM {sql.ACCEPTED_REQUESTS}"


def field_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, wrongly typed and non-finite values in incoming messages by day and field."""
    return field_quality(read_table(spark, data_dir, "raw_messages"))


_AS_NUMBERS = ", ".join(
    f"length({f.name})" if f.type == "string" else f.name for f in PAYMENT_FIELDS
)
FIELD_QUALITY_REPORT_SQL = f"""
SELECT {sql.day("sent_at")} AS day, field,
       {sql.count_if("kind IS NULL")} AS n_absent, {sql.count_if("kind = 'NULL'")} AS n_null,
       {sql.count_if("kind != 'NULL' AND number IS NULL")} AS n_wrong_type,
       {sql.count_if("NOT isfinite(number)")} AS n_non_finite, {sql.count_if("isfinite(number)")} AS n_good
FROM (
    SELECT sent_at, unnest({list(PAYMENT_COLUMNS)}) AS field,
           unnest([{", ".join(map(sql.json_kind, PAYMENT_FIELDS))}]) AS kind, unnest([{_AS_NUMBERS}]) AS number
    FROM {sql.DISTINCT_INCOMING} WHERE document IS NOT NULL)
GROUP BY ALL"""


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries and lateness per shard of the incoming topic, to help size the watermark delay."""
    return lateness_by_shard(read_table(spark, data_dir, "raw_messages"))


LATE_MESSAGE_AUDIT_SQL = f"""
SELECT topic_shard, count(*) AS n_messages, CAST(sum(copies - 1) AS BIGINT) AS n_redelivered,
       {sql.count_if("late > 60e6")} AS n_over_minute, {sql.count_if("late > 3600e6")} AS n_over_hour,
       max(late) AS max_late_micros
FROM (
    SELECT *, greatest(0, max(sent) OVER (
        PARTITION BY topic_shard ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - sent) AS late
    FROM (SELECT topic_shard, message_id, epoch_us(sent_at) AS sent, count(*) AS copies FROM raw_messages GROUP BY ALL))
GROUP BY ALL"""


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived payments that duplicate an earlier one within a minute and would trigger its alert again."""
    return find_retries(load_payments(spark, data_dir))


DUPLICATE_PAYMENTS_SQL = f"""
SELECT transaction_id, previous_id,
       last_value(CASE WHEN coalesce(gap_micros > 60e6, true) THEN transaction_id END IGNORE NULLS) OVER (
           PARTITION BY {sql.PAYMENT_COLUMNS_SQL} ORDER BY created_at, transaction_id) AS original_id,
       gap_micros
FROM (
    SELECT *, lag(transaction_id) OVER equal AS previous_id,
           epoch_us(created_at) - lag(epoch_us(created_at)) OVER equal AS gap_micros
    FROM payments WINDOW equal AS (PARTITION BY {sql.PAYMENT_COLUMNS_SQL} ORDER BY created_at, transaction_id))
QUALIFY gap_micros <= 60e6"""
