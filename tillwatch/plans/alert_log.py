"""Alert log maintenance and reporting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.log_upkeep import compact_log, rescore_archive
from tillwatch.operators import log_reports, log_rows
from tillwatch.operators.link_recovery import recover_links
from tillwatch.operators.messages import filter_flagged
from tillwatch.operators.ordering import split_by_id_range
from tillwatch.operators.scoring import alerts, score, with_model_version
from tillwatch.operators.series import with_alert_text
from tillwatch.plans import sql
from tillwatch.plans.inputs import (
    load_alert_log,
    load_active_model,
    load_saved_models,
    load_payments,
    create_site_with_log,
)
from tillwatch.sources.alert_log import FolderAlertLog
from tillwatch.sources.site import ALERT_LOG_TABLE
from tillwatch.sources.tables import read_table
from tillwatch.workspace import stage_to_parquet


def alert_log_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run startup initialization on a populated alert log and read it back to show that its rows are preserved."""
    return FolderAlertLog(
        spark, create_site_with_log(spark, data_dir).path(ALERT_LOG_TABLE)
    ).read()


ALERT_LOG_INIT_SQL = f"SELECT * FROM {sql.ALERT_LOG}"


def alert_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full alert log."""
    return load_alert_log(spark, data_dir)


ALERT_LOG_SCAN_SQL = f"SELECT * FROM {sql.ALERT_LOG}"


def alert_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build alert log rows for the archived payments flagged by the active model."""
    model = load_active_model(spark, data_dir)
    return log_rows.to_log_rows(
        with_model_version(
            alerts(score(load_payments(spark, data_dir), model)), model.version
        )
    )


ALERT_LOG_ROWS_SQL = f"""
SELECT transaction_id, amount, score AS anomaly_score, alert AS is_predicted_fraud, model_version
FROM {sql.SCORED_PAYMENTS} WHERE alert"""


def alert_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build log rows for flagged archived payments, with sequential IDs following the log's current maximum."""
    max_id = load_alert_log(spark, data_dir).agg(F.max("id")).first()[0] or 0
    return log_rows.with_log_ids(
        stage_to_parquet(alert_log_rows(spark, data_dir)), after=max_id
    ).rows


ALERT_LOG_IDS_SQL = f"""
SELECT *, (SELECT coalesce(max(id), 0) FROM fraud_logs) + row_number() OVER (ORDER BY transaction_id) AS id
FROM ({ALERT_LOG_ROWS_SQL})"""


def stamp_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build log rows for flagged archived payments, with a single write timestamp for the batch."""
    return log_rows.stamp_write_time(alert_log_rows(spark, data_dir))


def alert_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append flagged predictions to the log in two batches, oldest first, and return the full log."""
    log = create_site_with_log(spark, data_dir).alert_log
    flagged = filter_flagged(
        read_table(spark, data_dir, "prediction_messages"), "amount", "anomaly_score"
    )
    new_rows = stage_to_parquet(
        log_rows.to_log_rows(with_model_version(flagged, None), "message_id").drop(
            "message_id"
        )
    )
    for batch_key, batch in zip(
        ("older", "newer"), split_by_id_range(new_rows, "transaction_id", 2)
    ):
        log.append(batch, batch_key)
    return log.read()


def alert_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the active model's predictions into the log: update matched rows and insert new alerts, with no deletes."""
    log = create_site_with_log(spark, data_dir).alert_log
    return rescore_archive(
        log, load_payments(spark, data_dir), load_active_model(spark, data_dir)
    ).drop("created_at")


ALERT_LOG_UPSERT_SQL = f"""
WITH verdicts AS MATERIALIZED (
    SELECT transaction_id, amount, score, alert, model_version FROM {sql.SCORED_PAYMENTS} WHERE {sql.SCORABLE})
SELECT id, id AS earlier_id, transaction_id, fraud_logs.amount, coalesce(score, anomaly_score) AS anomaly_score,
       coalesce(alert, is_predicted_fraud) AS is_predicted_fraud,
       coalesce(verdicts.model_version, fraud_logs.model_version) AS model_version,
       CASE WHEN score IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM fraud_logs LEFT JOIN verdicts USING (transaction_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM fraud_logs) + row_number() OVER (ORDER BY transaction_id), NULL, *, 'inserted'
FROM verdicts ANTI JOIN fraud_logs USING (transaction_id) WHERE alert"""


def alert_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log into a few files per day, deduplicate replayed rows, and return the result."""
    return compact_log(create_site_with_log(spark, data_dir).alert_log)


ALERT_LOG_COMPACTION_SQL = f"SELECT min(id) AS id, * EXCLUDE (id), count(*) AS n_copies FROM {sql.ALERT_LOG} GROUP BY ALL"


def alert_log_version_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's model version, backfilling missing values from the model active at write time."""
    backfilled = log_rows.with_inferred_versions(
        load_alert_log(spark, data_dir), load_saved_models(spark, data_dir)
    )
    return backfilled.select("id", "model_version", "origin")


ALERT_LOG_VERSION_BACKFILL_SQL = f"""
SELECT id, coalesce(logged, inferred) AS model_version,
       CASE WHEN logged IS NOT NULL THEN 'logged' WHEN inferred IS NOT NULL THEN 'inferred' ELSE 'unknown' END AS origin
FROM (
    SELECT id, nullif(model_version, '') AS logged,
           (SELECT arg_min(model_version, age) FROM {sql.MODELS} WHERE saved_at <= created_at) AS inferred
    FROM fraud_logs)"""


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 log rows."""
    return log_reports.get_latest_rows(load_alert_log(spark, data_dir))


RECENT_ALERTS_SQL = f"SELECT * FROM {sql.ALERT_LOG} ORDER BY id DESC LIMIT 100"


def recent_alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of the latest 100 log rows."""
    return log_reports.totals(recent_alerts(spark, data_dir))


RECENT_ALERT_TOTALS_SQL = f"""
SELECT *, {sql.format_dollars("total_amount")} AS total_text
FROM (SELECT count(*) AS n_shown, round({sql.finite_sum("amount")}, 2) AS total_amount FROM ({RECENT_ALERTS_SQL}))"""


def alert_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the log inspection report: the latest 100 rows with their count and total amount."""
    return log_reports.inspect_log(load_alert_log(spark, data_dir))


ALERT_LOG_REPORT_SQL = (
    f"SELECT * FROM ({RECENT_ALERTS_SQL}), ({RECENT_ALERT_TOTALS_SQL})"
)


def alert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each logged alert's amount and score for display in the monitor."""
    flagged = load_alert_log(spark, data_dir).where("is_predicted_fraud")
    return with_alert_text(flagged).select("id", "amount_text", "score_text")


ALERT_TEXT_SQL = f"""
SELECT id, {sql.format_dollars("amount")} AS amount_text, {sql.format_score("anomaly_score")} AS score_text
FROM fraud_logs WHERE is_predicted_fraud"""


def daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged alerts and their amounts by day and model version, with rollup subtotals."""
    return log_reports.summary_by_day(load_alert_log(spark, data_dir))


DAILY_ALERT_SUMMARY_SQL = f"""
SELECT CASE grouping(day, model_version) WHEN 0 THEN 'version' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       day, model_version, count(*) AS n_alerts, {sql.finite_sum("amount")} AS total_amount,
       avg({sql.finite_or_null("anomaly_score")}) AS mean_score, max({sql.finite_or_null("anomaly_score")}) AS max_score
FROM (SELECT *, {sql.day("created_at")} AS day FROM fraud_logs WHERE is_predicted_fraud)
GROUP BY ROLLUP (day, model_version)"""


def alerts_with_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the alert log to the archived payments."""
    return log_reports.with_payments(
        load_alert_log(spark, data_dir), load_payments(spark, data_dir)
    )


ALERTS_WITH_TRANSACTIONS_SQL = """
SELECT id, transaction_id, anomaly_score, fraud_logs.amount AS logged_amount,
       payments.created_at IS NOT NULL AS matched, type, payments.amount, nameorig, namedest, isfraud,
       epoch_us(fraud_logs.created_at) - epoch_us(payments.created_at) AS delay_micros
FROM fraud_logs LEFT JOIN payments USING (transaction_id)"""


def alert_log_link_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match log rows to payments by amount and write time only, and compare with the stored transaction ID."""
    return recover_links(
        load_alert_log(spark, data_dir), load_payments(spark, data_dir)
    )


ALERT_LOG_LINK_RECOVERY_SQL = """
SELECT id, count(paid.transaction_id) AS n_candidates,
       last(paid.transaction_id ORDER BY paid.created_at, paid.transaction_id) AS found_id,
       min(epoch_us(logged.created_at) - epoch_us(paid.created_at)) AS delay_micros,
       CASE WHEN n_candidates = 0 THEN 'not_found' WHEN logged.transaction_id IS NULL THEN 'recovered'
            WHEN logged.transaction_id = found_id THEN 'confirmed' ELSE 'differs' END AS verdict
FROM fraud_logs AS logged LEFT JOIN payments AS paid
  ON paid.amount = logged.amount AND isfinite(paid.amount)
 AND epoch_us(logged.created_at) - epoch_us(paid.created_at) BETWEEN 0 AND 60000000
GROUP BY id, logged.transaction_id"""


def alert_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the archive, reporting missed fraud, orphaned rows, duplicates and amount mismatches."""
    return log_reports.reconcile(
        load_alert_log(spark, data_dir), load_payments(spark, data_dir)
    )


ALERT_LOG_RECONCILIATION_SQL = f"""
SELECT transaction_id, problem, count(id) AS n_log_rows
FROM (
    SELECT transaction_id, 'missed_fraud' AS problem FROM payments WHERE isfraud = 1 AND NOT {sql.IS_ALERTED}
    UNION SELECT transaction_id, 'no_payment' FROM fraud_logs ANTI JOIN payments USING (transaction_id)
    UNION SELECT transaction_id, 'logged_again' FROM fraud_logs GROUP BY transaction_id HAVING count(*) > 1
    UNION SELECT transaction_id, 'amount_differs' FROM fraud_logs JOIN payments USING (transaction_id)
          WHERE fraud_logs.amount IS DISTINCT FROM payments.amount)
LEFT JOIN fraud_logs USING (transaction_id) WHERE transaction_id IS NOT NULL GROUP BY ALL"""


def top_alerted_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 recipients by alerted payment count, with their total payment count and alert rate."""
    return log_reports.most_alerted_recipients(
        load_payments(spark, data_dir), load_alert_log(spark, data_dir)
    )


TOP_ALERTED_RECIPIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_alerted DESC, namedest) AS INT) AS place, *
FROM (
    SELECT namedest, count(*) AS n_payments, {sql.count_if("alerted")} AS n_alerted,
           n_alerted / n_payments AS alert_rate, count(DISTINCT nameorig) FILTER (alerted) AS n_senders,
           coalesce(sum({sql.finite_or_null("amount")}) FILTER (alerted), 0) AS alerted_amount
    FROM (SELECT *, {sql.IS_ALERTED} AS alerted FROM payments WHERE namedest != '') GROUP BY namedest)
WHERE n_alerted > 0 QUALIFY place <= 100"""


def approx_alerted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and alerted senders, per day and over the trailing week."""
    return log_reports.active_senders(
        load_payments(spark, data_dir), load_alert_log(spark, data_dir)
    )
