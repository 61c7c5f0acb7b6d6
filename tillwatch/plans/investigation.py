"""Alert investigation queries: explanations, account context, similar frauds, linked accounts and fund tracing."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.cases import link_accounts
from tillwatch.operators.clusters import cluster_codes
from tillwatch.operators.features import scorable
from tillwatch.operators.log_reports import alerted_payments
from tillwatch.operators.lookalikes import find_nearest_frauds
from tillwatch.operators.scoring import CODE_COLUMNS, alerts, explain_alerts, score
from tillwatch.operators.trails import trace_funds
from tillwatch.operators.triage import daily_queue, sender_activity
from tillwatch.plans import sql
from tillwatch.plans.inputs import load_alert_log, load_active_model, load_payments


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features with the largest reconstruction error for each alert."""
    explanations = explain_alerts(
        load_payments(spark, data_dir), load_active_model(spark, data_dir)
    )
    return explanations.select(
        "transaction_id", "place", "feature_name", "squared_error", "share"
    )


ALERT_EXPLANATIONS_SQL = f"""
SELECT transaction_id,
       CAST(row_number() OVER (PARTITION BY transaction_id ORDER BY squared_error DESC, listed) AS INT) AS place,
       feature_name, squared_error, squared_error / sum(squared_error) OVER (PARTITION BY transaction_id) AS share
FROM (
    SELECT transaction_id, unnest(feature_names) AS feature_name, unnest(squared_errors) AS squared_error,
           generate_subscripts(feature_names, 1) AS listed
    FROM {sql.SCORED_PAYMENTS} WHERE alert)
QUALIFY place <= 3"""


def daily_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 payments with the highest anomaly scores per day for analyst review."""
    scored = score(
        scorable(load_payments(spark, data_dir)), load_active_model(spark, data_dir)
    )
    return daily_queue(scored).select(
        "day", "place", "transaction_id", "amount", "anomaly_score"
    )


DAILY_TOP_ANOMALIES_SQL = f"""
SELECT {sql.day("created_at")} AS day,
       CAST(row_number() OVER (PARTITION BY day ORDER BY round(score, 6) DESC, transaction_id) AS INT) AS place,
       transaction_id, amount, score AS anomaly_score
FROM {sql.SCORED_PAYMENTS} WHERE {sql.SCORABLE} QUALIFY place <= 20"""


def alert_account_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its sender's payment and alert activity over the preceding 24 hours."""
    return sender_activity(
        score(load_payments(spark, data_dir), load_active_model(spark, data_dir))
    )


ALERT_ACCOUNT_CONTEXT_SQL = f"""
WITH timed AS MATERIALIZED (
    SELECT transaction_id, nameorig, amount, epoch_us(created_at) AS micros, score, alert FROM {sql.SCORED_PAYMENTS})
SELECT own.transaction_id, own.nameorig, own.score AS anomaly_score, count(earlier.micros) AS n_prior,
       {sql.count_if("earlier.alert")} AS n_prior_alerts, {sql.finite_sum("earlier.amount")} AS prior_amount
FROM timed AS own LEFT JOIN timed AS earlier
  ON earlier.nameorig = nullif(own.nameorig, '') AND earlier.micros BETWEEN own.micros - 86400000000 AND own.micros - 1
WHERE own.alert GROUP BY ALL"""


def similar_known_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest known frauds in latent space for each alert not labelled as fraud."""
    encoded = score(
        scorable(load_payments(spark, data_dir)),
        load_active_model(spark, data_dir),
        details=["code"],
    )
    return find_nearest_frauds(
        alerts(encoded).where("isfraud IS DISTINCT FROM 1"),
        encoded.where("isfraud = 1"),
    )


def alert_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts into five clusters by latent code so that similar alerts can be handled together."""
    encoded = score(
        load_payments(spark, data_dir),
        load_active_model(spark, data_dir),
        details=["code"],
    )
    return cluster_codes(alerts(encoded)).selectExpr(
        "transaction_id", *CODE_COLUMNS, "cluster", "distance"
    )


def _alerted_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerted_payments(
        load_payments(spark, data_dir).where("type = 'TRANSFER'"),
        load_alert_log(spark, data_dir),
    )


def linked_alert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by alerted transfers into cases, one per connected component."""
    return link_accounts(_alerted_transfers(spark, data_dir))


LINKED_ALERT_ACCOUNTS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([nameorig, namedest]) AS account, unnest([namedest, nameorig]) AS partner
    FROM payments
    WHERE type = 'TRANSFER' AND nameorig != '' AND namedest != '' AND nameorig != namedest AND {sql.IS_ALERTED}),
connected(account, other) AS (
    SELECT account, account FROM links UNION SELECT partner, other FROM connected JOIN links USING (account)),
members AS (SELECT account, min(other) AS case_id FROM connected GROUP BY account),
cases AS (
    SELECT case_id, count(DISTINCT account) AS n_accounts, count(*) // 2 AS n_transfers
    FROM links JOIN members USING (account) GROUP BY case_id)
SELECT * FROM members JOIN cases USING (case_id)"""


def trace_alerted_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds downstream from each alerted transfer, allowing at most 24 hours between hops."""
    return trace_funds(
        _alerted_transfers(spark, data_dir), load_payments(spark, data_dir)
    )


TRACE_ALERTED_FUNDS_SQL = f"""
WITH RECURSIVE trail AS (
    SELECT transaction_id AS start_id, transaction_id, 0 AS hops, type, namedest, epoch_us(created_at) AS micros
    FROM payments WHERE type = 'TRANSFER' AND {sql.IS_ALERTED}
    UNION
    SELECT start_id, onward.transaction_id, hops + 1, onward.type, onward.namedest, epoch_us(created_at)
    FROM trail JOIN payments AS onward ON nameorig = trail.namedest
    WHERE trail.type = 'TRANSFER' AND onward.type IN ('TRANSFER', 'CASH_OUT') AND nameorig != ''
      AND epoch_us(created_at) - micros BETWEEN 1 AND 86400000000)
SELECT start_id, transaction_id, min(hops) AS hops, type, namedest
FROM trail WHERE hops > 0 GROUP BY start_id, transaction_id, type, namedest"""
