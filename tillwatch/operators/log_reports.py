"""Alert log reports and reconciliation against the payment archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null, total
from tillwatch.functions.text import format_amount
from tillwatch.functions.times import utc_day
from tillwatch.operators.log_rows import with_linked_row
from tillwatch.operators.subtotals import with_subtotals

INSPECTOR_ROWS = 100
# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15


def get_latest_rows(log: DataFrame, limit: int = INSPECTOR_ROWS) -> DataFrame:
    """Return the ``limit`` rows with the highest ids."""
    return log.orderBy(F.desc("id")).limit(limit)


def totals(log: DataFrame) -> DataFrame:
    """Return one row with the row count and the sum of finite amounts, rounded to cents and formatted as text."""
    summary = log.agg(
        F.expr("count(*) AS n_shown"),
        F.round(total(finite_or_null("amount")), 2).alias("total_amount"),
    )
    return summary.withColumn("total_text", format_amount("total_amount"))


def inspect_log(log: DataFrame, limit: int = INSPECTOR_ROWS) -> DataFrame:
    """Return the latest rows, each with the count and total amount of the returned rows."""
    window = Window.partitionBy()
    total_amount = F.round(
        F.coalesce(F.sum(finite_or_null("amount")).over(window), F.lit(0)), 2
    )
    latest_rows = get_latest_rows(log, limit).withColumns(
        {"n_shown": F.count("id").over(window), "total_amount": total_amount}
    )
    return latest_rows.withColumn("total_text", format_amount("total_amount"))


def summary_by_day(log: DataFrame) -> DataFrame:
    """Roll up alert counts, amounts and scores by day and model version, by day, and overall."""
    by_version = (
        log.where("is_predicted_fraud")
        .groupBy(utc_day("created_at").alias("day"), "model_version")
        .agg(
            F.expr("count(*) AS n_alerts"),
            F.sum(finite_or_null("amount")).alias("amounts"),
            F.sum(finite_or_null("anomaly_score")).alias("scores"),
            F.count(finite_or_null("anomaly_score")).alias("n_scores"),
            F.max(finite_or_null("anomaly_score")).alias("highest"),
        )
    )
    aggregates = [
        total(F.col("n_alerts")).alias("n_alerts"),
        total(F.col("amounts")).alias("total_amount"),
        F.expr("try_divide(sum(scores), sum(n_scores)) AS mean_score"),
        F.expr("max(highest) AS max_score"),
    ]
    grouping_sets = {"version": ["day", "model_version"], "day": ["day"], "all": []}
    return with_subtotals(
        by_version,
        grouping_sets,
        aggregates,
        always=log.sparkSession.range(1, numPartitions=1).select(),
    )


def with_payments(log: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join each log row to its payment and add the delay between the payment and the log write."""
    payment_cols = ("type", "amount", "nameorig", "namedest", "isfraud")
    return with_linked_row(
        log, payments.select("transaction_id", *payment_cols, "created_at"), "payment"
    ).selectExpr(
        "id",
        "transaction_id",
        "anomaly_score",
        "amount AS logged_amount",
        "payment IS NOT NULL AS matched",
        *[f"payment.{name}" for name in payment_cols],
        "unix_micros(created_at) - unix_micros(payment.created_at) AS delay_micros",
    )


def reconcile(log: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per transaction and discrepancy. The log is aggregated by ``transaction_id`` before the join."""
    log_stats = (
        log.where("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.expr("count(*) AS n_log_rows"),
            F.expr("bool_or(is_predicted_fraud) AS flagged"),
            F.expr("count(amount) AS n_amounts"),
            F.expr("min(amount) AS lowest"),
            F.expr("max(amount) AS highest"),
        )
    )
    archive = payments.selectExpr(
        "transaction_id", "amount", "isfraud", "true AS archived"
    )
    checks = {
        "missed_fraud": "isfraud = 1 AND flagged IS NOT TRUE",
        "no_payment": "archived IS NULL",
        "logged_again": "n_log_rows > 1",
        "amount_differs": (
            "archived AND n_log_rows > 0"
            " AND NOT (lowest <=> amount AND highest <=> amount AND n_amounts IN (0, n_log_rows))"
        ),
    }
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return (
        log_stats.join(archive, "transaction_id", "full")
        .selectExpr(
            "transaction_id",
            f"explode(array({checks_sql})) AS problem",
            "coalesce(n_log_rows, 0) AS n_log_rows",
        )
        .where("problem IS NOT NULL")
    )


def _get_alerted_ids(log: DataFrame) -> DataFrame:
    return (
        log.where("is_predicted_fraud AND transaction_id IS NOT NULL")
        .select("transaction_id")
        .distinct()
    )


def alerted_payments(payments: DataFrame, log: DataFrame) -> DataFrame:
    """Return the payments referenced by a flagged log row, without duplicating them for repeated alerts."""
    return payments.join(_get_alerted_ids(log), "transaction_id", "left_semi")


def most_alerted_recipients(
    payments: DataFrame, log: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top recipients by alerted payments. Total payments are counted only for those recipients."""
    with_recipient = payments.where("namedest != ''")
    by_pair = alerted_payments(with_recipient, log).groupBy("namedest", "nameorig")
    pair_stats = by_pair.agg(
        F.expr("count(*) AS n"), F.sum(finite_or_null("amount")).alias("amounts")
    )
    recipient_stats = pair_stats.groupBy("namedest").agg(
        F.expr("sum(n) AS n_alerted"),
        F.expr("count(nameorig) AS n_senders"),
        total(F.col("amounts")).alias("alerted_amount"),
    )
    top_n = recipient_stats.orderBy(F.desc("n_alerted"), "namedest").limit(limit)
    payment_counts = (
        with_recipient.select("namedest")
        .join(F.broadcast(top_n), "namedest")
        .groupBy(*top_n.columns)
        .count()
    )
    return payment_counts.selectExpr(
        "row_number() OVER (ORDER BY n_alerted DESC, namedest) AS place",
        "namedest",
        "count AS n_payments",
        "n_alerted",
        "n_alerted / count AS alert_rate",
        "n_senders",
        "alerted_amount",
    )


def active_senders(
    payments: DataFrame, log: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Estimate total and alerted distinct senders per day and trailing window from daily HyperLogLog sketches."""
    alert_flags = _get_alerted_ids(log).withColumn("alerted", F.lit(True))
    enriched = payments.where("nameorig != ''").join(
        alert_flags, "transaction_id", "left"
    )
    daily_sketches = enriched.groupBy(utc_day("created_at").alias("own_day")).agg(
        F.expr("count(*) AS n"),
        F.expr(f"hll_sketch_agg(nameorig, {_SKETCH_BITS}) AS senders"),
        F.expr(
            f"hll_sketch_agg(if(alerted, nameorig, NULL), {_SKETCH_BITS}) AS alerted_senders"
        ),
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(array_distinct(array(1, {trailing_days}))) AS span_days"
    ).selectExpr("*", "explode(sequence(0, span_days - 1)) AS days_later")
    window_stats = exploded.groupBy(
        F.expr("date_add(own_day, days_later) AS day"), "span_days"
    ).agg(
        F.expr("sum(n) AS n_payments"),
        *[
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in ("senders", "alerted_senders")
        ],
        F.expr("min(days_later) = 0 AS has_payments"),
    )
    return window_stats.where("has_payments").drop("has_payments")
