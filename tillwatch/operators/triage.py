"""Alert triage: each day's highest-scoring payments and their senders' prior activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null, total
from tillwatch.functions.times import MICROS_PER_DAY, period_and_offset, utc_day
from tillwatch.operators.ordering import running_sum, with_running_aggregates
from tillwatch.workspace import stage_to_parquet

QUEUE_LENGTH = 20


def daily_queue(scored: DataFrame, top_n: int = QUEUE_LENGTH) -> DataFrame:
    """Return the top payments per UTC day by score rounded to six decimals, with their rank in ``place``.

    Spark applies the limit in each task before the shuffle, so shuffle size is bounded even on high-volume days.
    """
    with_rank_keys = scored.withColumns(
        {"day": utc_day("created_at"), "_coarse": F.expr("rint(anomaly_score * 1e6)")}
    )
    rank_window = Window.partitionBy("day").orderBy(F.desc("_coarse"), "transaction_id")
    return (
        with_rank_keys.withColumn("place", F.row_number().over(rank_window))
        .where(f"place <= {top_n}")
        .drop("_coarse")
    )


def sender_activity(scored: DataFrame, span_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Return each alert with its sender's payment count, alert count and total amount over the lookback window.

    Time is bucketed into periods of ``span_micros``, so the window covers the start of the alert's period and the
    end of the previous one. These are computed as forward and backward running totals. This avoids a range join
    between payments and alerts, needs no subtraction, and distributes high-volume senders across tasks.
    """
    payments = stage_to_parquet(
        scored.withColumn("amount", finite_or_null("amount")).selectExpr(
            "transaction_id",
            "nameorig",
            "amount",
            "is_fraud_prediction AS is_alert",
            "if(is_fraud_prediction, anomaly_score, NULL) AS anomaly_score",
            *period_and_offset("created_at", span_micros),
        )
    )
    alerts = payments.where("is_alert").withColumn(
        "direction", F.expr("explode(array(1, -1))")
    )
    lookbacks = alerts.withColumn("period", F.expr("period - int(direction < 0)"))
    partition_cols = ["nameorig", "period", "direction"]
    lookback_keys = stage_to_parquet(
        lookbacks.where("nameorig != ''").select(*partition_cols).distinct()
    )
    events = payments.join(lookback_keys, ["nameorig", "period"]).selectExpr(
        *partition_cols,
        "2 * offset * direction AS position",
        "transaction_id",
        "1 AS payments",
        "int(is_alert) AS alerts",
        "amount",
    )
    # At equal offsets, an alert sorts before payments in the forward pass and after them in the backward pass.
    alert_markers = lookbacks.selectExpr(
        *partition_cols,
        "(2 * offset - 1) * direction AS position",
        "transaction_id",
        "anomaly_score",
    )
    timeline = events.unionByName(alert_markers, allowMissingColumns=True)

    source_cols = {
        "n_prior": "payments",
        "n_prior_alerts": "alerts",
        "prior_amount": "amount",
    }
    aggregates = {
        name: running_sum(F.col(source_col)) for name, source_col in source_cols.items()
    }
    running_totals = with_running_aggregates(
        timeline, aggregates, ["position", "transaction_id"], partition_cols
    )
    by_alert = running_totals.where("anomaly_score IS NOT NULL").groupBy(
        "transaction_id", "nameorig", "anomaly_score"
    )
    return by_alert.agg(*[total(F.col(name)).alias(name) for name in source_cols])
