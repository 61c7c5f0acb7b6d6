"""Detect duplicate and late-arriving data: retried payments and redelivered or delayed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROS_PER_SECOND
from tillwatch.operators.ordering import running_max, with_running_aggregates
from tillwatch.schema import PAYMENT_COLUMNS
from tillwatch.workspace import stage_to_parquet

RETRY_SECONDS = 60


def find_retries(payments: DataFrame, within_seconds: int = RETRY_SECONDS) -> DataFrame:
    """Return payments that duplicate all eleven fields of a payment at most ``within_seconds`` earlier.

    Each retry includes the IDs of the previous attempt and of the original payment in its retry chain.
    """
    hashed_df = payments.selectExpr(
        "transaction_id",
        "unix_micros(created_at) AS micros",
        f"struct({', '.join(PAYMENT_COLUMNS)}) AS content",
    ).withColumn("fingerprint", F.xxhash64("content"))
    # Nearly all payments are unique, so filter to duplicate fingerprints before comparing the full content.
    duplicate_fingerprints = stage_to_parquet(
        hashed_df.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    candidates = stage_to_parquet(
        hashed_df.join(duplicate_fingerprints, "fingerprint", "left_semi")
    )

    group_keys = ["fingerprint", "content"]
    order = ["micros", "transaction_id"]
    sort_key = F.struct(*order)
    with_previous_df = with_running_aggregates(
        candidates,
        {"previous": running_max(sort_key)},
        order,
        group_keys,
        include_current=False,
    )
    is_retry = F.expr(
        f"coalesce(micros - previous.micros <= {within_seconds * MICROS_PER_SECOND}, false)"
    )
    with_original_df = with_running_aggregates(
        with_previous_df,
        {"original": running_max(F.when(~is_retry, sort_key))},
        order,
        group_keys,
    )
    return with_original_df.where(is_retry).selectExpr(
        "transaction_id",
        "previous.transaction_id AS previous_id",
        "original.transaction_id AS original_id",
        "micros - previous.micros AS gap_micros",
    )


def lateness_by_shard(messages: DataFrame) -> DataFrame:
    """Summarize redeliveries and lateness per topic shard, measured against the running maximum of ``sent_at``."""
    delivery_counts = messages.groupBy(
        "topic_shard", "message_id", F.unix_micros("sent_at").alias("sent")
    ).count()
    high_watermark_df = with_running_aggregates(
        delivery_counts,
        {"latest": running_max(F.col("sent"))},
        ["message_id"],
        ["topic_shard"],
    )
    return high_watermark_df.groupBy("topic_shard").agg(
        F.expr("count(*) AS n_messages"),
        F.expr("sum(count - 1) AS n_redelivered"),
        F.expr(f"count_if(latest - sent > {60 * MICROS_PER_SECOND}) AS n_over_minute"),
        F.expr(f"count_if(latest - sent > {3600 * MICROS_PER_SECOND}) AS n_over_hour"),
        F.expr("max(latest - sent) AS max_late_micros"),
    )
