"""Transformations that build, upsert and deduplicate alert log rows."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.model.detector import Detector
from tillwatch.operators.features import scorable
from tillwatch.operators.ordering import NumberedRows, assign_row_numbers
from tillwatch.operators.scoring import (
    model_attribute,
    model_index_as_of,
    score,
    with_model_version,
)
from tillwatch.workspace import stage_to_parquet

_SMALL_BATCH_ROWS = 5_000


def to_log_rows(scored: DataFrame, link: str = "transaction_id") -> DataFrame:
    """Project predictions to the log columns, using ``link`` as ``transaction_id`` and keeping any ``message_id``."""
    prediction_cols = [
        "amount",
        "anomaly_score",
        "is_fraud_prediction AS is_predicted_fraud",
        "model_version",
    ]
    return scored.selectExpr(
        f"{link} AS transaction_id",
        *prediction_cols,
        *{"message_id"}.intersection(scored.columns),
    )


def with_message_id(df: DataFrame) -> DataFrame:
    """Add a null ``message_id`` if the column is missing, as it is for rows not sourced from messages."""
    return (
        df
        if "message_id" in df.columns
        else df.selectExpr("*", "bigint(NULL) AS message_id")
    )


def with_log_ids(df: DataFrame, after: int, size: int | None = None) -> NumberedRows:
    """Assign sequential ``id`` values starting at ``after + 1``, in ``transaction_id`` order.

    Streaming batches have few alerts and need low latency, so a known small ``size`` uses a single-partition sort.
    """
    if size is not None and size <= _SMALL_BATCH_ROWS:
        sorted_df = df.repartition(1).sortWithinPartitions("transaction_id")
        return NumberedRows(
            sorted_df.withColumn(
                "id", F.expr(f"monotonically_increasing_id() + {after + 1}")
            ),
            size,
        )
    return assign_row_numbers(
        df, ["transaction_id"], "id", start=after + 1, has_ties=True
    )


def stamp_write_time(df: DataFrame) -> DataFrame:
    """Set ``created_at`` to the time of this call, as a literal that is stable across rows and task retries."""
    return df.withColumn(
        "created_at", F.timestamp_micros(F.lit(time.time_ns() // 1000))
    )


def with_linked_row(log: DataFrame, lookup_df: DataFrame, output_col: str) -> DataFrame:
    """Left join ``lookup_df`` on ``transaction_id``, adding the match as the struct ``output_col``, or null.

    Many log rows have a null ``transaction_id``. Their join key falls back to ``id`` to avoid skew.
    """
    keyed_lookup = lookup_df.select(
        F.col("transaction_id").alias("_link"), F.struct("*").alias(output_col)
    )
    join_condition = F.expr(
        "coalesce(transaction_id, id) = _link AND transaction_id IS NOT NULL"
    )
    return log.join(keyed_lookup, join_condition, "left").drop("_link")


def upsert_predictions(
    log: DataFrame, max_id: int, payments: DataFrame, model: Detector
) -> DataFrame:
    """Rescore the payments and return the upserted log, with each row's ``action`` and ``earlier_id``.

    Rows that match a scorable payment are 'updated', all others 'kept', and new alerts 'inserted'. On both sides the
    join key is ``message_id`` for rows sourced from messages and ``transaction_id`` otherwise. The two kinds of id
    never match each other, even when their values are equal.
    """

    def with_join_key(df: DataFrame, fallback_sql: str = "NULL") -> DataFrame:
        kind_sql = "CASE WHEN message_id IS NOT NULL THEN 'message' WHEN transaction_id IS NOT NULL THEN 'payment' END"
        key_sql = f"struct(coalesce({kind_sql}, 'none') AS kind, coalesce(message_id, transaction_id, {fallback_sql}) AS number)"
        return with_message_id(df).withColumn("link", F.expr(key_sql))

    predictions = stage_to_parquet(
        with_join_key(
            to_log_rows(
                with_model_version(score(scorable(payments), model), model.version)
            )
        )
    )
    # Rows with neither key fall back to their own id to avoid skew.
    log = with_join_key(log, fallback_sql="id")
    update_cols = ("anomaly_score", "is_predicted_fraud", "model_version")
    existing = log.join(
        predictions.select("link", F.struct(*update_cols).alias("verdict")),
        "link",
        "left",
    ).selectExpr(
        "id",
        "id AS earlier_id",
        "transaction_id",
        "amount",
        *[
            f"if(verdict IS NULL, {name}, verdict.{name}) AS {name}"
            for name in update_cols
        ],
        "created_at",
        "message_id",
        "if(verdict IS NULL, 'kept', 'updated') AS action",
    )
    existing_keys = log.where("link.kind != 'none'").select("link").distinct()
    new_alerts = (
        predictions.where("is_predicted_fraud")
        .join(existing_keys, "link", "left_anti")
        .drop("link")
    )
    inserted = stamp_write_time(with_log_ids(new_alerts, max_id).rows).withColumn(
        "action", F.lit("inserted")
    )
    return existing.unionByName(inserted, allowMissingColumns=True)


def without_replays(log: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``id``, keeping the lowest ``id`` and the group size as ``n_copies``."""
    dedup_cols = [name for name in log.columns if name != "id"]
    deduplicated = log.groupBy(*dedup_cols).agg(
        F.expr("min(id) AS id"), F.expr("count(*) AS n_copies")
    )
    return deduplicated.select(*log.columns, "n_copies")


def with_inferred_versions(log: DataFrame, models: Sequence[Detector]) -> DataFrame:
    """Backfill ``model_version`` from the model active at ``created_at``, and record its source in ``origin``."""
    active_version = model_attribute(
        [model.version for model in models],
        "string",
        model_index_as_of(models, "created_at"),
    )
    logged_version = F.expr("nullif(model_version, '')")
    origin = (
        F.when(logged_version.isNotNull(), "logged")
        .when(active_version.isNotNull(), "inferred")
        .otherwise("unknown")
    )
    return log.withColumns(
        {"model_version": F.coalesce(logged_version, active_version), "origin": origin}
    )
