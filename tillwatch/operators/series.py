"""Build the monitor's score series from the predictions topic, with one segment per chart."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.numbers import finite_or_null
from tillwatch.functions.text import format_amount, format_score
from tillwatch.operators.messages import decode
from tillwatch.operators.ordering import (
    ROW_BITS,
    assign_row_numbers,
    with_sort_positions,
)
from tillwatch.schema import get_fields_by_name
from tillwatch.workspace import cached, stage_to_parquet

POINTS_PER_CHART = 1000
SERIES_SCHEMA = (
    "seq bigint, segment bigint, message_id bigint, "
    "score double, flagged boolean, amount double, latest_alert_id bigint"
)


def monitor_points(predictions: DataFrame) -> DataFrame:
    """Extract ``score``, ``flagged`` and ``amount`` from each message, defaulting to 0, false and 0."""
    return decode(
        predictions,
        get_fields_by_name("anomaly_score", "is_fraud_prediction", "amount"),
    ).selectExpr(
        "message_id",
        "coalesce(anomaly_score, 0) AS score",
        "coalesce(is_fraud_prediction, false) AS flagged",
        "coalesce(amount, 0) AS amount",
    )


def _with_segment(points: DataFrame) -> DataFrame:
    return points.withColumn("segment", F.expr(f"(seq - 1) DIV {POINTS_PER_CHART}"))


def _forward_fill_latest_alert(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Forward-fill ``latest_alert_id`` within a sorted partition. A window function would add another shuffle."""
    latest_alert_id = pa.scalar(None, pa.int64())
    for batch in filter(len, batches):
        alert_ids = pc.fill_null_forward(
            pc.if_else(batch["flagged"], batch["message_id"], None)
        ).fill_null(latest_alert_id)
        latest_alert_id = alert_ids[-1]
        yield batch.append_column("latest_alert_id", alert_ids)


def continue_series(
    points: DataFrame, n_previous_points: int = 0, previous_alert_id: int | None = None
) -> DataFrame:
    """Add ``seq``, ``segment`` and ``latest_alert_id`` to the points, continuing an existing series.

    The points are shuffled once, into range partitions. Each partition's starting sequence number and
    preceding alert ID are applied afterwards.
    """
    with cached(points):
        sorted_df = with_sort_positions(points, ["message_id"], "seq", has_ties=True)
        filled_df = stage_to_parquet(
            sorted_df.mapInArrow(
                _forward_fill_latest_alert,
                f"{sorted_df.schema.toDDL()}, latest_alert_id bigint",
            )
        )
    partition_id = F.expr(f"int(shiftright(seq, {ROW_BITS}))")
    row_index = F.expr(f"seq % {2**ROW_BITS}")
    partition_stats = {
        row[0]: row[1:]
        for row in filled_df.groupBy(partition_id)
        .agg(F.count("*"), F.max("latest_alert_id"))
        .collect()
    }

    offsets = [n_previous_points + 1]
    preceding_alert_ids = [previous_alert_id]
    for n_rows, alert_id in (
        partition_stats.get(index, (0, None))
        for index in range(max(partition_stats, default=0))
    ):
        offsets.append(offsets[-1] + n_rows)
        preceding_alert_ids.append(
            preceding_alert_ids[-1] if alert_id is None else alert_id
        )
    offset, preceding_alert_id = (
        F.get(collection_literal(values, "array<bigint>"), partition_id)
        for values in (offsets, preceding_alert_ids)
    )
    updated_columns = {
        "latest_alert_id": F.coalesce("latest_alert_id", preceding_alert_id),
        "seq": offset + row_index,
    }
    return _with_segment(filled_df.withColumns(updated_columns))


def chart_summaries(points: DataFrame) -> DataFrame:
    """Segment the points into charts in arrival order and return one summary row per chart."""
    series_df = _with_segment(
        assign_row_numbers(
            stage_to_parquet(points), ["message_id"], "seq", has_ties=True
        ).rows
    )
    return series_df.groupBy("segment").agg(
        F.expr("count(*) AS n_messages"),
        F.expr("min(message_id) AS first_message_id"),
        F.expr("max(message_id) AS last_message_id"),
        F.expr("count_if(flagged) AS n_flagged"),
        F.avg(finite_or_null("score")).alias("mean_score"),
        F.max(finite_or_null("score")).alias("max_score"),
    )


def with_alert_text(alerts: DataFrame) -> DataFrame:
    """Add ``amount_text`` and ``score_text``, formatted for display in the monitor."""
    return alerts.withColumns(
        {
            "amount_text": format_amount("amount"),
            "score_text": format_score("anomaly_score"),
        }
    )
