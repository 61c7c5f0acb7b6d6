"""Live monitoring of the predictions topic."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.ordering import split_by_id_range
from tillwatch.operators.series import continue_series, monitor_points
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.topics import Topic
from tillwatch.streaming.runner import Runner

IDLE_SECONDS = 10
_POLL_SECONDS = 0.1


def start_series(
    predictions: DataFrame, series_table: BatchTable, runner: Runner
) -> StreamingQuery:
    """Append to the score series from a stream that delivers predictions in ``message_id`` order.

    The sequence number and latest alert ID are read from the table's last batch, so they stay consistent
    with the table after a restart.
    """

    def write_batch(points_df: DataFrame, batch_key: str) -> None:
        last_batch_df = series_table.read_last_batch()
        previous_state = (
            (0, None)
            if last_batch_df is None
            else last_batch_df.selectExpr(
                "max(seq)", "max_by(latest_alert_id, seq)"
            ).first()
        )
        series_table.append(continue_series(points_df, *previous_state), batch_key)

    return runner.start(monitor_points(predictions), write_batch)


def replay_series(
    capture_df: DataFrame,
    topic: Topic,
    series_table: BatchTable,
    checkpoint: str,
    n_batches: int,
) -> None:
    """Build the score series from captured messages whose files may be in any order.

    Messages are republished one ID range at a time to ``topic``, which must have no per-trigger limit. Each range
    becomes a separate micro-batch, so only that range is reprocessed after a failure.
    """
    query = start_series(topic.stream(), series_table, Runner(checkpoint, "0 seconds"))
    try:
        for batch_index, batch_df in enumerate(
            split_by_id_range(capture_df, "message_id", n_batches)
        ):
            topic.relay(batch_df, f"stretch-{batch_index}")
            query.processAllAvailable()
    finally:
        query.stop()


def _wait_until_idle(query: StreamingQuery, idle_seconds: float) -> None:
    """Block until the query terminates or is idle for ``idle_seconds``. A batch in progress counts as activity."""
    last_active_at = time.monotonic()
    last_batch_id = None
    while (
        time.monotonic() - last_active_at < idle_seconds
        and not query.awaitTermination(_POLL_SECONDS)
    ):
        progress = query.lastProgress
        batch_id = (
            progress["batchId"]
            if progress and progress["numInputRows"]
            else last_batch_id
        )
        if batch_id != last_batch_id or query.status["isDataAvailable"]:
            last_active_at = time.monotonic()
            last_batch_id = batch_id


def tail(
    topic: Topic,
    series_table: BatchTable,
    runner: Runner,
    idle_seconds: float = IDLE_SECONDS,
    attached: Callable[[], None] | None = None,
) -> None:
    """Append only new messages to the series until the topic is idle. ``attached`` is called once the query starts."""
    query = start_series(topic.follow(runner.checkpoint), series_table, runner)
    try:
        if attached:
            attached()
        _wait_until_idle(query, idle_seconds)
    finally:
        query.stop()
