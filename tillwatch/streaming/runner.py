"""Run streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.batches import BatchTable
from tillwatch.sources.files import SharedPath
from tillwatch.workspace import (
    create_scratch_folder,
    session_settings,
    short_lived_staging,
)

DEFAULT_INTERVAL = "2 seconds"
# Use RocksDB because deduplication state never expires and can grow too large for the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


class Runner(NamedTuple):
    """Checkpoint location and trigger interval for a streaming query.

    Without an interval, the query processes all available data and then stops (``availableNow``).
    """

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL

    def start(
        self,
        stream_df: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_fn`` with each micro-batch and a batch key that is stable across replays.

        An exception in ``write_fn`` fails the batch. The key includes the query ID stored in the checkpoint,
        because batch IDs reset with every new checkpoint. ``STATE_SETTINGS`` are applied as defaults
        unless the session overrides them.
        """
        metadata_path = SharedPath(stream_df.sparkSession, self.checkpoint) / "metadata"
        get_query_id = cache(
            lambda: json.loads(metadata_path.read_text())["id"].replace("-", "")
        )
        scratch_dir = create_scratch_folder(stream_df.sparkSession)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_staging(scratch_dir):
                write_fn(batch_df, f"{get_query_id()}-{batch_id}")

        writer = stream_df.writeStream.foreachBatch(write_batch)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            writer.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so the overrides can be reverted as soon as it has started.
        with _start_lock:
            state_settings = {
                key: stream_df.sparkSession.conf.get(key, value)
                for key, value in STATE_SETTINGS.items()
            }
            with session_settings(stream_df.sparkSession, state_settings):
                return writer.start()


class Metric(NamedTuple):
    """A streaming aggregation, its key columns, and an optional function that builds a report from its records."""

    aggregate: DataFrame
    keys: Sequence[str]
    report: Callable[[DataFrame], DataFrame] | None = None


class LiveTable:
    """A streaming metric materialized as a merge-on-read table.

    Each micro-batch writes only its upserted records. The table is compacted periodically, which bounds
    the number of batches a reader has to merge.
    """

    def __init__(self, metric: Metric, path: object, consolidate_every: int = 500):
        self._metric = metric
        self._consolidate_every = consolidate_every
        schema = ", ".join(
            f"{name} {sql_type}" for name, sql_type in metric.aggregate.dtypes
        )
        self._changes = BatchTable(metric.aggregate.sparkSession, path, schema)

    def start(self, runner: Runner) -> StreamingQuery:
        """Start the streaming query that updates the table."""
        return runner.start(self._metric.aggregate, self._write, mode="update")

    def _write(self, changes_df: DataFrame, batch_key: str) -> None:
        if self._changes.holds(batch_key):
            # The replayed batch is already stored, but it must still be evaluated for Spark to update its state store.
            changes_df.write.format("noop").mode("append").save()
        else:
            self._changes.append(changes_df, batch_key)
        if (self._changes.n_batches() + 1) % self._consolidate_every == 0:
            self._changes.consolidate(self._metric.keys)

    def read(self) -> DataFrame:
        """Return the latest record for each key, applying the metric's report function if it has one."""
        latest_df = self._changes.read_current(self._metric.keys)
        return self._metric.report(latest_df) if self._metric.report else latest_df
