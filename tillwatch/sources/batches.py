"""Parquet tables with atomic, idempotent batch appends."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_day
from tillwatch.schema import column_names
from tillwatch.sources.files import SharedPath

BATCHES_PER_VOLUME = 1000

_KEY_FILE = "_key"
_COMPACTED_PREFIX = "consolidated-"


def write_by_day(df: DataFrame, time_column: str, path: SharedPath) -> None:
    """Write Parquet partitioned by UTC day. Rebalancing gives a small partition one file and splits a large one."""
    df.withColumn("day", utc_day(time_column)).hint(
        "rebalance", "day"
    ).write.partitionBy("day").parquet(str(path))


class BatchTable:
    """A single-writer table of batches numbered from 1, stored in ``volume=<n>/batch=<n>`` partitions.

    Each batch is written to a hidden staging path with its caller-supplied idempotency key, then renamed. Readers
    never see a partial batch, and existing keys are skipped. The key of every batch except the latest also has a
    marker in ``_keys``, so an append needs no listing of existing batches and its cost does not grow with their count.
    """

    def __init__(
        self, spark: SparkSession, path: object, schema: str, day_of: str | None = None
    ):
        self.spark = spark
        self.root = SharedPath(spark, path)
        self.columns = column_names(schema)
        self._day_of = day_of
        self._stored_schema = f"{schema}, volume bigint, batch bigint" + (
            ", day date" if day_of else ""
        )
        self._n_seen = 0
        self.root.make_folder()

    def _volume(self, batch_id: int) -> SharedPath:
        return self.root / f"volume={batch_id // BATCHES_PER_VOLUME}"

    def _folder(self, batch_id: int) -> SharedPath:
        return self._volume(batch_id) / f"batch={batch_id}"

    def _key_of(self, batch_id: int) -> str:
        return (self._folder(batch_id) / _KEY_FILE).read_text()

    def _marker(self, key: str) -> SharedPath:
        return self.root / f"_keys/key-{key}"

    def n_batches(self) -> int:
        """Return the number of committed batches, using exponential search from the last known count."""
        stride = 1
        while self._folder(self._n_seen + stride).exists():
            self._n_seen += stride
            stride *= 2
        candidate_ids = range(self._n_seen + 1, self._n_seen + stride)
        self._n_seen += bisect_left(
            candidate_ids,
            True,
            key=lambda batch_id: not self._folder(batch_id).exists(),
        )
        return self._n_seen

    def holds(self, key: str) -> bool:
        """Return True if a batch with this key has been committed."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", key):
            raise ValueError(
                f"A batch key is made of letters, digits, '.', '-' and '_', unlike {key!r}."
            )
        last_batch_id = self.n_batches()
        return last_batch_id > 0 and (
            self._key_of(last_batch_id) == key or self._marker(key).exists()
        )

    def append(self, df: DataFrame, key: str) -> None:
        """Append ``df`` as one batch, unless it is empty or the key is already committed."""
        if self.holds(key):
            return
        df = df.selectExpr(*self.columns)
        last_batch_id = self.n_batches()
        if last_batch_id:
            self._marker(self._key_of(last_batch_id)).make_folder()
        with self.root.draft() as staging_path:
            if self._day_of:
                write_by_day(df, self._day_of, staging_path)
            else:
                df.write.parquet(str(staging_path))
            if staging_path.has_parquet_rows():
                (staging_path / _KEY_FILE).write_text(key)
                self._volume(last_batch_id + 1).make_folder()
                staging_path.publish_as(self._folder(last_batch_id + 1))

    def _scan(self, path: SharedPath) -> DataFrame:
        return (
            self.spark.read.schema(self._stored_schema)
            .parquet(str(path))
            .drop("volume")
        )

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self._scan(self.root).drop("batch")

    def read_last_batch(self) -> DataFrame | None:
        """Return the latest batch, or None if the table is empty."""
        last_batch_id = self.n_batches()
        return (
            self._scan(self._folder(last_batch_id)).drop("batch")
            if last_batch_id
            else None
        )

    def read_batch(self, key: str) -> DataFrame | None:
        """Return the batch with this key, or None if absent. Intended for recent keys, as it searches newest first."""
        if not self.holds(key):
            return None
        batch_id = next(
            batch_id
            for batch_id in range(self.n_batches(), 0, -1)
            if self._key_of(batch_id) == key
        )
        return self._scan(self._folder(batch_id)).drop("batch")

    def read_current(self, key_columns: Sequence[str]) -> DataFrame:
        """Return the latest record for each key, for a table whose batches contain upserts."""
        batch_ids_desc = range(self.n_batches(), 1, -1)
        if not batch_ids_desc:
            return self.read()
        start_batch_id = next(
            (
                batch_id
                for batch_id in batch_ids_desc
                if self._key_of(batch_id).startswith(_COMPACTED_PREFIX)
            ),
            1,
        )
        value_struct = F.struct(
            *[name for name in self.columns if name not in key_columns]
        )
        batches_df = self._scan(self.root).where(F.col("batch") >= start_batch_id)
        latest_df = batches_df.groupBy(*key_columns).agg(
            F.max_by(value_struct, "batch").alias("record")
        )
        return latest_df.select(*key_columns, "record.*").selectExpr(*self.columns)

    def consolidate(self, key_columns: Sequence[str]) -> None:
        """Compact all current records into one batch, so that ``read_current`` can skip earlier batches."""
        self.append(
            self.read_current(key_columns), f"{_COMPACTED_PREFIX}{self.n_batches()}"
        )

    def stream(self, after: int = 0, **options: object) -> DataFrame:
        """Read the table as a stream, skipping the first ``after`` batches."""
        stream_df = (
            self.spark.readStream.schema(self._stored_schema)
            .options(**options)
            .parquet(str(self.root))
        )
        return (stream_df.where(F.col("batch") > after) if after else stream_df).drop(
            "volume", "batch"
        )
