"""Helpers for staging intermediate results that survive executor loss, and for handling small tables on the driver."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from tillwatch.schema import column_names
from tillwatch.sources.files import SharedPath, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_ROWS_PER_TASK = 1_000_000
_staging_area: ContextVar[SharedPath | None] = ContextVar("staging_area", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it if needed. Only local mode may default to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(
            configured_dir
            or str(TemporaryFolder(spark, f"file:{tempfile.gettempdir()}"))
        )
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Create a temporary directory on shared storage that is removed when the application exits."""
    return TemporaryFolder(spark, _get_shared_root(spark))


def snapshot(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` eagerly to truncate its lineage, preserving its partitioning."""
    _get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def stage_to_parquet(
    frame: DataFrame, folders: Sequence[str] = (), **options: object
) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, partitioned by the ``folders`` columns for partition pruning.

    Unlike ``snapshot``, this supports column pruning and gives the planner accurate size statistics,
    so the result is broadcast in a join only if it is actually small.
    """
    spark = frame.sparkSession
    path = f"{_staging_area.get() or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.options(**options).parquet(path, partitionBy=list(folders) or None)
    return spark.read.schema(frame.schema).parquet(path)


def make_stager_for(reference_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a ``stage_to_parquet`` wrapper for narrow results with about as many rows as the stored ``reference_df``.

    Results are coalesced first, because the session's partition count is tuned for its largest tables and would
    produce many tiny tasks and small files.
    """
    n_partitions = max(
        reference_df.count() // _ROWS_PER_TASK,
        reference_df.sparkSession.sparkContext.defaultParallelism,
    )
    return lambda frame: stage_to_parquet(frame.coalesce(n_partitions))


@contextmanager
def _use_staging_area(area: SharedPath) -> Iterator[None]:
    token = _staging_area.set(area)
    try:
        yield
    finally:
        _staging_area.reset(token)


@contextmanager
def short_lived_staging(folder: SharedPath) -> Iterator[None]:
    """Delete the tables staged in this context on exit, so that they do not accumulate in a long-running stream."""
    with folder.draft() as area, _use_staging_area(area):
        yield


class IterativeStaging:
    """Staging for a loop in which each iteration reads only the tables staged by the previous one.

    When an iteration ends, the previous iteration's tables are deleted, so storage use stays bounded.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._last: TemporaryFolder | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration in a new staging directory, then delete the previous directory."""
        area = TemporaryFolder(
            self._spark, _staging_area.get() or _get_shared_root(self._spark)
        )
        with _use_staging_area(area):
            yield
        if self._last:
            self._last.discard()
        self._last = area


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within this context and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``frame`` to the driver, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the data lives in the JVM and reading it needs no Python worker."""
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(column_names(schema))
    }
    return spark.createDataFrame(pa.table(columns), schema)
