"""The append-only alert log and its file-based implementation. Each log supports one writer at a time."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.log_rows import stamp_write_time, with_log_ids, with_message_id
from tillwatch.schema import ALERT_LOG_SCHEMA, STORED_LOG_SCHEMA, column_names
from tillwatch.sources.batches import BatchTable, write_by_day
from tillwatch.sources.files import SharedPath

LOG_COLUMNS = column_names(ALERT_LOG_SCHEMA)
STORED_COLUMNS = column_names(STORED_LOG_SCHEMA)

# Columns that are missing or named differently in legacy schemas.
_OPTIONAL_COLUMNS = {"transaction_id", "model_version", "message_id"}
_LEGACY_COLUMN_NAMES = {"processed_at": "created_at"}


class UnknownSchemaError(ValueError):
    """Raised when an existing table does not match any current or legacy alert log schema."""


def resolve_source_columns(existing_columns: Iterable[str]) -> dict[str, str | None]:
    """Map each stored column to its source in ``existing_columns``, or to None if it is missing."""
    names = [name.lower() for name in existing_columns]
    source_columns = {_LEGACY_COLUMN_NAMES.get(name, name): name for name in names}
    if len(source_columns) < len(
        names
    ) or source_columns.keys() | _OPTIONAL_COLUMNS != set(STORED_COLUMNS):
        raise UnknownSchemaError(
            f"No alert log has the columns {', '.join(names)}. The table was left unchanged."
        )
    return {name: source_columns.get(name) for name in STORED_COLUMNS}


class AlertLog(ABC):
    """Base class for alert logs. Opening a log creates it if missing and migrates any legacy schema."""

    def append(self, df: DataFrame, key: str, size: int | None = None) -> None:
        """Append one batch atomically. Empty batches and already committed keys are skipped.

        Rows get the next IDs in ``transaction_id`` order and share one write timestamp. If the row count is
        already known, pass it as ``size`` to avoid recomputing it.
        """
        if not self.holds(key):
            numbered_df, row_count = with_log_ids(df, self.highest_id(), size)
            if row_count:
                self._commit(
                    with_message_id(stamp_write_time(numbered_df)).selectExpr(
                        *STORED_COLUMNS
                    ),
                    key,
                )

    def read(self) -> DataFrame:
        """Return all log rows."""
        return self.read_stored().selectExpr(*LOG_COLUMNS)

    @abstractmethod
    def read_stored(self) -> DataFrame:
        """Return all log rows, including each row's source ``message_id``."""

    @abstractmethod
    def holds(self, key: str) -> bool:
        """Return True if a batch with this key has been appended."""

    @abstractmethod
    def highest_id(self) -> int:
        """Return the highest ID in the log, or 0 if it is empty."""

    @abstractmethod
    def _commit(self, df: DataFrame, key: str) -> None:
        """Write the prepared rows and their batch key atomically."""


class FolderAlertLog(AlertLog):
    """A Parquet-backed alert log. Each generation is a ``base`` table plus the batches appended since.

    A rewrite publishes the next generation and leaves earlier ones untouched, so concurrent readers are
    unaffected and a failed rewrite changes nothing.
    """

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._root = SharedPath(spark, path)
        if self._root.last_name("generation-*") is None:
            self._take_over()

    def _take_over(self) -> None:
        """Initialize the first generation from any plain Parquet table at the root, leaving its files in place."""
        if not (self._root.last_name("*.parquet") or self._root.last_name("*=*")):
            (self._folder(0) / "base").make_folder()
            return
        legacy_df = self._spark.read.parquet(str(self._root), mergeSchema=True)
        column_pairs = zip(
            resolve_source_columns(legacy_df.columns).values(),
            StructType.fromDDL(STORED_LOG_SCHEMA),
        )
        migrated_df = legacy_df.select(
            *[
                F.expr(source or "NULL").cast(target.dataType).alias(target.name)
                for source, target in column_pairs
            ]
        )
        with self._root.draft() as staging_path:
            migrated_df.write.parquet(str(staging_path / "base"))
            staging_path.publish_as(self._folder(0))

    def _current(self) -> int:
        return int(self._root.last_name("generation-*").removeprefix("generation-"))

    def _folder(self, generation: int) -> SharedPath:
        return self._root / f"generation-{generation:06d}"

    def _appends(self, generation: int) -> BatchTable:
        return BatchTable(
            self._spark, self._folder(generation) / "appends", STORED_LOG_SCHEMA
        )

    def _base(
        self, generation: int, schema: StructType | str = STORED_LOG_SCHEMA
    ) -> DataFrame:
        return (
            self._spark.read.schema(schema)
            .parquet(f"{self._folder(generation)}/base")
            .drop("day")
        )

    def read_stored(self) -> DataFrame:
        generation = self._current()
        return self._base(generation).unionByName(self._appends(generation).read())

    def holds(self, key: str) -> bool:
        existing_generations = (
            generation
            for generation in range(self._current(), -1, -1)
            if self._folder(generation).exists()
        )
        return any(
            self._appends(generation).holds(key) for generation in existing_generations
        )

    def highest_id(self) -> int:
        generation = self._current()
        latest_batch = self._appends(generation).read_last_batch()
        max_id_row = (
            (self._base(generation) if latest_batch is None else latest_batch)
            .select("id")
            .orderBy(F.desc("id"))
            .first()
        )
        return max_id_row.id if max_id_row else 0

    def _commit(self, df: DataFrame, key: str) -> None:
        self._appends(self._current()).append(df, key)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], by_day: bool = False
    ) -> DataFrame:
        """Replace the stored rows with the result of ``transform`` and return the new log with any extra columns."""
        generation = self._current()
        n_batches = self._appends(generation).n_batches()
        transformed_df = transform(self.read_stored())
        with self._root.draft() as staging_path:
            if by_day:
                write_by_day(transformed_df, "created_at", staging_path / "base")
            else:
                transformed_df.write.parquet(str(staging_path / "base"))
            if self._appends(generation).n_batches() != n_batches:
                raise RuntimeError(
                    "The rewrite would lose alerts that were appended meanwhile. Pause their writer."
                )
            staging_path.publish_as(self._folder(generation + 1))
        return self._base(generation + 1, transformed_df.schema).drop("message_id")
