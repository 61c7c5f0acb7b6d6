"""Paths on the cluster's file system, accessed through the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore.
_STAGING_DIR = "_drafts"
_PATH_CLASS = "org.apache.hadoop.fs.Path"
_PARQUET_READER_CLASS = "org.apache.parquet.hadoop.ParquetFileReader"


class SharedPath:
    """A file or directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, _PATH_CLASS)(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, for readers without the session's defaults."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return True if a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return True if this path is a file."""
        return self._system.isFile(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory matching a glob pattern, or None."""
        matches = self._system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def has_parquet_rows(self) -> bool:
        """Return True if Spark wrote any rows here. Only the first part file can be empty, so one footer suffices."""
        last_part_file = self.last_name("part-*")
        if last_part_file is None:
            return self.last_name("*=*") is not None
        reader_class = getattr(self._spark._jvm, _PARQUET_READER_CLASS)
        with closing(
            reader_class.open(self._system.getConf(), (self / last_part_file)._path)
        ) as reader:
            return reader.getRecordCount() > 0

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. An existing file is never overwritten."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def draft(self) -> Iterator[SharedPath]:
        """Yield a new hidden staging path in this directory, deleted on exit unless it has been published."""
        staging_path = self / f"{_STAGING_DIR}/{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._system.delete(staging_path._path, True)

    def publish_as(self, target: SharedPath) -> None:
        """Publish staged output atomically by renaming it. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}.")


class TemporaryFolder(SharedPath):
    """A uniquely named directory, created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: object):
        super().__init__(
            spark, f"{str(parent).rstrip('/')}/tillwatch-{uuid.uuid4().hex}"
        )
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
