"""Helpers for comparing results against DuckDB, ignoring row order and allowing for floating-point error."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.tables import TABLE_SCHEMAS, table_path
from tillwatch.workspace import session_settings


def run_sql(query: str, data_dir: object) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def _to_nested_tuples(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def to_tuples(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Convert rows to plain tuples, normalizing timestamps to UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return [_to_nested_tuples(row) for row in table]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, tuple))
    ]
    return exact_values, [f"{value:.5e}" for value in row if isinstance(value, float)]


def _values_match(found, expected) -> bool:
    if isinstance(found, tuple) and isinstance(expected, tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return type(found) is type(expected) and found == expected


def assert_same_rows(
    found: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    found, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (found, expected)
    )
    differences = [pair for pair in zip(found, expected) if not _values_match(*pair)]
    assert (
        not differences
    ), f"{len(differences)} rows differ, the first being {differences[0]}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(found: DataFrame, query: str, data_dir: object) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_sql(query, data_dir)
    assert found.columns == expected.column_names
    assert_same_rows(found, expected)


def get_partition_filters(df: DataFrame) -> str:
    """Extract the partition pruning filters from the query plan."""
    return " ".join(
        re.findall(
            r"PartitionFilters: \[(.+?), PushedFilters",
            df._jdf.queryExecution().toString(),
        )
    )


def largest_task_share(
    spark: SparkSession, build_join: Callable[[], DataFrame]
) -> float:
    """Return the fraction of a join's output rows in its largest partition, with broadcast joins and AQE disabled."""
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_ids = (
            build_join().selectExpr("*", "spark_partition_id() AS task").toPandas().task
        )
    return partition_ids.value_counts(normalize=True).max()
