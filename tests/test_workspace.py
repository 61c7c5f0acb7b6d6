"""Tests that iterative staging retains only the tables that are still needed."""

import pytest

from tillwatch.sources.files import SharedPath
from tillwatch.workspace import IterativeStaging, stage_to_parquet


def is_stored(table):
    return SharedPath(table.sparkSession, table.inputFiles()[0]).exists()


def test_retains_only_input_and_last_iteration(spark):
    staged_dfs = [stage_to_parquet(spark.range(1))]
    staging = IterativeStaging(spark)
    for _ in range(3):
        with staging.next():
            staged_dfs.append(
                stage_to_parquet(staged_dfs[-1].selectExpr("id + 1 AS id"))
            )
    assert list(map(is_stored, staged_dfs)) == [True, False, False, True]
    assert staged_dfs[-1].collect() == [(3,)]


def test_failed_iteration_preserves_previous_output(spark):
    staging = IterativeStaging(spark)
    with staging.next():
        staged_df = stage_to_parquet(spark.range(1))
    with pytest.raises(RuntimeError), staging.next():
        raise RuntimeError
    assert is_stored(staged_df)
