"""Tests that global row numbers, running aggregates and ranks match a plain sort regardless of data skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, largest_task_share
from tillwatch.operators.ordering import (
    split_by_id_range,
    assign_row_numbers,
    running_max,
    running_sum,
    values_at_ranks,
    with_running_aggregates,
)
from tillwatch.operators.skew import HotKeys
from tillwatch.workspace import create_small_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_are_consecutive_in_sort_order(spark):
    numbered_df, row_count = assign_row_numbers(
        spark.range(1000).selectExpr("hash(id) % 50 AS key"),
        ["key"],
        "place",
        2**40,
        has_ties=True,
    )
    sorted_rows = sorted(numbered_df.collect(), key=lambda row: row.place)
    assert row_count == 1000
    assert [row.place for row in sorted_rows] == list(range(2**40, 2**40 + 1000))
    assert [row.key for row in sorted_rows] == sorted(row.key for row in sorted_rows)


def test_tied_rows_are_distributed_across_partitions(spark):
    tied_df = spark.range(4000, numPartitions=1).selectExpr("id * 0 AS key")
    numbered_df = assign_row_numbers(tied_df, ["key"], "place", has_ties=True).rows
    assert (
        max(
            row["count"]
            for row in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 1000
    )
    assert numbered_df.select("place").distinct().count() == 4000


def test_assign_row_numbers_handles_empty_input(spark):
    numbered_df, row_count = assign_row_numbers(spark.range(0), ["id"], "place")
    assert (numbered_df.count(), row_count) == (0, 0)


@pytest.mark.parametrize("groups", [[], ["team"]])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_functions(spark, groups, include_current):
    df = spark.range(900).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN double('NaN') WHEN 1 THEN NULL ELSE id % 37 END AS team",
        "if(id % 5 = 0 OR id < 400, NULL, hash(id) % 100) AS value",
    )
    aggregates = {
        "sum": running_sum(F.col("value")),
        "max": running_max(F.col("value")),
    }
    window = (
        Window.partitionBy(*groups)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    expected = df.select("*", F.sum("value").over(window), F.max("value").over(window))
    assert_same_rows(
        with_running_aggregates(df, aggregates, ["id"], groups, include_current),
        expected,
    )


@pytest.mark.parametrize("size", [1, 7, 60_000])
def test_values_at_ranks_are_exact(spark, size):
    rng = random.Random(size)
    values = [
        rng.choice([0.25, rng.expovariate(1), -rng.random()]) for _ in range(size)
    ]
    ranks = [1, size, *(rng.randint(1, size) for _ in range(8))]
    actual = values_at_ranks(
        create_small_dataframe(spark, zip(values), "score double"), "score", ranks, size
    )
    assert actual == {rank: sorted(values)[rank - 1] for rank in ranks}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_distributes_hot_key_and_matches_plain_join(spark, how):
    skewed_df = spark.range(30_000, numPartitions=40).selectExpr(
        "id", "if(id % 9 > 1, 7, nullif(id % 99, 0)) AS key"
    )
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (7L, 'a'), (7L, 'b'), (9L, 'c'), (NULL, 'd') AS other(key, value)"
    )
    hot_keys = HotKeys(skewed_df.groupBy("key").count(), "key")
    assert_same_rows(
        hot_keys.join(skewed_df, lookup_df, how), skewed_df.join(lookup_df, "key", how)
    )
    assert (
        largest_task_share(spark, lambda: hot_keys.join(skewed_df, lookup_df, how))
        < 0.5
    )


def test_split_by_id_range_balances_distinct_ids_despite_skew(spark):
    ids = spark.range(3000).selectExpr("if(id = 0, 1000000000, least(id, 1499)) AS id")
    assert [part.distinct().count() for part in split_by_id_range(ids, "id", 3)] == [
        500
    ] * 3
