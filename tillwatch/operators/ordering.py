"""Global row numbers, running aggregates and exact ranks without a single-partition sort.

All three range-partition the data, compute within each partition, and then apply offsets from the preceding
partitions. Skewed groups can span partitions, and with ``has_ties`` so can rows with equal sort keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.workspace import get_shuffle_partitions, stage_to_parquet

# monotonically_increasing_id stores the row index in this many low bits and the partition ID in the bits above.
ROW_BITS = 33
_SKETCH_ERROR = 1e-4


def _range_partition(df: DataFrame, order: Sequence[str], has_ties: bool) -> DataFrame:
    """Range-partition by ``order``. With ``has_ties``, rows with equal sort keys can span partitions."""
    if not has_ties:
        return df.repartitionByRange(*order)
    # Sort by every column first so the tie-breakers are deterministic across task retries.
    sorted_df = df.sortWithinPartitions(*dict.fromkeys([*order, *df.columns]))
    return (
        sorted_df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*order, "_tie")
        .drop("_tie")
    )


def with_sort_positions(
    df: DataFrame, order: Sequence[str], output_column: str, has_ties: bool = False
) -> DataFrame:
    """Sort the rows and add ``output_column``, with the row index in the low ``ROW_BITS`` and the partition ID above."""
    sorted_df = _range_partition(df, order, has_ties).sortWithinPartitions(*order)
    return sorted_df.withColumn(output_column, F.monotonically_increasing_id())


def split_by_id_range(df: DataFrame, id_column: str, n_splits: int) -> list[DataFrame]:
    """Split the rows into ``n_splits`` consecutive ID ranges with roughly equal numbers of distinct IDs."""
    probabilities = [index / n_splits for index in range(1, n_splits + 1)]
    min_id, upper_bounds = (
        df.select(id_column)
        .distinct()
        .agg(F.min(id_column), F.percentile_approx(id_column, probabilities))
        .first()
    )
    if min_id is None:
        return [df] * n_splits
    return [
        df.where(F.col(id_column).between(lower + 1, upper))
        for lower, upper in pairwise([min_id - 1, *upper_bounds])
    ]


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    size: int


def assign_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    output_column: str,
    start: int = 1,
    has_ties: bool = False,
) -> NumberedRows:
    """Add consecutive row numbers as ``output_column``, ordered by ``order`` and beginning at ``start``."""
    sorted_df = stage_to_parquet(
        with_sort_positions(df, order, output_column, has_ties)
    )
    partition_id = F.expr(f"int(shiftright({output_column}, {ROW_BITS}))")
    row_index = F.expr(f"{output_column} % {2**ROW_BITS}")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=start,
        )
    )
    numbered_df = sorted_df.withColumn(
        output_column,
        F.get(collection_literal(offsets, "array<bigint>"), partition_id) + row_index,
    )
    return NumberedRows(numbered_df, sum(partition_sizes.values()))


class RunningAggregate(NamedTuple):
    """A running aggregate: its input column, aggregate function and function for merging two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of ``value``."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value``."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order: Sequence[str],
    groups: Sequence[str] = (),
    include_current: bool = True,
    has_ties: bool = False,
) -> DataFrame:
    """Add running aggregates per group, equivalent to a window with an unbounded preceding row frame."""
    partition_window = Window.partitionBy("_range", *groups).orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    partial_df = stage_to_parquet(
        _range_partition(df, [*groups, *order], has_ties)
        .withColumn("_range", F.spark_partition_id())
        # The window needs explicit partitioning by range. Hash partitioning would put several ranges in one task.
        .repartitionById(get_shuffle_partitions(df), "_range")
        .select(
            "*",
            F.lead("_range").over(partition_window).isNull().alias("_last"),
            *[
                agg.aggregate(agg.value).over(running_window).alias(name)
                for name, agg in aggregates.items()
            ],
        )
    )

    partition_totals = partial_df.where("_last")
    if not include_current:
        partition_totals = partition_totals.withColumns(
            {
                name: agg.combine(F.col(name), agg.value)
                for name, agg in aggregates.items()
            }
        )
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = partition_totals.select(
        F.struct("_range", *groups).alias("_continues"),
        F.count("_range").over(preceding_window).alias("_earlier_ranges"),
        *[
            agg.aggregate(name).over(preceding_window).alias(f"_{name}")
            for name, agg in aggregates.items()
        ],
    ).where("_earlier_ranges > 0")

    # Safe to broadcast: at most one group spans each partition boundary, so there are fewer rows than partitions.
    joined_df = partial_df.join(
        F.broadcast(prefix_totals),
        F.struct("_range", *groups) == F.col("_continues"),
        "left",
    )
    merged_columns = [
        agg.combine(F.col(f"_{name}"), F.col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    return joined_df.select(*df.columns, *merged_columns)


def values_at_ranks(
    df: DataFrame, column: str, ranks: Sequence[int], n_rows: int
) -> dict[int, float]:
    """Return the exact values at the 1-based ``ranks`` of a column with ``n_rows`` values and no nulls.

    Approximate quantiles bound each rank. Clamping all other values to those bounds preserves the order, and
    therefore the result, while leaving few distinct values to shuffle. ``df`` is scanned twice.
    """
    ranks = sorted(set(ranks))
    margin = 2 * _SKETCH_ERROR + 2 / n_rows
    probabilities = [
        min(max(rank / n_rows + offset, 0.0), 1.0)
        for rank in ranks
        for offset in (-margin, margin)
    ]
    bounds = df.approxQuantile(column, probabilities, _SKETCH_ERROR)
    clamped = F.lit(bounds[-1])
    for lower, upper in reversed(list(zip(bounds[::2], bounds[1::2]))):
        clamped = F.when(
            F.col(column) <= upper, F.greatest(column, F.lit(lower))
        ).otherwise(clamped)

    counts = df.groupBy(clamped.alias("value")).count()
    cumulative_counts = with_running_aggregates(
        counts, {"through": running_sum(F.col("count"))}, order=["value"]
    )
    candidates = cumulative_counts.withColumn(
        "rank", F.explode(collection_literal(ranks, "array<bigint>"))
    )
    return dict(
        candidates.where("rank > through - count AND rank <= through")
        .select("rank", "value")
        .collect()
    )
