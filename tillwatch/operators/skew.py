"""Salted joins for skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.workspace import get_shuffle_partitions

ROWS_PER_LANE = 1000
# Maximum number of hot keys to broadcast. Any key beyond this limit has at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


class HotKeys:
    """The most frequent values of a join key, identified from a table of row counts per value."""

    def __init__(self, key_counts: DataFrame, key: str, count: str = "count"):
        self._key = key
        n_salts = F.expr(
            f"least(ceil({count} / {ROWS_PER_LANE}), {get_shuffle_partitions(key_counts)}) AS _n_lanes"
        )
        hot_keys = (
            key_counts.where(F.col(count) > ROWS_PER_LANE)
            .orderBy(F.desc(count))
            .limit(MAX_HOT_KEYS)
        )
        arrow_table = hot_keys.select(F.col(key).alias("_hot"), n_salts).toArrow()
        self._hot = (
            key_counts.sparkSession.createDataFrame(arrow_table)
            if len(arrow_table)
            else None
        )

    def _in_lanes(self, df: DataFrame, salt_template: str) -> DataFrame:
        joined_df = df.join(
            F.broadcast(self._hot), F.col(self._key).eqNullSafe(F.col("_hot")), "left"
        )
        return joined_df.withColumn(
            "_lane", F.expr(salt_template.format(n="coalesce(_n_lanes, 1)"))
        ).drop("_hot", "_n_lanes")

    def join(
        self, left_df: DataFrame, right_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run an inner or left join, salting hot keys in ``left_df`` and replicating their ``right_df`` rows per salt."""
        if self._hot is None:
            return left_df.join(right_df, self._key, how)
        salted_df = self._in_lanes(left_df, "spark_partition_id() % {n}")
        replicated_df = self._in_lanes(right_df, "explode(sequence(0, {n} - 1))")
        return salted_df.join(replicated_df, [self._key, "_lane"], how).drop("_lane")
