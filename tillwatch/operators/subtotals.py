"""Reports with subtotals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_subtotals(
    detail_df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    aggregates: Sequence[Column],
    always: DataFrame,
) -> DataFrame:
    """Roll up the pre-aggregated ``detail_df`` to each named ``level`` in ``grouping_sets``, listed finest first.

    Unlike ``rollup``, this replicates the aggregated groups rather than the source rows, and the coarsest level
    includes the keys in ``always`` even when the input is empty.
    """
    group_keys = next(iter(grouping_sets.values()))
    coarsest_level = list(grouping_sets)[-1]
    exploded_df = detail_df.withColumn("level", F.explode(F.lit(list(grouping_sets))))
    for key in group_keys:
        levels_with_key = [
            level for level, level_keys in grouping_sets.items() if key in level_keys
        ]
        exploded_df = exploded_df.withColumn(
            key, F.when(F.col("level").isin(levels_with_key), F.col(key))
        )
    padded_df = exploded_df.unionByName(
        always.withColumn("level", F.lit(coarsest_level)), allowMissingColumns=True
    )
    return padded_df.groupBy("level", *group_keys).agg(*aggregates)
