"""Cluster alerts by their latent codes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.model.network import LATENT_DIM
from tillwatch.operators.lookalikes import per_axis
from tillwatch.operators.splitting import SEED
from tillwatch.workspace import snapshot, stage_to_parquet

_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 1_000_000


def _collect_cluster_stats(clustered_df: DataFrame) -> list[Row]:
    """Collect each cluster's centroid and bounds, ordered by its minimum transaction ID."""
    aggregations = [
        F.expr("min(transaction_id) AS first_id"),
        *map(per_axis, ("avg", "min", "max")),
    ]
    return sorted(
        clustered_df.groupBy("kind").agg(*aggregations).collect(),
        key=lambda row: row.first_id,
    )


def _split_to_k_clusters(
    clustered_df: DataFrame, k: int
) -> tuple[DataFrame, list[Row]]:
    """Split clusters until there are ``k``, if possible. K-means may find fewer when very few codes are distinct."""
    cluster_stats = _collect_cluster_stats(clustered_df)
    split_candidates = [
        (row, axis)
        for row in cluster_stats
        for axis in range(LATENT_DIM)
        if row.min[axis] < row.max[axis]
    ]
    if len(cluster_stats) >= k or not split_candidates:
        return clustered_df, cluster_stats
    cluster, axis = split_candidates[0]
    is_at_max = (F.col("kind") == cluster.kind) & (
        F.col("code")[axis] == cluster.max[axis]
    )
    cluster_id = F.when(
        is_at_max, max(row.kind for row in cluster_stats) + 1
    ).otherwise(F.col("kind"))
    return _split_to_k_clusters(clustered_df.withColumn("kind", cluster_id), k)


def cluster_codes(alerts: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Run k-means and return ``transaction_id``, ``code``, ``cluster`` and the ``distance`` to the centroid.

    Clusters are numbered by their minimum transaction ID. There are ``k`` unless there are fewer distinct codes.
    """
    codes = stage_to_parquet(alerts.select("transaction_id", "code"))
    n_rows = codes.count()
    if not n_rows:
        return codes.selectExpr("*", "0 AS cluster", "0D AS distance")
    # MLlib samples initial centroids per partition, so partitioning and row order must depend only on the data.
    partitioned_df = codes.repartition(
        max(_MIN_PARTITIONS, n_rows // _ROWS_PER_PARTITION), "transaction_id"
    )
    points = snapshot(partitioned_df.sortWithinPartitions("transaction_id")).withColumn(
        "features", array_to_vector("code")
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="kind").fit(
        points
    )
    clustered_df, cluster_stats = _split_to_k_clusters(model.transform(points), k)

    cluster_id = (
        F.array_position(
            F.lit([row.kind for row in cluster_stats]), F.col("kind")
        ).cast("int")
        - 1
    )
    centroid = F.get(
        collection_literal([row.avg for row in cluster_stats], "array<array<double>>"),
        "cluster",
    )
    squared_distance_sql = " + ".join(
        f"pow(code[{axis}] - mean[{axis}], 2)" for axis in range(LATENT_DIM)
    )
    with_centroids = clustered_df.withColumn("cluster", cluster_id).withColumn(
        "mean", centroid
    )
    return with_centroids.selectExpr(
        "transaction_id", "code", "cluster", f"sqrt({squared_distance_sql}) AS distance"
    )
