"""An exact k-nearest-neighbour join on the model's latent codes, without broadcasting either side."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.vectors import as_matrix, map_vectors
from tillwatch.model.kdtree import KdTree
from tillwatch.model.network import LATENT_DIM
from tillwatch.operators.splitting import SEED
from tillwatch.workspace import snapshot

ROWS_PER_TASK = 250_000
_MIN_CELLS = 8
_SAMPLES_PER_CELL = 64
_MAX_SAMPLE = 2_000_000
# Sampled codes per cell that are serialized with each task: at most 11 MB, including splits and bounding boxes.
_BROADCAST_SAMPLES_PER_CELL = 16
_LEAF_SIZE = 16


def per_axis(aggregate: str) -> Column:
    """Apply a SQL aggregate to each dimension of ``code``, returning an array named after the aggregate."""
    return F.expr(
        f"array({', '.join(f'{aggregate}(code[{axis}])' for axis in range(LATENT_DIM))})"
    ).alias(aggregate)


def _top_n_per_group(
    df: DataFrame, n: int, partition_col: str, order_cols: list[str]
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).where(f"place <= {n}")


def _tasks_per_cell(
    cell_sizes: Mapping[int, int], cells: KdTree, rows_per_task: int
) -> Column:
    """Return the number of tasks needed to process each row's ``cell``."""
    task_counts = [
        math.ceil(cell_sizes.get(cell, 1) / rows_per_task)
        for cell in range(cells.n_leaves)
    ]
    return F.get(
        collection_literal(task_counts, "array<int>"), F.col("cell").cast("int")
    )


def _partition_into_cells(
    frauds: DataFrame, k: int, rows_per_task: int
) -> tuple[DataFrame, KdTree, dict[int, int]]:
    """Partition frauds into similar-sized k-d tree cells using a bounded sample, and compute cell bounds and sizes."""
    n_frauds = max(frauds.count(), 1)
    sample_size = min(
        2 * _SAMPLES_PER_CELL * max(_MIN_CELLS, n_frauds // rows_per_task),
        _MAX_SAMPLE // 2,
    )
    sample = (
        frauds.select("code")
        .sample(min(sample_size / n_frauds, 1.0), SEED)
        .limit(_MAX_SAMPLE)
        .toArrow()
    )
    cells = KdTree(as_matrix(sample["code"], LATENT_DIM), _SAMPLES_PER_CELL)
    cell_sizes = {}
    cells.thin(max(_BROADCAST_SAMPLES_PER_CELL, k))
    cell_id = map_vectors(
        F.col("code"),
        LATENT_DIM,
        lambda codes: {"cell": cells.home(codes.T)},
        "cell bigint",
    )
    cell_frauds = frauds.select("fraud_id", "code", cell_id)
    for row in (
        cell_frauds.groupBy("cell")
        .agg(F.expr("count(*) AS size"), per_axis("min"), per_axis("max"))
        .collect()
    ):
        cells.stretch(row.cell, row.min, row.max)
        cell_sizes[row.cell] = row.size
    return cell_frauds, cells, cell_sizes


def _route_to_cells(codes: np.ndarray, cells: KdTree, k: int) -> dict:
    radius = cells.sure_radius(codes.T, k)
    query_indices, leaves = cells.leaves_within(codes.T, radius)
    offsets = np.searchsorted(query_indices, np.arange(len(radius) + 1)).astype(
        np.int32
    )
    return {"radius": radius, "cells": pa.ListArray.from_arrays(offsets, leaves)}


def _search_cell(queries: pa.Table, frauds: pa.Table, k: int) -> pa.Table:
    query_indices = np.empty(0, int)
    fraud_indices = np.empty(0, int)
    distances = np.empty(0)
    if len(queries) and len(frauds):
        tree = KdTree(as_matrix(frauds["code"], LATENT_DIM), _LEAF_SIZE)
        query_codes = as_matrix(queries["code"], LATENT_DIM)
        query_indices, fraud_indices, distances = tree.nearest(
            query_codes, k, queries["radius"].to_numpy()
        )
    columns = [
        queries["transaction_id"].take(query_indices),
        frauds["fraud_id"].take(fraud_indices),
        distances,
    ]
    return pa.table(columns, names=["transaction_id", "fraud_id", "distance"])


def find_nearest_frauds(
    queries: DataFrame,
    frauds: DataFrame,
    k: int = 3,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Find the ``k`` nearest ``frauds`` for each query. Both inputs need ``transaction_id`` and ``code``.

    The sampled frauds give each query a search radius guaranteed to contain ``k`` neighbours. The query is routed
    only to cells within that radius, and each search yields at most ``k`` rows. Skewed cells are salted on both
    sides, queries by ``lane`` and frauds by ``part``, with each side replicated across the other's salts, so no
    task holds more than about ``rows_per_task`` rows of either. Only ``k`` frauds per distinct code are needed.
    """
    pruned_frauds = _top_n_per_group(
        frauds.selectExpr("transaction_id AS fraud_id", "code"), k, "code", ["fraud_id"]
    )
    cell_frauds, cells, cell_sizes = _partition_into_cells(
        snapshot(pruned_frauds), k, rows_per_task
    )
    route = partial(_route_to_cells, cells=cells, k=k)
    routed = queries.select(
        "*",
        map_vectors(
            F.col("code"), LATENT_DIM, route, "radius double, cells array<bigint>"
        ),
    )
    cell_queries = snapshot(
        routed.selectExpr("transaction_id", "code", "radius", "explode(cells) AS cell")
    )

    n_query_salts = _tasks_per_cell(
        dict(cell_queries.groupBy("cell").count().collect()), cells, rows_per_task
    )
    n_fraud_salts = _tasks_per_cell(cell_sizes, cells, rows_per_task)
    query_salt = F.pmod(F.hash("transaction_id"), n_query_salts)
    fraud_salt = F.pmod(F.hash("fraud_id"), n_fraud_salts)
    all_query_salts, all_fraud_salts = (
        F.explode(F.sequence(F.lit(0), n - 1)) for n in (n_query_salts, n_fraud_salts)
    )
    query_groups = (
        cell_queries.withColumn("lane", query_salt)
        .withColumn("part", all_fraud_salts)
        .groupBy("cell", "lane", "part")
    )
    fraud_groups = (
        cell_frauds.withColumn("part", fraud_salt)
        .withColumn("lane", all_query_salts)
        .groupBy("cell", "lane", "part")
    )
    candidates = query_groups.cogroup(fraud_groups).applyInArrow(
        lambda left, right: _search_cell(left, right, k),
        "transaction_id bigint, fraud_id bigint, distance double",
    )
    nearest = _top_n_per_group(
        candidates, k, "transaction_id", ["distance", "fraud_id"]
    )
    return nearest.select("transaction_id", "place", "fraud_id", "distance")
