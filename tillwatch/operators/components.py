"""Connected components for graphs of any size.

Uses alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014). The number of steps grows only logarithmically with path length, and the edge count never increases. Each
step is a min aggregation and a join, so a high-degree node's neighbours are never collected into one list.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import HotKeys
from tillwatch.workspace import IterativeStaging, make_stager_for


def _with_min_parent(
    edges: DataFrame, node_col: str, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``smallest``: the minimum parent of the node in ``node_col``, or null if it has none."""
    # Emit two rows per edge: one with its node's parent, and one counting its ``node_col`` join key to detect skew.
    stacked_df = edges.selectExpr(
        f"stack(2, node, parent, 0, {node_col}, NULL, 1) AS (name, said, asked)"
    )
    node_stats = stage(
        stacked_df.groupBy("name")
        .agg(F.min("said"), F.sum("asked"))
        .toDF(node_col, "smallest", "count")
    )
    return HotKeys(node_stats, node_col).join(
        edges, node_stats.where("smallest IS NOT NULL").drop("count"), "left"
    )


def _run_star_steps(
    edges: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run one large-star step followed by one small-star step."""
    large_star_edges = _with_min_parent(edges, "parent", stage).selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )
    min_parent_df = _with_min_parent(large_star_edges, "node", stage)
    return min_parent_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (name, has_parent)"
    )
    return (
        endpoints.groupBy("name")
        .agg(F.expr("count(*) > 1 AND bool_or(has_parent) AS open"))
        .where("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from every non-root node to its root, the smallest node in its component.

    Each edge points from a ``node`` to a smaller ``parent``. The input is read more than once, so stage it first.
    """
    stage = make_stager_for(edges)
    iterations = IterativeStaging(edges.sparkSession)
    while not _has_converged(edges):
        with iterations.next():
            edges = stage(_run_star_steps(edges, stage))
    return edges
