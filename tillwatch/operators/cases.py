"""Group accounts into cases: the connected components of the transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.components import connected_components
from tillwatch.operators.skew import HotKeys
from tillwatch.workspace import stage_to_parquet


def link_accounts(transfers: DataFrame) -> DataFrame:
    """Return each account with its case ID and case size, ignoring self-transfers and transfers missing an account.

    The case ID is the smallest account name in the case.
    """
    valid_transfers = transfers.where(
        "nameorig != '' AND namedest != '' AND nameorig != namedest"
    )
    edges = valid_transfers.selectExpr(
        "greatest(nameorig, namedest) AS node", "least(nameorig, namedest) AS parent"
    )
    edge_counts = stage_to_parquet(edges.groupBy("node", "parent").count())
    components = connected_components(edge_counts.drop("count"))

    # Count each transfer under its greater account name, which is never the root of a case.
    transfer_counts = edge_counts.groupBy("node").agg(F.expr("sum(count) AS n_own"))
    by_case = components.join(transfer_counts, "node", "left").groupBy("parent")
    cases = stage_to_parquet(
        by_case.agg(
            F.expr("count(*) + 1 AS n_accounts"), F.expr("sum(n_own) AS n_transfers")
        )
    )
    members = HotKeys(cases, "parent", "n_accounts").join(components, cases)
    accounts = members.unionByName(cases.withColumn("node", F.col("parent")))
    return accounts.selectExpr(
        "node AS account", "parent AS case_id", "n_accounts", "n_transfers"
    )
