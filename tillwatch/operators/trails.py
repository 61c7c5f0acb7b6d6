"""Fund tracing from an initial transfer through subsequent transfers to cash-out."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROS_PER_DAY, period_and_offset
from tillwatch.workspace import IterativeStaging, stage_to_parquet

MOVES_PER_SALT_BUCKET = 10_000

_HOPS_PER_CHECKPOINT = 8
_SENDER_KEYS = ["nameorig", "period"]


class FundMovements:
    """Transfers and cash-outs, staged once and partitioned by period. High-volume senders are salted to reduce skew."""

    def __init__(
        self, movements: DataFrame, moves_per_lane: int = MOVES_PER_SALT_BUCKET
    ):
        self._stored = stage_to_parquet(
            movements.hint("rebalance", "period"), folders=["period"]
        )
        salt_bucket_counts = self._stored.groupBy(_SENDER_KEYS).agg(
            F.expr(f"ceil(count(*) / {moves_per_lane}) AS n_lanes")
        )
        self._busy = stage_to_parquet(salt_bucket_counts.where("n_lanes > 1"))

    def _in_lanes(self, df: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_counts = df.join(self._busy, _SENDER_KEYS, "left").fillna(
            1, "n_lanes"
        )
        return with_bucket_counts.withColumn("lane", F.expr(salt_expr)).drop("n_lanes")

    def sent_by(self, senders: DataFrame, periods: Sequence[int]) -> DataFrame:
        """Join senders to their movements on ``nameorig`` and ``period``, reading only partitions in ``periods``."""
        salted_movements = self._in_lanes(
            self._stored.where(F.col("period").isin(periods)),
            "pmod(hash(transaction_id), n_lanes)",
        )
        return salted_movements.join(
            self._in_lanes(senders, "explode(sequence(0, n_lanes - 1))"),
            [*_SENDER_KEYS, "lane"],
        ).drop("lane")


def _next_hop(frontier: DataFrame, movements: FundMovements) -> DataFrame:
    """Find outgoing movements within one time span after traced funds arrive in an account.

    Arrivals for each starting transfer and account are aggregated into two bounds per period. A movement
    matches if its offset is after the period's first arrival, or at or before the offset of the previous period's
    last arrival. The join therefore matches each movement at most once per ``start_id``, regardless of path count.
    """
    arrivals = frontier.where("type = 'TRANSFER' AND namedest != ''").selectExpr(
        "start_id",
        "namedest AS nameorig",
        "stack(2, period, offset, NULL, period + 1, NULL, offset) AS (due, opens, closes)",
    )
    windows = arrivals.groupBy(
        "start_id", "nameorig", F.col("due").alias("period")
    ).agg(F.expr("min(opens) AS opens"), F.expr("max(closes) AS closes"))
    periods = arrivals.agg(F.collect_set("due")).first()[0]
    outgoing = movements.sent_by(windows, periods).where(
        "offset > opens OR offset <= closes"
    )
    return outgoing.drop("nameorig", "opens", "closes")


def _expand_hops(
    visited: DataFrame, movements: FundMovements, done: int
) -> tuple[DataFrame, bool]:
    """Continue the breadth-first search from depth ``done`` to the next checkpoint; return (staged rows, finished)."""
    frontier = visited.where(F.col("hops") == done)
    for hops in range(done + 1, done + 1 + _HOPS_PER_CHECKPOINT):
        if frontier.where("type = 'TRANSFER'").isEmpty():
            return stage_to_parquet(visited), True
        unvisited = _next_hop(frontier, movements).join(
            visited, ["start_id", "transaction_id"], "left_anti"
        )
        frontier = stage_to_parquet(unvisited.withColumn("hops", F.lit(hops)))
        visited = visited.unionByName(frontier)
    return stage_to_parquet(visited), False


def trace_funds(
    start_transfers: DataFrame, payments: DataFrame, span_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Return every payment reachable from each starting transfer at any depth, with the minimum number of ``hops``.

    A transfer or cash-out follows a transfer if that transfer's recipient sends it strictly later, within the span.
    """
    columns = (
        "transaction_id",
        "type",
        "namedest",
        *period_and_offset("created_at", span_micros),
    )
    outgoing = payments.where("type IN ('TRANSFER', 'CASH_OUT') AND nameorig != ''")
    movements = FundMovements(outgoing.selectExpr("nameorig", *columns))
    staging = IterativeStaging(payments.sparkSession)
    with staging.next():
        first_hop = _next_hop(
            stage_to_parquet(
                start_transfers.selectExpr("transaction_id AS start_id", *columns)
            ),
            movements,
        )
        visited = stage_to_parquet(first_hop.withColumn("hops", F.lit(1)))
    for completed_hops in count(1, _HOPS_PER_CHECKPOINT):
        with staging.next():
            visited, finished = _expand_hops(visited, movements, completed_hops)
        if finished:
            return visited.select(
                "start_id", "transaction_id", "hops", "type", "namedest"
            )
