"""Payment matching for log rows that were written without a ``transaction_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.functions.times import MICROS_PER_SECOND
from tillwatch.operators.ordering import (
    running_max,
    running_sum,
    with_running_aggregates,
)


def recover_links(
    log: DataFrame, payments: DataFrame, max_delay_seconds: int = 60
) -> DataFrame:
    """For each log row, count the payments of the same amount in its lookback window and find the latest one.

    A range join would explode on common amounts. Instead, the two window bounds of each log row are unioned with the
    payments, and the count is the difference between the per-amount running counts at those bounds.
    """
    payment_events = payments.selectExpr(
        "amount",
        "unix_micros(created_at) AS micros",
        "0 AS sign",
        "transaction_id AS id",
    )
    bounds_sql = f"stack(2, 0L, 1, {max_delay_seconds * MICROS_PER_SECOND + 1}L, -1) AS (before, sign)"
    bound_events = log.selectExpr("*", bounds_sql).selectExpr(
        "amount", "unix_micros(created_at) - before", "sign", "id"
    )
    # Adding zero normalizes -0.0 to 0.0.
    events = (
        payment_events.union(bound_events)
        .where(is_finite("amount"))
        .withColumn("amount", F.expr("amount + 0D"))
    )
    aggregates = {
        "n_paid": running_sum(F.expr("bigint(sign = 0)")),
        "latest": running_max(F.expr("if(sign = 0, struct(micros, id), NULL)")),
    }
    tagged = events.withColumn("asks", F.expr("sign != 0"))
    bound_stats = with_running_aggregates(
        tagged, aggregates, order=["micros", "asks", "id"], groups=["amount"]
    ).where("asks")
    matches = bound_stats.groupBy("id").agg(
        F.expr("sum(sign * n_paid) AS n_candidates"), F.expr("max(latest) AS latest")
    )
    return log.join(matches.where("n_candidates > 0"), "id", "left").selectExpr(
        "id",
        "coalesce(n_candidates, 0) AS n_candidates",
        "latest.id AS found_id",
        "unix_micros(created_at) - latest.micros AS delay_micros",
        """CASE WHEN latest IS NULL THEN 'not_found' WHEN transaction_id IS NULL THEN 'recovered'
            WHEN transaction_id = latest.id THEN 'confirmed' ELSE 'differs' END AS verdict""",
    )
