"""Audit the scoring stream's outputs for missing or duplicate records after an outage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import total
from tillwatch.streaming.routing import Outputs


def count_deliveries_per_message(outputs: Outputs) -> DataFrame:
    """For each message, count its rows in each output and its log rows that have a unique ID."""
    log_df = outputs.log.read_stored()
    id_counts_df = log_df.groupBy("id").agg(
        F.expr("count(*) AS uses"), F.expr("min(message_id) AS message_id")
    )
    dfs_by_metric = {
        "n_predictions": outputs.predictions.read().selectExpr(
            "source_id AS message_id"
        ),
        "n_alerts": outputs.alerts.read().selectExpr("source_id AS message_id"),
        "n_logged": log_df,
        "n_log_ids": id_counts_df.where("uses = 1"),
    }
    indicators_df, *other_dfs = (
        df.selectExpr("message_id", f"1 AS {name}")
        for name, df in dfs_by_metric.items()
    )
    for other_df in other_dfs:
        indicators_df = indicators_df.unionByName(other_df, allowMissingColumns=True)
    return indicators_df.groupBy("message_id").agg(
        *[total(F.col(name)).alias(name) for name in dfs_by_metric]
    )
