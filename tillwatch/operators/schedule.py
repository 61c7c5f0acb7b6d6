"""Payment volume check that triggers daily retraining."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_day

# Retrain only when the daily payment count exceeds this threshold.
MIN_NEW_PAYMENTS = 1000


def daily_version(day: date) -> str:
    """Return the model version for the scheduled retraining after ``day``."""
    return f"daily-{day}"


def daily_volume(payments: DataFrame, minimum: int = MIN_NEW_PAYMENTS) -> DataFrame:
    """Count payments for every UTC day from the first payment to the last, and flag days that exceed ``minimum``."""
    daily_counts = payments.groupBy(
        F.unix_date(utc_day("created_at")).alias("busy")
    ).count()
    # Fill date gaps by extending each day over the empty days after it. The global window sees only one row per day.
    date_ranges = daily_counts.selectExpr(
        "*", "coalesce(lead(busy) OVER (ORDER BY busy) - 1, busy) AS through"
    )
    date_spine = date_ranges.selectExpr(
        "*", "explode(sequence(busy, through)) AS number"
    )
    volume_df = date_spine.selectExpr(
        "date_from_unix_date(number) AS day", "if(number = busy, count, 0) AS n_new"
    )
    return volume_df.withColumn("retrain", F.col("n_new") > minimum)
