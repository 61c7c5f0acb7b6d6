"""UTC date and time bucketing helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _floored_micros(col_name: str, bucket_micros: int) -> str:
    return f"(unix_micros({col_name}) - pmod(unix_micros({col_name}), {bucket_micros}))"


def utc_day(col_name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int({_floored_micros(col_name, MICROS_PER_DAY)} DIV {MICROS_PER_DAY}))"
    )


def to_epoch_day(day: date) -> int:
    """Return the number of days since the Unix epoch."""
    return (day - date(1970, 1, 1)).days


def utc_midnight(day: date, days_later: int = 0) -> Column:
    """Return the start of a UTC day as a constant timestamp, which allows predicate pushdown."""
    return F.timestamp_micros(F.lit((to_epoch_day(day) + days_later) * MICROS_PER_DAY))


def floor_timestamp(col_name: str, bucket_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned time bucket."""
    return F.expr(
        f"timestamp_micros({_floored_micros(col_name, bucket_seconds * MICROS_PER_SECOND)})"
    )


def period_and_offset(col_name: str, period_micros: int) -> tuple[str, str]:
    """Return SQL for a timestamp's ``period`` index and its ``offset`` within that period, in microseconds."""
    return (
        f"{_floored_micros(col_name, period_micros)} DIV {period_micros} AS period",
        f"pmod(unix_micros({col_name}), {period_micros}) AS offset",
    )
