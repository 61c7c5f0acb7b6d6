"""Numeric helpers that treat null, NaN and infinity as missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional decimal point, and an optional exponent. Surrounding spaces are allowed.
DECIMAL_PATTERN = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"


def is_finite(*names: str) -> Column:
    """Check whether all the named columns are finite; never returns null. Spark sorts NaN above infinity."""
    condition = " AND ".join(
        f"abs({col_name}) < double('Infinity')" for col_name in names
    )
    return F.expr(f"coalesce({condition}, false)")


def finite_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return F.expr(f"if(abs({col_name}) < double('Infinity'), {col_name}, NULL)")


def total(values: Column) -> Column:
    """Sum the values, returning 0 if the input is empty or all null."""
    return F.coalesce(F.sum(values), F.lit(0))


def exceeds_threshold(col_name: str, threshold: float) -> Column:
    """Check whether the value is strictly above the threshold. False for null and NaN, which Spark sorts highest."""
    return F.expr(
        f"coalesce({col_name} > {float(threshold)!r}D AND NOT isnan({col_name}), false)"
    )
