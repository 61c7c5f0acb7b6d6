"""Format amounts and scores for the monitor, rounding the exact binary value half to even."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# format_number zero-pads a double after about 16 digits, which has no visible effect below _DIRECT_FORMAT_LIMIT.
# From there up to _BIGINT_LIMIT, a bigint plus twelve decimal places represents the value exactly.
_DIRECT_FORMAT_LIMIT = 2.0**40
_BIGINT_LIMIT = 2.0**62
_MAX_DIGIT_GROUPS = 103


def _format_large_double(col_name: str) -> str:
    """Format a large double exactly, with thousands separators, by repeatedly doubling its integer mantissa."""
    exponent = f"int(log2(abs({col_name})) - 54)"
    mantissa = f"bigint(abs({col_name}) / pow(2, greatest({exponent}, 0)))"
    digits = f"lpad({mantissa}, {3 * _MAX_DIGIT_GROUPS}, '0')"
    digit_groups = f"""aggregate(
        array_repeat(0, {exponent}),
        cast(regexp_extract_all({digits}, '(...)') AS array<int>),
        (groups, unused) -> transform(groups, (digits, at) -> digits * 2 % 1000 + if(get(groups, at + 1) >= 500, 1, 0)),
        groups -> transform(groups, digits -> lpad(digits, 3, '0')))"""
    return f"concat(if({col_name} < 0, '-', ''), trim(LEADING '0,' FROM array_join({digit_groups}, ',')))"


def _format_with_commas(col_name: str, decimals: int) -> Column:
    zero_suffix = "." + "0" * decimals if decimals else ""
    as_decimal = f"bigint({col_name}) + cast({col_name} % 1 AS decimal(13, 12))"
    return F.expr(
        f"""CASE
        WHEN abs({col_name}) < {_DIRECT_FORMAT_LIMIT}D THEN format_number({col_name}, {decimals})
        WHEN abs({col_name}) < {_BIGINT_LIMIT}D THEN format_number({as_decimal}, {decimals})
        WHEN abs({col_name}) < double('Infinity') THEN concat({_format_large_double(col_name)}, '{zero_suffix}') END"""
    )


def format_amount(col_name: str) -> Column:
    """Format an amount as whole dollars with commas, such as ``$1,234``; null if it is not finite."""
    return F.concat(F.lit("$"), _format_with_commas(col_name, 0))


def format_score(col_name: str) -> Column:
    """Format a score with two decimals and no separators, such as ``1234.50``; null if it is not finite."""
    return F.translate(_format_with_commas(col_name, 2), ",", "")
