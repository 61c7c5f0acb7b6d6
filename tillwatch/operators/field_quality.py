"""Field-level data quality metrics for incoming messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import evaluate_once
from tillwatch.functions.json_objects import strict_cast
from tillwatch.functions.times import utc_day
from tillwatch.operators.messages import (
    bind_variant_fields,
    bind_typed_fields,
    needs_variant_check,
)
from tillwatch.schema import PAYMENT_COLUMNS, PAYMENT_FIELDS, Field

# Maps each one-letter state code in a message's profile to its count column.
_STATE_COLUMNS = {
    "a": "n_absent",
    "n": "n_null",
    "w": "n_wrong_type",
    "i": "n_non_finite",
    "g": "n_good",
}


def _field_state_sql(field: Field) -> str:
    variant_sql = f"members.{field.key}"
    value_sql = (
        variant_sql if field.type == "string" else strict_cast(variant_sql, field.type)
    )
    non_finite_sql = (
        f"abs({value_sql}) >= double('Infinity')" if field.type == "double" else "false"
    )
    return f"""CASE WHEN {variant_sql} IS NULL THEN 'a' WHEN is_variant_null({variant_sql}) THEN 'n'
        WHEN {value_sql} IS NULL THEN 'w' WHEN {non_finite_sql} THEN 'i' ELSE 'g' END"""


def _payload_profile() -> Column:
    """Return a string with one state code per field, or null if the payload is not a JSON object."""
    all_valid_sql = " AND ".join(
        (
            f"abs(typed.{field.key}) < double('Infinity')"
            if field.type == "double"
            else f"typed.{field.key} IS NOT NULL"
        )
        for field in PAYMENT_FIELDS
    )
    field_states_sql = bind_variant_fields(
        "payload", f"concat({', '.join(map(_field_state_sql, PAYMENT_FIELDS))})"
    )
    profile_sql = f"""CASE WHEN {all_valid_sql} AND NOT {needs_variant_check()} THEN repeat('g', {len(PAYMENT_FIELDS)})
        WHEN typed IS NOT NULL THEN {field_states_sql} END"""
    return evaluate_once(F.expr(bind_typed_fields("payload", profile_sql)))


def field_quality(messages: DataFrame) -> DataFrame:
    """Count absent, null, mistyped, non-finite and valid values per day and field in distinct JSON object messages.

    Compact profiles reduce shuffle size, and only a few distinct profiles per day need to be exploded by field.
    """
    profiled = messages.select(
        "message_id",
        utc_day("sent_at").alias("day"),
        _payload_profile().alias("profile"),
    )
    profile_counts = (
        profiled.where("profile IS NOT NULL")
        .distinct()
        .groupBy("day", "profile")
        .count()
    )
    by_field = profile_counts.select(
        "*", F.posexplode(F.lit(list(PAYMENT_COLUMNS))).alias("place", "field")
    )
    state_counts = [
        F.expr(
            f"sum(if(substring(profile, place + 1, 1) = '{state_code}', count, 0)) AS {name}"
        )
        for state_code, name in _STATE_COLUMNS.items()
    ]
    return by_field.groupBy("day", "field").agg(*state_counts)
