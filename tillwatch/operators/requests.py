"""Request validation for the payment endpoint. Coerces more types than message decoding, but rejects missing values."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import expand_struct_once
from tillwatch.functions.json_objects import has_json_type, is_number
from tillwatch.functions.numbers import DECIMAL_PATTERN
from tillwatch.operators.messages import (
    bind_variant_fields,
    bind_typed_fields,
    needs_variant_check,
)
from tillwatch.schema import PAYMENT_FIELDS, Field, get_fields_by_name

# Defaults for optional keys. They do not apply to explicit nulls.
REQUEST_DEFAULTS = {"step": 1, "isfraud": 0, "isflaggedfraud": 0}
# Requests allow 64-bit integers.
REQUEST_FIELDS = tuple(
    field._replace(type="bigint") if field.type == "int" else field
    for field in PAYMENT_FIELDS
)


def _is_decimal(value_sql: str) -> str:
    return f"string({value_sql}) RLIKE r'{DECIMAL_PATTERN}'"


def _significant_digits(number_sql: str) -> str:
    return (
        f"trim(BOTH '0' FROM regexp_replace(string({number_sql}), '[eE].*|[^0-9]', ''))"
    )


def _whole_number_sql(value_sql: str) -> str:
    """Return SQL that casts the value to bigint, or yields null if the cast would lose significant digits."""
    rounded_sql = f"try_cast(try_cast(string({value_sql}) AS decimal(20)) AS bigint)"
    # Scaling a decimal by an exponent in the millions would stall the task.
    has_large_exponent = f"string({value_sql}) RLIKE '[eE][+-]?0*[1-9][0-9]{{3}}'"
    return f"""CASE
        WHEN {has_json_type(value_sql, "BIGINT", "BOOLEAN")} THEN bigint({value_sql})
        WHEN {has_large_exponent} OR NOT {_is_decimal(value_sql)} THEN NULL
        WHEN {_significant_digits(value_sql)} = {_significant_digits(rounded_sql)} THEN {rounded_sql} END"""


def _convert_field_sql(field: Field) -> str:
    """Return SQL that converts the field to its declared type, or yields null on failure."""
    value_sql = f"members.{field.key}"
    if field.type == "string":
        return f"if({has_json_type(value_sql, 'STRING')}, string({value_sql}), NULL)"
    if field.type == "double":
        is_castable = f"{is_number(value_sql)} OR {has_json_type(value_sql, 'BOOLEAN')} OR {_is_decimal(value_sql)}"
        return f"if({is_castable}, try_cast({value_sql} AS double), NULL)"
    return _whole_number_sql(value_sql)


def _matching_names_sql(conditions: dict[str, str]) -> str:
    return (
        "concat("
        + ", ".join(
            f"if({condition}, array('{name}'), array())"
            for name, condition in conditions.items()
        )
        + ")"
    )


def _record_sql(struct_name: str, convert: Callable[[Field], str]) -> str:
    """Return SQL for a struct of the converted fields of ``struct_name``, with defaults for missing optional keys."""
    field_exprs = {field.name: convert(field) for field in REQUEST_FIELDS}
    missing_conditions = {}
    for field in get_fields_by_name(*REQUEST_DEFAULTS):
        missing_conditions[field.name] = (
            f"{struct_name} IS NOT NULL AND {struct_name}.{field.key} IS NULL"
        )
        field_exprs[field.name] = (
            f"if({missing_conditions[field.name]}, {REQUEST_DEFAULTS[field.name]}, {field_exprs[field.name]})"
        )
    struct_args = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    return f"struct({struct_args}, {_matching_names_sql(missing_conditions)} AS defaulted, {struct_name} IS NULL AS unreadable)"


def _needs_json_types(body_column: str) -> str:
    """Return a SQL predicate for requests that need variant parsing.

    Typed parsing cannot distinguish a null from a missing key, and accepts any JSON value as a string.
    """
    string_keys = [field.key for field in REQUEST_FIELDS if field.type == "string"]
    # Every serialized non-string JSON value starts with one of these characters.
    non_string_conditions = [
        f"""contains('0123456789-"[{{tf', left(typed.{key}, 1))"""
        for key in string_keys
    ]
    return " OR ".join(
        [
            needs_variant_check(),
            f"contains({body_column}, 'null')",
            *non_string_conditions,
        ]
    )


def validate(requests: DataFrame, body_column: str = "body") -> DataFrame:
    """Add the eleven converted fields and the validation results ``accepted``, ``errors`` and ``defaulted``.

    String fields must be JSON strings. Numeric fields also accept booleans and decimal strings,
    and the step and labels must be integers. There are no range or category checks.
    """
    variant_sql = bind_variant_fields(
        body_column, _record_sql("members", _convert_field_sql)
    )
    typed_sql = _record_sql("typed", lambda field: f"typed.{field.key}")
    record = F.expr(
        bind_typed_fields(
            body_column,
            f"if({_needs_json_types(body_column)}, {variant_sql}, {typed_sql})",
            REQUEST_FIELDS,
        )
    )
    invalid_fields_sql = _matching_names_sql(
        {field.name: f"{field.name} IS NULL" for field in REQUEST_FIELDS}
    )
    is_accepted = " AND ".join(f"{field.name} IS NOT NULL" for field in REQUEST_FIELDS)
    return requests.select("*", expand_struct_once(record)).selectExpr(
        "* EXCEPT (unreadable)",
        f"{is_accepted} AS accepted",
        f"CASE WHEN {is_accepted} THEN array() WHEN unreadable THEN array('body') ELSE {invalid_fields_sql} END AS errors",
    )
