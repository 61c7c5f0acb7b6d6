"""Encode and decode payments and predictions as JSON messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import expand_struct_once
from tillwatch.functions.json_objects import (
    needs_type_check,
    is_present,
    bind_json_object,
    strict_cast,
)
from tillwatch.functions.numbers import is_finite
from tillwatch.schema import (
    NUMERIC_COLUMNS,
    PAYMENT_FIELDS,
    TOPIC_SCHEMA,
    Field,
    column_names,
    get_fields_by_name,
)


def with_source_id(messages: DataFrame) -> DataFrame:
    """Add a null ``source_id`` column if it is missing, as it is for captured messages."""
    return (
        messages
        if "source_id" in messages.columns
        else messages.selectExpr("*", "bigint(NULL) AS source_id")
    )


def encode(
    df: DataFrame,
    source_id_column: str = "NULL",
    fields: Sequence[Field] = PAYMENT_FIELDS,
) -> DataFrame:
    """Serialize each row to a message whose JSON payload contains exactly ``fields``, including nulls.

    ``source_id_column`` is kept outside the payload as ``source_id``, along with ``topic_shard`` and ``sent_at``,
    which default to 0 and the current timestamp.
    """
    struct_args = ", ".join(f"'{field.key}', {field.name}" for field in fields)
    input_columns = df.columns
    return df.selectExpr(
        f"bigint({source_id_column}) AS source_id",
        "topic_shard" if "topic_shard" in input_columns else "0 AS topic_shard",
        "sent_at" if "sent_at" in input_columns else "current_timestamp() AS sent_at",
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false')) AS payload",
    )


def decode(messages: DataFrame, fields: Sequence[Field] = PAYMENT_FIELDS) -> DataFrame:
    """Parse ``fields`` from each ``payload`` into columns, preserving every row.

    A field is null if it is missing, null or of the wrong JSON type. ``is_object`` is true if the payload is a
    JSON object. ``corrupt`` is true if a field has the wrong type or a non-blank payload is not a JSON object.
    """

    def build_record_sql(field_exprs: Mapping[Field, str], corrupt_sql: str) -> str:
        struct_args = ", ".join(
            f"{expr} AS {field.name}" for field, expr in field_exprs.items()
        )
        return f"struct({struct_args}, typed IS NOT NULL AS is_object, {corrupt_sql} AS corrupt)"

    typed_exprs = {field: f"typed.{field.key}" for field in fields}
    typed_sql = build_record_sql(
        typed_exprs, r"typed IS NULL AND coalesce(payload RLIKE r'\S', false)"
    )
    # The typed parser is exact except for infinities and type mismatches, where it may keep an earlier value of
    # a duplicate key. Only those few payloads are reparsed as variants, which preserve the JSON types.
    strict_exprs = {
        field: strict_cast(f"members.{field.key}", field.type)
        for field in fields
        if field.type != "string"
    }
    mismatch_conditions = [
        f"{is_present(f'members.{field.key}')} AND {expr} IS NULL"
        for field, expr in strict_exprs.items()
    ]
    variant_sql = bind_variant_fields(
        "payload",
        build_record_sql(
            typed_exprs | strict_exprs, " OR ".join([*mismatch_conditions, "false"])
        ),
        fields,
    )
    record_sql = f"if(typed IS NOT NULL AND {needs_variant_check(fields)}, {variant_sql}, {typed_sql})"
    return messages.select(
        "*",
        expand_struct_once(F.expr(bind_typed_fields("payload", record_sql, fields))),
    )


def bind_variant_fields(
    json_sql: str, result_sql: str, fields: Sequence[Field] = PAYMENT_FIELDS
) -> str:
    """Return SQL that evaluates ``result_sql`` with ``members`` bound to the fields of ``json_sql`` as variants.

    This is several times slower than typed parsing, so use it only for rows that need the original JSON types.
    """
    return bind_json_object(
        json_sql, {field.key: "variant" for field in fields}, "members", result_sql
    )


def bind_typed_fields(
    json_sql: str, result_sql: str, fields: Sequence[Field] = PAYMENT_FIELDS
) -> str:
    """Return SQL that evaluates ``result_sql`` with ``typed`` bound to the correctly typed fields of ``json_sql``."""
    return bind_json_object(
        json_sql, {field.key: field.type for field in fields}, "typed", result_sql
    )


def needs_variant_check(fields: Sequence[Field] = PAYMENT_FIELDS) -> str:
    """Return a SQL predicate for rows where ``typed`` must be verified against ``members``."""
    return needs_type_check(
        "typed", [field.key for field in fields if field.type == "double"]
    )


def filter_flagged(predictions: DataFrame, *names: str) -> DataFrame:
    """Return the predictions flagged as fraud, with the named fields decoded."""
    # A flagged payload must contain the literal 'true', so this prefilter skips parsing for most payloads.
    candidates = predictions.where("contains(payload, 'true')")
    return decode(candidates, get_fields_by_name(*names, "is_fraud_prediction")).where(
        "is_fraud_prediction"
    )


def dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages that cannot be scored, with the ``reason`` and the first invalid ``field``."""
    missing_field = F.expr(
        "CASE "
        + " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in NUMERIC_COLUMNS)
        + " END"
    )
    non_finite_field = F.coalesce(
        *[F.when(~is_finite(name), name) for name in NUMERIC_COLUMNS]
    )
    reason = (
        F.when(~F.col("is_object"), "unreadable")
        .when(missing_field.isNotNull(), "missing")
        .otherwise("non_finite")
    )
    invalid_field = F.when(
        F.col("is_object"), F.coalesce(missing_field, non_finite_field)
    )
    unscorable_df = with_source_id(decoded_df).where(~is_finite(*NUMERIC_COLUMNS))
    return unscorable_df.select(
        *column_names(TOPIC_SCHEMA),
        reason.alias("reason"),
        invalid_field.alias("field"),
    )
