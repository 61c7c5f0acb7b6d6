"""Feature engineering: five numeric features followed by the one-hot encoded payment type."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import collection_literal
from tillwatch.functions.numbers import is_finite
from tillwatch.model.detector import Detector
from tillwatch.operators.ordering import assign_row_numbers
from tillwatch.schema import MODEL_INPUTS, NUMERIC_COLUMNS
from tillwatch.workspace import collect_at_most

TYPE_PREFIX = "type_"
# Each type adds a network input. A higher cardinality means the column does not hold payment types.
MAX_TYPES = 10_000
_MAX_SPELLED_OUT = 32


def _get_input_columns(payments: DataFrame) -> list[str]:
    available_cols = {name.lower() for name in payments.columns}
    return [name for name in MODEL_INPUTS if name in available_cols]


def is_scorable(payments: DataFrame) -> Column:
    """Return whether all of a payment's numeric features are finite. Missing columns are treated as 0."""
    return is_finite(
        *[name for name in _get_input_columns(payments) if name in NUMERIC_COLUMNS]
    )


def scorable(payments: DataFrame) -> DataFrame:
    """Filter to payments whose numeric features are all finite."""
    return payments.where(is_scorable(payments))


def is_normal(payments: DataFrame) -> Column:
    """Return whether a payment is scorable and labelled as non-fraud."""
    return is_scorable(payments) & F.expr("isfraud = 0")


def normal(payments: DataFrame) -> DataFrame:
    """Filter to scorable non-fraud payments, the only ones used for training."""
    return payments.where(is_normal(payments))


def filter_labelled(payments: DataFrame) -> DataFrame:
    """Filter to scorable payments labelled as either fraud or normal."""
    return scorable(payments).where("isfraud IN (0, 1)")


def select_inputs(payments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the model inputs, which exclude account names, labels and step."""
    return payments.select(*keep, *_get_input_columns(payments))


def type_vocabulary(payments: DataFrame) -> DataFrame:
    """Return each type's one-hot feature name and index, with its total and normal payment counts."""
    by_type = payments.where("type IS NOT NULL").groupBy("type")
    counts = by_type.agg(
        F.expr("count(*) AS n_rows"), F.expr("count_if(isfraud = 0) AS n_normal")
    )
    indexed = assign_row_numbers(
        counts, ["type"], "place", start=len(NUMERIC_COLUMNS)
    ).rows
    return indexed.selectExpr(
        "type",
        f"concat('{TYPE_PREFIX}', type) AS feature_name",
        "int(place) AS feature_index",
        "n_rows",
        "n_normal",
    )


def build_feature_names(types: Iterable[str | None]) -> tuple[str, ...]:
    """Return the numeric feature names, then one indicator name per non-null type in code point order."""
    return (
        *NUMERIC_COLUMNS,
        *(TYPE_PREFIX + name for name in sorted(set(types) - {None})),
    )


def get_indicator_types(feature_names: Iterable[str]) -> list[str]:
    """Return the payment types that are one-hot encoded in ``feature_names``, preserving order."""
    return [
        name.removeprefix(TYPE_PREFIX)
        for name in feature_names
        if name.startswith(TYPE_PREFIX)
    ]


def learn_feature_names(payments: DataFrame) -> tuple[str, ...]:
    """Build the feature list from the distinct types in ``payments``."""
    type_rows = collect_at_most(
        payments.select("type").distinct(), MAX_TYPES, "payment types"
    )
    return build_feature_names(row.type for row in type_rows)


def _feature_sql(name: str, input_cols: Sequence[str]) -> str:
    if name in NUMERIC_COLUMNS and name in input_cols:
        return f"double({name})"
    if name.startswith(TYPE_PREFIX) and "type" in input_cols:
        # Use a hex literal so that quotes and backslashes in the type need no escaping.
        return f"double(type <=> string(X'{name.removeprefix(TYPE_PREFIX).encode().hex()}'))"
    return "0D"


def _one_hot_by_slice(types: list[str]) -> Column:
    """One-hot encode ``type`` by slicing a constant array with a single 1 in the middle.

    This avoids one expression per type, which would be too expensive at high cardinality.
    """
    zeros = [0.0] * len(types)
    position = F.coalesce(
        F.array_position(collection_literal(types, "array<string>"), F.col("type")),
        F.lit(0),
    )
    return F.slice(
        collection_literal([*zeros, 1.0, *zeros], "array<double>"),
        len(types) + 2 - position.cast("int"),
        len(types),
    )


def feature_vector(payments: DataFrame, feature_names: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles in the given order. Unavailable features default to 0."""
    input_cols = _get_input_columns(payments)
    head = feature_names[:_MAX_SPELLED_OUT]
    tail = feature_names[_MAX_SPELLED_OUT:]
    if (
        tail
        and "type" in input_cols
        and len(set(get_indicator_types(tail))) == len(tail)
    ):
        return F.concat(
            feature_vector(payments, head), _one_hot_by_slice(get_indicator_types(tail))
        )
    return F.expr(
        f"cast(array({', '.join(_feature_sql(name, input_cols) for name in feature_names)}) AS array<double>)"
    )


def with_indicators(payments: DataFrame) -> DataFrame:
    """Replace ``type`` with a one-hot ``indicators`` array that has one element per observed type."""
    indicators = feature_vector(
        payments, learn_feature_names(payments)[len(NUMERIC_COLUMNS) :]
    )
    return payments.withColumn("indicators", indicators).drop("type")


def aligned_to_models(payments: DataFrame, models: Sequence[Detector]) -> DataFrame:
    """Return one row per payment and model, with ``features`` in the order that the model was trained with."""
    structs = [
        F.struct(
            F.lit(model.version), feature_vector(payments, model.scaler.feature_names)
        )
        for model in models
    ]
    struct_type = "struct<model_version string, features array<double>>"
    model_features = F.array(*[struct.cast(struct_type) for struct in structs]).cast(
        f"array<{struct_type}>"
    )
    return payments.select("*", F.inline(model_features))
