"""Standardize features by mean and population standard deviation, using a scale of 1 for constant features.

MLlib's scaler always outputs 0 for a feature that was constant during fitting. That would hide the signal
from a payment type that occurs only in fraud.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.model.detector import Scaler
from tillwatch.operators.features import (
    MAX_TYPES,
    TYPE_PREFIX,
    build_feature_names,
    feature_vector,
    get_indicator_types,
)
from tillwatch.operators.ordering import assign_row_numbers
from tillwatch.schema import NUMERIC_COLUMNS
from tillwatch.workspace import (
    collect_at_most,
    create_small_dataframe,
    stage_to_parquet,
)

SCALER_SCHEMA = (
    "feature_name string, feature_index int, n_rows bigint, mean double, scale double"
)


def type_moments(
    payments: DataFrame,
    fit_condition: Column,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute the row count and moments of the five numeric columns per type, over rows matching ``fit_condition``.

    Every type gets a row even if none of its payments match, so one pass yields both the feature
    list and the scaler. ``extra`` aggregates see nulls in the numeric columns of non-matching rows.
    """
    masked_df = payments.withColumn("fitted", fit_condition).selectExpr(
        "type",
        *by,
        "fitted",
        *[f"if(fitted, {name}, NULL) AS {name}" for name in NUMERIC_COLUMNS],
    )
    statistics = {"means": "avg", "variances": "var_pop", "lows": "min", "highs": "max"}
    moments = [
        F.expr(
            f"array({', '.join(f'{function}({name})' for name in NUMERIC_COLUMNS)}) AS {alias}"
        )
        for alias, function in statistics.items()
    ]
    return masked_df.groupBy("type", *by).agg(
        F.expr("count_if(fitted) AS n_rows"), *moments, *extra
    )


def collect_moments(moments: DataFrame) -> list[Row]:
    """Collect the output of ``type_moments``, sorted by type. At most ``MAX_TYPES`` rows are allowed."""
    return sorted(
        collect_at_most(moments, MAX_TYPES, "payment types"),
        key=lambda row: repr(row.type),
    )


def n_fitted(moments: Sequence[Row]) -> int:
    """Return the number of payments used to compute the moments."""
    return sum(row.n_rows for row in moments)


def pool_moments(moments: Sequence[Row]) -> Scaler:
    """Pool per-group moments into one scaler. Indicator moments are derived from each type's share of rows."""
    fitted_groups = [row for row in moments if row.n_rows]
    if not fitted_groups:
        raise ValueError("There is no normal payment to fit.")
    counts = np.array([row.n_rows for row in fitted_groups], dtype=float)
    group_means, group_variances, group_mins, group_maxes = (
        np.array([row[name] for row in fitted_groups])
        for name in ("means", "variances", "lows", "highs")
    )
    is_constant = group_mins.min(axis=0) == group_maxes.max(axis=0)
    means = np.where(
        is_constant, group_mins[0], np.average(group_means, axis=0, weights=counts)
    )
    variances = np.where(
        is_constant,
        0,
        np.average(
            group_variances + (group_means - means) ** 2, axis=0, weights=counts
        ),
    )

    feature_names = build_feature_names(row.type for row in moments)
    type_counts = Counter()
    for row in fitted_groups:
        type_counts[row.type] += row.n_rows
    shares = (
        np.array([type_counts[name] for name in get_indicator_types(feature_names)])
        / counts.sum()
    )
    stddevs = np.sqrt(np.concatenate([variances, shares * (1 - shares)]))
    return Scaler(
        feature_names,
        np.concatenate([means, shares]),
        np.where(stddevs > 0, stddevs, 1.0),
    )


def scaler_table(moments: DataFrame, max_collected: int = MAX_TYPES) -> DataFrame:
    """Return the scaler as one row per feature, for any number of types. Empty if no payments were fitted.

    Up to ``max_collected`` types are pooled on the driver in one job. More are pooled in Spark, with the same result.
    """
    collected_moments = moments.limit(max_collected + 1).collect()
    if len(collected_moments) > max_collected:
        return _pool_moments_in_spark(moments)
    n_rows = n_fitted(collected_moments)
    features = enumerate(zip(*pool_moments(collected_moments))) if n_rows else []
    rows = [
        (name, index, n_rows, mean, scale) for index, (name, mean, scale) in features
    ]
    return create_small_dataframe(moments.sparkSession, rows, SCALER_SCHEMA)


def _pool_moments_in_spark(moments: DataFrame) -> DataFrame:
    staged_df = stage_to_parquet(moments).withColumn("untyped", F.isnull("type"))
    indexed_df = assign_row_numbers(
        staged_df, ["untyped", "type"], "place", start=len(NUMERIC_COLUMNS)
    ).rows
    fitted_df = indexed_df.where("n_rows > 0")
    numeric_indices = range(len(NUMERIC_COLUMNS))

    def aggregate_numeric_features(sql_template: str) -> Column:
        return F.array(
            *[F.expr(sql_template.format(index)) for index in numeric_indices]
        )

    is_constant = "min(lows[{0}]) = max(highs[{0}])"
    means_expr = aggregate_numeric_features(
        f"if({is_constant}, min(lows[{{0}}]), sum(n_rows * means[{{0}}]) / sum(n_rows))"
    )
    n_rows, means = fitted_df.agg(F.sum("n_rows"), means_expr).first()
    if not n_rows:
        return create_small_dataframe(moments.sparkSession, [], SCALER_SCHEMA)
    variance_sql = "sum(n_rows * (variances[{0}] + pow(means[{0}] - pooled[{0}], 2))) / sum(n_rows)"
    scales_expr = aggregate_numeric_features(
        f"if({is_constant} OR {variance_sql} = 0, 1, sqrt({variance_sql}))"
    )
    (scales,) = fitted_df.withColumn("pooled", F.lit(means)).agg(scales_expr).first()

    numeric_df = create_small_dataframe(
        moments.sparkSession,
        zip(NUMERIC_COLUMNS, numeric_indices, repeat(n_rows), means, scales),
        SCALER_SCHEMA,
    )
    indicator_df = indexed_df.where("NOT untyped").withColumn(
        "share", F.col("n_rows") / n_rows
    )
    indicator_scale_sql = "if(share IN (0, 1), 1, sqrt(share * (1 - share)))"
    return numeric_df.union(
        indicator_df.selectExpr(
            f"'{TYPE_PREFIX}' || type",
            "int(place)",
            f"{n_rows}L",
            "share",
            indicator_scale_sql,
        )
    )


def with_standardized(payments: DataFrame, scaler: Scaler) -> DataFrame:
    """Add the features ``x`` and their standardized values ``z``, which are null where ``x`` is not finite."""
    z_scores_sql = ", ".join(
        f"if(abs(x[{index}]) < double('Infinity'), try_divide(x[{index}] - double('{mean}'), double('{scale}')), NULL)"
        for index, (mean, scale) in enumerate(zip(scaler.means, scaler.scales))
    )
    return payments.withColumn(
        "x", feature_vector(payments, scaler.feature_names)
    ).selectExpr("*", f"array({z_scores_sql}) AS z")
