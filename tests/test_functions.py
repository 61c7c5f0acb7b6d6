"""Edge-case tests for column expressions."""

import random
import sys
from datetime import date

from pyspark.sql import functions as F

from tests.comparison import to_tuples
from tests.made_up import INF, NAN
from tillwatch.functions.numbers import exceeds_threshold, finite_or_null, is_finite
from tillwatch.functions.text import format_amount, format_score
from tillwatch.functions.times import floor_timestamp, utc_day
from tillwatch.functions.vectors import map_vectors
from tillwatch.workspace import create_small_dataframe


def evaluate_columns(spark, values, *columns):
    return to_tuples(
        create_small_dataframe(spark, zip(values), "v double").select(*columns)
    )


def test_exceeds_threshold_is_strict_and_false_for_nan_and_null(spark):
    actual = evaluate_columns(
        spark, [0.05, 0.050001, NAN, None, INF], exceeds_threshold("v", 0.05)
    )
    assert actual == [(False,), (True,), (False,), (False,), (True,)]


def test_non_finite_values_are_detected_and_set_to_null(spark):
    actual = evaluate_columns(
        spark, [-1e308, NAN, None, INF, -INF], is_finite("v"), finite_or_null("v")
    )
    assert actual == [(True, -1e308), *[(False, None)] * 4]


def test_formatting_rounds_the_exact_binary_value(spark):
    rng = random.Random(1)
    values = [1234.5, 1235.5, 0.125, 2.675, 0.005, 0.5, -0.3, 0.0, 5e-324]
    values += [2.0**53, -(2.0**63), 1e23, sys.float_info.max]
    values += [rng.randrange(-(10**7), 10**7) / 1000 for _ in range(2000)]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-5, 30) for _ in range(1000)]
    actual = evaluate_columns(spark, values, format_amount("v"), format_score("v"))
    assert actual == [(f"${value:,.0f}", f"{value:.2f}") for value in values]


def test_formatting_returns_null_for_null_and_non_finite_values(spark):
    assert (
        evaluate_columns(
            spark, [None, NAN, INF, -INF], format_amount("v"), format_score("v")
        )
        == [(None, None)] * 4
    )


def test_days_and_time_buckets_use_utc_before_and_after_epoch(spark):
    micros_df = create_small_dataframe(
        spark, [(-1,), (86_399_999_999,), (86_400_000_000,)], "micros bigint"
    )
    timestamps_df = micros_df.selectExpr("timestamp_micros(micros) AS t")
    result_df = timestamps_df.select(
        utc_day("t"), F.unix_seconds(floor_timestamp("t", 2))
    )
    assert to_tuples(result_df) == [
        (date(1969, 12, 31), -2),
        (date(1970, 1, 1), 86_398),
        (date(1970, 1, 2), 86_400),
    ]


def test_map_vectors_preserves_null_row_positions(spark):
    def compute(x):
        return {"sum": x.sum(axis=0), "twice": 2 * x}

    for n_partitions in (1, 4):
        vectors_df = spark.range(4, numPartitions=n_partitions).selectExpr(
            "if(id % 2 = 1, array(id, 0.5D), NULL) AS x"
        )
        result_df = vectors_df.select(
            map_vectors(F.col("x"), 2, compute, "sum double, twice array<double>")
        )
        assert to_tuples(result_df) == [
            (None, None),
            (1.5, (2.0, 1.0)),
            (None, None),
            (3.5, (6.0, 1.0)),
        ]
