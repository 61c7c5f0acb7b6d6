"""Tests for train/validation splits, feature scaling and batching."""

import numpy as np
import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import make_df, make_payment
from tillwatch.jobs.retraining import write_training_sets
from tillwatch.operators.features import (
    build_feature_names,
    feature_vector,
    is_normal,
    normal,
    with_indicators,
)
from tillwatch.operators.scaling import (
    collect_moments,
    pool_moments,
    scaler_table,
    type_moments,
)
from tillwatch.operators.splitting import shuffled_batches, with_split
from tillwatch.plans import preparation
from tillwatch.plans.inputs import load_payments
from tillwatch.workspace import collect_at_most


def fit_scaler(spark, rows):
    payments = make_df(spark, "payments", rows)
    scaler = pool_moments(collect_moments(type_moments(payments, is_normal(payments))))
    return {name: (mean, scale) for name, mean, scale in zip(*scaler)}


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(spark):
    rows = [
        make_payment(n, amount=1e9 + n, oldbalanceorg=0.1, type=payment_type)
        for n, payment_type in enumerate(["A", "A", None])
    ]
    scaler = fit_scaler(
        spark, [*rows, make_payment(9, amount=5.0, type="ONLY FRAUD", isfraud=1)]
    )
    assert scaler["amount"] == pytest.approx((1e9 + 1, (2 / 3) ** 0.5), rel=1e-12)
    assert scaler["oldbalanceorg"] == (0.1, 1)
    assert scaler["type_ONLY FRAUD"] == (0, 1)


def test_fit_scaler_raises_without_normal_payments(spark):
    with pytest.raises(ValueError, match="no normal payment"):
        fit_scaler(spark, [make_payment(1, isfraud=1), make_payment(2, amount=None)])


def test_one_hot_encoding_handles_hundreds_of_types(spark):
    payments = spark.range(301).selectExpr(
        "id", "if(id < 300, lpad(id, 3, '0'), NULL) AS type"
    )
    encoded = with_indicators(payments).orderBy("id").collect()
    np.testing.assert_array_equal([row.indicators for row in encoded], np.eye(301, 300))


def test_per_type_and_array_slice_one_hot_encodings_match(
    spark, awkward_data, monkeypatch
):
    payments = load_payments(spark, awkward_data)
    names = build_feature_names(["", "PAYMENT", "it's \\", "😀", "unseen"])
    per_type_vector = feature_vector(payments, names)
    monkeypatch.setattr("tillwatch.operators.features._MAX_SPELLED_OUT", 6)
    assert "array_position" in str(feature_vector(payments, names))
    assert payments.where(
        ~per_type_vector.eqNullSafe(feature_vector(payments, names))
    ).isEmpty()


def test_feature_cast_raises_on_non_numeric_string(spark):
    payments = spark.sql("SELECT * FROM VALUES ('1.5'), ('lots') AS given(amount)")
    vector = feature_vector(payments, ["amount"])
    assert payments.where("amount = '1.5'").select(vector).first()[0] == [1.5]
    with pytest.raises(NumberFormatException):
        payments.select(vector).collect()


@pytest.mark.parametrize("label", ["isfraud", "1"], ids=["some fitted", "none fitted"])
def test_driver_and_distributed_scalers_match(spark, awkward_data, label):
    payments = load_payments(spark, awkward_data).withColumn("isfraud", F.expr(label))
    moments = type_moments(payments, is_normal(payments))
    assert_same_rows(scaler_table(moments), scaler_table(moments, max_collected=2))


def test_scaler_table_handles_high_cardinality_types(spark):
    payments = make_df(spark, "payments", [make_payment(1)]).withColumn(
        "type", F.expr("explode(sequence(1, 10001))")
    )
    scaler = scaler_table(
        type_moments(payments.withColumn("type", F.expr("string(type)")), F.lit(True))
    ).toPandas()
    assert sorted(scaler.feature_index) == list(range(10_006))
    indicators = scaler.query("feature_index >= 5")
    np.testing.assert_allclose(
        indicators[["mean", "scale"]], [[1 / 10_001, 100 / 10_001]] * 10_001
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_validation_split_is_about_20_percent_per_type_and_day(spark, any_data):
    split = preparation.train_validation_split(spark, any_data).toPandas()
    assert sorted(split.transaction_id) == list(
        brute_force.read_payments(any_data).query("normal").index
    )
    for _, group in [
        (None, split),
        *split.groupby(split.type.map(repr)),
        *split.groupby("day"),
    ]:
        assert (
            abs((group.split == "validation").sum() - len(group) / 5)
            <= 2 * len(group) ** 0.5
        )


def test_splits_and_batches_depend_on_seed_not_partitioning(
    spark, many_partitions, awkward_data
):
    payments = normal(load_payments(spark, awkward_data))
    shuffled = payments.repartition(5, "amount").sortWithinPartitions(
        F.desc("transaction_id")
    )
    assert_same_rows(with_split(payments), with_split(shuffled))
    assert_same_rows(
        shuffled_batches(payments, 2, 50), shuffled_batches(shuffled, 2, 50)
    )
    assert (
        with_split(payments, seed=1)
        .drop("draw")
        .exceptAll(with_split(payments).drop("draw"))
        .count()
        > 50
    )


def test_every_epoch_contains_each_payment_once_in_full_shuffled_batches(
    spark, many_partitions, labelled_data
):
    days = brute_force.read_payments(labelled_data).query("normal").created_at.dt.date
    schedule = preparation.epoch_batches(spark, labelled_data).toPandas()
    batch_numbers = schedule.pivot(
        index="transaction_id", columns="epoch", values="batch_no"
    )
    assert (list(batch_numbers.columns), list(batch_numbers.index)) == (
        [1, 2, 3, 4, 5],
        list(days.index),
    )
    for epoch in batch_numbers:
        assert sorted(batch_numbers[epoch]) == [
            position // 2048 for position in range(len(days))
        ]
        first_batch_distribution = days[batch_numbers[epoch] == 0].value_counts(
            normalize=True
        )
        assert (
            first_batch_distribution.sub(
                days.value_counts(normalize=True), fill_value=0
            )
            .abs()
            .max()
            < 0.06
        )
    expected_overlap = np.square(batch_numbers[1].value_counts(normalize=True)).sum()
    assert (batch_numbers[1] == batch_numbers[2]).mean() == pytest.approx(
        expected_overlap, abs=0.025
    )


def test_stored_datasets_are_standardized_with_training_statistics(spark, awkward_data):
    payments = brute_force.read_payments(awkward_data)
    stored = (
        preparation.prepare_training_data(spark, awkward_data)
        .toPandas()
        .sort_values("transaction_id")
    )
    x = brute_force.features(
        payments.query("normal"), brute_force.feature_names(payments)
    )
    x_train = x[stored.split == "train"]
    scales = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), 1)
    np.testing.assert_array_equal(np.stack(stored.x), x)
    np.testing.assert_allclose(
        np.stack(stored.z), (x - x_train.mean(axis=0)) / scales, atol=1e-11
    )


def test_write_training_sets_writes_split_partitions_and_scaler(
    spark, awkward_data, tmp_path
):
    write_training_sets(load_payments(spark, awkward_data), tmp_path)
    assert {path.name for path in tmp_path.glob("sets/split=*")} == {
        "split=train",
        "split=validation",
    }
    stored = (
        spark.read.parquet(str(tmp_path / "scaler")).orderBy("feature_index").collect()
    )
    assert [row.feature_name for row in stored] == brute_force.feature_names(
        brute_force.read_payments(awkward_data)
    )
