"""Tests for distributed training and the jobs and experiments that use it."""

from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force, made_up
from tests.comparison import assert_same_rows, get_partition_filters, run_sql
from tillwatch.jobs.retraining import (
    NoisyModelError,
    filter_payments_by_date,
    run_daily,
)
from tillwatch.model.network import TRAINABLE_PARAMETERS
from tillwatch.operators.experiments import fit_per_type, walk_forward
from tillwatch.operators.scoring import score
from tillwatch.operators.splitting import with_split
from tillwatch.operators.training import (
    THOROUGH_SETTINGS,
    EpochResult,
    FitResult,
    TrainingSettings,
    build_shards,
    fit_model,
    shuffle_batch_indices,
)
from tillwatch.plans import intake, streams, training
from tillwatch.plans.inputs import load_payments
from tillwatch.schema import NUMERIC_COLUMNS
from tillwatch.workspace import session_settings

QUICK_SETTINGS = THOROUGH_SETTINGS._replace(epochs=2)


@pytest.mark.parametrize(
    ("losses", "last", "best"),
    [
        ([0.9, 0.5, 0.6, 0.5, 0.1], 4, 2),
        ([0.9, 1.0, 0.8, 0.9, 0.7], 5, 5),
        ([0.9, 0.9, 0.9, 0.1, 0.1], 3, 1),
    ],
)
def test_training_stops_after_two_epochs_without_improvement(losses, last, best):
    fit = FitResult(None, 1, 1, 1.0, [EpochResult(0, None, 0.0, 0.0)])
    while not fit.is_finished(TrainingSettings()):
        fit.epochs.append(
            EpochResult(len(fit.epochs), None, 0.0, losses[len(fit.epochs) - 1])
        )
    assert (fit.epochs[-1].number, fit.best.number) == (last, best)
    assert (
        max(epoch.number for epoch in fit.epochs[1:] if fit.improved_in(epoch)) == best
    )


@pytest.mark.parametrize("n_payments", [3000, 40_000])
def test_epoch_uses_each_row_once_and_only_last_batch_is_partial(
    spark, many_partitions, n_payments
):
    payments_df = spark.range(n_payments).selectExpr(
        "id transaction_id", "if(id % 3 = 0, 7, id) amount", "0 isfraud"
    )
    split_df = with_split(payments_df)
    settings = TrainingSettings(n_waves=3, shard_values=25_000)

    def summarize_batches(shard):
        for batch_no, row_indices in enumerate(
            [] if shard.held_out else shuffle_batch_indices(shard, settings, 0)
        ):
            yield 100 * shard.number + batch_no, np.array(
                [shard.wave, len(row_indices), shard.x[0, row_indices].sum()]
            )

    shards = build_shards(split_df, NUMERIC_COLUMNS, settings)
    waves, sizes, sums = np.transpose(
        [*shards.total(shards.read(), summarize_batches).values()]
    )
    assert (sizes.sum(), sums.sum()) == split_df.where("split = 'train'").selectExpr(
        "count(*)", "sum(amount)"
    ).first()
    assert set(sizes[:-1]) == {2048} and list(waves) == sorted(waves)
    assert len(set(waves)) == (
        1 if n_payments == 3000 else 3
    ) and "wave" in get_partition_filters(shards.read(wave=1))


def test_model_is_accurate_with_multiple_shards_and_waves(spark, sample_data):
    split_df = with_split(load_payments(spark, sample_data))
    model = fit_model(
        split_df, THOROUGH_SETTINGS._replace(n_waves=3, shard_values=10_000)
    ).model
    scored_pdf = (
        score(split_df, model, details=["baseline_score"])
        .dropna(subset="anomaly_score")
        .toPandas()
    )
    validation_pdf = scored_pdf.query("split == 'validation'")
    assert (
        validation_pdf.anomaly_score.median()
        < validation_pdf.baseline_score.median() / 2
    )
    assert (
        brute_force.roc_auc(
            scored_pdf.query("isfraud == 1").anomaly_score, validation_pdf.anomaly_score
        )
        > 0.85
    )


def test_weights_are_independent_of_non_training_rows_and_partitioning(
    spark, awkward_data
):
    split_df = with_split(load_payments(spark, awkward_data))
    perturbed_df = split_df.withColumn(
        "amount", F.expr("if(split = 'train', amount, amount * 1.01)")
    ).repartition(7)
    original_weights, perturbed_weights = (
        fit_model(df, QUICK_SETTINGS).epochs[-1].network.values
        for df in (split_df, perturbed_df)
    )
    np.testing.assert_array_equal(original_weights, perturbed_weights)


def test_fitted_model_reconstructs_normal_payments_but_not_fraud(spark, labelled_data):
    scored_pdf = (
        training.autoencoder_fit(spark, labelled_data)
        .toPandas()
        .set_index("transaction_id")
        .sort_index()
    )
    assert list(scored_pdf.index) == list(
        brute_force.read_payments(labelled_data).query("scorable").index
    )
    assert ((scored_pdf.split == "unused") == (scored_pdf.isfraud != 0)).all()
    validation_pdf = scored_pdf.query("split == 'validation'")
    assert (
        validation_pdf.anomaly_score.median()
        < validation_pdf.baseline_score.median() / 5
    )
    assert (
        brute_force.roc_auc(
            scored_pdf.query("isfraud == 1").anomaly_score, validation_pdf.anomaly_score
        )
        > 0.85
    )


def test_early_stopping_restores_best_epoch_weights(spark, any_data):
    epochs_pdf = (
        training.early_stopping(spark, any_data).toPandas().sort_values("epoch")
    )
    (best,) = epochs_pdf[epochs_pdf.is_best].itertuples()
    assert list(epochs_pdf.epoch) == list(range(1, min(5, best.epoch + 2) + 1))
    assert (
        best.validation_loss
        == epochs_pdf.validation_loss.min()
        == pytest.approx(best.kept_loss, rel=1e-12)
    )
    assert best.n_normal == brute_force.read_payments(any_data).normal.sum()


def test_retraining_from_history_reduces_loss_and_is_independent_of_file_splits(
    spark, sample_data
):
    run = training.retrain_model(spark, sample_data).first()
    assert run.best_loss < run.initial_loss
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert_same_rows(training.retrain_model(spark, sample_data), [run])


def test_retraining_from_history_handles_many_duplicate_rows(spark, awkward_data):
    history_pdf = run_sql(intake.CSV_SCAN_SQL, awkward_data).to_pandas()
    run = training.retrain_model(spark, awkward_data).first()
    assert run.feature_names == brute_force.feature_names(history_pdf)
    assert (
        run.n_normal
        == run.n_train + run.n_validation
        == len(history_pdf.dropna(subset=NUMERIC_COLUMNS).query("isfraud == 0"))
    )
    assert abs(run.n_validation - run.n_normal / 5) <= 2 * run.n_normal**0.5
    assert run.epochs_run == min(5, run.best_epoch + 2)


def test_fine_tuning_matches_reference_adam_updates(spark, awkward_data):
    weights = made_up.models()[1]
    x = brute_force.features(
        brute_force.read_payments(awkward_data).query("normal"),
        weights["feature_names"],
    )
    first_moment = dict.fromkeys(TRAINABLE_PARAMETERS, 0)
    second_moment = dict.fromkeys(TRAINABLE_PARAMETERS, 0)
    expected = []

    def compute_complex_step_gradient(name):
        perturbed_weights = weights[name] + 1e-30j * np.eye(len(weights[name]))
        return np.array(
            [
                brute_force.scores({**weights, name: row}, x).mean().imag * 1e30
                for row in perturbed_weights
            ]
        )

    for t in range(1, 12):
        expected.append((t - 1, len(x), float(brute_force.scores(weights, x).mean())))
        for name, g in {
            name: compute_complex_step_gradient(name) for name in TRAINABLE_PARAMETERS
        }.items():
            first_moment[name], second_moment[name] = (
                0.9 * first_moment[name] + 0.1 * g,
                0.999 * second_moment[name] + 0.001 * g * g,
            )
            step = (first_moment[name] / (1 - 0.9**t)) / (
                np.sqrt(second_moment[name] / (1 - 0.999**t)) + 1e-7
            )
            weights[name] = weights[name] - 0.001 * step
    assert_same_rows(training.fine_tune_saved_model(spark, awkward_data), expected)


def test_daily_job_activates_new_version_only_with_enough_new_payments(
    spark, small_data, sample_data
):
    low_volume_run, high_volume_run = (
        training.daily_retrain(spark, data_dir).first()
        for data_dir in (small_data, sample_data)
    )
    for run, data_dir in ((low_volume_run, small_data), (high_volume_run, sample_data)):
        payments_pdf = brute_force.read_payments(data_dir)
        days = payments_pdf.created_at.dt.date
        assert (run.run_day, run.n_new, run.n_normal) == (
            days.max(),
            (days == days.max()).sum(),
            payments_pdf.normal.sum(),
        )
    assert (
        low_volume_run.retrained,
        low_volume_run.active_version,
        low_volume_run.validation_loss,
    ) == (False, low_volume_run.previous_version, None)
    assert (
        high_volume_run.retrained
        and high_volume_run.active_version != high_volume_run.previous_version
        and high_volume_run.validation_loss > 0
    )


def test_daily_job_retry_does_not_duplicate_version_or_notification(
    spark, awkward_data, site, model
):
    site.models.add(model)
    payments_df = load_payments(spark, awkward_data)
    run_date = date(2025, 1, 31)
    run, retry = (
        run_daily(payments_df, site, run_date, minimum=10, settings=QUICK_SETTINGS)
        for _ in range(2)
    )
    in_training_window = (
        brute_force.read_payments(awkward_data).query("normal").created_at.dt.date
        <= run_date
    )
    assert retry == run
    assert (run.previous_version, run.active_version, run.n_normal) == (
        "b",
        "daily-2025-01-31",
        in_training_window.sum(),
    )
    assert (site.models.table().count(), site.notices.read().count()) == (2, 1)
    assert not run_daily(payments_df, site, run_date, minimum=run.n_new).retrained


def test_daily_job_avoids_version_collision_and_rejects_noisy_model(
    spark, awkward_data, site, model
):
    site.models.add(model._replace(version="daily-2025-01-31"))
    run_job = partial(
        run_daily,
        load_payments(spark, awkward_data),
        site,
        date(2025, 1, 31),
        minimum=10,
        settings=QUICK_SETTINGS,
    )
    with pytest.raises(NoisyModelError):
        run_job(max_alert_rate=0)
    assert site.models.table().count() == 1
    run = run_job()
    assert run_job() == run and (run.previous_version, run.active_version) == (
        "daily-2025-01-31",
        "daily-2025-01-31-1",
    )
    assert 0 < site.notices.read().first().alert_rate == run.alert_rate <= 1


def test_date_filter_prunes_archive_partitions(spark, site):
    site.archive.start_from(
        made_up.make_df(
            spark,
            "payments",
            [made_up.make_payment(n, n * made_up.SECONDS_PER_DAY) for n in range(3)],
        )
    )
    filtered_df = filter_payments_by_date(
        site.archive.read(), date(2025, 1, 31), date(2025, 1, 31)
    )
    assert "2025-01-31" in get_partition_filters(filtered_df) and [
        row.transaction_id for row in filtered_df.collect()
    ] == [1]


def test_per_type_models_require_enough_rows_and_beat_mean_baseline(
    spark, labelled_data
):
    result_pdf = (
        training.autoencoder_per_type(spark, labelled_data).toPandas().set_index("type")
    )
    counts = (
        brute_force.read_payments(labelled_data).query("normal").type.value_counts()
    )
    assert result_pdf.n_normal.to_dict() == counts.to_dict()
    assert (result_pdf.trained == (result_pdf.n_normal >= 200)).all() and (
        result_pdf.trained == result_pdf.validation_loss.notna()
    ).all()
    assert (result_pdf.validation_loss < result_pdf.baseline_loss * 0.75)[
        result_pdf.trained
    ].all()


def test_per_type_models_are_trained_independently(spark, awkward_data):
    payments_df = load_payments(spark, awkward_data)
    all_type_fits, transfer_only_fits = (
        fit_per_type(df, QUICK_SETTINGS, 50)
        for df in (payments_df, payments_df.where("type = 'TRANSFER'"))
    )
    assert sum(fit is not None for _, fit in all_type_fits.values()) > 1
    np.testing.assert_array_equal(
        all_type_fits["TRANSFER"][1].best.network.values,
        transfer_only_fits["TRANSFER"][1].best.network.values,
    )


def test_bottleneck_search_selects_width_with_highest_roc_auc(spark, labelled_data):
    payments_pdf = brute_force.read_payments(labelled_data)
    result_pdf = (
        training.bottleneck_search(spark, labelled_data)
        .toPandas()
        .set_index("width")
        .sort_index()
    )
    assert list(result_pdf.n_weights) == [
        17 * len(brute_force.feature_names(payments_pdf)) + 17 * w + 32
        for w in (2, 4, 6)
    ]
    assert set(result_pdf.n_fraud) == {
        len(payments_pdf.query("scorable and isfraud == 1"))
    }
    assert (
        list(result_pdf.index[result_pdf.chosen]) == [result_pdf.roc_auc.idxmax()]
        and result_pdf.roc_auc.max() > 0.85
    )
    assert (
        result_pdf.validation_loss.max()
        < result_pdf.baseline_loss.min()
        == result_pdf.baseline_loss.max()
    )


def test_walk_forward_does_not_leak_future_data(spark, awkward_data):
    payments_df = load_payments(spark, awkward_data)
    full_result_df = walk_forward(payments_df, minimum=50, settings=QUICK_SETTINGS)
    truncated_result_df = walk_forward(
        payments_df.where("created_at < TIMESTAMP '2025-02-02 00:00:00Z'"),
        minimum=50,
        settings=QUICK_SETTINGS,
    )
    assert_same_rows(full_result_df.where("day < '2025-02-02'"), truncated_result_df)
    assert [
        row.model_version for row in truncated_result_df.orderBy("day").collect()
    ] == [None, None, "daily-2025-01-31"]


def test_walk_forward_handles_outlier_date(spark):
    rows = [
        made_up.make_payment(n, n % 2 * made_up.SECONDS_PER_DAY, amount=float(n))
        for n in range(40)
    ]
    payments_df = made_up.make_df(
        spark,
        "payments",
        [*rows, made_up.make_payment(99, 60_000 * made_up.SECONDS_PER_DAY)],
    )
    daily_df = walk_forward(payments_df, minimum=10, settings=QUICK_SETTINGS)
    assert daily_df.selectExpr("count(*)", "max_by(model_version, day)").first() == (
        60_001,
        "daily-2025-01-31",
    )


def test_walk_forward_retraining_detects_most_fraud(spark, sample_data):
    daily_pdf = training.walk_forward_retraining(spark, sample_data).toPandas()
    payments_pdf = brute_force.read_payments(sample_data).query(
        "scorable and isfraud in (0, 1)"
    )
    tp, fp, fn, tn = daily_pdf[["tp", "fp", "fn", "tn"]].sum()
    assert (
        tp + fp + fn + tn
        == (
            payments_pdf.created_at.dt.date > daily_pdf.day[daily_pdf.retrain].min()
        ).sum()
    )
    assert tp / (tp + fn) > 0.7 and fp / (fp + tn) < 0.4


def test_newly_trained_model_scores_stream_accurately(spark, labelled_data):
    result_pdf = streams.train_then_score_stream(spark, labelled_data).toPandas()
    reference_pdf = run_sql(streams.STREAM_SCORE_SQL, labelled_data).to_pandas()
    expected = zip(reference_pdf.message_id, reference_pdf.anomaly_score.notna())
    assert sorted(zip(result_pdf.message_id, result_pdf.scorable)) == sorted(expected)
    assert (result_pdf.is_fraud_prediction == (result_pdf.anomaly_score > 0.05)).all()
    fraud_scores, normal_scores = (
        result_pdf.anomaly_score[result_pdf.scorable & (result_pdf.isfraud == label)]
        for label in (1, 0)
    )
    assert (
        result_pdf.anomaly_score.median() < 0.1
        and brute_force.roc_auc(fraud_scores, normal_scores) > 0.85
    )
