"""Model retraining jobs and training experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.retraining import retrain_from_history, run_daily
from tillwatch.operators.baselines import classify_last_days, with_linear_score
from tillwatch.operators.evaluation import mean_score
from tillwatch.operators.experiments import (
    compare_code_widths,
    fit_per_type,
    walk_forward,
)
from tillwatch.operators.features import scorable
from tillwatch.operators.fine_tuning import fine_tune
from tillwatch.operators.schedule import daily_volume
from tillwatch.operators.scoring import score
from tillwatch.operators.splitting import with_split
from tillwatch.operators.training import THOROUGH_SETTINGS, fit_model
from tillwatch.plans import sql
from tillwatch.plans.inputs import (
    stage_history_files,
    load_payments,
    create_site_with_models,
)
from tillwatch.sources.models import get_active_model
from tillwatch.sources.site import Site
from tillwatch.workspace import create_small_dataframe


def retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model from scratch on the CSV history, save and reload it, and return the training metrics."""
    fit, model, loss = retrain_from_history(
        spark,
        stage_history_files(spark, data_dir),
        Site.scratch(spark).models,
        "history",
    )
    counts = (fit.n_train + fit.n_validation, fit.n_train, fit.n_validation)
    metrics = (
        fit.epochs[-1].number,
        fit.best.number,
        fit.epochs[0].validation_loss,
        loss,
    )
    schema = (
        "feature_names array<string>, n_normal bigint, n_train bigint, n_validation bigint, "
        "epochs_run int, best_epoch int, initial_loss double, best_loss double"
    )
    return create_small_dataframe(
        spark, [(model.scaler.feature_names, *counts, *metrics)], schema
    )


def retrain_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's payment count and whether it is high enough to trigger scheduled retraining."""
    return daily_volume(load_payments(spark, data_dir))


RETRAIN_GATE_SQL = f"""
WITH dated AS (SELECT {sql.day("created_at")} AS day FROM payments),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM dated)
SELECT calendar.day, count(dated.day) AS n_new, count(dated.day) > 1000 AS retrain
FROM calendar LEFT JOIN dated ON calendar.day = dated.day GROUP BY calendar.day"""


def daily_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job for the archive's latest day: check volume, retrain, activate and write a notification."""
    run = run_daily(
        load_payments(spark, data_dir), create_site_with_models(spark, data_dir)
    )
    schema = (
        "run_day date, n_new bigint, retrained boolean, n_normal bigint, "
        "previous_version string, active_version string, validation_loss double, alert_rate double"
    )
    return create_small_dataframe(spark, [run], schema).drop("alert_rate")


def autoencoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train to convergence on the archive and return its anomaly scores alongside a mean-predictor baseline."""
    split_df = with_split(load_payments(spark, data_dir))
    scored_df = score(
        scorable(split_df),
        fit_model(split_df, THOROUGH_SETTINGS).model,
        details=["baseline_score"],
    )
    return scored_df.select(
        "transaction_id", "isfraud", "split", "anomaly_score", "baseline_score"
    )


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch losses until training stops, plus the validation loss recomputed with the best weights."""
    split_df = with_split(load_payments(spark, data_dir))
    fit = fit_model(split_df, THOROUGH_SETTINGS._replace(epochs=5))
    n_normal = fit.n_train + fit.n_validation
    rows = [
        (
            epoch.number,
            n_normal,
            epoch.train_loss,
            epoch.validation_loss,
            fit.improved_in(epoch),
            epoch is fit.best,
        )
        for epoch in fit.epochs[1:]
    ]
    schema = "epoch int, n_normal bigint, train_loss double, validation_loss double, improved boolean, is_best boolean"
    best_model_loss = mean_score(split_df.where("split = 'validation'"), fit.model)
    return create_small_dataframe(spark, rows, schema).withColumn(
        "kept_loss", F.lit(best_model_loss).cast("double")
    )


def fine_tune_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the active model on the archive for ten exact gradient steps, save a new version and return losses."""
    store = create_site_with_models(spark, data_dir).models
    model = get_active_model(store.table())
    tuning_result = fine_tune(load_payments(spark, data_dir), model)
    store.save(tuning_result.model, store.unused_name(f"{model.version}-tuned"))
    rows = [
        (steps, tuning_result.n_rows, loss)
        for steps, loss in enumerate(tuning_result.losses)
    ]
    return create_small_dataframe(
        spark, rows, "steps_done int, n_rows bigint, loss double"
    )


def autoencoder_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model per payment type with enough normal payments, and return the losses."""
    fits = fit_per_type(load_payments(spark, data_dir))
    rows = []
    Site.scratch(spark).models.save_all(
        {
            f"type-{payment_type}": fit.model
            for payment_type, (_, fit) in fits.items()
            if fit
        }
    )
    for payment_type, (n_normal, fit) in fits.items():
        metrics = (
            (fit.n_validation, fit.best.validation_loss, fit.baseline_loss)
            if fit
            else (None, None, None)
        )
        rows.append((payment_type, n_normal, fit is not None, *metrics))
    schema = (
        "type string, n_normal bigint, trained boolean, "
        "n_validation bigint, validation_loss double, baseline_loss double"
    )
    return create_small_dataframe(spark, rows, schema)


def bottleneck_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bottleneck sizes 2, 4 and 6 by how well each model separates fraud from normal payments."""
    return compare_code_widths(load_payments(spark, data_dir))


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining from the archive's first day and return the detection results per day."""
    return walk_forward(load_payments(spark, data_dir))


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's four-component PCA reconstruction error, a baseline the autoencoder should beat."""
    return with_linear_score(load_payments(spark, data_dir)).select(
        "transaction_id", "linear_score"
    )


def supervised_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's fraud probabilities from a random forest trained on the labels of all earlier days."""
    return classify_last_days(load_payments(spark, data_dir)).select(
        "transaction_id", "isfraud", "fraud_probability"
    )
