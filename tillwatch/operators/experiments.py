"""Experiments that train multiple models in shared passes over the data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import MICROS_PER_DAY, to_epoch_day, utc_day
from tillwatch.model.detector import Scaler
from tillwatch.operators.evaluation import confusion_counts, ranking_metrics, with_rates
from tillwatch.operators.features import filter_labelled, learn_feature_names, normal
from tillwatch.operators.scaling import (
    collect_moments,
    n_fitted,
    pool_moments,
    type_moments,
)
from tillwatch.operators.schedule import MIN_NEW_PAYMENTS, daily_version, daily_volume
from tillwatch.operators.scoring import (
    model_attribute,
    model_index_as_of,
    explode_scores,
    score_as_of,
    score_with_models,
)
from tillwatch.operators.splitting import with_split
from tillwatch.operators.training import (
    THOROUGH_SETTINGS,
    FitResult,
    Run,
    TrainingSettings,
    build_shards,
    fit_latent_dims,
    train,
)
from tillwatch.schema import NUMERIC_COLUMNS
from tillwatch.workspace import create_small_dataframe, stage_to_parquet

MIN_ROWS_PER_TYPE = 200
# Small batches give enough optimizer steps even for a type with only a few hundred payments.
PER_TYPE_SETTINGS = THOROUGH_SETTINGS._replace(batch_size=32, decay=0.8)
# The first scheduled model also needs enough steps, as it may have only one day of training data.
FIRST_DAY_SETTINGS = PER_TYPE_SETTINGS._replace(epochs=15, patience=4, decay=0.9)


def fit_per_type(
    payments: DataFrame,
    settings: TrainingSettings = PER_TYPE_SETTINGS,
    min_rows: int = MIN_ROWS_PER_TYPE,
) -> dict[str, tuple[int, FitResult | None]]:
    """Fit a model on the five numeric features for each type with at least ``min_rows`` normal payments.

    Returns each type's normal payment count and fit result, which is ``None`` below ``min_rows``.
    A large type spans as many shards as needed, and each model trains only on rows of its own type.
    """
    split_df = with_split(
        normal(payments).where("type IS NOT NULL"), seed=settings.seed
    )
    moments = collect_moments(
        type_moments(
            split_df, F.expr("split = 'train'"), extra=[F.expr("count(*) AS n_normal")]
        )
    )
    eligible = [row for row in moments if row.n_normal >= min_rows]
    fits = {}
    if eligible:
        shards = build_shards(
            split_df.where(F.col("type").isin([row.type for row in eligible])),
            NUMERIC_COLUMNS,
            settings,
            cohort="type",
        )
        runs = [
            Run(
                Scaler(
                    *(field[: len(NUMERIC_COLUMNS)] for field in pool_moments([row]))
                ),
                cohort=row.type,
            )
            for row in eligible
        ]
        fits = {
            run.cohort: fit for run, fit in zip(runs, train(shards, runs, settings))
        }
    return {row.type: (row.n_normal, fits.get(row.type)) for row in moments}


def compare_code_widths(
    payments: DataFrame,
    latent_dims: Sequence[int] = (2, 4, 6),
    settings: TrainingSettings = THOROUGH_SETTINGS,
) -> DataFrame:
    """Train one network per latent dimension and mark the one with the highest ROC AUC as ``chosen``.

    ROC AUC is computed on the validation and fraud rows. Ties go to the smallest dimension.
    """
    split_df = with_split(payments, seed=settings.seed)
    fits = fit_latent_dims(split_df, latent_dims, settings)
    held_out = split_df.where("split = 'validation' OR isfraud = 1")
    scores = explode_scores(score_with_models(held_out, [fit.model for fit in fits]))
    model_metrics = sorted(ranking_metrics(scores, len(fits)).collect())
    _, best_dim = min(
        (-(metrics.roc_auc or 0), dim)
        for metrics, dim in zip(model_metrics, latent_dims)
    )
    rows = [
        (
            dim,
            fit.best.network.trained.size,
            metrics.n_fraud,
            fit.best.validation_loss,
            fit.baseline_loss,
            metrics.roc_auc,
        )
        for dim, fit, metrics in zip(latent_dims, fits, model_metrics)
    ]
    schema = "width int, n_weights int, n_fraud bigint, validation_loss double, baseline_loss double, roc_auc double"
    return create_small_dataframe(payments.sparkSession, rows, schema).withColumn(
        "chosen", F.col("width") == best_dim
    )


def _fit_daily_models(
    split_df: DataFrame, volume: DataFrame, settings: TrainingSettings
) -> dict[date, FitResult]:
    """Fit a model for each retraining day that has new training rows, without leakage from later days."""
    next_retrain_sql = (
        "string(min(if(retrain, day, NULL)) OVER (ORDER BY day DESC)) AS learned_on"
    )
    schedule = stage_to_parquet(
        volume.where("n_new > 0")
        .selectExpr("day", next_retrain_sql)
        .where("learned_on IS NOT NULL")
    )
    scheduled_df = split_df.join(schedule, "day")
    moments = stage_to_parquet(
        type_moments(scheduled_df, F.expr("split = 'train'"), by=["learned_on"])
    )
    if moments.where("n_rows > 0").isEmpty():
        return {}

    shards = build_shards(
        scheduled_df, learn_feature_names(moments), settings, cohort="learned_on"
    )
    update_settings = settings._replace(
        epochs=1, learning_rate=settings.learning_rate * settings.decay**settings.epochs
    )
    fits, moment_history, latest_fit = {}, [], None
    for day, rows in groupby(
        moments.orderBy("learned_on", "type").toLocalIterator(),
        attrgetter("learned_on"),
    ):
        moment_history += (new_moments := list(rows))
        if n_fitted(new_moments):
            scaler = pool_moments(moment_history)
            warm_start = (
                latest_fit.model.network_for(scaler.feature_names)
                if latest_fit
                else None
            )
            (latest_fit,) = train(
                shards,
                [Run(scaler, cohort=day, start=warm_start)],
                update_settings if warm_start else settings,
            )
            fits[date.fromisoformat(day)] = latest_fit._replace(
                n_train=n_fitted(moment_history)
            )
    return fits


def walk_forward(
    payments: DataFrame,
    minimum: int = MIN_NEW_PAYMENTS,
    settings: TrainingSettings = FIRST_DAY_SETTINGS,
) -> DataFrame:
    """Backtest the daily retraining schedule, returning one row per day.

    Each day that meets the retraining threshold produces a model whose feature list and scaler use all data up to
    and including that day. It scores from the next midnight until it is replaced. The first model is trained from
    scratch. Later ones warm-start from the previous model and train only on new rows, so cost is linear in row count.
    """
    split_df = with_split(payments, seed=settings.seed).withColumn(
        "day", utc_day("created_at")
    )
    volume = stage_to_parquet(daily_volume(payments, minimum))
    fits = dict(reversed(_fit_daily_models(split_df, volume, settings).items()))
    models = [
        fit.model._replace(
            version=daily_version(day),
            saved_at_micros=(to_epoch_day(day) + 1) * MICROS_PER_DAY,
        )
        for day, fit in fits.items()
    ]

    scored = score_as_of(filter_labelled(split_df), models, "created_at").where(
        "model_version IS NOT NULL"
    )
    daily_metrics = with_rates(
        scored.groupBy("day").agg(*confusion_counts("is_fraud_prediction"))
    )
    model_index = model_index_as_of(
        models, f"timestamp_micros(unix_date(day) * {MICROS_PER_DAY})"
    )
    daily_models = volume.select(
        "*",
        model_attribute(
            [model.version for model in models], "string", model_index
        ).alias("model_version"),
        model_attribute(
            [fit.n_train for fit in fits.values()], "bigint", model_index
        ).alias("n_train"),
        model_attribute(
            [fit.best.validation_loss for fit in fits.values()], "double", model_index
        ).alias("validation_loss"),
    )
    return daily_models.join(daily_metrics, "day", "left")
