"""Training jobs that persist models and training datasets."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_day, utc_midnight
from tillwatch.model.detector import Detector
from tillwatch.operators.evaluation import mean_score
from tillwatch.operators.features import normal, select_inputs
from tillwatch.operators.scaling import (
    collect_moments,
    pool_moments,
    scaler_table,
    type_moments,
    with_standardized,
)
from tillwatch.operators.schedule import MIN_NEW_PAYMENTS, daily_version
from tillwatch.operators.scoring import score
from tillwatch.operators.splitting import SEED, with_split
from tillwatch.operators.training import FitResult, TrainingSettings, fit_model
from tillwatch.sources.history import read_history
from tillwatch.sources.models import ModelStore, get_latest_model
from tillwatch.sources.site import NOTIFICATION_SCHEMA, Site
from tillwatch.workspace import create_small_dataframe, stage_to_parquet

logger = logging.getLogger(__name__)

TRAINING_SET_SCHEMA = (
    "transaction_id bigint, x array<double>, z array<double>, split string"
)
_COPIES_PER_CHUNK = 100_000


class RetrainingResult(NamedTuple):
    """The fit result, the model reloaded from the store, and the reloaded model's validation loss."""

    fit: FitResult
    model: Detector
    validation_loss: float | None


def _with_line_keys(history_df: DataFrame) -> DataFrame:
    """Select the model inputs and add a unique ``line`` key built from each row's values and duplicate index.

    Duplicates are then split and distributed independently, regardless of how the files were read.
    """
    inputs_df = select_inputs(history_df, keep=["isfraud"])
    counts_df = stage_to_parquet(inputs_df.groupBy(*inputs_df.columns).count())
    chunks_df = counts_df.selectExpr(
        "*", f"explode(sequence(1, count, {_COPIES_PER_CHUNK})) AS first"
    )
    exploded_df = chunks_df.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_COPIES_PER_CHUNK - 1}, count))) AS copy",
    )
    return exploded_df.select(
        *inputs_df.columns, F.struct(*inputs_df.columns, "copy").alias("line")
    )


def retrain_from_history(
    spark: SparkSession,
    paths: Sequence[object],
    store: ModelStore,
    version: str,
    settings: TrainingSettings = TrainingSettings(),
) -> RetrainingResult:
    """Fit a model from scratch on the CSV history, save it as ``version``, then reload and validate it."""
    split_df = with_split(
        _with_line_keys(read_history(spark, paths)), "line", settings.seed
    )
    fit = fit_model(split_df, settings)
    store.save(
        fit.model,
        version,
        {"n_train": fit.n_train, "validation_loss": fit.best.validation_loss},
    )
    loaded_model = store.load(version)
    return RetrainingResult(
        fit,
        loaded_model,
        mean_score(split_df.where("split = 'validation'"), loaded_model),
    )


class DailyRunResult(NamedTuple):
    """Summary of a daily run. ``alert_rate`` is the fraction of validation rows flagged by the new model."""

    run_day: date
    n_new: int
    retrained: bool
    n_normal: int
    previous_version: str | None
    active_version: str | None
    validation_loss: float | None = None
    alert_rate: float | None = None


class NoisyModelError(RuntimeError):
    """Raised when a new model flags too many normal payments to be activated."""


def _resolve_run_version(store: ModelStore, run_day: date) -> str:
    """Return the version saved by an earlier attempt for this day, or else the first unused version name."""
    base_name = daily_version(run_day)
    candidates = chain([base_name], (f"{base_name}-{suffix}" for suffix in count(1)))
    return next(
        name
        for name in candidates
        if not store.holds(name) or store.details(name).get("run_day") == str(run_day)
    )


def filter_payments_by_date(
    payments: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    """Filter payments to an inclusive UTC date range, with partition pruning if they are partitioned by ``day``."""
    if "day" in payments.columns:
        return payments.where(
            F.col("day").between(start_date, end_date)
            if start_date
            else F.col("day") <= end_date
        )
    filtered_df = payments.where(
        F.col("created_at") < utc_midnight(end_date, days_later=1)
    )
    return (
        filtered_df.where(F.col("created_at") >= utc_midnight(start_date))
        if start_date
        else filtered_df
    )


def run_daily(
    payments: DataFrame,
    site: Site,
    run_day: date | None = None,
    minimum: int = MIN_NEW_PAYMENTS,
    settings: TrainingSettings = TrainingSettings(),
    max_alert_rate: float = 1.0,
) -> DailyRunResult:
    """Retrain on the archive through ``run_day`` (default: its latest day) if that day has enough new payments.

    The version metadata records the run day, so a retry skips training and only completes the remaining steps. If the
    model flags more than ``max_alert_rate`` of the normal validation rows, it is not saved and the job fails.
    """

    def get_active_version() -> str | None:
        model = get_latest_model(site.models.table())
        return model.version if model else None

    run_day = (
        run_day
        or payments.agg(
            F.max("day" if "day" in payments.columns else utc_day("created_at"))
        ).first()[0]
    )
    if run_day is None:
        raise ValueError("There are no payments, so there is no day to run for.")
    payments_to_date = filter_payments_by_date(payments, None, run_day)
    n_new = filter_payments_by_date(payments, run_day, run_day).count()
    if n_new <= minimum:
        logger.info("Not retraining: %s brought only %d payments", run_day, n_new)
        current_version = get_active_version()
        return DailyRunResult(
            run_day,
            n_new,
            False,
            normal(payments_to_date).count(),
            current_version,
            current_version,
        )

    version = _resolve_run_version(site.models, run_day)
    if not site.models.holds(version):
        split_df = with_split(payments_to_date, seed=settings.seed)
        fit = fit_model(split_df, settings)
        validation_df = score(split_df.where("split = 'validation'"), fit.model)
        (alert_rate,) = validation_df.selectExpr(
            "avg(int(is_fraud_prediction))"
        ).first()
        if alert_rate is not None and alert_rate > max_alert_rate:
            raise NoisyModelError(
                f"The model of {run_day} flags {alert_rate:.0%} of normal payments and was not saved."
            )
        metadata = {
            "n_normal": fit.n_train + fit.n_validation,
            "validation_loss": fit.best.validation_loss,
        }
        metadata |= {
            "run_day": str(run_day),
            "alert_rate": alert_rate,
            "previous_version": get_active_version(),
        }
        site.models.save(fit.model, version, metadata)
    metadata = site.models.details(version) | {"run_day": run_day}
    result = DailyRunResult(
        n_new=n_new, retrained=True, active_version=get_active_version(), **metadata
    )
    notification = (
        run_day,
        version,
        result.previous_version,
        result.validation_loss,
        result.alert_rate,
    )
    site.notices.append(
        create_small_dataframe(site.spark, [notification], NOTIFICATION_SCHEMA), version
    )
    return result


def write_training_sets(payments: DataFrame, path: object, seed: int = SEED) -> None:
    """Write standardized training and validation rows partitioned by split, plus the scaler and its feature list."""
    split_df = with_split(payments, seed=seed)
    moments_df = stage_to_parquet(type_moments(split_df, F.expr("split = 'train'")))
    standardized_df = with_standardized(
        split_df.where("split != 'unused'"), pool_moments(collect_moments(moments_df))
    )
    standardized_df.select("transaction_id", "x", "z", "split").write.partitionBy(
        "split"
    ).parquet(f"{path}/sets")
    scaler_table(moments_df).coalesce(1).write.parquet(f"{path}/scaler")


def read_training_sets(spark: SparkSession, path: object) -> DataFrame:
    """Read the rows written by ``write_training_sets``."""
    return spark.read.schema(TRAINING_SET_SCHEMA).parquet(f"{path}/sets")
