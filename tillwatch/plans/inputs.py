"""Helpers for loading query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.model.detector import Detector
from tillwatch.sources.history import write_history_files
from tillwatch.sources.models import (
    NoModelError,
    get_active_model,
    load_complete_models,
    iter_models,
)
from tillwatch.sources.site import Site
from tillwatch.sources.tables import read_table, table_path
from tillwatch.sources.topics import replay_capture
from tillwatch.streaming.runner import Runner
from tillwatch.workspace import create_scratch_folder

# Replay large captures in micro-batches of this size to limit reprocessing after a failure.
REPLAY_BATCH_BYTES = 256 * 2**30


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived payments."""
    return read_table(spark, data_dir, "payments")


def load_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the existing alert log."""
    return read_table(spark, data_dir, "fraud_logs")


def load_active_model(spark: SparkSession, data_dir: str) -> Detector:
    """Load the active model, raising an error if there is none."""
    return get_active_model(read_table(spark, data_dir, "saved_models"))


def load_saved_models(
    spark: SparkSession, data_dir: str, required: bool = False
) -> list[Detector]:
    """Load all complete models, newest first."""
    models = load_complete_models(read_table(spark, data_dir, "saved_models"))
    if required and not models:
        raise NoModelError("There is no complete model.")
    return models


def stage_history_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Write the CSV history to a temporary directory and return the paths."""
    return write_history_files(
        read_table(spark, data_dir, "history_lines"),
        create_scratch_folder(spark) / "history",
    )


def incoming_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured incoming topic as a stream."""
    return replay_capture(
        spark,
        table_path(data_dir, "raw_messages"),
        maxBytesPerTrigger=REPLAY_BATCH_BYTES,
    )


def predictions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured predictions topic as a stream."""
    return replay_capture(
        spark,
        table_path(data_dir, "prediction_messages"),
        maxBytesPerTrigger=REPLAY_BATCH_BYTES,
    )


def create_site_with_log(spark: SparkSession, data_dir: str) -> Site:
    """Create a temporary deployment seeded with the existing alert log."""
    deployment = Site.scratch(spark)
    deployment.alert_log.rewrite(lambda _: load_alert_log(spark, data_dir))
    return deployment


def create_site_with_models(spark: SparkSession, data_dir: str) -> Site:
    """Create a temporary deployment seeded with the saved models, raising an error if there are none."""
    deployment = Site.scratch(spark)
    load_active_model(spark, data_dir)
    for model in iter_models(read_table(spark, data_dir, "saved_models")):
        deployment.models.add(model)
    return deployment


def create_drain_runner(deployment: Site) -> Runner:
    """Create a stream runner that processes all available input and then stops."""
    return Runner(deployment.checkpoint("replay"), interval=None)
