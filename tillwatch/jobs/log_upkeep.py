"""Maintenance jobs that rewrite the alert log. Existing data stays readable until the rewrite completes."""

from pyspark.sql import DataFrame

from tillwatch.model.detector import Detector
from tillwatch.operators.log_rows import upsert_predictions, without_replays
from tillwatch.sources.alert_log import FolderAlertLog


def compact_log(alert_log: FolderAlertLog) -> DataFrame:
    """Compact small files into a few files per day, dropping duplicate rows written by replays."""
    return alert_log.rewrite(without_replays, by_day=True)


def rescore_archive(
    alert_log: FolderAlertLog, payments: DataFrame, model: Detector
) -> DataFrame:
    """Rescore the archive and upsert the predictions into the log. Rerunning leaves all log columns unchanged."""
    return alert_log.rewrite(
        lambda log_df: upsert_predictions(
            log_df, alert_log.highest_id(), payments, model
        )
    )
