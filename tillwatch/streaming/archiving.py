"""Write the archive and the alert log from one stream, so that every alert references its archived payment."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.model.detector import Detector
from tillwatch.operators.log_rows import to_log_rows
from tillwatch.operators.scoring import alerts, score, with_model_version
from tillwatch.sources.alert_log import AlertLog
from tillwatch.sources.archive import PaymentArchive
from tillwatch.streaming.runner import Runner
from tillwatch.workspace import stage_to_parquet


def start_archiving(
    messages: DataFrame,
    model: Detector,
    archive: PaymentArchive,
    alert_log: AlertLog,
    runner: Runner,
) -> StreamingQuery:
    """Archive each parseable message once, and log flagged payments under their new transaction IDs.

    Scoring runs on the archived batch, so a log row is never written before its payment. If the job fails
    between the two writes, replaying the batch completes the log with the same IDs.
    """
    # Existing log rows may be orphaned. Never reuse their transaction IDs, or they would reference unrelated payments.
    max_logged_id = alert_log.read().selectExpr("max(transaction_id)").first()[0] or 0

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        inserted_df = archive.merge(batch_df, batch_key, above=max_logged_id)
        if inserted_df is not None:
            alert_log.append(
                stage_to_parquet(
                    to_log_rows(
                        with_model_version(
                            alerts(score(inserted_df, model)), model.version
                        )
                    )
                ),
                batch_key,
            )

    return runner.start(messages, write_batch)
