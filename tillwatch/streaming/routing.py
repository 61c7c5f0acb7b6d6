"""The scoring stream: decode incoming payments, score them, and route the results to the output sinks."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.model.detector import Detector
from tillwatch.operators.features import is_scorable
from tillwatch.operators.log_rows import to_log_rows
from tillwatch.operators.messages import dead_letters, decode, encode, with_source_id
from tillwatch.operators.scoring import alerts, score, score_as_of, with_model_version
from tillwatch.schema import (
    ALERT_THRESHOLD,
    PAYMENT_FIELDS,
    PREDICTION_FIELDS,
    VERSIONED_PREDICTION_FIELDS,
    Field,
)
from tillwatch.sources.alert_log import AlertLog
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.models import load_complete_models
from tillwatch.sources.site import Site
from tillwatch.sources.topics import Topic
from tillwatch.streaming.runner import Runner
from tillwatch.workspace import cached

logger = logging.getLogger(__name__)


class Outputs(NamedTuple):
    """Output sinks for the scoring stream. Only ``predictions`` is required."""

    predictions: Topic
    alerts: Topic | None = None
    log: AlertLog | None = None
    dead_letters: BatchTable | None = None

    @classmethod
    def of(cls, deployment: Site) -> Outputs:
        """Return all output sinks of a deployment."""
        return cls(
            deployment.predictions,
            deployment.alerts,
            deployment.alert_log,
            deployment.dead_letters,
        )


def score_messages(
    messages: DataFrame,
    model: Detector,
    threshold: float = ALERT_THRESHOLD,
    fields: Sequence[Field] = PAYMENT_FIELDS,
) -> DataFrame:
    """Return every message with its decoded fields, score and flag. Malformed messages do not affect other rows."""
    return score(decode(messages, fields).drop("corrupt"), model, threshold)


def _prune_payload(decoded_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Keep the raw payload only for rows that will be dead-lettered, to reduce cache and shuffle size."""
    if outputs.dead_letters:
        return decoded_df.withColumn(
            "payload", F.when(~is_scorable(decoded_df), F.col("payload"))
        )
    return decoded_df.drop("payload")


def _decode_payments(
    messages: DataFrame, outputs: Outputs, deduplicate: bool
) -> DataFrame:
    decoded_df = decode(messages).drop("corrupt")
    return (
        deduplicate_messages(_prune_payload(decoded_df, outputs))
        if deduplicate
        else decoded_df
    )


def write_scored_batch(
    scored_df: DataFrame,
    batch_key: str,
    outputs: Outputs,
    fields: Sequence[Field] = PREDICTION_FIELDS,
) -> None:
    """Write a batch with scores and ``model_version``: all rows as predictions, flagged ones as alerts and log rows.

    Unscorable messages remain in the predictions and are also written to the dead-letter table. Each sink skips batch
    keys it has already committed, so a replay after a partial failure completes the batch without duplicates.
    """
    with cached(_prune_payload(scored_df, outputs)) as scored_df:
        counts_df = scored_df.selectExpr(
            "count(*)",
            "count_if(is_fraud_prediction)",
            "count_if(anomaly_score IS NULL)",
        )
        n_rows, n_alerts, n_unscorable = counts_df.first()
        logger.info(
            "Batch %s: %d payments, %d alerts, %d unscorable",
            batch_key,
            n_rows,
            n_alerts,
            n_unscorable,
        )
        if n_rows:
            outputs.predictions.publish(
                encode(scored_df, "message_id", fields), batch_key
            )
        if n_alerts and outputs.alerts:
            outputs.alerts.publish(
                encode(alerts(scored_df), "message_id", fields), batch_key
            )
        if n_alerts and outputs.log:
            log_df = to_log_rows(
                with_source_id(alerts(scored_df)),
                link="coalesce(source_id, message_id)",
            )
            outputs.log.append(log_df, batch_key, n_alerts)
        if n_unscorable and outputs.dead_letters:
            outputs.dead_letters.append(dead_letters(scored_df), batch_key)


def start_scoring(
    messages: DataFrame,
    model: Detector,
    outputs: Outputs,
    runner: Runner,
    threshold: float = ALERT_THRESHOLD,
    deduplicate: bool = False,
) -> StreamingQuery:
    """Score a stream of messages with a single model, loaded before the stream starts.

    If ``deduplicate`` is set, redelivered messages are dropped.
    """
    scored_df = with_model_version(
        score(_decode_payments(messages, outputs, deduplicate), model, threshold),
        model.version,
    )
    return runner.start(
        scored_df,
        lambda batch_df, batch_key: write_scored_batch(batch_df, batch_key, outputs),
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["message_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``.

    The shuffle sends all copies of a message to one task, so each task deduplicates locally first to limit skew.
    No watermark is set: it would bound the state, but would also drop late-arriving first deliveries.
    """
    return messages.mapInArrow(
        _deduplicate_within_batches, messages.schema
    ).dropDuplicates(["message_id"])


def start_rolling_scoring(
    messages: DataFrame,
    models: Callable[[], DataFrame],
    outputs: Outputs,
    runner: Runner,
    threshold: float = ALERT_THRESHOLD,
    deduplicate: bool = False,
) -> StreamingQuery:
    """Score each message with the model that was active at ``sent_at``, and publish it with that model version.

    The model table is reloaded for every micro-batch, so retrained models are picked up without a restart.
    """

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        scored_df = score_as_of(
            batch_df, load_complete_models(models()), "sent_at", threshold
        )
        write_scored_batch(scored_df, batch_key, outputs, VERSIONED_PREDICTION_FIELDS)

    return runner.start(_decode_payments(messages, outputs, deduplicate), write_batch)
