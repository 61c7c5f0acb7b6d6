"""Jobs that ingest payments into the incoming topic and run them through the pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import is_finite
from tillwatch.model.detector import Detector
from tillwatch.operators.messages import encode, with_source_id
from tillwatch.operators.requests import validate
from tillwatch.operators.scoring import score, with_model_version
from tillwatch.schema import NUMERIC_COLUMNS
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.history import read_history
from tillwatch.sources.site import Site
from tillwatch.sources.topics import Topic
from tillwatch.streaming.routing import Outputs, write_scored_batch, start_scoring
from tillwatch.streaming.runner import Runner
from tillwatch.workspace import cached

SCORING_STREAM = "scoring"


def ingest(
    requests: DataFrame, key: str, topic: Topic, rejected_table: BatchTable
) -> None:
    """Publish accepted requests in arrival order and store rejected ones with their body and invalid fields."""
    with cached(
        validate(requests).withColumn("body", F.expr("if(accepted, NULL, body)"))
    ) as validated_df:
        accepted_df = validated_df.where("accepted").orderBy(
            "received_at", "request_id"
        )
        topic.publish(
            encode(
                accepted_df.withColumnRenamed("received_at", "sent_at"), "request_id"
            ),
            key,
            in_order=True,
        )
        rejected_table.append(validated_df.where("NOT accepted"), key)


def publish_payments(payments: DataFrame, key: str, topic: Topic) -> None:
    """Publish archived payments with their transaction ids."""
    topic.publish(
        encode(payments.withColumnRenamed("created_at", "sent_at"), "transaction_id"),
        key,
    )


def publish_history(
    spark: SparkSession, paths: Sequence[object], key: str, topic: Topic
) -> None:
    """Publish every well-formed row of the CSV history in source order, without rate limiting."""
    topic.publish(encode(read_history(spark, paths, in_order=True)), key, in_order=True)


def score_history(
    spark: SparkSession,
    paths: Sequence[object],
    key: str,
    model: Detector,
    outputs: Outputs,
) -> None:
    """Score the CSV history as one batch and write the results. Its alerts have no source message to reference."""
    history_df = read_history(spark, paths).selectExpr(
        "* EXCEPT (file_name)", "bigint(NULL) AS message_id"
    )
    write_scored_batch(
        with_model_version(score(history_df, model), model.version),
        key,
        outputs._replace(dead_letters=None),
    )


def retry_dead_letters(
    letters: DataFrame, key: str, model: Detector, outputs: Outputs, rest: BatchTable
) -> None:
    """Deduplicate dead letters and reparse them with the request validation rules.

    Recovered records are scored and written to ``outputs``; unrecoverable ones are appended to ``rest``.
    """
    validated_df = validate(with_source_id(letters).distinct(), "payload")
    with cached(
        validated_df.withColumn(
            "recovered", F.col("accepted") & is_finite(*NUMERIC_COLUMNS)
        )
    ) as retried_df:
        scored_df = with_model_version(
            score(retried_df.where("recovered"), model), model.version
        )
        write_scored_batch(scored_df, key, outputs._replace(dead_letters=None))
        rest.append(retried_df.where("NOT recovered"), key)


def retry_new_dead_letters(site: Site, model: Detector) -> None:
    """Retry the dead letters received since the last call, tracking progress in a streaming checkpoint."""
    retry_batch = partial(
        retry_dead_letters,
        model=model,
        outputs=Outputs.of(site),
        rest=site.unrecoverable,
    )
    Runner(site.checkpoint("retry"), interval=None).start(
        site.dead_letters.stream(), retry_batch
    ).awaitTermination()


def run_end_to_end(requests: DataFrame, key: str, model: Detector, site: Site) -> None:
    """Initialize the alert log, validate and publish the requests, score the topic, and log the alerts."""
    outputs = Outputs.of(site)
    ingest(requests, key, site.incoming, site.refused)
    runner = Runner(site.checkpoint(SCORING_STREAM), interval=None)
    start_scoring(site.incoming.stream(), model, outputs, runner).awaitTermination()
