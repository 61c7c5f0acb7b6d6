"""Enrich streaming alerts with account history from the payment archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.model.detector import Detector
from tillwatch.operators.scoring import alerts
from tillwatch.schema import MODEL_INPUTS, get_fields_by_name
from tillwatch.sources.batches import BatchTable
from tillwatch.streaming.routing import score_messages
from tillwatch.streaming.runner import Runner
from tillwatch.workspace import cached, stage_to_parquet

ENRICHED_SCHEMA = (
    "message_id bigint, namedest string, anomaly_score double, "
    "n_received bigint, n_received_fraud bigint, n_from_sender bigint"
)
ROWS_PER_BUCKET = 250_000

_LANES = 64


class BucketedCounts:
    """Counts hash-partitioned into buckets by key, so that a lookup reads only the buckets for the requested keys."""

    def __init__(self, counts_df: DataFrame, keys: Sequence[str], rows_per_bucket: int):
        self.keys = list(keys)
        self._bucket = F.pmod(
            F.xxhash64(*keys), F.lit(counts_df.count() // rows_per_bucket + 1)
        )
        bucketed_df = counts_df.withColumn("bucket", self._bucket).repartition("bucket")
        self._stored = stage_to_parquet(
            bucketed_df.sortWithinPartitions("bucket", *keys), folders=["bucket"]
        )

    def buckets_for(self, df: DataFrame) -> DataFrame:
        """Return the counts pruned to the buckets that the keys in ``df`` hash to."""
        bucket_ids = df.agg(F.collect_set(self._bucket)).first()[0]
        return self._stored.where(F.col("bucket").isin(bucket_ids)).drop("bucket")

    def look_up(self, df: DataFrame) -> DataFrame:
        """Return the counts for each key in ``df``, replicated for every salt value (``lane``) it appears with."""
        return self.buckets_for(df).join(
            df.select(*self.keys, "lane").distinct(), self.keys
        )


class RecipientHistory:
    """Payment counts per recipient and per account pair, precomputed to avoid scanning the archive for every batch."""

    def __init__(self, payments: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET):
        by_pair = payments.where("namedest != ''").groupBy("namedest", "nameorig")
        pairs_df = stage_to_parquet(
            by_pair.agg(
                F.expr("count(*) AS n_from_sender"),
                F.expr("count_if(isfraud = 1) AS frauds"),
            )
        )
        recipient_aggs = [
            F.expr("sum(n_from_sender) AS n_received"),
            F.expr("sum(frauds) AS n_received_fraud"),
        ]
        self.recipients = BucketedCounts(
            pairs_df.groupBy("namedest").agg(*recipient_aggs),
            ["namedest"],
            rows_per_bucket,
        )
        known_sender_df = pairs_df.where("nameorig != ''").drop("frauds")
        self.pairs = BucketedCounts(
            known_sender_df, ["namedest", "nameorig"], rows_per_bucket
        )

    def attach(self, messages: DataFrame) -> DataFrame:
        """Left join the counts to messages by ``namedest`` and ``nameorig``, defaulting to 0 for unmatched rows."""
        # Salt the join key with ``lane`` to spread a hot recipient's alerts across tasks and reduce skew.
        enriched_df = salted_df = messages.withColumn(
            "lane", F.expr(f"pmod(xxhash64(message_id), {_LANES})")
        )
        for counts in (self.pairs, self.recipients):
            enriched_df = enriched_df.join(
                counts.look_up(salted_df), [*counts.keys, "lane"], "left"
            )
        return enriched_df.drop("lane").fillna(
            0, ["n_received", "n_received_fraud", "n_from_sender"]
        )


def start_enrichment(
    messages: DataFrame,
    model: Detector,
    history: RecipientHistory,
    output_table: BatchTable,
    runner: Runner,
) -> StreamingQuery:
    """Score a stream of messages and write the alerts, enriched with account history."""

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(batch_df):
            # count() materializes the cache, which gives the planner accurate size statistics.
            if batch_df.count():
                output_table.append(history.attach(batch_df), batch_key)

    scored_df = score_messages(
        messages,
        model,
        fields=get_fields_by_name(*MODEL_INPUTS, "nameorig", "namedest"),
    )
    return runner.start(
        alerts(scored_df).select("message_id", "namedest", "nameorig", "anomaly_score"),
        write_batch,
    )
