"""File-backed and Kafka topics of JSON messages. Both expose messages as rows of ``TOPIC_SCHEMA``.

The topic, not the producer, assigns each ``message_id``: a unique offset that is higher than those of all earlier
batches. The ID of the originating record (a request, an archived payment or a message from another topic) is
stored alongside the payload as ``source_id``.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.messages import with_source_id
from tillwatch.operators.ordering import ROW_BITS
from tillwatch.schema import MESSAGE_SCHEMA, TOPIC_SCHEMA
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.files import SharedPath

_MAX_KAFKA_PARTITIONS = 2**16
_MAX_WRITERS = 2**24


class Topic(Protocol):
    """A message topic that supports batch writes and both batch and streaming reads."""

    def publish(
        self, messages: DataFrame, batch_key: str, in_order: bool = False
    ) -> None:
        """Publish a batch of new messages. ``batch_key`` identifies the batch so that retries can be detected.

        Set ``in_order`` if the rows are sorted and their message IDs must preserve that order.
        """

    def relay(self, messages: DataFrame, batch_key: str) -> None:
        """Republish a batch captured from a topic, which already includes message IDs and any redeliveries."""

    def read(self) -> DataFrame:
        """Read all messages as a batch DataFrame."""

    def stream(self) -> DataFrame:
        """Read all messages as a streaming DataFrame."""

    def follow(self, checkpoint: str) -> DataFrame:
        """Stream only the messages that arrive after the query with this checkpoint first starts."""


class FolderTopic:
    """A file-backed topic. Each batch is committed atomically and exactly once.

    ``options`` are passed to Spark's file stream source, for example ``maxBytesPerTrigger``.
    """

    def __init__(self, spark: SparkSession, path: object, **options: object):
        self._table = BatchTable(spark, path, TOPIC_SCHEMA)
        self._options = options

    def publish(
        self, messages: DataFrame, batch_key: str, in_order: bool = False
    ) -> None:
        """Append a batch with IDs above the current maximum, unless it is empty or already committed.

        IDs have gaps so that tasks can assign them without coordination. With ``in_order``, each task gets its own
        range. Otherwise IDs are interleaved across tasks, as for Kafka partitions, which uses less of the ID space.
        """
        last_batch_df = self._table.read_last_batch()
        start_id = (
            1
            if last_batch_df is None
            else last_batch_df.agg(F.max("message_id")).first()[0] + 1
        )
        interleaved_id = f"message_id % {2**ROW_BITS} * {_MAX_WRITERS} + shiftright(message_id, {ROW_BITS})"
        indexed_df = messages.withColumn("message_id", F.monotonically_increasing_id())
        self._table.append(
            indexed_df.withColumn(
                "message_id",
                start_id + F.expr("message_id" if in_order else interleaved_id),
            ),
            batch_key,
        )

    def relay(self, messages: DataFrame, batch_key: str) -> None:
        """Append captured messages, preserving their IDs."""
        self._table.append(with_source_id(messages), batch_key)

    def read(self) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        return self._table.read()

    def stream(self) -> DataFrame:
        """Read all messages as a streaming DataFrame."""
        return self._table.stream(**self._options)

    def follow(self, checkpoint: str) -> DataFrame:
        """Stream only the messages that arrive after the query with this checkpoint first starts."""
        offset_file = SharedPath(self._table.spark, checkpoint) / "attached-after"
        if not offset_file.exists():
            offset_file.write_text(str(self._table.n_batches()))
        return self._table.stream(int(offset_file.read_text()), **self._options)


def replay_capture(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Stream a Parquet table of captured messages directly from ``path``."""
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Like Kafka offsets, the IDs are ordered only within a partition."""
    return records.selectExpr(
        f"offset * {_MAX_KAFKA_PARTITIONS} + partition AS message_id",
        "partition AS topic_shard",
        "timestamp AS sent_at",
        "string(value) AS payload",
        "try_cast(string(key) AS bigint) AS source_id",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, using ``source_id`` as the record key."""
    return messages.selectExpr("string(source_id) AS key", "payload AS value")


class KafkaTopic:
    """A topic backed by Spark's Kafka connector. Delivery is at-least-once: retries may add duplicates with new IDs."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        max_per_trigger: int,
        **options: object,
    ):
        self._spark = spark
        self._name = name
        self._max_per_trigger = max_per_trigger
        self._options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def publish(
        self, messages: DataFrame, batch_key: str, in_order: bool = False
    ) -> None:
        """Publish a batch of messages from the executors. Kafka does not preserve order across partitions."""
        to_kafka_records(messages).write.format("kafka").options(
            **self._options, topic=self._name
        ).save()

    def relay(self, messages: DataFrame, batch_key: str) -> None:
        """Republish captured messages. Kafka assigns new offsets, so the original IDs are stored as ``source_id``."""
        self.publish(messages.withColumn("source_id", F.col("message_id")), batch_key)

    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        reader = self._spark.read.format("kafka").options(
            **self._options, subscribe=self._name
        )
        return from_kafka_records(reader.load())

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offsets."""
        return self._subscribe("earliest")

    def follow(self, checkpoint: str) -> DataFrame:
        """Stream the messages that arrive after the query first starts. Spark checkpoints the initial offsets."""
        return self._subscribe("latest")

    def _subscribe(self, starting_offsets: str) -> DataFrame:
        options = {
            "subscribe": self._name,
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": self._max_per_trigger,
        }
        return from_kafka_records(
            self._spark.readStream.format("kafka")
            .options(**options | self._options)
            .load()
        )
