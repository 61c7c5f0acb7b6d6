"""The standard layout of a deployment's topics and tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import SparkSession

from tillwatch.schema import REQUEST_SCHEMA, TOPIC_SCHEMA
from tillwatch.sources.alert_log import AlertLog, FolderAlertLog
from tillwatch.sources.archive import PaymentArchive
from tillwatch.sources.batches import BatchTable
from tillwatch.sources.database_log import DatabaseAlertLog
from tillwatch.sources.models import ModelStore
from tillwatch.sources.topics import FolderTopic, KafkaTopic, Topic
from tillwatch.workspace import create_scratch_folder

# Topic and table names that producers and consumers depend on.
INCOMING_TOPIC = "raw_transactions"
PREDICTIONS_TOPIC = "fraud_predictions"
ALERTS_TOPIC = "fraud_alerts"
ALERT_LOG_TABLE = "fraud_logs"

MAX_BYTES_PER_TRIGGER = 16 * 2**30
# Approximate message size, used to convert the byte limit to Kafka's per-trigger message limit.
_BYTES_PER_MESSAGE = 256

DEAD_LETTER_SCHEMA = f"{TOPIC_SCHEMA}, reason string, field string"
REJECTED_REQUEST_SCHEMA = f"{REQUEST_SCHEMA}, errors array<string>"
NOTIFICATION_SCHEMA = "run_day date, model_version string, previous_version string, validation_loss double, alert_rate double"


class Site:
    """Topics and tables stored under ``root``, unless Kafka is configured for topics or a database for the alert log.

    ``max_bytes_per_trigger`` is an approximate limit on each micro-batch; any backlog is left for later triggers.
    ``kafka_options`` are passed to Spark's Kafka connector, for example to configure authentication.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: object,
        kafka_servers: str | None = None,
        database_url: str | None = None,
        max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
        kafka_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._root = str(root).rstrip("/")
        self._kafka_servers = kafka_servers
        self._database_url = database_url
        self._max_bytes = max_bytes_per_trigger
        self._kafka_options = kafka_options or {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Site:
        """Create an empty deployment on shared storage that is removed when the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the deployment root."""
        return f"{self._root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.path(f"checkpoints/{stream_name}")

    def table(self, name: str, schema: str) -> BatchTable:
        """Return the named ``BatchTable`` under the deployment root."""
        return BatchTable(self.spark, self.path(name), schema)

    def _topic(self, name: str) -> Topic:
        if self._kafka_servers:
            max_messages = max(self._max_bytes // _BYTES_PER_MESSAGE, 1)
            return KafkaTopic(
                self.spark,
                self._kafka_servers,
                name,
                max_messages,
                **self._kafka_options,
            )
        return FolderTopic(
            self.spark, self.path(f"topics/{name}"), maxBytesPerTrigger=self._max_bytes
        )

    @cached_property
    def incoming(self) -> Topic:
        """Topic of payments waiting to be scored."""
        return self._topic(INCOMING_TOPIC)

    @cached_property
    def predictions(self) -> Topic:
        """Topic of all scored payments."""
        return self._topic(PREDICTIONS_TOPIC)

    @cached_property
    def alerts(self) -> Topic:
        """Topic of flagged payments."""
        return self._topic(ALERTS_TOPIC)

    @cached_property
    def alert_log(self) -> AlertLog:
        """Persistent log of alerts."""
        if self._database_url:
            return DatabaseAlertLog(self.spark, self._database_url, ALERT_LOG_TABLE)
        return FolderAlertLog(self.spark, self.path(ALERT_LOG_TABLE))

    @cached_property
    def dead_letters(self) -> BatchTable:
        """Dead-letter table of messages that could not be scored."""
        return self.table("dead_letters", DEAD_LETTER_SCHEMA)

    @cached_property
    def unrecoverable(self) -> BatchTable:
        """Table of dead letters that still could not be scored on retry."""
        return self.table("unrecoverable_letters", DEAD_LETTER_SCHEMA)

    @cached_property
    def refused(self) -> BatchTable:
        """Table of requests that failed validation."""
        return self.table("refused_requests", REJECTED_REQUEST_SCHEMA)

    @cached_property
    def notices(self) -> BatchTable:
        """Table of notifications, one per scheduled retraining run that saved a model."""
        return self.table("notices", NOTIFICATION_SCHEMA)

    @cached_property
    def archive(self) -> PaymentArchive:
        """Archive of all payments, partitioned by day."""
        return PaymentArchive(self.spark, self.path("transactions"))

    @cached_property
    def models(self) -> ModelStore:
        """Store of all model versions."""
        return ModelStore(self.spark, self.path("models"))
