"""The archive of all payments, partitioned by UTC payment date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_day
from tillwatch.operators.messages import decode
from tillwatch.operators.ordering import assign_row_numbers
from tillwatch.schema import PAYMENT_FIELDS
from tillwatch.sources.batches import BatchTable
from tillwatch.workspace import stage_to_parquet

_FIELDS = tuple(field for field in PAYMENT_FIELDS if field.name != "isflaggedfraud")
ARCHIVE_SCHEMA = ", ".join(
    [
        "transaction_id bigint",
        *(f"{f.name} {f.type}" for f in _FIELDS),
        "created_at timestamp",
        "message_id bigint",
    ]
)


class PaymentArchive:
    """An append-only payment table. ``message_id`` identifies each row's source message, if any."""

    def __init__(self, spark: SparkSession, path: object):
        self._table = BatchTable(spark, path, ARCHIVE_SCHEMA, day_of="created_at")

    def read(self) -> DataFrame:
        """Return all archived payments, including the ``day`` partition column."""
        return self._table.read()

    def start_from(self, payments: DataFrame) -> None:
        """Seed a new archive with payments that already have IDs. Repeated calls are no-ops."""
        if self._table.n_batches() and not self._table.holds("start"):
            raise ValueError(
                "The archive has begun to give out ids, so it cannot take in earlier payments."
            )
        self._table.append(
            payments.withColumn("message_id", F.lit(None).cast("bigint")), "start"
        )

    def merge(self, messages: DataFrame, key: str, above: int = 0) -> DataFrame | None:
        """Insert each parseable message not yet archived, with a new ``transaction_id`` greater than ``above``.

        Returns the rows inserted under this batch key, by this call or an earlier attempt, or None if there are none.
        """
        if not self._table.holds(key):
            self._add_new(messages, key, above)
        return self._table.read_batch(key)

    def _add_new(self, messages: DataFrame, key: str, above: int) -> None:
        parsed_df = decode(messages, _FIELDS).where("is_object")
        incoming_df = stage_to_parquet(
            parsed_df.selectExpr(
                "message_id", *(f.name for f in _FIELDS), "sent_at AS created_at"
            )
        )
        # Duplicate messages share a send time, so only this batch's day partitions need to be scanned.
        days = incoming_df.agg(F.collect_set(utc_day("created_at"))).first()[0]
        if not days:
            return
        existing_ids_df = (
            self.read()
            .where(F.col("day").isin(days) & F.col("message_id").isNotNull())
            .select("message_id")
        )
        new_df = incoming_df.dropDuplicates(["message_id"]).join(
            existing_ids_df, "message_id", "left_anti"
        )
        first_id = max(self._highest_id(), above) + 1
        self._table.append(
            assign_row_numbers(new_df, ["message_id"], "transaction_id", first_id).rows,
            key,
        )

    def _highest_id(self) -> int:
        latest_batch = self._table.read_last_batch()
        return (
            0
            if latest_batch is None
            else latest_batch.agg(F.max("transaction_id")).first()[0]
        )
