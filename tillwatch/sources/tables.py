"""Read the payment service's Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schema import (
    ALERT_LOG_SCHEMA,
    MESSAGE_SCHEMA,
    MODEL_SCHEMA,
    PAYMENT_SCHEMA,
    REQUEST_SCHEMA,
)

TABLE_SCHEMAS = {
    "payments": f"transaction_id bigint, {PAYMENT_SCHEMA}, created_at timestamp",
    "history_lines": "file_name string, folder string, line_no bigint, line_text string",
    "api_requests": REQUEST_SCHEMA,
    "raw_messages": MESSAGE_SCHEMA,
    "prediction_messages": MESSAGE_SCHEMA,
    "fraud_logs": ALERT_LOG_SCHEMA,
    "saved_models": MODEL_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. The table may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
