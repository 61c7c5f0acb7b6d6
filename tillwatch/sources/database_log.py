"""An alert log backed by a database table."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.alert_log import STORED_COLUMNS, AlertLog, resolve_source_columns

_COLUMN_TYPES = {
    "id": "BIGINT NOT NULL",
    "transaction_id": "BIGINT",
    "amount": "DOUBLE PRECISION",
    "anomaly_score": "DOUBLE PRECISION",
    "is_predicted_fraud": "BOOLEAN",
    "model_version": "VARCHAR(255)",
    "created_at": "TIMESTAMP",
    "message_id": "BIGINT",
}
_COLUMNS_DDL = ", ".join(
    f"{name} {sql_type}" for name, sql_type in _COLUMN_TYPES.items()
)


class DatabaseAlertLog(AlertLog):
    """An alert log in a JDBC database such as PostgreSQL.

    Executors load each batch into its own staging table. One transaction then inserts it into the log and
    records its key in ``<table>_batches``, which Spark's JDBC writer alone cannot do atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        connections: int = 8,
        **properties: str,
    ):
        if not table.isidentifier():
            raise ValueError(f"{table!r} is no plain table name.")
        self._spark = spark
        self._url = url
        self._table = table
        self._connections = connections
        self._properties = properties
        self._create(table, f"{_COLUMNS_DDL}, PRIMARY KEY (id)")
        self._migrate()
        self._create(f"{table}_batches", "batch_key VARCHAR(255) NOT NULL PRIMARY KEY")

    def _connect(self):
        """Open a connection through Spark's JDBC connection factory, so the same driver JARs are found."""
        jvm = self._spark._jvm
        scala_properties = jvm.PythonUtils.toScalaMap(self._properties)
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self._url, self._table, scala_properties
        )
        factory = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._url
        ).createConnectionFactory(options)
        return closing(factory.apply(-1))

    def _execute(self, *statements: str) -> None:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _number(self, query: str) -> int:
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getLong(1)

    def _create(self, table: str, columns_ddl: str) -> None:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            schema = connection.getSchema()
            exists = any(
                metadata.getTables(None, schema, name, None).next()
                for name in (table.lower(), table.upper())
            )
        if not exists:
            self._execute(f"CREATE TABLE {table} ({columns_ddl})")

    def _migrate(self) -> None:
        """Migrate a legacy schema by adding and renaming columns in a single transaction."""
        existing_columns = self._spark.read.jdbc(
            self._url, self._table, properties=self._properties
        ).columns
        statements = []
        for target, source in resolve_source_columns(existing_columns).items():
            if source != target:
                statements.append(
                    f"ALTER TABLE {self._table} ADD COLUMN {target} {_COLUMN_TYPES[target]}"
                )
            if source not in (target, None):
                statements.append(f"UPDATE {self._table} SET {target} = {source}")
                statements.append(f"ALTER TABLE {self._table} DROP COLUMN {source}")
        self._execute(*statements)

    def read_stored(self) -> DataFrame:
        min_id = self._number(f"SELECT min(id) FROM {self._table}")
        df = self._spark.read.jdbc(
            self._url,
            self._table,
            "id",
            min_id,
            self.highest_id() + 1,
            self._connections,
            properties=self._properties,
        )
        return df.select(*STORED_COLUMNS).toDF(*STORED_COLUMNS)

    def holds(self, key: str) -> bool:
        return (
            self._number(
                f"SELECT count(*) FROM {self._table}_batches WHERE batch_key = {_quote_literal(key)}"
            )
            > 0
        )

    def highest_id(self) -> int:
        return self._number(f"SELECT max(id) FROM {self._table}")

    def _commit(self, df: DataFrame, key: str) -> None:
        staging_table = f"alert_load_{uuid.uuid4().hex}"
        self._execute(f"CREATE TABLE {staging_table} ({_COLUMNS_DDL})")
        try:
            # Some databases reject the JDBC type Spark uses for null strings, so stage them as empty strings.
            staging_df = df.fillna("", "model_version").coalesce(self._connections)
            staging_df.write.jdbc(self._url, staging_table, "append", self._properties)
            select_list = ", ".join(STORED_COLUMNS).replace(
                "model_version", "nullif(model_version, '')"
            )
            # DISTINCT removes duplicate rows written by task retries.
            self._execute(
                f"INSERT INTO {self._table}_batches VALUES ({_quote_literal(key)})",
                f"INSERT INTO {self._table} ({', '.join(STORED_COLUMNS)}) SELECT DISTINCT {select_list} FROM {staging_table}",
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
