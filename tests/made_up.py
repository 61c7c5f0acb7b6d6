"""Test data builders. All accounts, payments and malformed records are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.schema import NUMERIC_COLUMNS, PAYMENT_COLUMNS, PREDICTION_FIELDS
from tillwatch.sources.history import HEADER
from tillwatch.sources.tables import TABLE_SCHEMAS, table_path

START_TIME = datetime(2025, 1, 30, 18, tzinfo=UTC)
SECONDS_PER_DAY = 86_400
NAN, INF = math.nan, math.inf
# The test models flag every payment of this amount, and never one built with the default values.
SUSPICIOUS_AMOUNT = 50_000.0

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
_PAYMENT_DEFAULTS = dict(
    zip(PAYMENT_COLUMNS, (3, "PAYMENT", 10.0, "C1", 100.0, 90.0, "M1", 0.0, 10.0, 0, 0))
)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp at the given offset from START_TIME."""
    return START_TIME + timedelta(seconds=seconds)


def make_payment(transaction_id: int, seconds: float = 0, **fields) -> dict:
    """Build a payment archive row."""
    return {
        "transaction_id": transaction_id,
        **_PAYMENT_DEFAULTS,
        **fields,
        "created_at": timestamp_at(seconds),
    }


def payload(without: tuple[str, ...] = (), **fields) -> str:
    """Build a payment or prediction JSON payload from fields keyed by column name."""
    values = {**_PAYMENT_DEFAULTS, **fields}
    return json.dumps(
        {
            f.key: values[f.name]
            for f in PREDICTION_FIELDS
            if f.name in values and f.name not in without
        }
    )


def make_message(message_id: int, text: str | None, seconds: float = 0) -> dict:
    """Build a topic message row."""
    return {
        "message_id": message_id,
        "topic_shard": message_id % 3,
        "sent_at": timestamp_at(seconds),
        "payload": text,
    }


def make_request(request_id: int, body: str | None) -> dict:
    """Build a payment API request row."""
    return {
        "request_id": request_id,
        "received_at": timestamp_at(request_id),
        "body": body,
    }


def make_log_row(
    row_id: int, transaction_id: int | None, seconds: float = 0, **fields
) -> dict:
    """Build an alert log row."""
    defaults = {
        "amount": 10.0,
        "anomaly_score": 0.5,
        "is_predicted_fraud": True,
        "model_version": None,
    }
    return {
        "id": row_id,
        "transaction_id": transaction_id,
        **defaults,
        **fields,
        "created_at": timestamp_at(seconds),
    }


def make_csv_export(
    file_name: str, lines: list[str], folder: str = "primary"
) -> list[dict]:
    """Build one row per line of a CSV file, including the header."""
    numbered_lines = enumerate([HEADER, *lines], start=1)
    return [
        {
            "file_name": file_name,
            "folder": folder,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in numbered_lines
    ]


def make_csv_line(**fields) -> str:
    """Build a CSV export line without quoting or escaping the values."""
    return ",".join(
        "" if value is None else str(value)
        for value in {**_PAYMENT_DEFAULTS, **fields}.values()
    )


def make_model_row(version: str, seconds: float, feature_names: list[str]) -> dict:
    """Build a valid saved model row with small random weights."""
    rng = np.random.default_rng(list(version.encode()))
    n_features = len(feature_names)
    sizes = {
        "w1": 8 * n_features,
        "b1": 8,
        "bn_beta": 8,
        "bn_mean": 8,
        "w2": 32,
        "b2": 4,
        "w3": 32,
        "b3": 8,
    }
    return {
        "model_version": version,
        "saved_at": timestamp_at(seconds),
        "feature_names": feature_names,
        "means": [20.0 if name in NUMERIC_COLUMNS else 0.25 for name in feature_names],
        "scales": [
            1000.0 if name in NUMERIC_COLUMNS else 4.0 for name in feature_names
        ],
        **{name: rng.uniform(-0.6, 0.6, size).tolist() for name, size in sizes.items()},
        **{name: rng.uniform(0.5, 1.5, 8).tolist() for name in ("bn_gamma", "bn_var")},
        **{
            name: rng.uniform(-0.05, 0.05, size).tolist()
            for name, size in (("w4", 8 * n_features), ("b4", n_features))
        },
    }


def models() -> list[dict]:
    """Build three valid models with different feature lists ('b' is active) and two newer invalid ones."""
    default_features = [
        *NUMERIC_COLUMNS,
        "type_CASH_OUT",
        "type_PAYMENT",
        "type_TRANSFER",
    ]
    return [
        make_model_row(
            "old",
            3600,
            ["type_it's \\", "fee", *reversed(NUMERIC_COLUMNS[1:]), "type_TRANSFER"],
        ),
        make_model_row("b", SECONDS_PER_DAY, default_features),
        make_model_row("a", SECONDS_PER_DAY, [*default_features, "type_"]),
        {
            **make_model_row("unfinished", 2 * SECONDS_PER_DAY, default_features),
            "w1": [],
        },
        {
            **make_model_row("holed", 3 * SECONDS_PER_DAY, default_features),
            "b2": [0.0, None, 0.0, 0.0],
        },
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named service table."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named service table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as up to three Parquet files. Omitted tables have no data, except for the default models."""
    tables = {
        "saved_models": models(),
        "history_lines": make_csv_export("none.csv", []),
        **tables,
    }
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        path = Path(table_path(folder, name))
        path.mkdir(parents=True)
        rows_per_file = len(rows) // 3 + 1
        for start in range(0, len(rows) or 1, rows_per_file):
            pq.write_table(
                make_arrow_table(name, rows[start : start + rows_per_file]),
                path / f"part-{start:05d}.parquet",
            )
    return str(folder)


def _edge_case_fields(rng: random.Random) -> dict:
    def sample_account() -> str | None:
        return rng.choice(
            [
                "HUB",
                f"C{rng.randrange(40)}",
                rng.choice([f"C{rng.randrange(400)}", "", None, "c1"]),
            ]
        )

    types = (
        ["TRANSFER"] * 5
        + ["CASH_OUT", "PAYMENT"] * 3
        + ["transfer", "PAYMENT ", "", None, "it's \\", "😀", "ﬁ"]
    )
    fields = {
        "type": rng.choice(types),
        "amount": rng.choice(
            [10.0, 0.0, -7.5, 1234.5, SUSPICIOUS_AMOUNT, rng.randrange(200_000) / 100]
        ),
        "nameorig": sample_account(),
        "oldbalanceorg": rng.choice([100.0, rng.randrange(90_000) / 100]),
        "namedest": sample_account(),
        "isfraud": rng.choice([0] * 8 + [1, 1, -1, None]),
        "isflaggedfraud": rng.choice([0, 0, 0, 1, None]),
    }
    if rng.random() < 0.1:
        fields[rng.choice(NUMERIC_COLUMNS)] = rng.choice([None, NAN, INF, -INF])
    return fields


def _edge_case_json(rng: random.Random, **fields) -> str | None:
    fields = {**_edge_case_fields(rng), **fields}
    if rng.random() < 0.25:
        mistyped_values = [
            "5.5",
            " 7 ",
            "1e3",
            "",
            "abc",
            "NaN",
            "-Infinity",
            1.0,
            1.5,
            7,
            10**12,
            True,
            None,
            [1],
            {"a": 1},
        ]
        fields[rng.choice([*fields, "step"])] = rng.choice(mistyped_values)
    text = payload(
        without=tuple(name for name in (*fields, "step") if rng.random() < 0.03),
        **fields,
    )
    malformed = [
        None,
        "",
        " ",
        "ping",
        "null",
        "{}",
        text[:-9],
        f"[{text}]",
        text + " x",
        text.replace('"', "'"),
    ]
    return rng.choice(malformed) if rng.random() < 0.08 else text


def _edge_case_messages(rng: random.Random, payloads: list[str | None]) -> list[dict]:
    """Build messages at ten-minute intervals, some very late. Duplicates of one message make up a third of the rows."""
    rows = [
        make_message(
            5 * i + 1,
            text,
            600 * (i // 2 - rng.choice([0] * 9 + [6, 200])) + rng.choice([0, 0, 1e-6]),
        )
        for i, text in enumerate(payloads)
    ]
    hot_message = make_message(
        1003,
        payload(amount=SUSPICIOUS_AMOUNT, anomaly_score=0.2, is_fraud_prediction=True),
        7,
    )
    for duplicate in [hot_message] * (len(rows) // 2) + rng.sample(rows, 30):
        rows.insert(rng.randrange(len(rows)), duplicate)
    return rows


def _edge_case_csv_line(rng: random.Random) -> str:
    cells = _edge_case_fields(rng)
    if rng.random() < 0.3:
        edge_values = [
            '"1"',
            '""',
            " 2 ",
            "1e2",
            ".5",
            "1f",
            "$3",
            "2147483648",
            '"a,""b"""',
            '"open',
            "+4",
        ]
        cells[rng.choice(PAYMENT_COLUMNS)] = rng.choice(edge_values)
    line = make_csv_line(**cells)
    return (
        rng.choice(["", HEADER, line + ",", line.rpartition(",")[0]])
        if rng.random() < 0.1
        else line
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build edge-case tables with coarse timestamps, so ties and gaps of exactly one minute or one day are common."""
    rng = random.Random(7)

    def sample_time_offset() -> float:
        return (
            rng.choice([0, 1, 2, 5]) * SECONDS_PER_DAY
            + rng.randrange(4) * 21_600
            + rng.choice([0, 0, 1e-6, 60, 120])
        )

    payments = [
        make_payment(
            3 * n,
            sample_time_offset(),
            **({} if n % 3 == 0 else _edge_case_fields(rng)),
        )
        for n in range(600)
    ]
    log_rows = [
        make_log_row(
            2**31 + 7 * n,
            rng.choice([None, 3, 3 * rng.randrange(650)]),
            sample_time_offset(),
            amount=rng.choice([10.0, 10.0, 0.5, 2.5, -0.3, -1234567.5, None, NAN, INF]),
            anomaly_score=rng.choice([0.125, 0.125, 2.675, 1234.5, None, NAN]),
            is_predicted_fraud=rng.choice([True] * 6 + [False, None]),
            model_version=rng.choice([None, None, "", "b", "elsewhere"]),
        )
        for n in range(450)
    ]
    scores = [0.05, 0.1, 0.0, 0.3, NAN, INF]
    predictions = [
        {
            "anomaly_score": rng.choice([rng.choice(scores), rng.random()]),
            "is_fraud_prediction": rng.random() < 0.5,
        }
        for _ in range(800)
    ]
    return {
        "payments": payments,
        "fraud_logs": log_rows
        + [{**row, "id": row["id"] + 1} for row in rng.sample(log_rows, 40)],
        "api_requests": [make_request(n, _edge_case_json(rng)) for n in range(400)],
        "raw_messages": _edge_case_messages(
            rng, [_edge_case_json(rng) for _ in range(500)]
        ),
        "prediction_messages": _edge_case_messages(
            rng, [_edge_case_json(rng, **prediction) for prediction in predictions]
        ),
        "history_lines": [
            *make_csv_export(
                "a b+c%20=é.csv", [_edge_case_csv_line(rng) for _ in range(300)]
            ),
            *make_csv_export("_repeats.csv", [make_csv_line()] * 150),
            *make_csv_export("header only.csv", []),
            *make_csv_export("unfinished.csv.tmp", [make_csv_line(amount=1)]),
            *make_csv_export("spare.csv", [make_csv_line(amount=2)], "fallback"),
        ],
    }


def _learnable_fields(rng: random.Random) -> dict:
    """Generate a small payment whose balances reconcile, or a fraud that drains the sender and credits no one."""
    sender_balance = rng.uniform(500, 5000)
    recipient_balance = rng.uniform(0, 5000)
    is_fraud = rng.random() < 0.04
    amount = sender_balance if is_fraud else rng.uniform(1, 300)
    fields = {
        "type": rng.choice(
            ["TRANSFER", "CASH_OUT"]
            if is_fraud
            else ["TRANSFER", "CASH_OUT", "PAYMENT"]
        ),
        "amount": amount,
        "oldbalanceorg": sender_balance,
        "newbalanceorig": sender_balance - amount,
        "oldbalancedest": recipient_balance,
        "newbalancedest": recipient_balance if is_fraud else recipient_balance + amount,
        "isfraud": int(is_fraud),
    }
    edge_cases = [
        {"type": None},
        {"type": "RARE"},
        {"amount": NAN},
        {"amount": None},
        {"isfraud": None},
        {"isfraud": -1},
    ]
    return fields | rng.choice(edge_cases) if rng.random() < 0.03 else fields


def make_learnable_tables() -> dict[str, list[dict]]:
    """Build three weeks of payments, plus messages, with a fraud pattern that a working model must detect."""
    rng = random.Random(3)
    return {
        "payments": [
            make_payment(n, n * 360, **_learnable_fields(rng)) for n in range(5000)
        ],
        "raw_messages": [
            make_message(n, payload(**_learnable_fields(rng)) if n % 50 else "{")
            for n in range(2500)
        ],
    }
