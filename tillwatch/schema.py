"""Schemas shared by all jobs: payments, messages, alert log rows and saved models."""

from typing import NamedTuple


class Field(NamedTuple):
    """A column's name, its JSON key or CSV header, and its SQL type."""

    name: str
    key: str
    type: str


# The wire format of a payment, in CSV export column order.
PAYMENT_FIELDS = (
    Field("step", "step", "int"),
    Field("type", "type", "string"),
    Field("amount", "amount", "double"),
    Field("nameorig", "nameOrig", "string"),
    Field("oldbalanceorg", "oldbalanceOrg", "double"),
    Field("newbalanceorig", "newbalanceOrig", "double"),
    Field("namedest", "nameDest", "string"),
    Field("oldbalancedest", "oldbalanceDest", "double"),
    Field("newbalancedest", "newbalanceDest", "double"),
    Field("isfraud", "isFraud", "int"),
    Field("isflaggedfraud", "isFlaggedFraud", "int"),
)
PREDICTION_FIELDS = (
    *PAYMENT_FIELDS,
    Field("anomaly_score", "anomaly_score", "double"),
    Field("is_fraud_prediction", "is_fraud_prediction", "boolean"),
)
VERSIONED_PREDICTION_FIELDS = (
    *PREDICTION_FIELDS,
    Field("model_version", "model_version", "string"),
)

PAYMENT_COLUMNS = tuple(field.name for field in PAYMENT_FIELDS)
PREDICTION_COLUMNS = tuple(field.name for field in PREDICTION_FIELDS)
NUMERIC_COLUMNS = tuple(
    field.name for field in PAYMENT_FIELDS if field.type == "double"
)
MODEL_INPUTS = ("type", *NUMERIC_COLUMNS)
SCORING_RESULT_COLUMNS = ("amount", "anomaly_score", "is_fraud_prediction")

# A payment triggers an alert if its score is strictly above the threshold.
ALERT_THRESHOLD = 0.05
STRICT_THRESHOLD = 0.1

PAYMENT_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in PAYMENT_FIELDS)
REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string"
MESSAGE_SCHEMA = "message_id bigint, topic_shard int, sent_at timestamp, payload string"
TOPIC_SCHEMA = f"{MESSAGE_SCHEMA}, source_id bigint"
ALERT_LOG_SCHEMA = (
    "id bigint, transaction_id bigint, amount double, anomaly_score double, "
    "is_predicted_fraud boolean, model_version string, created_at timestamp"
)
# The stored log also records each row's source message ID, if any, which links the row to the archive.
STORED_LOG_SCHEMA = f"{ALERT_LOG_SCHEMA}, message_id bigint"
MODEL_SCHEMA = (
    "model_version string, saved_at timestamp, feature_names array<string>, "
    "means array<double>, scales array<double>, w1 array<double>, b1 array<double>, "
    "bn_gamma array<double>, bn_beta array<double>, bn_mean array<double>, bn_var array<double>, "
    "w2 array<double>, b2 array<double>, w3 array<double>, b3 array<double>, w4 array<double>, b4 array<double>"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, such as those above."""
    return [column.split()[0] for column in schema.split(",")]


def get_fields_by_name(*names: str) -> tuple[Field, ...]:
    """Look up message fields by column name, so that a job decodes only the fields it needs."""
    fields_by_name = {field.name: field for field in VERSIONED_PREDICTION_FIELDS}
    return tuple(fields_by_name[name] for name in names)
