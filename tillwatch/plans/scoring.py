"""Batch scoring of stored payments with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.intake import retry_dead_letters, score_history
from tillwatch.operators.features import scorable
from tillwatch.operators.log_reports import INSPECTOR_ROWS
from tillwatch.operators.messages import dead_letters, decode, encode
from tillwatch.operators.scoring import (
    alerts,
    with_anomaly_flag,
    score,
    with_reconstructed_amounts,
    with_model_version,
)
from tillwatch.plans import sql
from tillwatch.plans.inputs import (
    stage_history_files,
    load_active_model,
    load_payments,
    create_site_with_models,
)
from tillwatch.schema import (
    NUMERIC_COLUMNS,
    PAYMENT_COLUMNS,
    PREDICTION_COLUMNS,
    PREDICTION_FIELDS,
    STRICT_THRESHOLD,
    SCORING_RESULT_COLUMNS,
    get_fields_by_name,
)
from tillwatch.sources.models import get_latest_models
from tillwatch.sources.site import Site
from tillwatch.sources.tables import read_table
from tillwatch.sources.topics import Topic
from tillwatch.streaming.routing import Outputs


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived payments with the active model's anomaly score and fraud flag."""
    return score(load_payments(spark, data_dir), load_active_model(spark, data_dir))


SCORE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, {sql.PAYMENT_COLUMNS_SQL}, {sql.to_utc("created_at")} AS created_at,
       score AS anomaly_score, alert AS is_fraud_prediction
FROM {sql.SCORED_PAYMENTS}"""


def filter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived payments flagged by the active model."""
    return alerts(score_transactions(spark, data_dir))


FILTER_ALERTS_SQL = f"{SCORE_TRANSACTIONS_SQL} WHERE alert"


def recent_suspicious_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent payments flagged by the active model."""
    return (
        filter_alerts(spark, data_dir)
        .orderBy(F.desc("created_at"), F.desc("transaction_id"))
        .limit(INSPECTOR_ROWS)
    )


RECENT_SUSPICIOUS_PAYMENTS_SQL = (
    f"{FILTER_ALERTS_SQL} ORDER BY created_at DESC, transaction_id DESC LIMIT 100"
)


def reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable payment's latent code and its reconstructed amount and balances."""
    reconstructed = with_reconstructed_amounts(
        load_payments(spark, data_dir), load_active_model(spark, data_dir)
    )
    return reconstructed.drop(*PAYMENT_COLUMNS, "created_at")


RECONSTRUCT_SQL = f"""
SELECT transaction_id, h[1] AS code_0, h[2] AS code_1, h[3] AS code_2, h[4] AS code_3,
       {", ".join(f"money[list_position(feature_names, '{name}')] AS expected_{name}" for name in NUMERIC_COLUMNS)}
FROM (SELECT *, list_transform(r, lambda v, i: v * scales[i] + means[i]) AS money FROM {sql.SCORED_PAYMENTS})
WHERE {sql.SCORABLE}"""


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable payment's per-feature squared errors and their mean, the anomaly score."""
    scored = score(
        scorable(load_payments(spark, data_dir)),
        load_active_model(spark, data_dir),
        details=["squared_errors"],
    )
    return scored.select("transaction_id", "squared_errors", "anomaly_score")


RECONSTRUCTION_ERROR_SQL = f"""
SELECT transaction_id, squared_errors, score AS anomaly_score FROM {sql.SCORED_PAYMENTS} WHERE {sql.SCORABLE}"""


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back to the previous model, loading it from the store by version, and score the archive with it."""
    store = create_site_with_models(spark, data_dir).models
    version = get_latest_models(store.table(), 2)[-1].version
    scored = with_model_version(
        score(load_payments(spark, data_dir), store.load(version)), version
    )
    return scored.select(
        "transaction_id", "model_version", "anomaly_score", "is_fraud_prediction"
    )


SCORE_WITH_SAVED_MODEL_SQL = f"""
SELECT transaction_id, model_version, score AS anomaly_score, alert AS is_fraud_prediction
FROM {sql.scored_sql("payments", f"age = (SELECT least(count(*), 2) FROM {sql.MODELS})")}"""


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate published scores and flag them at the standard and strict thresholds, keeping the original flag."""
    predictions = read_table(spark, data_dir, "prediction_messages")
    decoded = decode(
        predictions, get_fields_by_name("anomaly_score", "is_fraud_prediction")
    )
    deduplicated = decoded.selectExpr(
        "message_id", "anomaly_score", "is_fraud_prediction AS sent_flag"
    ).distinct()
    return with_anomaly_flag(
        with_anomaly_flag(deduplicated, name="standard_flag"),
        STRICT_THRESHOLD,
        "strict_flag",
    )


FLAG_ANOMALIES_SQL = f"""
SELECT message_id, anomaly_score, is_fraud_prediction AS sent_flag,
       coalesce(anomaly_score > 0.05 AND NOT isnan(anomaly_score), false) AS standard_flag,
       coalesce(anomaly_score > 0.1 AND NOT isnan(anomaly_score), false) AS strict_flag
FROM {sql.DISTINCT_PREDICTIONS}"""


def _read_published_predictions(scored: DataFrame, topic: Topic) -> DataFrame:
    topic.publish(encode(scored, "transaction_id", PREDICTION_FIELDS), "archive")
    return decode(topic.read(), PREDICTION_FIELDS).selectExpr(
        "source_id AS transaction_id", *PREDICTION_COLUMNS
    )


def predictions_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a prediction for every archived payment, then read the predictions topic back."""
    return _read_published_predictions(
        score_transactions(spark, data_dir), Site.scratch(spark).predictions
    )


PREDICTIONS_SINK_SQL = f"SELECT * EXCLUDE (created_at) FROM ({SCORE_TRANSACTIONS_SQL})"


def alerts_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's flagged payments, then read the alerts topic back."""
    return _read_published_predictions(
        filter_alerts(spark, data_dir), Site.scratch(spark).alerts
    )


ALERTS_SINK_SQL = f"SELECT * EXCLUDE (created_at) FROM ({FILTER_ALERTS_SQL})"


def backfill_history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and publish the CSV history as one batch, and return the resulting alerts."""
    deployment = Site.scratch(spark)
    outputs = Outputs(deployment.predictions, deployment.alerts)
    score_history(
        spark,
        stage_history_files(spark, data_dir),
        "history",
        load_active_model(spark, data_dir),
        outputs,
    )
    return decode(deployment.alerts.read(), PREDICTION_FIELDS).selectExpr(
        *PREDICTION_COLUMNS
    )


BACKFILL_HISTORY_ALERTS_SQL = f"""
SELECT {sql.PAYMENT_COLUMNS_SQL}, score AS anomaly_score, alert AS is_fraud_prediction FROM {sql.scored_sql(sql.HISTORY)} WHERE alert"""


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters using the API request rules, which coerce numeric strings, and return each outcome."""
    deployment = Site.scratch(spark)
    unscorable = dead_letters(
        decode(
            read_table(spark, data_dir, "raw_messages"),
            get_fields_by_name(*NUMERIC_COLUMNS),
        )
    )
    retry_dead_letters(
        unscorable,
        "retry",
        load_active_model(spark, data_dir),
        Outputs.of(deployment),
        deployment.dead_letters,
    )
    published = decode(
        deployment.predictions.read(), get_fields_by_name(*SCORING_RESULT_COLUMNS)
    )
    recovered = published.selectExpr(
        "source_id AS message_id", "true AS recovered", *SCORING_RESULT_COLUMNS
    )
    remaining = deployment.dead_letters.read().selectExpr(
        "message_id", "false AS recovered", "false AS is_fraud_prediction"
    )
    return recovered.unionByName(remaining, allowMissingColumns=True)


_DEAD_LETTERS = f"(SELECT message_id, payload FROM {sql.DISTINCT_INCOMING} WHERE NOT {sql.SCORABLE})"
DEAD_LETTER_REPLAY_SQL = f"""
SELECT message_id, recovered, CASE WHEN recovered THEN amount END AS amount,
       CASE WHEN recovered THEN score END AS anomaly_score, recovered AND alert AS is_fraud_prediction
FROM (SELECT *, accepted AND {sql.SCORABLE} AS recovered FROM {sql.scored_sql(sql.validate_requests_sql(_DEAD_LETTERS, "payload"))})"""
