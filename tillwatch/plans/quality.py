"""Queries for model evaluation, threshold selection and drift detection."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import drift, evaluation, thresholds
from tillwatch.operators.calibration import calibrate
from tillwatch.operators.features import filter_labelled
from tillwatch.operators.scoring import score
from tillwatch.plans import sql
from tillwatch.plans.inputs import load_active_model, load_saved_models, load_payments
from tillwatch.sources.tables import read_table

_LABELLED = f"(SELECT amount, isfraud, score FROM {sql.SCORED_PAYMENTS} WHERE isfraud IN (0, 1) AND {sql.SCORABLE})"
_UNDER_EACH_MODEL = f"""(
    SELECT transaction_id, isfraud, created_at, model_version, saved_at, age, score, alert
    FROM {sql.scored_sql("payments", "true")} WHERE {sql.SCORABLE})"""


def _labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(
        filter_labelled(load_payments(spark, data_dir)),
        load_active_model(spark, data_dir),
    )


def detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix metrics for the model and the upstream fraud rule, per payment type and overall."""
    return evaluation.quality_by_type(
        load_payments(spark, data_dir), load_active_model(spark, data_dir)
    )


DETECTION_QUALITY_SQL = f"""
WITH verdicts AS (
    SELECT type, amount, isfraud, unnest(['model', 'rule']) AS detector,
           unnest([alert, coalesce(isflaggedfraud = 1, false)]) AS flagged
    FROM {sql.SCORED_PAYMENTS} WHERE isfraud IN (0, 1))
SELECT * EXCLUDE (missed_amount), tp / nullif(tp + fp, 0) AS alert_precision, tp / nullif(tp + fn, 0) AS fraud_recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, missed_amount
FROM (
    SELECT detector, CASE grouping(type) WHEN 0 THEN 'type' ELSE 'all' END AS level, type,
           {sql.count_if("flagged AND isfraud = 1")} AS tp, {sql.count_if("flagged AND isfraud = 0")} AS fp,
           {sql.count_if("NOT flagged AND isfraud = 1")} AS fn, {sql.count_if("NOT flagged AND isfraud = 0")} AS tn,
           coalesce(sum({sql.finite_or_null("amount")}) FILTER (NOT flagged AND isfraud = 1), 0) AS missed_amount
    FROM verdicts GROUP BY detector, ROLLUP (type)
    UNION ALL
    SELECT unnest(['model', 'rule']), 'all', NULL, 0, 0, 0, 0, 0 WHERE NOT EXISTS (SELECT * FROM verdicts))"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of each saved model."""
    return evaluation.rank_models(
        load_payments(spark, data_dir), load_saved_models(spark, data_dir)
    )


RANKING_QUALITY_SQL = f"""
WITH ranked AS (
    SELECT model_version, isfraud, avg(isfraud) OVER downwards AS share_of_fraud,
           sum(1 - isfraud) OVER upwards - sum(1 - isfraud) OVER (PARTITION BY model_version, coarse) / 2 AS beaten
    FROM (SELECT *, round(score, 9) AS coarse FROM {_UNDER_EACH_MODEL} WHERE isfraud IN (0, 1))
    WINDOW upwards AS (PARTITION BY model_version ORDER BY coarse),
           downwards AS (PARTITION BY model_version ORDER BY coarse DESC))
SELECT model_version, {sql.count_if("isfraud = 0")} AS n_normal, {sql.count_if("isfraud = 1")} AS n_fraud,
       avg(beaten) FILTER (isfraud = 1) / nullif(n_normal, 0) AS roc_auc,
       CASE WHEN n_normal > 0 THEN avg(share_of_fraud) FILTER (isfraud = 1) END AS average_precision
FROM {sql.MODELS} LEFT JOIN ranked USING (model_version) GROUP BY model_version"""


def validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean anomaly score on normal payments created after it was saved."""
    return evaluation.held_out_losses(
        load_payments(spark, data_dir), load_saved_models(spark, data_dir)
    )


VALIDATION_LOSS_SQL = f"""
WITH held_out AS (SELECT * FROM {_UNDER_EACH_MODEL} WHERE isfraud = 0 AND created_at > saved_at)
SELECT model_version, count(score) AS n_rows, avg(score) AS loss
FROM {sql.MODELS} LEFT JOIN held_out USING (model_version) GROUP BY model_version"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the active model's alerts with those of each earlier model, by label."""
    active_model, *earlier_models = load_saved_models(spark, data_dir, required=True)
    return evaluation.compare_with_earlier(
        load_payments(spark, data_dir), active_model, earlier_models
    )


MODEL_COMPARISON_SQL = f"""
WITH scores AS MATERIALIZED {_UNDER_EACH_MODEL}
SELECT earlier.model_version AS earlier_version,
       CASE earlier.isfraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'normal' ELSE 'unknown' END AS label,
       {sql.count_if("active.alert AND earlier.alert")} AS n_both,
       {sql.count_if("active.alert AND NOT earlier.alert")} AS n_active_only,
       {sql.count_if("earlier.alert AND NOT active.alert")} AS n_earlier_only,
       {sql.count_if("NOT earlier.alert AND NOT active.alert")} AS n_neither,
       avg(abs(active.score - earlier.score)) AS mean_change
FROM scores AS active JOIN scores AS earlier USING (transaction_id)
WHERE active.age = 1 AND earlier.age > 1 GROUP BY ALL"""


def quantile_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact thresholds for false positive rates of 5%, 1% and 0.1%, and count the frauds each detects."""
    return thresholds.exact_thresholds(_labelled_scores(spark, data_dir))


QUANTILE_THRESHOLD_SQL = f"""
WITH scores AS MATERIALIZED {_LABELLED},
levels AS (
    SELECT unnest([950, 990, 999]) AS permille, count(*) AS n_normal,
           unnest(quantile_cont(score, [0.95, 0.99, 0.999])) AS threshold
    FROM scores WHERE isfraud = 0)
SELECT permille, n_normal, threshold, count(score) AS n_fraud, {sql.count_if("score > threshold")} AS n_caught
FROM levels LEFT JOIN scores ON isfraud = 1 GROUP BY ALL"""


def approx_type_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantile thresholds for each payment type in a single pass."""
    return thresholds.approximate_thresholds(_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, detected fraud, precision and recall at each of 1,000 thresholds."""
    return thresholds.sweep_thresholds(_labelled_scores(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH scores AS MATERIALIZED {_LABELLED}
SELECT CAST(step AS INT) AS thousandths, count(score) AS n_flagged, {sql.count_if("isfraud = 1")} AS n_caught,
       coalesce(sum(amount) FILTER (isfraud = 1), 0) AS caught_amount,
       n_caught / nullif(n_flagged, 0) AS alert_precision,
       n_caught / (SELECT nullif(count(*), 0) FROM scores WHERE isfraud = 1) AS fraud_recall
FROM range(1, 1001) AS steps(step) LEFT JOIN scores ON score > step / 1000 GROUP BY step"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration curve that maps anomaly scores to fraud probabilities."""
    return calibrate(_labelled_scores(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's daily drift from the active model's training mean and scale."""
    return drift.daily_feature_drift(
        load_payments(spark, data_dir), load_active_model(spark, data_dir).scaler
    )


FEATURE_DRIFT_SQL = f"""
SELECT {sql.day("created_at")} AS day, feature_name, count(*) AS n_rows, avg(v) AS mean_z, sqrt(avg(v * v)) AS rms_z,
       {sql.count_if("abs(v) > 3")} AS n_extreme
FROM (
    SELECT created_at, unnest(feature_names) AS feature_name, unnest(z) AS v
    FROM {sql.SCORED_PAYMENTS} WHERE {sql.SCORABLE})
GROUP BY ALL"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each day's published scores against the whole period."""
    return drift.daily_score_drift(read_table(spark, data_dir, "prediction_messages"))


SCORE_DRIFT_SQL = f"""
WITH scores AS MATERIALIZED (
    SELECT {sql.day("sent_at")} AS day, anomaly_score AS score,
           row_number() OVER (ORDER BY anomaly_score) AS place, count(*) OVER () AS size
    FROM {sql.DISTINCT_PREDICTIONS} WHERE isfinite(anomaly_score)),
edges AS (SELECT score AS edge FROM scores JOIN range(1, 10) AS tenths(k) ON place = (k * size + 9) // 10),
binned AS (SELECT *, (SELECT count(*) FROM edges WHERE edge < score) AS own_bin FROM scores),
cells AS (
    SELECT day, bin, count(*) AS n_scores, avg(score) AS mean_score, {sql.count_if("own_bin = bin")} AS n
    FROM binned, range(10) AS bins(bin) GROUP BY ALL)
SELECT day, max(n_scores) AS n_scores, max(mean_score) AS mean_score, sum((p - q) * ln(p / q)) AS stability_index
FROM (
    SELECT *, (n + 1) / (n_scores + 10) AS p, (sum(n) OVER overall + 1) / (sum(n_scores) OVER overall + 10) AS q
    FROM cells WINDOW overall AS (PARTITION BY bin))
GROUP BY day"""


def unseen_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming payment types missing from the active model's vocabulary, with their alert counts."""
    return drift.unknown_types(
        read_table(spark, data_dir, "raw_messages"), load_active_model(spark, data_dir)
    )


UNSEEN_TYPES_SQL = f"""
SELECT type, count(*) AS n_messages, {sql.count_if("alert")} AS n_alerts,
       {sql.to_utc("min(sent_at)")} AS first_seen, {sql.to_utc("max(sent_at)")} AS last_seen
FROM {sql.scored_sql(sql.DISTINCT_INCOMING)} WHERE NOT list_contains(feature_names, 'type_' || type) GROUP BY type"""
