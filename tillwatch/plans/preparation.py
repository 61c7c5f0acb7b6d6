"""Model input preparation: feature extraction, train/validation splits, scaling and batching."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import utc_day
from tillwatch.jobs.retraining import read_training_sets, write_training_sets
from tillwatch.operators import features
from tillwatch.operators.scaling import scaler_table, type_moments, with_standardized
from tillwatch.operators.splitting import shuffled_batches, with_split
from tillwatch.operators.training import TrainingSettings
from tillwatch.plans import sql
from tillwatch.plans.inputs import load_active_model, load_saved_models, load_payments
from tillwatch.workspace import create_scratch_folder


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each payment's type and five numeric features; the model must not use account names, labels or step."""
    return features.select_inputs(
        load_payments(spark, data_dir), keep=["transaction_id"]
    )


SELECT_FEATURES_SQL = (
    f"SELECT transaction_id, type, {sql.NUMERIC_COLUMNS_SQL} FROM payments"
)


def filter_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments eligible for training: labelled as normal, with finite numeric features."""
    return features.normal(load_payments(spark, data_dir))


FILTER_NORMAL_SQL = f"""
SELECT * REPLACE ({sql.to_utc("created_at")} AS created_at) FROM payments WHERE isfraud = 0 AND {sql.SCORABLE}"""


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment types in one-hot encoding order, including types seen only in fraud."""
    return features.type_vocabulary(load_payments(spark, data_dir))


CATEGORY_VOCABULARY_SQL = f"""
SELECT type, 'type_' || type AS feature_name, CAST(4 + row_number() OVER (ORDER BY type) AS INT) AS feature_index,
       count(*) AS n_rows, {sql.count_if("isfraud = 0")} AS n_normal
FROM payments WHERE type IS NOT NULL GROUP BY type"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the payment type over all types in the archive, keeping the five numeric features."""
    return features.with_indicators(select_features(spark, data_dir))


ONE_HOT_ENCODE_SQL = f"""
SELECT transaction_id, {sql.NUMERIC_COLUMNS_SQL},
       list_transform(types, lambda known: CAST(known IS NOT DISTINCT FROM type AS DOUBLE)) AS indicators
FROM payments, {sql.TYPES}"""


def cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a vector of doubles for each payment, using the feature order derived from the archive."""
    payments = load_payments(spark, data_dir)
    vector = features.feature_vector(payments, features.learn_feature_names(payments))
    return payments.select("transaction_id", vector.alias("features"))


CAST_FEATURES_SQL = f"SELECT transaction_id, [{sql.NUMERIC_COLUMNS_SQL}] || indicators AS features FROM ({ONE_HOT_ENCODE_SQL})"


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector per payment and saved model, in that model's feature order."""
    aligned = features.aligned_to_models(
        load_payments(spark, data_dir), load_saved_models(spark, data_dir)
    )
    return aligned.select("transaction_id", "model_version", "features")


ALIGN_FEATURES_SQL = f"SELECT transaction_id, model_version, x AS features FROM {sql.scored_sql('payments', 'true')}"


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split normal payments 80/20 into training and validation sets."""
    split = with_split(filter_normal(spark, data_dir))
    return split.select(
        "transaction_id", "type", utc_day("created_at").alias("day"), "split"
    )


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and scale of each feature over all normal payments."""
    payments = load_payments(spark, data_dir)
    scaler = scaler_table(type_moments(payments, features.is_normal(payments)))
    if not scaler.take(1):
        raise ValueError("There is no normal payment to fit.")
    return scaler


SCALER_FIT_SQL = f"SELECT * FROM {sql.fit_scaler_sql('payments')}"


def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each payment's features with the active model's saved scaler."""
    scaler = load_active_model(spark, data_dir).scaler
    return with_standardized(load_payments(spark, data_dir), scaler).select(
        "transaction_id", "z"
    )


SCALER_TRANSFORM_SQL = f"SELECT transaction_id, z FROM {sql.SCORED_PAYMENTS}"


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write standardized training and validation sets for reuse across runs, then read them back."""
    output_dir = create_scratch_folder(spark)
    write_training_sets(load_payments(spark, data_dir), output_dir)
    return read_training_sets(spark, output_dir).select(
        "transaction_id", "split", "x", "z"
    )


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all normal payments to mini-batches, reshuffling for each epoch."""
    settings = TrainingSettings()
    return shuffled_batches(
        filter_normal(spark, data_dir), settings.epochs, settings.batch_size
    )
