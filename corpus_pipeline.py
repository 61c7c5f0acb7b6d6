"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the other corpus tables.
All stages except the last preserve the input columns, regardless of their names. The first stage drops null and empty
texts; later stages pass them through. The second stage removes duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import sentence_pieces
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.jaccard_join import drop_near_duplicates
from tillwatch.llm.pii.examples import bootstrap_examples
from tillwatch.llm.pii.model import train_tagger
from tillwatch.llm.pii.redaction import find_personal_data
from tillwatch.llm.quality_classifier import classify, fit_classifier
from tillwatch.llm.tables import (
    SENTENCE_PIECE_FILE,
    repartition_to_cores,
    read_corpus_table,
    get_tokenizer_path,
)
from tillwatch.workspace import stage_to_parquet


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct so operator output cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the k-nearest-neighbour classifier predicts to be good quality."""
    model = fit_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    return classify(_wrap_row(docs), model).where("predicted = 1").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    contamination_df = find_contamination(
        _wrap_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.where("NOT contaminated").select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``, if present, for redacted texts. No rows are dropped."""
    pii_df = find_personal_data(_wrap_row(docs), train_tagger(bootstrap_examples(docs)))
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.coalesce(F.length("redacted"), "row.n_chars"))
    return pii_df.select(row.alias("row")).select("row.*")


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs and flag whether they decode to the original text."""
    model = sentence_pieces.load_model(get_tokenizer_path(SENTENCE_PIECE_FILE))
    return sentence_pieces.encode(docs, model).select(
        "doc_id", "token_ids", "n_tokens", "lossless"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("sentence_pieces", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, repartition_to_cores(docs), sf_dir))
    return docs
