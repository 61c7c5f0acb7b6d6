"""Predefined queries with the signature ``query(spark, data_dir)``. Each applies one operator to a whole corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    language_model,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    token_counts,
)
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.jaccard_join import find_similar_components
from tillwatch.llm.pii.examples import bootstrap_examples
from tillwatch.llm.pii.model import train_tagger
from tillwatch.llm.pii.patterns import KINDS
from tillwatch.llm.pii.redaction import find_personal_data
from tillwatch.llm.repeated_spans import RepeatSettings, remove_repeats
from tillwatch.llm.tables import (
    BYTE_PAIR_FILE,
    SENTENCE_PIECE_FILE,
    read_corpus_table,
    read_documents,
    get_tokenizer_path,
)

CONTEXT_TOKENS = 1024
PASSAGE_WORDS = 51


def _in_fold(fold: int, n_folds: int) -> Column:
    """Flag rows in the held-out fold, assigned by the CRC32 of ``doc_id``. Rows with a null id are never held out."""
    return F.expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}").alias("held_out")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and maximum passage overlap."""
    flagged = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    overlap = "coalesce(array_max(matches.overlap), 0D) AS overlap"
    return flagged.selectExpr(
        "doc_id", "contaminated", "matches.item_id AS item_ids", overlap
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures and whether it passes the quality rule cascade."""
    docs = read_documents(spark, data_dir)
    evaluated = quality_rules.apply_cascade(docs, quality_rules.plan_cascade(docs))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *measures, "base_failed", "kept")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at Jaccard similarity >= 0.75."""
    return find_similar_components(read_documents(spark, data_dir))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids with BPE-dropout, and whether they round-trip to its text."""
    model = sentence_pieces.load_model(get_tokenizer_path(SENTENCE_PIECE_FILE))
    encoded = sentence_pieces.encode(read_documents(spark, data_dir), model)
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern matches as counts by kind and a hash, plus all pattern and tagger spans."""

    def format_spans_sql(findings: str) -> str:
        return f"array_join(transform({findings}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')"

    docs = read_documents(spark, data_dir)
    tagged = find_personal_data(docs, train_tagger(bootstrap_examples(docs)))
    return tagged.withColumn(
        "base", F.expr("filter(findings, one -> one.by_pattern)")
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(base, one -> one.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ],
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('findings')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's kNN quality score, with one fifth of the labels held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = quality_classifier.fit_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return quality_classifier.classify(docs, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model, with one seventh of the corpus held out from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = language_model.fit_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    scored = language_model.score_texts(docs, model)
    return scored.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    vocabulary = token_counts.load_vocabulary(get_tokenizer_path(BYTE_PAIR_FILE))
    return token_counts.count_tokens(
        read_documents(spark, data_dir), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document statistics and a hash of the remaining bytes.

    ``n_repeated`` and ``has_repeat`` also include repeated passages of over 50 words that are too short to remove.
    """
    return remove_repeats(
        read_documents(spark, data_dir), RepeatSettings(passage_words=PASSAGE_WORDS)
    ).selectExpr(
        "doc_id",
        "length(kept_bytes) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "aggregate(repeated_spans, 0L, (total, one) -> total + one.end - one.start) AS n_repeated",
        "size(repeated_spans) > 0 AS has_repeat",
    )
