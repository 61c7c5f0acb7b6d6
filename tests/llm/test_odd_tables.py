"""Test every operator that adds columns against nulls, duplicate rows, column name collisions and empty input."""

import math

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, generate_text
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.language_model import fit_language_model, score_texts
from tillwatch.llm.pii.redaction import find_personal_data
from tillwatch.llm.quality_classifier import classify, fit_classifier
from tillwatch.llm.quality_rules import apply_cascade, plan_cascade
from tillwatch.llm.repeated_spans import remove_repeats
from tillwatch.llm.sentence_pieces import encode
from tillwatch.llm.token_counts import count_tokens

# Maps one output column of each operator to its expected value for null or empty text.
EMPTY_RESULTS = {
    "contaminated": False,
    "kept": False,
    "token_ids": [],
    "findings": [],
    "predicted": 0,
    "n_known": 1,
    "base_score": pytest.approx(math.log10(2 / 5)),
    "n_tokens": 0,
    "kept_bytes": b"",
}
INTERNAL_COLUMN_NAMES = [
    "words",
    "lines",
    "key",
    "start",
    "copies",
    "label",
    "shard",
    "total",
    "odd.name",
]


@pytest.fixture(params=EMPTY_RESULTS)
def result_name(request):
    return request.param


@pytest.fixture
def operator(spark, result_name, vocabulary, piece_model, tagger_weights):
    benchmark_df = make_documents_df(spark, [generate_text(1, 20)]).toDF(
        "item_id", "text"
    )
    labels_df = spark.sql("SELECT 1 AS doc_id, 1 AS quality")
    return {
        "contaminated": lambda docs: find_contamination(docs, benchmark_df),
        "kept": lambda docs: apply_cascade(docs, plan_cascade(docs)),
        "token_ids": lambda docs: encode(docs, piece_model),
        "findings": lambda docs: find_personal_data(docs, tagger_weights),
        "predicted": lambda docs: classify(docs, fit_classifier(docs, labels_df)),
        "n_known": lambda docs: score_texts(docs, fit_language_model(docs)),
        "base_score": lambda docs: score_texts(
            docs,
            fit_language_model(make_documents_df(spark, ["a"])),
            max_mapped_bytes=0,
        ),
        "n_tokens": lambda docs: count_tokens(docs, vocabulary),
        "kept_bytes": remove_repeats,
    }[result_name]


def test_handles_edge_case_rows_and_column_collisions(spark, operator, result_name):
    docs = make_documents_df(
        spark,
        [generate_text(1, 90), generate_text(1, 90), generate_text(2, 90), None, ""],
        ids=[1, 1, None, 2, 3],
    )
    invalid_utf8_df = spark.sql("SELECT 4L, string(X'61FF20C3')")
    null_text_df = spark.sql("SELECT 5L, string(NULL)")
    colliding_columns = dict.fromkeys([*INTERNAL_COLUMN_NAMES, result_name], F.lit("x"))
    result_df = operator(
        docs.union(invalid_utf8_df).union(null_text_df).withColumns(colliding_columns)
    )
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id or 0)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert [row.doc_id for row in rows] == [None, 1, 1, 2, 3, 4, 5] and rows[1] == rows[
        2
    ]
    assert all(row[name] == "x" for row in rows for name in INTERNAL_COLUMN_NAMES)
    assert [row[result_name] for row in rows if not row.text] == [
        EMPTY_RESULTS[result_name]
    ] * 3


def test_handles_empty_input(spark, operator, result_name):
    result_df = operator(make_documents_df(spark, []))
    assert result_df.collect() == [] and result_name in result_df.columns
