"""Tests for the built-in corpus queries on the sample tables, compared with reference implementations."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    split_lowercase_words,
    generate_text,
)
from tests.llm.test_jaccard_join import brute_force_components, shingles
from tests.llm.test_quality_rules import base_measures
from tests.llm.test_repeated_spans import (
    repeated_spans,
    generate_short_words,
    brute_force_remove_repeats,
)
from tillwatch.llm import queries
from tillwatch.llm.pii.patterns import KINDS, find_pattern_spans
from tillwatch.llm.tables import BYTE_PAIR_FILE, get_tokenizer_path
from tillwatch.sources.tables import table_path


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def texts(small_data):
    return read_column_by_id(small_data, "documents", "text")


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, small_data, texts
):
    items = read_column_by_id(small_data, "benchmark", "text")
    expected = [
        [item_id for item_id, item in items.items() if item in text]
        for text in texts.values()
    ]
    assert [
        row.item_ids
        for row in collect_sorted_by_id(
            queries.benchmark_contamination(spark, small_data)
        )
    ] == expected
    assert any(expected)


def test_quality_rules_match_labels_when_base_checks_pass(spark, small_data, texts):
    rows = collect_sorted_by_id(queries.quality_rule_verdicts(spark, small_data))
    labels = read_column_by_id(small_data, "labels", "quality")
    assert [row[1:7] for row in rows] == list(map(base_measures, texts.values()))
    assert all(
        row.kept == (labels[row.doc_id] and not row.base_failed)
        for row in rows
        if row.doc_id in labels
    )


def test_near_duplicate_components_match_brute_force(spark, small_data, texts):
    expected = brute_force_components(list(map(shingles, texts.values())))
    assert [
        row.component_id
        for row in collect_sorted_by_id(
            queries.near_duplicate_components(spark, small_data)
        )
    ] == expected


def test_every_encoding_is_lossless(spark, small_data, texts):
    assert queries.piece_encodings(spark, small_data).where("lossless").count() == len(
        texts
    )


def test_pii_pattern_spans_are_counted_hashed_and_returned(spark, small_data, texts):
    for row, text in zip(
        collect_sorted_by_id(queries.personal_data_spans(spark, small_data)),
        texts.values(),
        strict=True,
    ):
        base_spans = [":".join(map(str, span)) for span in find_pattern_spans(text)]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in base_spans) for kind in KINDS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert set(base_spans) <= set(row.spans.split(",")) and bool(
            base_spans
        ) == bool(row.spans)


def test_quality_classifier_is_accurate_on_held_out_documents(spark, sample_data):
    rows = collect_sorted_by_id(queries.quality_scores(spark, sample_data))
    labels = read_column_by_id(sample_data, "labels", "quality")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) > 0.97 * len(correct)


def test_language_model_is_fit_on_training_split_only(spark, small_data, texts):
    tokens_by_id = {
        doc_id: [*split_lowercase_words(text), " end"] for doc_id, text in texts.items()
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    train_tokens = [
        token
        for doc_id, tokens in tokens_by_id.items()
        if not held_out[doc_id]
        for token in tokens
    ]
    in_vocab = set(train_tokens).__contains__
    expected = [
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(map(in_vocab, tokens)),
            len(train_tokens),
        )
        for doc_id, tokens in tokens_by_id.items()
    ]
    assert [
        row[:5]
        for row in collect_sorted_by_id(
            queries.language_model_scores(spark, small_data)
        )
    ] == expected


def test_token_counts_match_reference_tokenizer(spark, small_data, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_FILE))
    counts = [
        (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for text in texts.values()
    ]
    rows = collect_sorted_by_id(queries.document_token_counts(spark, small_data))
    assert [row[1:] for row in rows] == [
        (n_bytes, n_tokens, n_tokens > 1024) for n_bytes, n_tokens in counts
    ]


def test_repeat_removal_matches_brute_force(spark, small_data, texts):
    repeated_counts = [
        sum(end - start for start, end in spans)
        for spans in repeated_spans(texts.values(), 400, 51)
    ]
    expected = [
        (
            len(deduped) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
            n_repeated,
            n_repeated > 0,
        )
        for (deduped, n_removed, spans), n_repeated in zip(
            brute_force_remove_repeats(texts.values(), 400),
            repeated_counts,
            strict=True,
        )
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(
            queries.repeated_byte_removal(spark, small_data)
        )
    ] == expected


def test_shared_passage_over_fifty_short_words_is_flagged_as_repeat(spark, tmp_path):
    passages = [generate_short_words(1, 51), generate_short_words(2, 50)] * 2
    corpus = [
        f"{generate_text(i, 80)}{i} {passage} {i}{generate_text(-i, 30)}"
        for i, passage in enumerate(passages)
    ]
    make_documents_df(spark, [*corpus, None]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    rows = collect_sorted_by_id(queries.repeated_byte_removal(spark, str(tmp_path)))
    flagged, clean = (0, 248, True), (0, 0, False)
    assert [(row.n_removed, row.n_repeated, row.has_repeat) for row in rows] == [
        flagged,
        clean,
        flagged,
        clean,
        clean,
    ]
