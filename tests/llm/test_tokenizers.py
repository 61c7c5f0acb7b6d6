"""Tests for token counts and SentencePiece encodings against the reference libraries, and for BPE dropout."""

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)
from tillwatch.llm.kernels import agenda
from tillwatch.llm.sentence_pieces import decode, encode, encode_texts
from tillwatch.llm.tables import BYTE_PAIR_FILE, SENTENCE_PIECE_FILE, get_tokenizer_path
from tillwatch.llm.token_counts import count_tokens, load_vocabulary

_TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x85 　'st1²!=é梦😀",
    "  ",
    "re",
    "ll",
    "aaa",
    "the",
    "<|endoftext|>",
    "<s>",
    "\U0001e4d0",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "".join(random.Random(seed).choices(_TEXT_FRAGMENTS, k=seed % 14))
        for seed in range(3000)
    ),
    *("a" * 20_001, " " * 999, "the" * 3000, generate_text(0, 500).replace(" ", "")),
]


def test_token_counts_match_reference_tokenizer(spark, vocabulary):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_FILE))
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in TEXTS
    ]
    assert [
        row.n_tokens
        for row in collect_sorted_by_id(
            count_tokens(make_documents_df(spark, TEXTS), vocabulary)
        )
    ] == expected


def test_non_byte_level_tokenizer_is_rejected():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_encoding_without_dropout_matches_sentencepiece(spark, piece_model):
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCE_PIECE_FILE)
    )
    rows = collect_sorted_by_id(
        encode(make_documents_df(spark, TEXTS), piece_model, dropout=0)
    )
    assert [row.token_ids for row in rows] == [
        tokenizer.encode(text or "") for text in TEXTS
    ]


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_encoding_with_dropout_round_trips_in_spark_and_sentencepiece(
    spark, piece_model, dropout
):
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCE_PIECE_FILE)
    )
    texts = [*TEXTS, "▁a ▁ b▁"]
    rows = collect_sorted_by_id(
        decode(
            encode(make_documents_df(spark, texts), piece_model, dropout).drop("text"),
            piece_model,
        )
    )
    assert (
        [row.text for row in rows]
        == [tokenizer.decode(row.token_ids) for row in rows]
        == [t or "" for t in texts]
    )
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in rows)


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(
    spark, piece_model
):
    docs_df = make_documents_df(spark, [generate_text(1, 200)] * 6)

    def get_token_ids(df, seed):
        return [
            tuple(row.token_ids)
            for row in collect_sorted_by_id(encode(df, piece_model, seed=seed))
        ]

    assert get_token_ids(docs_df, 1) == get_token_ids(docs_df.repartition(5), 1)
    assert len({*get_token_ids(docs_df, 1), *get_token_ids(docs_df, 2)}) == 12


def test_merges_are_skipped_at_dropout_rate(piece_model):
    lengths = encode_texts(
        pa.array(["a"] * 20_000), np.arange(20_000) << 20, piece_model, 0.3
    ).lengths
    assert np.mean(lengths == 2) == pytest.approx(0.3, abs=0.02)


def test_vectorized_merge_queues_match_per_run_heaps(piece_model, monkeypatch):
    texts = pa.array(TEXTS[1:])
    keys = np.arange(1, len(TEXTS)) << 32
    vectorized_ids = encode_texts(texts, keys, piece_model, 0.3).to_lists()
    monkeypatch.setattr(agenda, "_WIDTHS", (1,))
    assert vectorized_ids == encode_texts(texts, keys, piece_model, 0.3).to_lists()


def test_decode_handles_null_special_and_invalid_token_ids(spark, piece_model):
    id_lists = [None, [], [1, 264, None, 2], [3 + 0xFF], [-5, 10**6]]
    rows = collect_sorted_by_id(
        decode(
            spark.createDataFrame(
                enumerate(id_lists), "doc_id long, token_ids array<int>"
            ),
            piece_model,
        )
    )
    assert [row.text for row in rows] == ["", "", "a", "�", " ⁇  ⁇ "]
