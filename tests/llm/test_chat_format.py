"""Test chat formatting against plain concatenation and check that it round-trips. All conversations are synthetic."""

import hashlib
import random

import pytest

from tillwatch.llm.chat_format import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    parse_turns,
    unescape,
)
from tillwatch.llm.tables import CORPUS_SCHEMAS
from tillwatch.workspace import session_settings

SCHEMA = CORPUS_SCHEMAS["conversations"]


def test_formats_conversation_with_loss_mask_on_assistant_turns(spark):
    turns_df = spark.createDataFrame(
        [(7, 1, "assistant", "😀 <|im_end|>"), (7, 0, "user", "é?")], SCHEMA
    )
    (row,) = format_conversations(
        turns_df.selectExpr("*", "'x' AS part", "1 AS loss_spans")
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\né?<|im_end|>\n<|im_start|>assistant\n😀 <\\|im_end|><|im_end|>\n"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "😀 <\\|im_end|>"
    ]


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(3)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "%0A",
        "%",
        "梦",
        "a",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(conv_id % 9 + 1)
        ]
        for conv_id in range(300)
    }
    conversations[0] = [("assistant", "long " * 500_000)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        formatted_rows = format_conversations(
            spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
        ).collect()
    assert {
        row.conv_id: list(parse_turns(row.text)) for row in formatted_rows
    } == conversations
    for row in formatted_rows:
        assistant_texts = [
            text for role, text in conversations[row.conv_id] if role == "assistant"
        ]
        assert [
            unescape(row.text[span.start : span.end]) for span in row.loss_spans
        ] == assistant_texts
        assert row.text.count("<|im_start|>") == len(conversations[row.conv_id])


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (None, 0, "user", ""),
    ]
    formatted_rows = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.conv_id: list(parse_turns(row.text)) for row in formatted_rows} == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
        None: [("user", "")],
    }
    assert audit_conversations(
        format_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()


def test_long_conversation_is_split_into_parts_and_audited_as_one(
    spark, many_partitions
):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"<|{turn}") for turn in range(100)
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, SCHEMA), turns_per_part=8
    )
    (audit,) = audit_conversations(formatted_df).collect()
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    assistant_text = "".join(row[3] for row in rows[1::2])
    assert formatted_df.count() == 13
    assert (audit.n_turns, audit.turns_sha256) == (
        100,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
    assert (audit.loss_chars, audit.loss_sha256) == (
        len(assistant_text),
        hashlib.sha256(assistant_text.encode()).hexdigest(),
    )


def test_rejects_delimiters_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(opening="### ")
