"""Tests for the Burrows-Wheeler transform (BWT), BWT merging and repeated span removal against brute force."""

import os
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    replace_random_words,
)
from tillwatch.llm.kernels import burrows_wheeler
from tillwatch.llm.kernels.minimizers import split_segments
from tillwatch.llm.kernels.ragged import from_binary
from tillwatch.llm.repeated_spans import RepeatSettings, remove_repeats

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00\x00\x00a\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=4,
)


def to_ragged(strings):
    return from_binary(pa.array(strings, pa.binary()))


def brute_force_remove_repeats(texts, window):
    strings = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in strings
        for start in range(len(data) - window + 1)
    )
    for data in strings:
        drop_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            drop_mask[start : start + window] |= (
                counts[data[start : start + window]] > 1
            )
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), drop_mask.__getitem__)
            if removed
        ]
        yield np.frombuffer(data, np.uint8)[~drop_mask].tobytes(), drop_mask.sum(), [
            (run[0], run[-1] + 1) for run in runs
        ]


def repeated_spans(texts, window, passage_words):
    def get_candidate_spans(data):
        matches = list(re.finditer(rb"\S+", data))
        passages = {
            (first.end() - 1, last.start() + 1)
            for first, last in zip(matches, matches[passage_words - 1 :])
        }
        return passages | {
            (start, start + window) for start in range(len(data) - window + 1)
        }

    strings = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start:end] for data in strings for start, end in get_candidate_spans(data)
    )
    for data in strings:
        covered = np.zeros(len(data), bool)
        for start, end in get_candidate_spans(data):
            covered[start:end] |= counts[data[start:end]] > 1
        yield [run.span() for run in re.finditer(b"\x01+", covered.tobytes())]


def generate_short_words(seed, n_words):
    """Generate random four-letter words, short enough that 80 of them fit in under 400 bytes."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n_words))


def test_bwt_matches_known_example():
    bwt, first_rows, _ = burrows_wheeler.transform(to_ragged([b"banana"]))
    assert np.delete(
        bwt, first_rows
    ).tobytes() == b"annbaa" and first_rows.tolist() == [4]


@settings(deadline=None, derandomize=True)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 30))
def test_bwt_merge_sorts_all_suffixes_and_computes_lcp(shards, depth):
    (_, order), lcp = burrows_wheeler.merge(
        [burrows_wheeler.transform(to_ragged(shard)) for shard in shards], depth
    )
    suffixes = [
        data[start:][:depth]
        for shard in shards
        for data in shard
        for start in range(len(data) + 1)
    ]
    rows = [suffixes[position] for position in order]
    exact_lcp = np.array(
        [0, *(len(os.path.commonprefix(pair)) for pair in zip(rows, rows[1:]))]
    )
    assert rows == sorted(suffixes)
    assert (lcp <= exact_lcp).all() and ((lcp == depth) == (exact_lcp == depth)).all()


@settings(deadline=None, derandomize=True)
@given(STRINGS, st.integers(1, 20), st.integers(0, 12))
def test_every_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    strings, ngram_size, slack
):
    window = ngram_size + slack
    anchors = {}
    covered = []
    for string_idx, start, length, anchor, periodic in zip(
        *split_segments(to_ragged(strings), window, ngram_size)
    ):
        offsets = range(start, start + length - window + 1)
        windows = [strings[string_idx][offset : offset + window] for offset in offsets]
        covered += [(string_idx, offset) for offset in offsets]
        assert periodic or len(set(windows)) == len(windows)
        assert all(
            anchors.setdefault(window_bytes, anchor) == anchor
            for window_bytes in windows
        )
    assert covered == [
        (string_idx, offset)
        for string_idx, data in enumerate(strings)
        for offset in range(len(data) - window + 1)
    ]


def test_duplicates_shared_passages_and_periodic_texts_match_brute_force(spark):
    passage = generate_text("shared", 100)
    letters = "".join(random.Random(1).choices("abcdefgh", k=799))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 30)}"
            for seed in range(25)
        ),
        *(
            replace_random_words(generate_text("near", 600), seed, seed % 4)
            for seed in range(8)
        ),
        # Overlaps of exactly 400 bytes, 399 bytes, and 400 bytes only when read across a document boundary.
        *(
            f"1{letters[:400]}2",
            f"3{letters[:400]}4",
            f"5{letters[400:]}6",
            f"7{letters[400:]}",
            "6",
        ),
        *(
            "z" * 400,
            "y" * 401,
            "é" * 3000,
            f"{generate_text(99, 90)} twice {generate_text(99, 90)}",
        ),
    ]
    assert [
        row[2:]
        for row in collect_sorted_by_id(remove_repeats(make_documents_df(spark, texts)))
    ] == list(brute_force_remove_repeats(texts, 400))


def test_many_buckets_and_skewed_anchors_do_not_change_results(
    spark, many_partitions, hot_keys
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a", "b", "é", "common passage"], k=rng.randrange(30)))
        for _ in range(150)
    ]
    texts += [max(texts, key=len), ""] * 5
    small_bucket_settings = RepeatSettings(
        window=30, bucket_bytes=2000, shards_per_bucket=3, anchor_bytes=500
    )
    rows = collect_sorted_by_id(
        remove_repeats(make_documents_df(spark, texts), small_bucket_settings)
    )
    assert [row[2:] for row in rows] == list(brute_force_remove_repeats(texts, 30))


def test_passages_shorter_than_window_are_reported_but_not_removed(spark):
    at_threshold = generate_short_words(1, 51)
    below_threshold = generate_short_words(2, 50)
    long_passage = generate_short_words(3, 120)
    texts = [
        *(
            at_threshold,
            f"{generate_text(1, 200)}1 {at_threshold} 2{generate_text(2, 200)}",
            f"{generate_text(3, 90)}\n{at_threshold}",
        ),
        *(f"3 {below_threshold} 4", f"5 {below_threshold} 6"),
        # The third text is a 60-word excerpt of the passage removed from the first two.
        *(long_passage, long_passage, long_passage[100:399]),
        *(
            f"{generate_short_words(4, 55)} twice {generate_short_words(4, 55)}",
            "q " * 51,
            "r " * 52,
            *EDGE_CASE_TEXTS,
        ),
    ]
    rows = collect_sorted_by_id(
        remove_repeats(
            make_documents_df(spark, texts), RepeatSettings(passage_words=51)
        )
    )
    assert [row[2:5] for row in rows] == list(brute_force_remove_repeats(texts, 400))
    assert [row.repeated_spans for row in rows] == list(repeated_spans(texts, 400, 51))
    assert [row.doc_id for row in rows if row.repeated_spans and not row.n_removed] == [
        0,
        1,
        2,
        7,
        8,
        10,
    ]


@pytest.mark.parametrize(
    "words, bucket_bytes, anchor_bytes, max_broadcast",
    [(6, 2000, 300, 10_000), (7, 1 << 20, 1, 0), (2, 1 << 20, 1 << 20, 0)],
)
def test_passages_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, words, bucket_bytes, anchor_bytes, max_broadcast
):
    monkeypatch.setattr("tillwatch.llm.repeated_spans.MAX_BROADCAST_IDS", max_broadcast)
    rng = random.Random(words)
    fragments = ["a", "b ", "c\n", " ", "\t", "é", "\x00", "d e ", "uninterrupted"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)]
    texts += [max(texts, key=len), "f " * 700]
    rows = collect_sorted_by_id(
        remove_repeats(
            make_documents_df(spark, texts),
            RepeatSettings(30, bucket_bytes, 3, anchor_bytes, words),
        )
    )
    assert [row[2:5] for row in rows] == list(brute_force_remove_repeats(texts, 30))
    assert [row.repeated_spans for row in rows] == list(
        repeated_spans(texts, 30, words)
    )


def test_passage_words_below_two_is_rejected():
    with pytest.raises(ValueError, match="two words"):
        RepeatSettings(passage_words=1)
