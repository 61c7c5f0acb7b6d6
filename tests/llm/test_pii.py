"""Test the PII regexes and the tagger's numerical correctness and accuracy. All addresses and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)
from tillwatch.llm.kernels import tagger
from tillwatch.llm.pii.examples import inject_synthetic_values
from tillwatch.llm.pii.model import MARGIN, WINDOW_CORE, predict_spans
from tillwatch.llm.pii.patterns import Span, is_valid_match, find_pattern_spans
from tillwatch.llm.pii.redaction import find_personal_data

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_pattern_spans_match_reference_regexes():
    fragments = [*"a._@+- (é٣", "a@b.c", "1.2", "256", "0", "4111", "1111 1111"]
    for seed in range(20_000):
        text = "".join(random.Random(seed).choices(fragments, k=12))
        reference_matches = [
            (kind, match)
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
        ]
        assert find_pattern_spans(text) == [
            (kind, *match.span())
            for kind, match in reference_matches
            if is_valid_match(kind, match[0])
        ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 10.0.0.255", [("ip", 2, 12)]),
        ("256.1.1.1.1", []),
        ("4111-1111-1111-1111", [("card", 0, 19)]),
        ("4111 1111 1111 1112", []),
        ("+12345678 +123456789", [("phone", 10, 20)]),
        ("9" * 300_000 + ".1.1.1 @", []),
    ],
    ids=["ip", "no retry", "card", "bad checksum", "phone lengths", "very long run"],
)
def test_regex_matches_are_validated(text, expected):
    assert find_pattern_spans(text) == expected


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = tagger.Weights(
        *(
            rng.normal(0, 0.7, initial_param.shape)
            for initial_param in tagger.initial_weights(5, 2, 3, 3, rng)
        )
    )
    symbols = rng.integers(5, size=(6, 4))
    tags = rng.integers(3, size=(6, 4))
    loss, gradient = tagger.loss_and_gradient(weights, symbols, tags)
    for param, param_grad in zip(weights, gradient):
        for index in np.ndindex(param.shape):
            param[index] += 1e-7
            loss_delta = tagger.loss_and_gradient(weights, symbols, tags)[0] - loss
            param[index] -= 1e-7
            assert loss_delta / 1e-7 == pytest.approx(param_grad[index], abs=1e-4)


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    emissions = rng.normal(np.c_[[1, 0, 0]], 1, (5, 3, 60))
    transitions = rng.normal(0, 0.5, (3, 3))
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = (
        emissions[np.arange(5), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    assert (
        tagger.viterbi_decode(emissions, transitions).T
        == paths[path_scores.argmax(axis=0)]
    ).all()


def test_tagger_has_high_precision_and_recall_on_held_out_spans(tagger_weights):
    examples = [
        inject_synthetic_values(generate_text(-seed, 30), random.Random(-seed))
        for seed in range(1, 500)
    ]
    spans_by_row = predict_spans(
        pa.array([example.text for example in examples]), tagger_weights
    )
    predicted = {(row, span) for row, spans in spans_by_row.items() for span in spans}
    expected = {
        (row, span) for row, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_spans_are_not_split_at_window_boundaries(tagger_weights):
    address = "kim [at] nowhere [dot] org"
    starts = range(WINDOW_CORE - 2 * MARGIN, WINDOW_CORE + MARGIN)
    texts = [
        f"{generate_text(1, 200)[: start - 2]}, {address} {generate_text(2, 100)}"
        for start in starts
    ]
    expected = {
        row: [Span("email", start, start + len(address))]
        for row, start in enumerate(starts)
    }
    assert predict_spans(pa.array(texts), tagger_weights) == expected


def test_redacts_regex_and_tagger_matches_but_not_clean_text(spark, tagger_weights):
    expected_redactions = {
        "é write to kim@nowhere.example or call (202) 555-0143 today": "é write to <EMAIL> or call <PHONE> today",
        "one placeholder for root@10.0.0.1 here": "one placeholder for <EMAIL> here",
        f"{generate_text(1, 30_000)} kim(at)nowhere.org": f"{generate_text(1, 30_000)} <EMAIL>",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Version 2.0. of 2024-03-14 costs 1,250,000.00 at 12:30:00",
        "NOISE!! a$$$ | b###",
    ]
    rows = collect_sorted_by_id(
        find_personal_data(
            make_documents_df(spark, [*expected_redactions, *clean_texts]),
            tagger_weights,
        )
    )
    assert [row.redacted for row in rows] == [
        *expected_redactions.values(),
        *[None] * len(clean_texts),
    ]
    assert rows[0].findings == [("email", 11, 30, True), ("phone", 39, 53, False)]
