"""Tests for the quality rule cascade: metrics against a brute-force reference, rule ordering and short-circuiting."""

import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    split_words,
)
from tillwatch.llm.quality_rules import RULES, CascadeStep, apply_cascade, plan_cascade


def base_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_base_measures_match_brute_force(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a ", "a ", "a ", "<b>\n", "\r\n"], k=size))
        for size in range(90)
    ]
    texts += [
        " ".join(
            [generate_text(1, 15), generate_text(2, n_filler), generate_text(1, 15)]
        )
        for n_filler in (69, 70)
    ]
    rows = collect_sorted_by_id(apply_cascade(make_documents_df(spark, texts), []))
    assert [row[2:8] for row in rows] == [base_measures(text) for text in texts]
    assert [row.kept for row in rows[-2:]] == [False, True]


def test_each_rule_rejects_matching_text_and_keeps_clean_text(spark):
    # Synthetic low-quality samples, built by corrupting clean text.
    words = generate_text("clean", 60).split()
    samples = {
        None: " ".join(words),
        "base": "too short",
        "symbols": " | ".join(words),
        "word_length": " ".join(word * 4 for word in words),
        "duplicate_lines": " ".join(words) + "\nmenu" * 5,
        "shouting": " ".join(words).upper(),
        "exclamations": "! ".join(words),
        "few_letters": " ".join(map(str, range(1000, 1060))),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "broken_encoding": " ".join(words).replace("e", "�"),
        "placeholder": "Lorem ipsum " + " ".join(words),
    }
    steps = [CascadeStep(name, condition, 1, 0) for name, condition in RULES.items()]
    rows = collect_sorted_by_id(
        apply_cascade(make_documents_df(spark, list(samples.values())), steps)
    )
    assert [(row.rejected_by, row.kept) for row in rows] == [
        (name, name is None) for name in samples
    ]


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost(spark):
    docs_df = make_documents_df(
        spark, [generate_text(size, size) for size in range(20, 120)]
    )
    slow_expr = "length(sha2(repeat(text, 2000), 512)) > 0"
    rules = {
        "slow": f"{slow_expr} AND n_words < 80",
        "redundant": f"{slow_expr} AND n_words < 30",
        "quick": "n_words < 70",
    }
    steps = plan_cascade(docs_df, rules)
    assert [(step.name, step.rejection_rate) for step in steps] == [
        ("quick", 0.5),
        ("slow", 0.2),
        ("redundant", 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    steps = [
        CascadeStep("all", "n_words > 0", 1, 1),
        CascadeStep("trap", "raise_error(text) IS NULL", 1, 0),
    ]
    result_df = apply_cascade(
        make_documents_df(spark, ["short", generate_text(1, 30)]), steps
    )
    assert [row.rejected_by for row in collect_sorted_by_id(result_df)] == [
        "base",
        "all",
    ]


def test_cascade_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = make_documents_df(spark, [generate_text(1, 30)])
    plan = (
        apply_cascade(docs_df, plan_cascade(docs_df))
        .where("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Exchange" not in plan
