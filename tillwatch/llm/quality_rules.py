"""Rule-based quality filtering as a short-circuit cascade, in pure Spark SQL.

A document is rejected by the first rule it fails, and later rules are skipped, so rule order affects the cost but not
the verdict. Each rule's cost and selectivity are profiled on a sample. Rules are then ordered greedily by rejection
rate on the remaining sample per unit of cost (Babu et al., "Adaptive Ordering of Pipelined Stream Filters", 2004).
The cascade runs over all documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.functions.columns import sql_let, evaluate_once
from tillwatch.llm.frames import with_struct_fields

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
BASE_RULE = "base"

# SQL predicates that reject a document. They may reference text, words, lines and the base measures.
RULES = {
    "symbols": "n_symbols > 0.1D * n_words",
    "word_length": "word_chars NOT BETWEEN 2.5D * n_words AND 12 * n_words",
    "duplicate_lines": "n_dup_lines > 0.5D * size(lines)",
    "shouting": r"size(filter(words, word -> word RLIKE r'^\p{Lu}{2}\P{Ll}*+$')) > 0.4D * n_words",
    "exclamations": "octet_length(text) - octet_length(replace(text, '!')) > 0.3D * n_words",
    "few_letters": r"size(filter(words, word -> word RLIKE r'\p{L}')) < 0.7D * n_words",
    "stutter": "size(filter(words, (word, at) -> word = get(words, at + 1))) > 0.3D * n_words",
    "broken_encoding": r"regexp_count(text, r'[\x00-\x08\x0E-\x1F\x{FFFD}]') > 0.01D * word_chars",
    "placeholder": "text RLIKE '(?i)lorem ipsum'",
}

_WORD = r"r'[^\x20\x09-\x0D]+'"
_NGRAM_SIZE = 8
_NANO_TIME_SQL = "bigint(java_method('java.lang.System', 'nanoTime'))"


class CascadeStep(NamedTuple):
    """A cascade rule with its mean cost and its rejection rate among documents that pass the earlier rules."""

    name: str
    condition: str
    nanoseconds: float
    rejection_rate: float


def _ngrams_sql(n: int) -> str:
    """Build SQL for word n-grams by concatenating pairs of half-size n-grams. ``n`` must be a power of two."""
    if n == 1:
        return "words"
    half, count = n // 2, f"size(words) - {n - 1}"
    slices = f"slice(halves, 1, {count}), slice(halves, {half + 1}, {count})"
    return sql_let(
        "halves",
        _ngrams_sql(half),
        f"zip_with({slices}, (front, back) -> concat(front, ' ', back))",
    )


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the words covered by duplicate n-grams. Sorting makes the duplicates adjacent."""
    sorted_ngrams = "sort_array(transform(windows, (phrase, at) -> struct(phrase, at)))"
    is_duplicate = "(one, rank) -> one.phrase IN (get(ordered, rank - 1).phrase, get(ordered, rank + 1).phrase)"
    starts = sql_let(
        "ordered", sorted_ngrams, f"sort_array(filter(ordered, {is_duplicate}).at)"
    )
    increments = f"transform(starts, (at, rank) -> least({_NGRAM_SIZE}, get(starts, rank + 1) - at))"
    covered = sql_let(
        "starts", starts, f"aggregate({increments}, 0, (total, gain) -> total + gain)"
    )
    count = sql_let(
        "windows",
        _ngrams_sql(_NGRAM_SIZE),
        f"if(size(array_distinct(windows)) = size(windows), 0, {covered})",
    )
    return f"if(size(words) <= {_NGRAM_SIZE}, 0, {count})"


_TEXT_PARTS = {
    "text": "coalesce(text, '')",
    "words": f"regexp_extract_all(text, {_WORD}, 0)",
    "lines": rf"filter(split(text, '\n'), line -> line RLIKE {_WORD})",
}
_BASE_MEASURES = {
    "n_words": "bigint(size(words))",
    "word_chars": "bigint(length(concat_ws('', words)))",
    "n_symbols": "bigint(regexp_count(text, '[#*$%&|<>]'))",
    "n_dup_lines": "bigint(size(lines) - size(array_distinct(lines)))",
    "n_repeat_words": f"bigint({_repeated_word_count_sql()})",
    "base_failed": f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
}


def _bind_measures(body: str) -> str:
    """Wrap the SQL ``body`` in bindings for the text parts and base measures, each evaluated once."""
    for name, value in reversed({**_TEXT_PARTS, **_BASE_MEASURES}.items()):
        body = sql_let(name, value, body)
    return body


def _profile_rules(sample: DataFrame, conditions: Sequence[str]) -> list[Row]:
    """Group documents that pass the base rule by their verdicts, returning ``n_docs`` and total time per rule.

    Struct fields are evaluated in order, so reading the clock between the rules times each of them.
    """
    indices = range(len(conditions))
    timed_rules = [
        f"({conditions[i]}) IS TRUE AS rejects{i}, {_NANO_TIME_SQL} AS clock{i + 1}"
        for i in indices
    ]
    trial_sql = _bind_measures(
        f"if(base_failed, NULL, struct({_NANO_TIME_SQL} AS clock0, {', '.join(timed_rules)}))"
    )
    trials = (
        sample.select(evaluate_once(F.expr(trial_sql)).alias("trial"))
        .where("trial IS NOT NULL")
        .select("trial.*")
    )
    by_verdicts = trials.groupBy(
        F.array(*[f"rejects{i}" for i in indices]).alias("rejects")
    )
    durations = F.array(*[F.expr(f"sum(clock{i + 1} - clock{i})") for i in indices])
    return by_verdicts.agg(
        F.count("*").alias("n_docs"), durations.alias("nanoseconds")
    ).collect()


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    sample_size: int = 4000,
    seed: int = 42,
) -> list[CascadeStep]:
    """Order ``rules`` by rejection rate per unit of cost, profiled on about ``sample_size`` random documents.

    Rules that reject no additional documents come last, cheapest first. An empty sample preserves the input order.
    """
    names = list(rules)
    conditions = list(rules.values())
    sample = docs.select("text").sample(
        fraction=sample_size / max(docs.count(), sample_size), seed=seed
    )
    groups = _profile_rules(sample, conditions) if rules else []
    n_sampled = sum(group.n_docs for group in groups) or 1
    costs = [
        max(sum(group.nanoseconds[i] for group in groups) / n_sampled, 1.0)
        for i in range(len(rules))
    ]

    steps, pending = [], list(range(len(rules)))
    while pending:
        n_remaining = sum(group.n_docs for group in groups) or 1
        rates = {
            i: sum(group.n_docs for group in groups if group.rejects[i]) / n_remaining
            for i in pending
        }
        best = max(pending, key=lambda i: (rates[i] / costs[i], -costs[i]))
        steps.append(
            CascadeStep(names[best], conditions[best], costs[best], rates[best])
        )
        pending.remove(best)
        groups = [group for group in groups if not group.rejects[best]]
    return steps


def apply_cascade(docs: DataFrame, steps: Sequence[CascadeStep]) -> DataFrame:
    """Add each document's base measures and its verdict.

    Words are split on ASCII whitespace. The measures are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by duplicate 8-grams). ``base_failed`` flags a text with under 20 words or over 30% repeated words.
    ``rejected_by`` names the first failed rule, starting with the base rule, and is null where ``kept`` is true.

    A null or empty text has all counts at 0 and fails the base rule. Texts are never truncated. Results depend only
    on each row's text, so duplicate rows are preserved and other columns may be null. Empty input produces empty
    output.
    """
    branches = [f"WHEN {step.condition} THEN {step.name!r}" for step in steps]
    first_failed = f"CASE WHEN base_failed THEN {BASE_RULE!r} {' '.join(branches)} END"
    fields = ", ".join(f"{name} AS {name}" for name in _BASE_MEASURES)
    verdict = sql_let(
        "broken",
        first_failed,
        f"struct({fields}, broken IS NULL AS kept, broken AS rejected_by)",
    )
    return with_struct_fields(docs, evaluate_once(F.expr(_bind_measures(verdict))))
