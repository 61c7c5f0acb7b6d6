"""Test the trigram language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    split_lowercase_words,
    generate_text,
)
from tillwatch.llm.hash_tables import MemoryMappedTable, write_shard
from tillwatch.llm.language_model import (
    FALLBACK_DISCOUNTS,
    discounts,
    fit_language_model,
    load_language_model,
    score_texts,
)


def extract_trigrams(text):
    tokens = [" start", " start", *split_lowercase_words(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceLanguageModel:
    def __init__(self, texts):
        self.words = Counter(
            trigram[2] for text in texts for trigram in extract_trigrams(text)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            trigram for text in texts for trigram in extract_trigrams(text)
        )
        for order in (3, 2, 1):
            n = Counter(counts.values())
            self.discounts[order] = [
                0,
                *(
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in next_counts.values()
                ),
            )
            for context, next_counts in self.followers.items()
        }

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.words) + 1)
        )
        if ngram[:-1] not in self.totals:
            return lower_order_prob
        count, (total, backoff_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.totals[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * lower_order_prob
        ) / total

    def scores(self, text):
        counts = np.array(
            [self.words[trigram[2]] for trigram in extract_trigrams(text)]
        )
        add_one_score = np.log10(
            (counts + 1) / (self.words.total() + len(self.words) + 1)
        ).sum()
        score = sum(
            math.log10(self.probability(trigram)) for trigram in extract_trigrams(text)
        )
        return (
            len(counts),
            np.count_nonzero(counts),
            add_one_score,
            score,
            10 ** (-score / len(counts)),
        )


def phrases(seed):
    rng = random.Random(seed)
    return " ".join(generate_text(int(rng.paretovariate(0.3)), 4) for _ in range(12))


@pytest.mark.parametrize(
    "layout", [{}, {"shard_bytes": 7000, "n_waves": 3}], ids=["default", "many shards"]
)
def test_scores_match_reference_model(spark, tmp_path, layout):
    train_texts = [*EDGE_CASE_TEXTS, *map(phrases, range(200)), phrases(0)]
    texts = [*train_texts, *map(phrases, range(200, 220)), "never seen before"]
    fit_language_model(
        make_documents_df(spark, train_texts), str(tmp_path / "a model"), **layout
    )
    model = load_language_model(spark, str(tmp_path / "a model"))
    reference = ReferenceLanguageModel(train_texts)
    assert (model.n_tokens, model.n_words) == (
        reference.words.total(),
        len(reference.words),
    )
    rows = collect_sorted_by_id(score_texts(make_documents_df(spark, texts), model))
    np.testing.assert_allclose(
        [row[2:] for row in rows], list(map(reference.scores, texts)), rtol=1e-9
    )
    assert sum(row.score - row.base_score for row in rows[-21:]) > 0
    for context in [(" start", " start"), ("of", "the"), ("unseen", "the")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unseen"]
        ) == pytest.approx(1)


def test_scores_are_unchanged_when_model_exceeds_mmap_limit(spark, monkeypatch):
    monkeypatch.setattr("tillwatch.llm.look_ups._BATCHES_PER_LANE", 4)
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *map(phrases, range(60)),
            *[phrases(0)] * 40,
            "never seen before",
        ],
    )
    model = fit_language_model(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, *map(phrases, range(40))]),
        shard_bytes=5000,
    )
    mmap_df, shuffle_df = (
        score_texts(docs, model, model.n_bytes - excess_bytes, batch_bytes=5000)
        for excess_bytes in (0, 1)
    )
    assert shuffle_df.inputFiles() and not mmap_df.inputFiles()
    assert shuffle_df.dtypes == mmap_df.dtypes and collect_sorted_by_id(
        shuffle_df
    ) == collect_sorted_by_id(mmap_df)


def test_uses_fallback_discounts_for_sparse_counts():
    assert (
        tuple(discounts([5, 5, 0, 0, 0, 0])[1:4])
        == tuple(discounts([0, 9, 1, 50, 1, 0])[1:4])
        == FALLBACK_DISCOUNTS
    )


def test_fit_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        fit_language_model(make_documents_df(spark, ["a"]), str(tmp_path))


@pytest.mark.parametrize("size", [0, 1, 255, 256, 70_000])
def test_shard_lookup_returns_stored_values_and_zero_for_missing_keys(tmp_path, size):
    keys = np.random.default_rng(size).integers(
        2**64, size=size + 1000, dtype=np.uint64
    )
    keys[:size].sort()
    write_shard(
        str(tmp_path), 0, keys[:size], np.arange(1, size + 1, dtype=np.uint64)[None]
    )
    values = MemoryMappedTable(str(tmp_path), np.copy).look_up(
        keys, [(0, np.arange(len(keys)))]
    )
    assert values[0].tolist() == [*range(1, size + 1), *[0] * 1000]
