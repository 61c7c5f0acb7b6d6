"""Test the signature tree and the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    split_lowercase_words,
    generate_text,
    replace_random_words,
)
from tillwatch.llm import frames
from tillwatch.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from tillwatch.llm.kernels.ragged import Ragged, lengths_to_offsets
from tillwatch.llm.kernels.signature_tree import SignatureTree

_CHAIN_WORDS = generate_text("chain", 200).split()
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    "one two THREE",
    # One pair exactly at the 0.75 Jaccard threshold and one just below it.
    *("a b c d e f g", "a b c d e f g h", "k l m n o p q r s", "k l m n o p q r s t u"),
    *(" ".join(_CHAIN_WORDS[start : start + 60]) for start in range(0, 100, 6)),
    *(
        replace_random_words(generate_text(seed % 2, 90), seed, seed % 5)
        for seed in range(70)
    ),
    *(
        f"{generate_text('boilerplate', 40)} {generate_text(seed, seed % 12)}"
        for seed in range(100, 130)
    ),
    "ha " * 50,
    "HA " * 9,
]


def shingles(text):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold_percent=75):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    }


def brute_force_components(sets):
    components = list(range(len(sets)))
    for pair in brute_force_similar_pairs(sets):
        min_id, max_id = sorted(components[node] for node in pair)
        components = [
            min_id if component == max_id else component for component in components
        ]
    return components


def build_signature_tree(sets, threshold_percent):
    values = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.int64
    )
    return SignatureTree(
        Ragged(values, lengths_to_offsets(np.array(list(map(len, sets))))),
        threshold_percent,
    )


@pytest.mark.parametrize("spacing", [1, 64], ids=["distinct bits", "colliding bits"])
@pytest.mark.parametrize("percent", [40, 75, 100])
def test_signature_tree_finds_all_similar_pairs(spacing, percent):
    rng = random.Random(percent)
    sets = [
        {spacing * token for token in rng.sample(range(12), rng.randint(1, 11))}
        for _ in range(151)
    ]
    assert set(
        build_signature_tree(sets, percent).all_links()
    ) == brute_force_similar_pairs(sets, percent)


def test_signature_tree_prunes_dissimilar_sets():
    rng = random.Random(1)
    tree = build_signature_tree(
        [set(rng.sample(range(10**9), 50)) for _ in range(200)], 75
    )
    assert sum(pairs.shape[1] for pairs in tree.candidates()) == 0


@pytest.mark.parametrize(
    "settings", [JoinSettings(), JoinSettings(slice_sets=3)], ids=["whole", "sliced"]
)
def test_components_match_brute_force(spark, hot_keys, settings):
    sets = list(map(shingles, TEXTS))
    rows = collect_sorted_by_id(
        find_similar_components(make_documents_df(spark, TEXTS), settings)
    )
    assert [row[1:] for row in rows] == list(
        zip(map(len, sets), brute_force_components(sets))
    )


def test_finds_all_similar_pairs_between_distinct_sets(spark):
    sets = list(map(shingles, TEXTS))
    representative_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, TEXTS), JoinSettings(slice_sets=8)
    )
    assert sorted(pairs_df.collect()) == sorted(
        (i, j)
        for i, j in brute_force_similar_pairs(sets)
        if (representative_ids[i], representative_ids[j]) == (i, j)
    )
    assert [
        row.representative_id for row in collect_sorted_by_id(members_df)
    ] == representative_ids


@pytest.mark.parametrize("max_broadcast", [0, 100], ids=["shuffled", "broadcast"])
def test_deduplication_handles_null_ids_duplicate_ids_and_column_collisions(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", max_broadcast)
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    docs = make_documents_df(
        spark,
        [text_a, replace_random_words(text_a, 1, 1), text_a, text_b, text_b, None],
        ids=[5, 3, None, 8, 8, 9],
    )
    deduplicated_rows = collect_sorted_by_id(
        drop_near_duplicates(
            docs.selectExpr("*", "'mine' AS component_id", "1 AS set_key")
        )
    )
    assert deduplicated_rows == [
        (3, replace_random_words(text_a, 1, 1), "mine", 1),
        (8, text_b, "mine", 1),
        (9, None, "mine", 1),
    ]
