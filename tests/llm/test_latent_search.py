"""Test the randomised SVD and the decontamination search and quality classifier built on it."""

from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    replace_random_words,
)
from tillwatch.llm import latent
from tillwatch.llm.decontamination import (
    SearchSettings,
    find_contamination,
    longest_common_subsequences,
)
from tillwatch.llm.kernels.ragged import from_binary
from tillwatch.llm.kernels.sparse import count_matrix
from tillwatch.llm.quality_classifier import (
    NeighbourModel,
    classify,
    fit_classifier,
    knn_vote,
)

BENCHMARK_ITEMS = [
    generate_text(f"item {item_id}", 14 + 2 * item_id) for item_id in range(40)
]


def make_benchmark_df(spark, rows, schema="item_id long, text string"):
    return spark.createDataFrame(list(rows), schema).coalesce(1)


def test_distributed_svd_finds_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    dense = rng.poisson(rng.gamma(0.5, 2, (300, 4)) @ rng.gamma(0.3, 2, (4, 128)))
    docs = make_documents_df(
        spark, [bytes(np.repeat(range(128), row).tolist()).decode() for row in dense]
    )

    def count_bytes(texts):
        data = from_binary(texts)
        return count_matrix(data.owners(), data.values, (len(texts), 128))

    def compute_gram_product(basis):
        return latent.mean_gram_product(docs, count_bytes, basis)

    approx_svd = latent.randomised_svd(
        compute_gram_product, latent.random_basis(128, 4, 1), 4, 3
    )
    exact_svd = np.linalg.svd(dense / 300**0.5)
    np.testing.assert_allclose(approx_svd.singular_values, exact_svd.S[:4], rtol=1e-3)
    np.testing.assert_allclose(
        np.abs(exact_svd.Vh[:4] @ approx_svd.axes), np.eye(4), atol=1e-2
    )
    idf = np.log1p(301 / (np.count_nonzero(dense, axis=0) + 1))
    np.testing.assert_allclose(
        latent.compute_idf(docs, count_bytes, 128), idf, rtol=1e-6
    )


def test_lcs_lengths_match_dynamic_programming():
    def compute_lcs_length(left, right):
        table = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, j in np.ndindex(len(left), len(right)):
            table[i + 1, j + 1] = max(
                table[i, j] + (left[i] == right[j]), table[i, j + 1], table[i + 1, j]
            )
        return table[-1, -1]

    rng = np.random.default_rng(1)
    passages = rng.integers(4, size=(8, 32))
    regions = rng.integers(5, size=(8, 50))
    window_sizes = rng.integers(1, 49, 8)
    expected = [
        max(compute_lcs_length(a, b[start : start + n]) for start in range(50))
        for a, b, n in zip(passages, regions, window_sizes)
    ]
    assert (
        longest_common_subsequences(passages, regions, window_sizes).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "settings",
    [SearchSettings(), SearchSettings(slice_bytes=5000)],
    ids=["whole", "sliced"],
)
def test_flags_copies_and_paraphrases_but_not_clean_texts(spark, settings):
    transforms = [
        str,
        lambda item: item.upper().replace(" ", "”, "),
        lambda item: replace_random_words(item, 1, item.count(" ") // 5),
    ]
    variants = [
        (item_id, transform(item))
        for transform in transforms
        for item_id, item in enumerate(BENCHMARK_ITEMS)
    ]
    leaks = [
        (
            item_id,
            f"{generate_text(item_id, 7 * item_id)} {variant} {generate_text(-item_id, item_id)}",
        )
        for item_id, variant in variants
    ]
    leaks += [
        (3, f"{generate_text('far', 20_000)} {BENCHMARK_ITEMS[3]}"),
        *(
            (0, f"{generate_text(seed, 30)} {BENCHMARK_ITEMS[0]}")
            for seed in range(200)
        ),
    ]
    reordered_items = [" ".join(sorted(item.split())) for item in BENCHMARK_ITEMS]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *reordered_items,
        *(generate_text(f"clean {seed}", 200) for seed in range(200)),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            (0, BENCHMARK_ITEMS[0]),
            (50, None),
            (51, "?"),
            (52, "of the"),
        ],
    )
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, [text for _, text in leaks] + clean_texts),
            benchmark_df,
            settings,
        )
    )
    assert [[match.item_id for match in row.matches] for row in rows] == [
        [item_id] for item_id, _ in leaks
    ] + [[]] * len(clean_texts)
    assert all(row.contaminated == bool(row.matches) for row in rows)


def test_slices_share_corpus_scans_without_changing_matches(spark, monkeypatch):
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(item_id, 40)} {item}"
            for item_id, item in enumerate(BENCHMARK_ITEMS)
        ],
    )
    benchmark_df = make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
    two_slice_settings = SearchSettings(
        slice_bytes=sum(len(item.encode()) for item in BENCHMARK_ITEMS)
    )
    monkeypatch.setattr(
        latent, "sum_over_texts", scan_spy := Mock(wraps=latent.sum_over_texts)
    )
    shared_scan_rows = collect_sorted_by_id(
        find_contamination(docs, benchmark_df, two_slice_settings)
    )
    assert scan_spy.call_count == 2 and all(
        row.contaminated for row in shared_scan_rows
    )
    monkeypatch.setattr("tillwatch.llm.decontamination._INDEXES_PER_TASK", 1)
    assert (
        collect_sorted_by_id(find_contamination(docs, benchmark_df, two_slice_settings))
        == shared_scan_rows
    )
    assert scan_spy.call_count == 2 + 4


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    question = " ".join(f"word{i}" for i in range(20))
    benchmark_rows = [
        (1, question, "forty two"),
        (None, question, "forty two"),
        (3, BENCHMARK_ITEMS[5], None),
    ]
    paraphrase = replace_random_words(question, 1, 8)
    docs = make_documents_df(
        spark,
        [
            paraphrase,
            f"{paraphrase} It is Forty-two.",
            f"{generate_text(1, 50)} forty two",
        ],
    )
    result_rows = collect_sorted_by_id(
        find_contamination(
            docs,
            make_benchmark_df(
                spark, benchmark_rows, "item_id long, text string, answer string"
            ),
        )
    )
    assert [
        [(match.item_id, match.overlap) for match in row.matches] for row in result_rows
    ] == [[], [(None, 0.6), (1, 0.6)], []]


def test_empty_benchmark_flags_no_documents(spark):
    assert (
        find_contamination(
            make_documents_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
        )
        .where("contaminated")
        .isEmpty()
    )


def test_knn_votes_match_brute_force_with_ties():
    rng = np.random.default_rng(2)
    train_vectors, query_vectors = (
        rng.integers(-2, 3, (size, 3)).astype(np.float32) for size in (60, 300)
    )
    labels = rng.integers(2, size=60).astype(float)
    expected = []
    for similarities in query_vectors @ train_vectors.T:
        weights = (
            similarities
            * (similarities >= sorted(similarities)[-5])
            * (similarities > 0)
        )
        expected.append(weights @ labels / weights.sum() if weights.any() else 0.5)
    np.testing.assert_allclose(
        knn_vote(query_vectors, NeighbourModel(None, None, train_vectors, labels), 5),
        expected,
    )


def test_classifier_is_accurate_on_held_out_texts(spark):
    # Generate low-quality examples by corrupting clean text.
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 40,
    ]
    texts = [generate_text(seed, 30 + seed % 200) for seed in range(600)]
    texts = [
        text if doc_id % 4 else corruptions[doc_id % 3](text)
        for doc_id, text in enumerate(texts)
    ]
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
        (3, 7),
    ]
    docs = make_documents_df(spark, [*texts, texts[-1], None, "", " \n"])
    model = fit_classifier(
        docs,
        spark.createDataFrame(label_rows, "doc_id long, quality int"),
        max_labelled=300,
    )
    scored_rows = collect_sorted_by_id(classify(docs, model))
    assert len(model.labels) == 300
    assert (
        np.mean([row.predicted == (row.doc_id % 4 > 0) for row in scored_rows[400:600]])
        > 0.95
    )
    assert [row.score for row in scored_rows[600:]] == [scored_rows[599].score, 0, 0, 0]
    assert scored_rows == collect_sorted_by_id(classify(docs.repartition(5), model))
