"""A k-nearest-neighbours (kNN) document quality classifier.

Features are words and word shapes, which capture case, digits, punctuation and local repetition. IDF weights are
computed over the whole corpus. A bounded sample of labelled documents is used to fit the latent space and is then
broadcast to every task, where documents are compared with the full sample in blocks. The corpus is never shuffled.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import latent
from tillwatch.llm.frames import map_texts, text_or_empty, with_struct_fields
from tillwatch.llm.kernels.hashing import word_hashes
from tillwatch.llm.kernels.ragged import Ragged, from_lists
from tillwatch.llm.kernels.sparse import SparseMatrix, count_matrix
from tillwatch.workspace import stage_to_parquet

KEEP_THRESHOLD = 0.3

_WORD_TERMS, _SHAPE_TERMS = 1 << 13, 1 << 12
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS
_SHAPE_TRANSLATION = bytes.maketrans(
    (
        string.ascii_lowercase + string.ascii_uppercase + string.digits + "\t\n\v\f\r"
    ).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b" " * 5 + b"a" * 128,
)
# A word that repeats one of the previous _ECHO_WORDS words is assigned _ECHO_SHAPE instead of its own shape.
_ECHO_WORDS, _ECHO_SHAPE = 3, 0
# Quantisation scale for unit vectors. After rounding, dot products are integers that float32 represents exactly,
# so cosine similarity does not depend on block boundaries and identical neighbours tie exactly.
_GRID = 4000
_BLOCK_ROWS = 128


class NeighbourModel(NamedTuple):
    """A fitted kNN model: the latent space and the normalised embeddings of the labelled documents."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _count_terms(texts: pa.Array) -> SparseMatrix:
    words = word_hashes(texts)
    row_ids = words.owners()
    shapes = word_hashes(texts, _SHAPE_TRANSLATION).values
    for lag in range(1, _ECHO_WORDS + 1):
        shapes[lag:][
            (words.values[lag:] == words.values[:-lag])
            & (row_ids[lag:] == row_ids[:-lag])
        ] = _ECHO_SHAPE
    terms = np.concatenate(
        [words.values & _WORD_TERMS - 1, _WORD_TERMS + (shapes & _SHAPE_TERMS - 1)]
    )
    return count_matrix(
        np.tile(row_ids, 2), terms.view(np.int64), (len(texts), _N_TERMS)
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseMatrix:
    """Compute sublinear TF-IDF weights, L2-normalising words and shapes separately so that neither dominates."""
    counts = _count_terms(texts)
    weights = np.sqrt(counts.values) * idf[counts.columns]
    norm_groups = 2 * counts.rows + (counts.columns >= _WORD_TERMS)
    return counts.with_values(
        weights / np.sqrt(np.bincount(norm_groups, weights**2))[norm_groups]
    )


def embed(texts: pa.Array, idf: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Embed each text as a quantised unit vector in the latent space, or as a zero vector if it has no words."""
    vectors = _tf_idf(texts, idf).times(axes)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.rint(_GRID * vectors / np.where(norms > 0, norms, 1))


def knn_vote(
    vectors: np.ndarray, model: NeighbourModel, n_neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each vector's nearest neighbours, including ties at the cutoff.

    Only neighbours with positive cosine similarity count. If there are none, the score defaults to 0.5.
    """
    scores = np.full(len(vectors), 0.5)
    kth = max(len(model.labels) - n_neighbours, 0)
    for start in range(0, len(vectors) if len(model.labels) else 0, _BLOCK_ROWS):
        similarities = vectors[start : start + _BLOCK_ROWS] @ model.vectors.T
        cutoffs = np.maximum(np.partition(similarities, kth, axis=1)[:, kth, None], 1)
        rows, neighbours = np.divmod(
            np.flatnonzero(similarities >= cutoffs), len(model.labels)
        )
        weights = similarities[rows, neighbours]
        scored_rows = np.unique(rows)
        weighted_sums = np.bincount(rows, weights * model.labels[neighbours])
        scores[start + scored_rows] = (
            weighted_sums[scored_rows] / np.bincount(rows, weights)[scored_rows]
        )
    return scores


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labelled: int, seed: int
) -> DataFrame:
    """Sample up to ``max_labelled`` documents with ``text`` and ``label``, picking ids before shuffling any text."""
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(max_labelled)
    labelled_docs = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled_docs.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    return stage_to_parquet(
        deduplicated.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 8192,
    rank: int = 24,
    seed: int = 42,
) -> NeighbourModel:
    """Fit on at most ``max_labelled`` documents, using ``labels`` with ``doc_id`` and a ``quality`` of 0 or 1.

    Labels that are null, have another value or match no document are ignored. Multiple labels for a document are
    averaged. If several texts share an id, the lexicographically greatest is used.
    """
    idf = latent.compute_idf(docs, _count_terms, _N_TERMS)
    sample = _sample_labelled_docs(docs, labels, max_labelled, seed)

    def gram_product(basis: np.ndarray) -> np.ndarray:
        return latent.mean_gram_product(
            sample, lambda texts: _tf_idf(texts, idf), basis
        )

    def embed_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            Ragged(
                embed(texts, idf, axes).ravel(),
                np.arange(len(texts) + 1) * axes.shape[1],
            ).to_lists()
        ]

    axes = latent.randomised_svd(
        gram_product, latent.random_basis(_N_TERMS, rank, seed), rank, passes=2
    ).axes
    embedded = with_struct_fields(
        sample, map_texts(embed_batch, "vector array<float>", F.col("text"))
    )
    table = embedded.drop("text").toArrow().sort_by("doc_id")
    vectors = from_lists(table["vector"]).values.reshape(len(table), axes.shape[1])
    return NeighbourModel(idf, axes, vectors, table["label"].to_numpy())


def classify(
    docs: DataFrame,
    model: NeighbourModel,
    n_neighbours: int = 11,
    threshold: float = KEEP_THRESHOLD,
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least ``threshold``, else 0.

    A text that is null or has no words scores 0. If the model has no labels, every other text scores 0.5. Scores
    depend only on each row's full text, so duplicate rows are preserved and other columns may be null. Empty input
    produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        local_model = NeighbourModel(*broadcast_model.value)
        has_words = pc.match_substring_regex(texts, r"[^\x20\x09-\x0D]")
        scores = knn_vote(
            embed(texts, local_model.idf, local_model.axes), local_model, n_neighbours
        ) * np.asarray(has_words)
        return scores, (scores >= threshold).astype(np.int32)

    return with_struct_fields(
        docs, map_texts(score_batch, "score double, predicted int", text_or_empty())
    )
