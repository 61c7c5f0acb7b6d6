"""Latent semantic analysis without materialising the matrix: its rows are recomputed from the texts on each pass.

Uses randomised SVD (Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011). Each pass multiplies the
Gram matrix by a thin basis. Every task processes its own rows, so only fixed-size arrays are sent over the network.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.frames import sum_over_texts
from tillwatch.llm.kernels.ragged import lengths_to_offsets
from tillwatch.llm.kernels.sparse import SparseMatrix

# Converts texts to rows of term weights; a text may produce any number of rows.
Vectorizer = Callable[[pa.Array], SparseMatrix]
# Like Vectorizer, but produces several matrices from a single pass over the texts.
Vectorizers = Callable[[pa.Array], Iterable[SparseMatrix]]

_OVERSAMPLING = 16
_ROUNDING_NOISE = 1e-6


class Spectrum(NamedTuple):
    """Right singular vectors, as columns, and their singular values."""

    axes: np.ndarray
    singular_values: np.ndarray


def smoothed_idf(doc_frequencies: np.ndarray, n_rows: float) -> np.ndarray:
    """Compute smoothed IDF weights from document frequencies over ``n_rows`` rows. All are finite and non-zero."""
    return np.log1p((n_rows + 1) / (doc_frequencies + 1)).astype(np.float32)


def _sum_per_matrix(
    docs: DataFrame,
    vectorize: Vectorizers,
    aggregate: Callable[[int, SparseMatrix], np.ndarray],
    shapes: Sequence[tuple],
) -> list[tuple[np.ndarray, float]]:
    """For each matrix, return the sum of ``aggregate(matrix_index, rows)`` over all batches, and the row count."""
    offsets = lengths_to_offsets(np.array([math.prod(shape) + 1 for shape in shapes]))

    def accumulate(total: np.ndarray, texts: pa.Array) -> None:
        for i, (acc, matrix) in enumerate(
            zip(np.split(total, offsets[1:-1]), vectorize(texts), strict=True)
        ):
            acc[:-1] += aggregate(i, matrix).ravel()
            acc[-1] += matrix.shape[0]

    totals = np.split(sum_over_texts(docs, accumulate, [offsets[-1]]), offsets[1:-1])
    return [
        (total[:-1].reshape(shape), total[-1]) for total, shape in zip(totals, shapes)
    ]


def compute_idf_per_matrix(
    docs: DataFrame, count_terms: Vectorizers, n_terms: Sequence[int]
) -> list[np.ndarray]:
    """Compute each matrix's smoothed IDF weights over all rows produced from the texts."""

    def count_doc_frequencies(matrix_index: int, counts: SparseMatrix) -> np.ndarray:
        return np.bincount(counts.columns, minlength=n_terms[matrix_index])

    return [
        smoothed_idf(*sums)
        for sums in _sum_per_matrix(
            docs, count_terms, count_doc_frequencies, [(size,) for size in n_terms]
        )
    ]


def compute_idf(docs: DataFrame, count_terms: Vectorizer, n_terms: int) -> np.ndarray:
    """Run ``compute_idf_per_matrix`` for a single matrix."""
    return compute_idf_per_matrix(docs, lambda texts: [count_terms(texts)], [n_terms])[
        0
    ]


def gram_product(matrix: SparseMatrix, basis: np.ndarray) -> np.ndarray:
    """Compute ``matrix.T @ matrix @ basis``."""
    return matrix.transposed().times(matrix.times(basis))


def mean_gram_product_per_matrix(
    docs: DataFrame, vectorize: Vectorizers, bases: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute the ``gram_product`` of each matrix and its basis over all texts, divided by the matrix's row count."""
    sums = _sum_per_matrix(
        docs,
        vectorize,
        lambda i, rows: gram_product(rows, bases[i]),
        [basis.shape for basis in bases],
    )
    return [product / max(n_rows, 1) for product, n_rows in sums]


def mean_gram_product(
    docs: DataFrame, vectorize: Vectorizer, basis: np.ndarray
) -> np.ndarray:
    """Run ``mean_gram_product_per_matrix`` for a single matrix."""
    return mean_gram_product_per_matrix(
        docs, lambda texts: [vectorize(texts)], [basis]
    )[0]


def orthonormalize(columns: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the span of ``columns``."""
    return np.ascontiguousarray(np.linalg.qr(columns).Q, np.float32)


def random_basis(n_terms: int, rank: int, seed: int) -> np.ndarray:
    """Return an oversampled random orthonormal basis to initialise an SVD with ``rank`` components."""
    return orthonormalize(
        np.random.default_rng(seed).standard_normal((n_terms, rank + _OVERSAMPLING))
    )


def sketched_svd(basis: np.ndarray, sketch: np.ndarray, rank: int) -> Spectrum:
    """Estimate up to ``rank`` leading components by the Nystrom method, given the Gram matrix times ``basis``."""
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > _ROUNDING_NOISE * eigenvalues[-1]
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    components, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return Spectrum(
        np.ascontiguousarray(components[:, :rank], np.float32),
        singular_values[:rank].astype(np.float32),
    )


def randomised_svd(
    apply_gram: Callable[[np.ndarray], np.ndarray],
    basis: np.ndarray,
    rank: int,
    passes: int,
) -> Spectrum:
    """Run ``passes - 1`` power iterations, then ``sketched_svd`` on a final product with the Gram matrix."""
    for _ in range(passes - 1):
        basis = orthonormalize(apply_gram(basis))
    return sketched_svd(basis, apply_gram(basis), rank)
