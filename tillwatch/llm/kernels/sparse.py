"""Minimal sparse matrix for term counts and multiplication by a narrow dense matrix."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillwatch.llm.kernels.ragged import run_offsets


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def with_values(self, values: np.ndarray) -> SparseMatrix:
        """Return a matrix with the same sparsity pattern and the given values."""
        return self._replace(values=values.astype(np.float32, copy=False))

    def transposed(self) -> SparseMatrix:
        """Return the transpose."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(self.shape[1])), kind="stable"
        )
        return SparseMatrix(
            self.columns[order], self.rows[order], self.values[order], self.shape[::-1]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of non-zero entries."""
        product = np.zeros((self.shape[0], dense.shape[1]), np.float32)
        offsets = run_offsets(self.rows)
        order = np.argsort(np.diff(offsets))
        row_starts = offsets[order]
        lengths = np.diff(offsets)[order]
        for start, end in pairwise(run_offsets(lengths)):
            indices = row_starts[start:end, None] + np.arange(lengths[start])
            batch_product = self.values[indices][:, None] @ dense.take(
                self.columns[indices], axis=0
            )
            product[self.rows[row_starts[start:end]]] = batch_product[:, 0]
        return product


def count_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> SparseMatrix:
    """Build a sparse matrix counting the occurrences of each (row, column) pair."""
    keys = np.sort(rows << 32 | columns)
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    return SparseMatrix(
        keys >> 32, keys & 0xFFFFFFFF, np.diff(offsets).astype(np.float32), shape
    )
