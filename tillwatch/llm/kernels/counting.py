"""Group-by and sum aggregation over uint64 records, stored as an array with one row per field."""

import numpy as np

from tillwatch.llm.kernels.hashing import hash_fields
from tillwatch.llm.kernels.ragged import lengths_to_offsets, run_offsets


def sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the offsets of each group of equal keys in that order."""
    order = np.argsort(keys)
    return order, run_offsets(keys[order])


def add_up(records: np.ndarray, n_keys: int) -> np.ndarray:
    """Group by the first ``n_keys`` fields and sum the rest, returning one record per group in hash order."""
    order, group_offsets = sort_and_group(hash_fields(records[:n_keys]))
    aggregated = records.take(order[group_offsets[:-1]], axis=1)
    for field in range(n_keys, len(records)):
        aggregated[field] = np.diff(
            lengths_to_offsets(records[field, order])[group_offsets]
        )
    return aggregated
