"""A k-d tree over latent codes. One tree partitions the codes across tasks, and another searches within each task."""

from __future__ import annotations

import numpy as np

_BEAM_WIDTH = 2
_QUERY_BATCH_SIZE = 512
_LEAF_BATCH_SIZE = 8192


class KdTree:
    """An array-backed complete binary tree. Node ``n`` has a bounding box and children ``2n`` and ``2n + 1``."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.depth = max((len(points) // leaf_size).bit_length() - 1, 0)
        self.n_leaves = 2**self.depth
        self.axes, self.cuts = np.zeros(self.n_leaves, int), np.zeros(self.n_leaves)
        self.low = np.full((2 * self.n_leaves, points.shape[1]), np.inf)
        self.high = -self.low
        # Leaf sizes differ by at most one, so pad the smaller leaves with a sentinel point at infinity.
        self.members = np.full(
            (self.n_leaves, -(-len(points) // self.n_leaves)), len(points)
        )
        self.points = np.vstack([points, self.low[0]])

        members_by_node = {1: np.arange(len(points))}
        for node in range(1, 2 * self.n_leaves):
            members = members_by_node.pop(node)
            node_points = points[members]
            self.low[node], self.high[node] = node_points.min(
                axis=0, initial=np.inf
            ), node_points.max(axis=0, initial=-np.inf)
            if node >= self.n_leaves:
                self.members[node - self.n_leaves, : len(members)] = members
                continue
            axis = (self.high[node] - self.low[node]).argmax()
            mid = len(members) // 2
            order = np.argpartition(node_points[:, axis], mid)
            members_by_node[2 * node], members_by_node[2 * node + 1] = (
                members[order[:mid]],
                members[order[mid:]],
            )
            self.axes[node], self.cuts[node] = axis, node_points[order[mid], axis]

    def stretch(self, leaf: int, low: np.ndarray, high: np.ndarray) -> None:
        """Expand the bounding boxes of a leaf and its ancestors to cover points not used to build the tree."""
        nodes = (self.n_leaves + leaf) >> np.arange(self.depth + 1)
        self.low[nodes], self.high[nodes] = np.minimum(
            self.low[nodes], low
        ), np.maximum(self.high[nodes], high)

    def thin(self, points_per_leaf: int) -> None:
        """Downsample each leaf, keeping all splits and boxes. ``sure_radius`` stays a valid, possibly looser bound."""
        sampled_members = self.members[:, :points_per_leaf]
        self.points = self.points[np.append(sampled_members, -1)]
        self.members = np.arange(sampled_members.size).reshape(sampled_members.shape)

    def home(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each query falls into."""
        query_ids = np.arange(len(queries))
        nodes = np.ones(len(queries), int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                queries[query_ids, self.axes[nodes]] >= self.cuts[nodes]
            )
        return nodes - self.n_leaves

    def _to_boxes(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _euclidean_norms(
            queries
            - np.clip(
                queries, self.low.take(nodes, axis=0), self.high.take(nodes, axis=0)
            )
        )

    def _to_points(self, queries: np.ndarray, members: np.ndarray) -> np.ndarray:
        return _euclidean_norms(self.points.take(members, axis=0) - queries[:, None])

    def sure_radius(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on each query's distance to its ``k``-th nearest neighbour, using beam search."""
        if len(self.points) <= k or not len(queries):
            return np.full(len(queries), np.inf)
        nodes = np.ones((len(queries), 1), int)
        for _ in range(self.depth):
            nodes = np.hstack([2 * nodes, 2 * nodes + 1])
            nearest = self._to_boxes(queries[:, None], nodes).argsort(kind="stable")[
                :, :_BEAM_WIDTH
            ]
            nodes = np.take_along_axis(nodes, nearest, axis=1)
        distances = self._to_points(
            queries, self.members[nodes - self.n_leaves].reshape(len(queries), -1)
        )
        padded = np.pad(distances, [(0, 0), (0, k)], constant_values=np.inf)
        return np.partition(padded, k - 1)[:, k - 1] * (1 + 1e-9)

    def leaves_within(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, leaf) index pairs whose bounding box is within the query's radius, ordered by query."""
        query_ids = np.arange(len(queries))
        nodes = np.ones(len(queries), int)
        for _ in range(self.depth):
            query_ids = np.repeat(query_ids, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            in_radius = (
                self._to_boxes(queries.take(query_ids, axis=0), nodes)
                <= radius[query_ids]
            )
            query_ids = query_ids[in_radius]
            nodes = nodes[in_radius]
        return query_ids, nodes - self.n_leaves

    def nearest(
        self, queries: np.ndarray, k: int, radius: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query index, point index and distance for each query's ``k`` nearest neighbours within its radius."""
        candidates = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            search_radius = np.minimum(
                radius[start : start + _QUERY_BATCH_SIZE], self.sure_radius(batch, k)
            )
            all_query_ids, all_leaves = self.leaves_within(batch, search_radius)
            split_indices = range(
                _LEAF_BATCH_SIZE, len(all_query_ids), _LEAF_BATCH_SIZE
            )
            for query_ids, leaves in zip(
                np.split(all_query_ids, split_indices),
                np.split(all_leaves, split_indices),
            ):
                members = self.members[leaves]
                distances = self._to_points(batch[query_ids], members)
                pair, slot = np.nonzero(
                    np.isfinite(distances)
                    & (distances <= search_radius[query_ids, None])
                )
                candidates.append(
                    _select_k_nearest(
                        start + query_ids[pair],
                        members[pair, slot],
                        distances[pair, slot],
                        k,
                    )
                )
        return _select_k_nearest(*map(np.concatenate, zip(*candidates)), k)


def _euclidean_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...a,...a->...", vectors, vectors))


def _select_k_nearest(
    query_ids: np.ndarray, point_ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((point_ids, distances, query_ids))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[top_k], point_ids[top_k], distances[top_k]
