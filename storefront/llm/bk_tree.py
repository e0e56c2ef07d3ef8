"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored in flat arrays.

Each child is keyed by its Hamming distance to the parent, and its entire subtree is at that same
distance from the parent. A query at distance d from a node can therefore only have matches within
radius r in the subtrees keyed d - r to d + r.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 32_768


class BKForest(NamedTuple):
    """A set of BK-trees. ``edges`` is sorted and stores ``parent * 65 + distance`` per child."""

    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search from each query's root, yielding the indices of matching queries and nodes."""
        stack = [(np.arange(len(queries)), roots)]
        while stack:
            query_idx, node_idx = stack.pop()
            if len(query_idx) > _VISIT_BATCH_SIZE:
                stack.append(
                    (query_idx[_VISIT_BATCH_SIZE:], node_idx[_VISIT_BATCH_SIZE:])
                )
                query_idx = query_idx[:_VISIT_BATCH_SIZE]
                node_idx = node_idx[:_VISIT_BATCH_SIZE]
            distance = hamming_distance(queries[query_idx], self.values[node_idx])
            yield query_idx[distance <= radius], node_idx[distance <= radius]

            min_edge_key = node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_edge_key = node_idx * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            start_idx = np.searchsorted(self.edges, min_edge_key)
            fanout = np.searchsorted(self.edges, max_edge_key, side="right") - start_idx
            if num_edges := fanout.sum():
                edge_idx = np.repeat(
                    start_idx + fanout - fanout.cumsum(), fanout
                ) + np.arange(num_edges)
                stack.append((np.repeat(query_idx, fanout), self.children[edge_idx]))


def build_forest(values: np.ndarray, roots: np.ndarray) -> BKForest:
    """Build the trees level by level, inserting ``values[i]`` under the root at index ``roots[i]``."""
    pending = np.flatnonzero(roots != np.arange(len(values)))
    parents = roots[pending]
    edge_to = np.full(len(values), -1)
    while len(pending):
        edge_keys = parents * _NUM_DISTANCES + hamming_distance(
            values[pending], values[parents]
        )
        edges, first_idx, inverse_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edge_to[pending[first_idx]] = edges
        parents = pending[first_idx][inverse_idx]
        pending, parents = pending[parents != pending], parents[parents != pending]
    children = np.argsort(edge_to)[np.count_nonzero(edge_to < 0) :]
    return BKForest(values, edge_to[children], children)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
