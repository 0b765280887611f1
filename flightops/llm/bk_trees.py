"""BK-trees over 64-bit fingerprints, stored as flat arrays and built and searched level by level.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at distance d from a
node can only match descendants under the edges d - radius to d + radius (Burkhard and Keller, "Some approaches to
best-match file searching", 1973).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flightops.llm.arrays import ranges

BITS = 64


class BKForest(NamedTuple):
    """One BK-tree per bucket. ``edges`` holds sorted ``parent * (BITS + 1) + distance`` keys aligned with ``children``."""

    fingerprints: np.ndarray
    buckets: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, buckets: np.ndarray) -> BKForest:
        """Bulk-insert fingerprints. The first node for each edge becomes the child, and the rest go in its subtree."""
        order = np.lexsort((fingerprints, buckets))
        fingerprints = fingerprints[order]
        buckets = buckets[order]
        roots = np.searchsorted(buckets, buckets)
        nodes = np.flatnonzero(roots != np.arange(len(roots)))
        parents = roots[nodes]
        edge_to = np.full(len(roots), -1)
        while len(nodes):
            candidate_edges = parents * (BITS + 1) + _hamming_distance(
                fingerprints[nodes], fingerprints[parents]
            )
            edges, first_indices, inverse = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edge_to[nodes[first_indices]] = edges
            is_pending = edge_to[nodes] < 0
            nodes, parents = (
                nodes[is_pending],
                nodes[first_indices][inverse][is_pending],
            )
        children = np.argsort(edge_to)[np.count_nonzero(edge_to < 0) :]
        return cls(fingerprints, buckets, edge_to[children], children)

    def search(
        self, queries: np.ndarray, buckets: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's bucket, yielding (query indices, node indices) of matches within ``radius`` per level."""
        roots = np.minimum(
            np.searchsorted(self.buckets, buckets), len(self.buckets) - 1
        )
        query_indices = np.flatnonzero(self.buckets[roots] == buckets)
        nodes = roots[query_indices]
        while len(query_indices):
            distance = _hamming_distance(
                queries[query_indices], self.fingerprints[nodes]
            )
            yield query_indices[distance <= radius], nodes[distance <= radius]
            start = np.searchsorted(
                self.edges, nodes * (BITS + 1) + np.maximum(distance - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                nodes * (BITS + 1) + np.minimum(distance + radius, BITS),
                side="right",
            )
            query_indices = np.repeat(query_indices, end - start)
            nodes = self.children[ranges(start, end - start)]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of ``left[i]`` and ``right[i]``. ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
