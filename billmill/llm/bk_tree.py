"""A BK-tree (Burkhard and Keller, 1973) of 64-bit fingerprints, stored in two flat arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from billmill.llm.arrays import expand_ranges

# Edges are encoded as ``parent * _EDGE_SPAN + distance``, so distance +/- radius never reaches another parent's edges.
_EDGE_SPAN = 256


@dataclass(frozen=True)
class BKTree:
    """BK-tree with node ``values`` in level order. ``edges[i]`` points to node ``i + 1``, so the edges are sorted."""

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> Self:
        """Build a tree from one or more distinct fingerprints. Insertion is vectorized, one level per iteration."""
        values = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(fingerprints) - 1, np.int64)
        while len(pending):
            edge_keys = parents * _EDGE_SPAN + np.bitwise_count(
                pending ^ values[parents]
            )
            new_edges, first_indices, edge_ids = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(values) + edge_ids, first_indices)
            values = np.concatenate([values, pending[first_indices]])
            edges = np.concatenate([edges, new_edges])
            pending = np.delete(pending, first_indices)
        return cls(values, edges)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and node indices of pairs within Hamming distance ``radius``, one level at a time.

        By the triangle inequality, a query at distance d from a node can only match in the subtrees
        of children whose distance from that node is within ``radius`` of d.
        """
        query_ids = np.arange(len(queries))
        node_ids = np.zeros(len(queries), np.int64)
        while len(query_ids):
            distances = np.bitwise_count(queries[query_ids] ^ self.values[node_ids])
            yield query_ids[distances <= radius], node_ids[distances <= radius]
            edge_keys = node_ids * _EDGE_SPAN + distances
            starts = np.searchsorted(self.edges, edge_keys - radius)
            ends = np.searchsorted(self.edges, edge_keys + radius + 1)
            range_ids, edge_ids = expand_ranges(starts, ends)
            query_ids = query_ids[range_ids]
            node_ids = edge_ids + 1
