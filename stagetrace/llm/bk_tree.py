"""A BK-tree over 64-bit fingerprints, stored as two flat arrays so that it can be serialised in a row."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NUM_DISTANCES = 65


@dataclass(frozen=True)
class BKTree:
    """Each node has at most one child per Hamming distance, whose whole subtree is at that distance from the node.

    `nodes` holds the fingerprints in breadth-first order. `edges[i]` is the incoming edge of node `i + 1`, encoded
    as the parent index times 65 plus the distance. Edges are sorted, so a distance range maps to a range of nodes.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> Self:
        """Build a tree level by level from one or more distinct, unsigned fingerprints."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int32)
        pending = fingerprints[1:]
        parent = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parent * _NUM_DISTANCES + np.bitwise_count(
                pending ^ nodes[parent]
            )
            new_edges, inserted, child = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parent = np.delete(len(nodes) + child, inserted)
            nodes = np.append(nodes, pending[inserted])
            edges = np.append(edges, new_edges.astype(np.int32))
            pending = np.delete(pending, inserted)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, node) pairs within Hamming distance `radius`, as two aligned arrays of fingerprints.

        By the triangle inequality, a query at distance d from a node only needs to follow edges from d - radius
        to d + radius. The traversal is vectorised across all queries.
        """
        first_child = np.append(
            1,
            1
            + np.cumsum(
                np.bincount(self.edges, minlength=len(self.nodes) * _NUM_DISTANCES)
            ),
        )
        node = np.zeros(len(queries), np.int64)
        matched_queries = [queries[:0]]
        matched_nodes = [queries[:0]]
        while len(queries):
            distance = np.bitwise_count(queries ^ self.nodes[node]).astype(np.int64)
            is_match = distance <= radius
            matched_queries.append(queries[is_match])
            matched_nodes.append(self.nodes[node[is_match]])
            start = first_child[
                node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            ]
            end = first_child[
                node * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES)
            ]
            child_counts = end - start
            queries = np.repeat(queries, child_counts)
            node = np.repeat(end - np.cumsum(child_counts), child_counts) + np.arange(
                len(queries)
            )
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)
