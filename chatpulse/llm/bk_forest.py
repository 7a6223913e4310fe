"""Vectorized NumPy construction and search of multiple BK-trees over 64-bit fingerprints.

A node has at most one child per Hamming distance. If a query is at distance `d` from a node, the
triangle inequality limits matches within `radius` to the subtrees under edges `d - radius` to
`d + radius` (Burkhard and Keller, CACM 1973).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chatpulse.llm.arrays import expand_ranges

_EDGES_PER_NODE = 256
_VISITS_PER_STEP = 2**16


class Forest(NamedTuple):
    """BK-trees in flat arrays, where tree `i` is `nodes[offsets[i]:offsets[i + 1]]`, root first.

    Indices in `parents` are relative to the start of each tree, so trees can be stored separately.
    """

    offsets: np.ndarray
    nodes: np.ndarray
    parents: np.ndarray

    @classmethod
    def grow(cls, offsets: np.ndarray, nodes: np.ndarray) -> "Forest":
        """Build the forest by inserting all fingerprints into their trees, one level at a time."""
        roots = np.repeat(offsets[:-1], np.diff(offsets))
        parents = roots.copy()
        pending = np.flatnonzero(roots != np.arange(len(nodes)))
        while len(pending):
            edge_keys = _encode_edge_keys(nodes, parents, pending)
            _, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            inserted_nodes = pending[first_indices][inverse]
            has_collision = inserted_nodes != pending
            pending = pending[has_collision]
            parents[pending] = inserted_nodes[has_collision]
        return cls(offsets, nodes, (parents - roots).astype(np.int32))

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and node indices for matches within `radius` bits.

        `tree_ids` gives the index of the tree to search for each query.
        """
        edge_keys, children = self._sorted_edges()
        stack = [(np.arange(len(queries)), self.offsets[tree_ids])]
        while stack:
            query_ids, node_ids = stack.pop()
            distance = np.bitwise_count(
                queries[query_ids] ^ self.nodes[node_ids]
            ).astype(np.int64)
            is_match = distance <= radius
            yield query_ids[is_match], node_ids[is_match]

            base_keys = node_ids * _EDGES_PER_NODE
            lower = np.searchsorted(
                edge_keys, base_keys + np.maximum(distance - radius, 0)
            )
            upper = np.searchsorted(edge_keys, base_keys + distance + radius, "right")
            range_ids, edge_ids = expand_ranges(lower, upper - lower)
            for start in range(0, len(edge_ids), _VISITS_PER_STEP):
                chunk = slice(start, start + _VISITS_PER_STEP)
                stack.append((query_ids[range_ids[chunk]], children[edge_ids[chunk]]))

    def _sorted_edges(self) -> tuple[np.ndarray, np.ndarray]:
        roots = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        children = np.flatnonzero(roots != np.arange(len(self.nodes)))
        edge_keys = _encode_edge_keys(self.nodes, roots + self.parents, children)
        order = np.argsort(edge_keys)
        return edge_keys[order], children[order]


def _encode_edge_keys(
    nodes: np.ndarray, parents: np.ndarray, children: np.ndarray
) -> np.ndarray:
    """Pack each child's parent index and Hamming distance to that parent into one integer key."""
    parent_ids = parents[children]
    return parent_ids * _EDGES_PER_NODE + np.bitwise_count(
        nodes[children] ^ nodes[parent_ids]
    )
