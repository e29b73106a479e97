"""Random projection forest for approximate nearest neighbor search over vectors that fit in one task's memory."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from tillstar.llm.vectors import normalize_rows


@dataclass(frozen=True)
class Forest:
    """Balanced random projection trees over deduplicated vectors.

    Node 1 is a tree's root, and node n has children 2n and 2n + 1. `orders[tree]` holds the vector
    indices in leaf order. The ids of vector v are `ids[id_offsets[v]:id_offsets[v + 1]]`, in ascending order.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    orders: np.ndarray
    directions: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        rows: np.ndarray,
        num_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> Forest:
        """Build a forest, splitting each node at the median projection onto the line through two random members."""
        vectors, vector_indices, counts = np.unique(
            rows, axis=0, return_inverse=True, return_counts=True
        )
        num_leaves = 2 ** max(0, math.ceil(math.log2(len(vectors) / max(leaf_size, 2))))
        orders = np.tile(np.arange(len(vectors), dtype=np.int32), (num_trees, 1))
        directions = np.zeros((num_trees, num_leaves, rows.shape[1]), np.float32)
        thresholds = np.zeros((num_trees, num_leaves))
        for tree, order in enumerate(orders):
            for node in range(1, num_leaves):
                node_slice = _get_node_slice(node, len(vectors))
                members = order[node_slice]
                left_size = (
                    _get_node_slice(2 * node, len(vectors)).stop - node_slice.start
                )
                pivot_a, pivot_b = vectors[
                    rng.choice(members, 2, replace=False)
                ].astype(np.float64)
                directions[tree, node] = normalize_rows(pivot_a - pivot_b)
                projections = vectors[members] @ directions[tree, node]
                split_order = np.argpartition(projections, [left_size - 1, left_size])
                thresholds[tree, node] = projections[
                    split_order[left_size - 1 : left_size + 1]
                ].mean()
                order[node_slice] = members[split_order]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        return cls(
            vectors,
            ids[np.lexsort([ids, vector_indices])],
            offsets,
            orders,
            directions,
            thresholds,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def nearest(
        self, query: np.ndarray, k: int, num_probes: int, but: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the approximate `k` nearest neighbors, excluding the id `but`.

        Probes the first `num_probes` leaves, or more if those contain too few candidates.
        """
        visited = np.zeros(len(self.vectors), bool)
        for probe_count, members in enumerate(self._members_near(query), 1):
            visited[members] = True
            if probe_count >= num_probes and np.count_nonzero(visited) > k:
                break
        candidates = np.flatnonzero(visited)
        distances = self._distances(candidates, query)
        cutoff_rank = min(k, len(candidates) - 1)
        within_cutoff = distances <= np.partition(distances, cutoff_rank)[cutoff_rank]
        ids = [
            self.ids[self.id_offsets[v] : self.id_offsets[v + 1]][: k + 1]
            for v in candidates[within_cutoff]
        ]
        distances, ids = np.repeat(
            distances[within_cutoff], [len(id_group) for id_group in ids]
        ), np.concatenate(ids)
        order = np.lexsort([ids, distances])
        top_k = order[ids[order] != but][:k]
        return ids[top_k], distances[top_k]

    def visits_needed(
        self, k: int, target_recall: float, num_queries: int, rng: np.random.Generator
    ) -> tuple[int, float]:
        """Return the number of leaves to probe for `target_recall`, and the recall achieved on the sampled queries."""
        required_probes = []
        for query_index in rng.permutation(len(self.vectors))[:num_queries]:
            query = self.vectors[query_index].astype(np.float64)
            missing = np.zeros(len(self.vectors), bool)
            missing[np.argsort(self._distances(slice(None), query))[1 : k + 1]] = True
            expected_count = len(required_probes) + np.count_nonzero(missing)
            for probe_count, members in enumerate(self._members_near(query), 1):
                required_probes += [probe_count] * np.count_nonzero(missing[members])
                missing[members] = False
                if len(required_probes) == expected_count:
                    break
        num_probes = max(
            len(self.orders),
            int(np.quantile(required_probes or [1], target_recall, method="higher")),
        )
        return num_probes, float(
            np.mean(np.array(required_probes or [1]) <= num_probes)
        )

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's zero-based leaf index in the first tree."""
        nodes = np.ones(len(rows), np.int64)
        num_leaves = self.cuts.shape[1]
        for _ in range(num_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                np.einsum("ij,ij->i", self.directions[0, nodes], rows)
                > self.cuts[0, nodes]
            )
        return nodes - num_leaves

    def leaves_near(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield every (tree, leaf), ordered by the sum of squared margins of the splits between it and the query."""
        num_trees, num_leaves = self.cuts.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heappop(queue)
            while node < num_leaves:
                margin = float(
                    self.directions[tree, node] @ query - self.cuts[tree, node]
                )
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree, node - num_leaves

    def _members_near(self, query: np.ndarray) -> Iterator[np.ndarray]:
        for tree, leaf in self.leaves_near(query):
            yield self.orders[
                tree, _get_node_slice(self.cuts.shape[1] + leaf, len(self.vectors))
            ]

    def _distances(
        self, candidates: np.ndarray | slice, query: np.ndarray
    ) -> np.ndarray:
        differences = self.vectors[candidates] - query
        return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _get_node_slice(node: int, num_vectors: int) -> slice:
    """Return the slice of `orders[tree]` that holds the node's vector indices."""
    nodes_at_depth = 1 << (node.bit_length() - 1)
    return slice(
        num_vectors * (node - nodes_at_depth) // nodes_at_depth,
        num_vectors * (node - nodes_at_depth + 1) // nodes_at_depth,
    )
