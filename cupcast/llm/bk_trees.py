"""Vectorized, array-backed BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cupcast.llm.arrays import concat_ranges, find_run_starts, mix64

NUM_DISTANCES = 65

# Maximum number of (probe, node) pairs compared per step below the roots.
MAX_FRONTIER = 1 << 15


class BKForest(NamedTuple):
    """Trees in which each child is keyed by its Hamming distance to its parent.

    Nodes are numbered in level order, roots first. `edges` holds
    `parent * NUM_DISTANCES + distance` for each non-root node and is therefore sorted.
    """

    values: np.ndarray
    edges: np.ndarray

    @staticmethod
    def build(values: np.ndarray, tree_ids: np.ndarray) -> tuple[BKForest, np.ndarray]:
        """Build one tree per distinct tree id and return the forest and each node's root."""
        order = np.lexsort((mix64(values), tree_ids))
        values, slots = values[order], tree_ids[order]
        pending = np.arange(len(values))
        levels = []
        edges = []
        num_inserted = 0
        roots = np.unique(slots, return_inverse=True)[1]
        while len(pending):
            # Insert the first pending value for each slot; the rest become its descendants.
            is_first = np.zeros(len(pending), bool)
            is_first[find_run_starts(slots)] = True
            levels.append(pending[is_first])
            edges.append(slots[is_first] if num_inserted else slots[:0])
            parents = (np.cumsum(is_first) - 1)[~is_first]
            pending = pending[~is_first]
            distances = np.bitwise_count(values[pending] ^ values[levels[-1][parents]])
            slots = (num_inserted + parents) * NUM_DISTANCES + distances
            num_inserted += len(levels[-1])
            order = np.argsort(slots, kind="stable")
            pending, slots = pending[order], slots[order]
        nodes = np.concatenate(levels)
        return BKForest(values[nodes], np.concatenate(edges)), roots[nodes]

    def search(
        self, probes: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search from each probe's root and yield (probe, node) indices of matches within `radius`.

        By the triangle inequality, a subtree can only contain a match if its edge key is within
        `radius` of the probe's distance to the parent.
        """
        first_child = len(self.values) - len(self.edges)
        frontiers = [(np.arange(len(probes)), roots)]
        while frontiers:
            probe_idx, nodes = frontiers.pop()
            distances = np.bitwise_count(probes[probe_idx] ^ self.values[nodes]).astype(
                np.int64
            )
            yield probe_idx[distances <= radius], nodes[distances <= radius]
            keys = nodes * NUM_DISTANCES
            low = np.searchsorted(self.edges, keys + np.maximum(distances - radius, 0))
            high = np.searchsorted(
                self.edges, keys + np.minimum(distances + radius + 1, NUM_DISTANCES)
            )
            probe_idx = np.repeat(probe_idx, high - low)
            nodes = concat_ranges(low + first_child, high - low)
            for start in range(0, len(nodes), MAX_FRONTIER):
                chunk = slice(start, start + MAX_FRONTIER)
                frontiers.append((probe_idx[chunk], nodes[chunk]))


def union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each (`a`, `b`) pair in place. `labels` maps a node to its component's lowest node."""
    while len(unmerged := np.flatnonzero(labels[a] != labels[b])):
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels[:] = compressed
