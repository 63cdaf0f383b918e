"""A random projection forest with best-first leaf search over a shared priority queue."""

import heapq
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_N_CANDIDATE_DIRECTIONS = 8


class ProjectionForest(NamedTuple):
    """Complete binary trees of equal depth, where node i has children 2i + 1 and 2i + 2.

    A vector is routed right if its projection onto the node's unit ``normal`` exceeds the node's ``offset``.
    Leaves are numbered left to right across all trees, and ``sampled`` holds the sample row count of each leaf.
    """

    normal: np.ndarray
    offset: np.ndarray
    sampled: np.ndarray

    @property
    def leaves_per_tree(self) -> int:
        return self.offset.shape[1] + 1

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        n_trees, n_internal = self.offset.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(vectors), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            projection = np.einsum("vd,vtd->vt", vectors, self.normal[tree, node])
            node = 2 * node + 1 + (projection > self.offset[tree, node])
        return tree * self.leaves_per_tree + node - n_internal

    def leaves_by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by the sum of squared distances to the hyperplanes crossed to reach them.

        Unexplored branches from all trees share one priority queue, so the search always continues in
        the tree with the nearest unvisited leaf.
        """
        n_trees, n_internal = self.offset.shape
        queue = [(0.0, tree, 0) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_internal:
                margin = float(
                    self.normal[tree, node].dot(query) - self.offset[tree, node]
                )
                heapq.heappush(
                    queue, (cost + margin * margin, tree, 2 * node + 2 - (margin > 0))
                )
                node = 2 * node + 1 + (margin > 0)
            yield tree * (n_internal + 1) + node - n_internal

    def best_leaves(
        self, query: np.ndarray, min_leaves: int, min_rows: int
    ) -> list[int]:
        """Return the nearest ``min_leaves`` leaves, adding more until one tree's leaves guarantee ``min_rows`` rows."""
        selected = []
        rows_per_tree = Counter()
        has_enough_rows = False
        for leaf in self.leaves_by_promise(query):
            selected.append(leaf)
            rows_per_tree[leaf // self.leaves_per_tree] += self.sampled[leaf]
            has_enough_rows = (
                has_enough_rows
                or rows_per_tree[leaf // self.leaves_per_tree] >= min_rows
            )
            if has_enough_rows and len(selected) >= min_leaves:
                break
        return selected


def build_forest(
    sample: np.ndarray, n_trees: int, depth: int, seed: int
) -> ProjectionForest:
    """Build trees by median splits along the highest-variance of a few directions between random point pairs."""
    rng = np.random.default_rng(seed)
    n_internal = 2**depth - 1
    normal = np.zeros((n_trees, n_internal, sample.shape[1]), np.float32)
    offset = np.zeros((n_trees, n_internal))
    leaf_sizes = []
    for tree in range(n_trees):
        frontier = {0: np.arange(len(sample))}
        for node in range(n_internal):
            indices = frontier.pop(node)
            right_mask = np.zeros(0, bool)
            if len(indices):
                points = sample[indices]
                normal[tree, node] = _choose_split_direction(points, rng)
                projection = points @ normal[tree, node]
                offset[tree, node] = np.median(np.unique(projection))
                right_mask = projection > offset[tree, node]
            frontier[2 * node + 1], frontier[2 * node + 2] = (
                indices[~right_mask],
                indices[right_mask],
            )
        leaf_sizes += map(len, frontier.values())
    return ProjectionForest(normal, offset, np.array(leaf_sizes))


def _choose_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    endpoints = points[rng.integers(len(points), size=(2, _N_CANDIDATE_DIRECTIONS))]
    directions = endpoints[0] - endpoints[1]
    is_zero = ~directions.any(axis=1)
    directions[is_zero] = rng.normal(size=directions[is_zero].shape)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return directions[(points @ directions.T).var(axis=0).argmax()]
