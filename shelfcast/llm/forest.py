"""A random projection forest for inner-product search, built from a sample of vectors."""

from __future__ import annotations

import numpy as np

_MAX_QUEUE_CELLS = 1 << 21
_SENTINEL_DISTANCE = 1e6


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


class RandomProjectionForest:
    """Trees that split the sample at the median of a random projection, down to ``leaf_size``.

    Each tree's root is node 1, and the children of node n are 2n and 2n + 1. Leaf ids are
    sequential across the forest, ordered by tree and then from left to right.
    """

    def __init__(
        self,
        sample: np.ndarray,
        num_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> None:
        self.trees = num_trees
        self.depth = max(len(sample) // leaf_size, 1).bit_length() - 1
        self.leaf_count = num_trees << self.depth
        self._normals = np.zeros(
            (num_trees, 1 << self.depth, sample.shape[1] + 1), np.float32
        )
        self._medians = np.zeros((num_trees, 1 << self.depth), np.float32)
        self._longest = np.hypot.reduce(np.abs(sample), axis=1).max(initial=0) or 1.0
        for tree in range(num_trees):
            self._grow(
                tree, self._on_sphere(sample[len(sample) % (1 << self.depth) :]), rng
            )

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Append a coordinate to reach unit norm, so larger inner products mean smaller angles."""
        scaled = np.clip(
            vectors / self._longest, -_SENTINEL_DISTANCE, _SENTINEL_DISTANCE
        )
        extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate]).astype(np.float32)

    def _grow(self, tree: int, points: np.ndarray, rng: np.random.Generator) -> None:
        for level in range(self.depth):
            nodes = np.arange(1 << level)
            points = points.reshape(len(nodes), -1, points.shape[-1])
            half = points.shape[1] // 2
            # Two sampled points give a data-dependent direction; jitter handles identical points.
            point_a, point_b = points[
                nodes, rng.integers(2 * half, size=(2, len(nodes)))
            ]
            normals = _normalize_vectors(
                point_a - point_b + rng.normal(0, 1e-6, point_a.shape)
            )
            projections = np.einsum("ijk,ik->ij", points, normals)
            self._normals[tree, len(nodes) + nodes] = normals
            self._medians[tree, len(nodes) + nodes] = np.median(projections, axis=1)
            points = points[nodes[:, None], np.argpartition(projections, half, axis=1)]

    def _margins(
        self, points: np.ndarray, trees: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        projections = np.einsum("ij,ij->i", points, self._normals[trees, nodes])
        return projections - self._medians[trees, nodes]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points = self._on_sphere(vectors)
        nodes = np.ones((self.trees, len(vectors)), np.int32)
        for tree, _ in np.ndindex(self.trees, self.depth):
            nodes[tree] = 2 * nodes[tree] + (
                self._margins(points, tree, nodes[tree]) > 0
            )
        return nodes.T + (np.arange(-1, self.trees - 1, dtype=np.int32) << self.depth)

    def promising_leaves(self, queries: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` leaves likeliest to hold each query's neighbours, best first."""
        points = np.pad(_normalize_vectors(queries), ((0, 0), (0, 1)))
        batch_size = max(_MAX_QUEUE_CELLS // (self.trees + num_probes * self.depth), 1)
        starts = range(0, len(points), batch_size)
        return np.concatenate(
            [
                self._visit(points[start : start + batch_size], num_probes)
                for start in starts
            ]
        )

    def _visit(self, points: np.ndarray, num_probes: int) -> np.ndarray:
        """Run a best-first search of all trees, seeding one priority queue per query with the roots.

        A node's priority is the sum of squared distances to the hyperplanes crossed to reach it.
        Each pop descends from the best node to a leaf and pushes the far child at every split.
        The queues are stored as rows of one matrix, so pops are vectorized across queries.
        """
        rows = np.arange(len(points))
        shape = (len(points), self.trees + num_probes * self.depth)
        priorities = np.full(shape, np.inf, np.float32)
        queued_trees = np.zeros(shape, np.int32)
        queued_nodes = np.ones(shape, np.int32)
        priorities[:, : self.trees], queued_trees[:, : self.trees] = 0, np.arange(
            self.trees
        )
        queue_sizes = np.full(len(points), self.trees)
        leaves = np.empty((len(points), num_probes), np.int32)
        for probe in range(num_probes):
            best_slots = rows, priorities[:, : queue_sizes.max()].argmin(axis=1)
            costs = priorities[best_slots]
            trees = queued_trees[best_slots]
            nodes = queued_nodes[best_slots]
            priorities[best_slots] = np.inf
            while len(active := np.flatnonzero(nodes < 1 << self.depth)):
                margins = self._margins(points[active], trees[active], nodes[active])
                nodes[active] = near_children = 2 * nodes[active] + (margins > 0)
                tail_slots = active, queue_sizes[active]
                priorities[tail_slots] = costs[active] + np.square(margins)
                queued_trees[tail_slots], queued_nodes[tail_slots] = (
                    trees[active],
                    near_children ^ 1,
                )
                queue_sizes[active] += 1
            leaves[:, probe] = nodes + ((trees - 1) << self.depth)
        return leaves
