"""An index of 64-bit fingerprints for finding all pairs within a Hamming distance.

Based on the HA-index of Tang et al. (2015). Fingerprints adjacent in Gray code order share many
bits. Consecutive fingerprints are grouped level by level, and each node stores only the bits that
are common to its group but not to its parent's group. Partial distances therefore sum along a path
to the exact distance at a leaf, and a subtree is pruned as soon as the sum exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 4
_FRONTIER = 1 << 15


def compute_gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each bit pattern in the reflected Gray code."""
    ranks = fingerprints.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """A tree of bit masks and patterns, stored by level from the root to the leaf fingerprints."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._order = np.argsort(compute_gray_rank(fingerprints))
        self._sorted = fingerprints.astype(np.uint64)[self._order]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        ones, zeros = self._sorted, ~self._sorted
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), FANOUT)
            all_set, all_clear = (
                np.bitwise_and.reduceat(bits, group_starts) for bits in (ones, zeros)
            )
            parent_masks = np.repeat(all_set | all_clear, FANOUT)[: len(ones)]
            self.levels.insert(
                0, ((ones | zeros) & ~parent_masks, ones & ~parent_masks)
            )
            ones, zeros = all_set, all_clear
        self.levels.insert(0, (ones | zeros, ones))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the input indices of each pair within ``max_distance`` once, in bounded batches."""
        count = len(self._sorted)
        leaf_level = len(self.levels) - 1
        # Every fingerprint matches the root pattern, so all searches start there at distance 0.
        zeros = np.zeros(count, np.int64)
        stack = [(0, np.arange(count), zeros, zeros)] if count > 1 else []
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > _FRONTIER:
                stack.append((level, *(values[_FRONTIER:] for values in frontier)))
            queries, nodes, distances = (values[:_FRONTIER] for values in frontier)
            if level == leaf_level:
                yield self._order[queries], self._order[nodes]
                continue
            children = FANOUT * nodes[:, None] + np.arange(FANOUT)
            first_leaves = children * FANOUT ** (leaf_level - level - 1)
            rows, columns = np.nonzero(first_leaves < queries[:, None])
            queries = queries[rows]
            nodes = children[rows, columns]
            masks, patterns = self.levels[level + 1]
            differing_bits = (self._sorted[queries] & masks[nodes]) ^ patterns[nodes]
            distances = distances[rows] + np.bitwise_count(differing_bits)
            in_range = distances <= max_distance
            stack.append(
                (level + 1, queries[in_range], nodes[in_range], distances[in_range])
            )
