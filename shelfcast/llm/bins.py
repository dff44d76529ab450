"""Per-partition best-fit decreasing bin packing, with a lower bound to verify packing quality."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest bin that fits and return zero-based bin ids.

    Items of equal length are placed in input order.
    """
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    # Bit r of the mask is set while some bin has a remaining capacity of exactly r.
    free_space_mask, num_bins, assignments = 0, 0, []
    for length in lengths[order].tolist():
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        assignments.append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def compute_bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function rescales items so that any set that fit in a bin still fits, so the
    rescaled total bounds the bin count. Two families from Fekete and Schepers are composed. The
    first drops items below a threshold and assigns a full bin to items that leave less free space
    than the threshold. The second rounds sizes down with a step function. All thresholds are
    evaluated, and all arithmetic is exact.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    steps = np.arange(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1)[:, None]
    quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
    scaled_sizes = np.vstack(
        [sizes, np.where(remainder == 0, sizes * steps, quotient * capacity)]
    )
    scaled_capacity = scaled_sizes[:, -1:]
    prefix_sums = np.pad((scaled_sizes * counts).cumsum(axis=1), ((0, 0), (1, 0)))
    thresholds = np.arange(capacity // 2 + 1)
    medium_total = (
        prefix_sums[:, capacity - thresholds + 1] - prefix_sums[:, thresholds]
    )
    large_count = len(lengths) - counts.cumsum()[capacity - thresholds]
    return int(
        (large_count + (medium_total + scaled_capacity - 1) // scaled_capacity).max()
    )


def repack_partial_bins(
    lengths: np.ndarray, bin_ids: np.ndarray, capacity: int
) -> np.ndarray:
    """Repack partially filled bins if that reduces the bin count, and renumber all bins from 0."""
    bin_ids = np.unique(bin_ids, return_inverse=True)[1]
    is_partial = np.bincount(bin_ids, lengths) < capacity
    in_partial_bin = is_partial[bin_ids]
    repacked_ids = best_fit_decreasing(lengths[in_partial_bin], capacity)
    if repacked_ids.max(initial=-1) + 1 < is_partial.sum():
        bin_ids[in_partial_bin] = len(is_partial) + repacked_ids
    return np.unique(bin_ids, return_inverse=True)[1]
