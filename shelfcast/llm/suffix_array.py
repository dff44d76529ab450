"""Build a shard's suffix array (SA-IS) and permuted longest common prefix (PLCP) array.

Induced sorting follows Nong, Zhang and Chan (2009), and PLCP follows Kärkkäinen, Manzini
and Puglisi (2009). The scans are batched so that NumPy can process many suffixes at a time.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets

_UNFILLED = -1
_MAX_INDUCE_BATCH_SIZE = 1 << 16
_COMPARISONS_PER_BATCH = 1 << 22


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which are smaller than the next suffix.

    The last suffix is L-type because it is larger than the empty suffix.
    """
    run_offsets = find_run_offsets(symbols)
    run_symbols = symbols[run_offsets[:-1]]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], False), np.diff(run_offsets)
    )


def _append_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    symbols: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    """Write ``suffixes``, in order, to their first symbols' buckets and advance ``heads``."""
    suffixes = suffixes[symbols[suffixes].argsort(kind="stable")]
    buckets = symbols[suffixes]
    slots = heads[buckets] + np.arange(len(suffixes)) - buckets.searchsorted(buckets)
    suffix_array[slots] = suffixes
    heads[buckets] = slots + 1


def _induce(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    symbols: np.ndarray,
    type_mask: np.ndarray,
) -> None:
    """Scan ``suffix_array`` once, appending each suffix's predecessor if ``type_mask`` selects it.

    Entries before the first unfilled slot are final, so they can be processed as one batch.
    """
    predecessor_mask = np.append(False, type_mask[:-1])
    pos, batch_size = 0, _MAX_INDUCE_BATCH_SIZE
    while pos < len(suffix_array):
        batch = suffix_array[pos : pos + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == _UNFILLED:
            batch = batch[:min_index]
        pos = pos + len(batch)
        batch_size = min(4 * len(batch) + 1024, _MAX_INDUCE_BATCH_SIZE)
        _append_to_buckets(
            suffix_array, heads, symbols, batch[predecessor_mask[batch]] - 1
        )


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes from the leftmost S-type (LMS) ones, then the S-type suffixes."""
    bucket_sizes = np.bincount(symbols)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    s_type_starts = bucket_offsets[1:] - np.bincount(
        symbols[is_s_type], minlength=len(bucket_sizes)
    )
    is_s_slot = np.arange(len(symbols)) >= np.repeat(s_type_starts, bucket_sizes)
    # Suffix 0 has no predecessor, so it is a safe placeholder for slots that the first scan skips.
    suffix_array = np.where(is_s_slot, 0, _UNFILLED)
    _append_to_buckets(suffix_array, s_type_starts, symbols, lms_positions)
    heads = bucket_offsets[:-1].copy()
    _append_to_buckets(suffix_array, heads, symbols, np.array([len(symbols) - 1]))
    _induce(suffix_array, heads, symbols, ~is_s_type)
    suffix_array[is_s_slot] = _UNFILLED
    _induce(suffix_array[::-1], len(symbols) - bucket_offsets[1:], symbols, is_s_type)
    return suffix_array


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive LMS positions. Equal substrings share a rank."""
    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices[suffix_array]
    lms_indices = lms_indices[lms_indices >= 0]
    # The last substring extends to the end of the text and is always unique.
    starts = lms_positions[lms_indices]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[lms_indices]
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    sizes = lengths[same_length]
    mismatch = (
        symbols[concat_ranges(starts[same_length], sizes)]
        != symbols[concat_ranges(starts[same_length + 1], sizes)]
    )
    differs[same_length] = np.logical_or.reduceat(
        mismatch, lengths_to_offsets(sizes)[:-1]
    )
    ranks = np.empty(len(lms_positions), np.min_scalar_type(differs.sum()))
    ranks[lms_indices] = lengths_to_offsets(differs)
    return ranks


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of small non-negative integers."""
    if not len(symbols):
        return np.empty(0, np.int64)
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    if len(lms_positions) > 1:
        ranks = _rank_lms_substrings(
            symbols, lms_positions, _induced_sort(symbols, is_s_type, lms_positions)
        )
        all_unique = int(ranks.max()) + 1 == len(ranks)
        lms_positions = lms_positions[
            ranks.argsort() if all_unique else build_suffix_array(ranks)
        ]
    return _induced_sort(symbols, is_s_type, lms_positions)


def _compute_lcp_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each suffix pair, comparing wider windows as fewer pairs remain."""
    max_width = 512
    padded = np.concatenate([symbols, np.zeros(max_width, symbols.dtype)])
    max_lengths = len(symbols) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    width = 8
    while len(active):
        windows = sliding_window_view(padded, width)
        matched = lengths[active]
        mismatch = windows[left[active] + matched] != windows[right[active] + matched]
        first_mismatch = mismatch.argmax(axis=1)
        is_full_match = ~mismatch[np.arange(len(active)), first_mismatch]
        lengths[active] += np.where(is_full_match, width, first_mismatch)
        active = active[is_full_match & (lengths[active] < max_lengths[active])]
        width = min(
            2 * width,
            max_width,
            max(width, _COMPARISONS_PER_BATCH // (len(active) + 1)),
        )
    return np.minimum(lengths, max_lengths)


def compute_permuted_lcp(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``suffix_array`` and their LCP length, in text order.

    If a suffix and its predecessor are preceded by the same symbol, the LCP is one less than at
    the previous position. Only the remaining, irreducible, values need a direct comparison.
    """
    positions = np.arange(len(symbols))
    predecessors = np.empty(len(symbols), np.int64)
    predecessors[suffix_array] = np.append(len(symbols), suffix_array[:-1])
    is_reducible = (predecessors[1:] == predecessors[:-1] + 1) & (
        symbols[:-1] == symbols[predecessors[1:] - 1]
    )
    irreducible = np.flatnonzero(np.append(True, ~is_reducible))
    prefix_ends = np.zeros(len(symbols), np.int64)
    prefix_ends[irreducible] = irreducible + _compute_lcp_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return predecessors, np.maximum.accumulate(prefix_ends) - positions


def repeated_ranges(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of ranges covered by repeated ``length``-byte strings."""
    separator = 256
    symbols = np.insert(data.astype(np.uint16), offsets[1:], separator)
    text_starts = offsets + np.arange(len(offsets))
    predecessors, plcp = compute_permuted_lcp(symbols, build_suffix_array(symbols))
    remaining_bytes = np.repeat(text_starts[1:] - 1, np.diff(text_starts)) - np.arange(
        len(symbols)
    )
    is_repeated = np.minimum(plcp, remaining_bytes) >= length
    is_repeated[predecessors[is_repeated]] = True
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    text_indices = text_starts.searchsorted(run_starts, "right") - 1
    return (
        text_indices,
        run_starts - text_starts[text_indices],
        run_ends - 1 + length - text_starts[text_indices],
    )
