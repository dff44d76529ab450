"""Split texts into passages so that identical byte windows fall in passages with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings, which depends
only on the window's bytes. A passage is a run of consecutive windows with the same anchor. Every
window belongs to exactly one passage, so adjacent passages overlap by ``window_size - 1`` bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import concat_ranges, find_run_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_SIZE = 1 << 15
# Maximum number of windows per passage, as a multiple of the window size in bytes.
_MAX_RUN_LENGTH = 4


class Passages(NamedTuple):
    """Passages as parallel arrays. ``recurs`` flags those that may contain a duplicate window."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-position rolling hash weights and the inverse factors that normalize them."""
    powers = np.full(count, _HASH_BASE, np.uint64).cumprod()
    inverse_powers = np.full(count, pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod()
    inverse_powers *= np.uint64(pow(_HASH_BASE, 2, 1 << 64))
    return powers, inverse_powers


def _find_anchors(
    data: np.ndarray, window_size: int, anchor_length: int
) -> list[np.ndarray]:
    """Return the positions where the anchor changes, the new anchors, and where an anchor recurs.

    An anchor recurs when its substring slides out of the window but the minimum hash is unchanged.
    This always happens between two identical windows in the same passage.
    """
    powers, inverse_powers = _compute_hash_powers(_BLOCK_SIZE + window_size)
    prefix_sums = np.zeros(_BLOCK_SIZE + window_size + 1, np.uint64)
    empty = np.empty(0, np.int64)
    block_results = [(empty, empty, empty)]
    for start in range(0, len(data) - window_size + 1, _BLOCK_SIZE):
        block = data[start : start + _BLOCK_SIZE + window_size]
        count = len(block) - anchor_length + 1
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1 : len(block) + 1])
        hashes = (
            (prefix_sums[anchor_length:][:count] - prefix_sums[:count])
            * inverse_powers[:count]
        ).view(np.int64)
        anchors = _sliding_minimum(hashes, window_size - anchor_length + 1)
        same_anchor = anchors[1:] == anchors[:-1]
        changes = np.flatnonzero(np.append(start == 0, ~same_anchor))
        recurrences = np.flatnonzero(
            same_anchor & (hashes[: len(same_anchor)] == anchors[:-1])
        )
        block_results.append((start + changes, anchors[changes], start + recurrences))
    return [np.concatenate(parts) for parts in zip(*block_results, strict=True)]


def split_passages(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Passages:
    """Split the texts at ``offsets`` into passages. ``start`` is a byte offset into ``data``."""
    changes, anchors, recurrences = _find_anchors(data, window_size, anchor_length)
    boundaries = np.union1d(changes, offsets)
    text_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
    ends = np.minimum(boundaries[1:], offsets[text_indices + 1] - window_size + 1)
    max_windows = _MAX_RUN_LENGTH * window_size
    passage_counts = -(-np.maximum(ends - boundaries[:-1], 0) // max_windows)
    starts = np.repeat(boundaries[:-1], passage_counts) + max_windows * concat_ranges(
        0, passage_counts
    )
    last_windows = np.minimum(np.repeat(ends, passage_counts), starts + max_windows) - 1
    return Passages(
        text=np.repeat(text_indices, passage_counts),
        start=starts,
        length=last_windows - starts + window_size,
        anchor=anchors[changes.searchsorted(starts, "right") - 1],
        recurs=recurrences.searchsorted(last_windows)
        > recurrences.searchsorted(starts),
    )


def find_candidate_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each run of windows with non-unique hashes.

    Identical windows have the same hash, so these spans cover every duplicate. Positions are byte
    offsets into ``data``.
    """
    powers, inverse_powers = _compute_hash_powers(len(data))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers, out=prefix_sums[1:])
    positions = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    hashes = (
        prefix_sums[positions + window_size] - prefix_sums[positions]
    ) * inverse_powers[positions]
    _, hash_indices, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    positions = positions[counts[hash_indices] > 1]
    text_indices = offsets.searchsorted(positions, "right") - 1
    run_offsets = find_run_offsets(positions + text_indices - np.arange(len(positions)))
    return (
        text_indices[run_offsets[:-1]],
        positions[run_offsets[:-1]],
        positions[run_offsets[1:] - 1] + window_size,
    )


def find_short_word_spans(
    data: np.ndarray, offsets: np.ndarray, num_words: int, byte_limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the spans covered by runs of ``num_words`` words totalling under ``byte_limit`` bytes.

    Returns the text index, start and end of each span, with positions as byte offsets into
    ``data``. Words are delimited by ASCII whitespace.
    """
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    ends = np.flatnonzero(in_word & ~continues_word[1:])[num_words - 1 :] + 1
    starts = np.flatnonzero(in_word & ~continues_word[:-1])[: len(ends)]
    is_short = ends - starts < byte_limit
    starts, ends = starts[is_short], ends[is_short]
    text_indices = offsets.searchsorted(starts, "right") - 1
    within_text = ends <= offsets[text_indices + 1]
    text_indices = text_indices[within_text]
    starts = starts[within_text]
    ends = ends[within_text]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )
