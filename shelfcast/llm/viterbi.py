"""Viterbi decoding of long sequences with a penalty for each label transition."""

from __future__ import annotations

from math import isqrt

import numpy as np


def _forward_pass(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the best path score for each label and step, relative to the maximum at that step.

    The sequence is split into blocks that are processed in parallel. Each block starts from an
    initial guess, and on later passes from the previous block's final state. The initial state
    quickly stops mattering, so the second pass usually converges to the first within a few steps.
    Passes repeat until convergence, which makes the result exact.
    """
    num_steps, num_labels = scores.shape
    block_size = isqrt(num_steps) + 1
    padding = -num_steps % block_size
    scores = np.pad(scores, ((0, padding), (0, 0))).reshape(-1, block_size, num_labels)
    scores = np.ascontiguousarray(scores.transpose(1, 2, 0))
    transition_scores = np.ascontiguousarray(
        -np.pad(penalties, (0, padding)).reshape(-1, block_size).T
    )
    path_scores = np.ones_like(scores)
    state = np.zeros_like(scores[0])
    while True:
        for step in range(block_size):
            state = np.maximum(state, transition_scores[step]) + scores[step]
            state -= state.max(axis=0)
            if np.array_equal(state, path_scores[step]):
                return path_scores.transpose(1, 2, 0).reshape(num_labels, -1)[
                    :, :num_steps
                ]
            path_scores[step] = state
        state = np.pad(state[:, :-1], ((0, 0), (1, 0)))


def decode_best_spans(
    scores: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start step and label of each span in the highest-scoring label sequence.

    ``scores`` holds an integer per step and label, and ``penalties`` the cost of changing label
    just before each step. A penalty of 0 always starts a span and makes the two sides independent,
    so multiple sequences can be decoded in one call. Ties go to the lower label.
    """
    starts, labels, end = [], [], len(scores)
    if end:
        path_scores = _forward_pass(scores, penalties)
        transitions = np.where(
            path_scores[:, :-1] <= -penalties[1:], np.arange(1, end, dtype=np.int32), 0
        )
        span_starts = np.maximum.accumulate(
            np.pad(transitions, ((0, 0), (1, 0))), axis=1
        )
    while end:
        labels.append(path_scores[:, end - 1].argmax())
        starts.append(end := span_starts[labels[-1], end - 1])
    return np.array(starts[::-1], np.int64), np.array(labels[::-1], np.int64)
