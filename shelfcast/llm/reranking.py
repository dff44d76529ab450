"""Rerank by exact inner product between each query and the vectors in the leaves it probes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from shelfcast.llm.arrays import concat_ranges, find_run_offsets

_SCORES_PER_BATCH = 1 << 20

LeafGroup = tuple[np.ndarray, np.ndarray]


def group_by_leaf(
    query_indices: np.ndarray, probed_leaves: np.ndarray, vector_leaves: np.ndarray
) -> Iterator[LeafGroup]:
    """For each leaf, yield the indices of the queries that probe it and the vectors it contains."""
    probe_order = probed_leaves.argsort()
    vector_order = vector_leaves.argsort(kind="stable")
    query_indices = query_indices[probe_order]
    probed_leaves = probed_leaves[probe_order]
    for vector_indices in np.split(
        vector_order, find_run_offsets(vector_leaves[vector_order])[1:-1]
    ):
        start, end = probed_leaves.searchsorted(
            vector_leaves[vector_indices[0]] + np.int32([0, 1])
        )
        yield query_indices[start:end], vector_indices


def find_top_k_pairs(
    queries: np.ndarray, vectors: np.ndarray, leaf_groups: Iterable[LeafGroup], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, vector index and score of each query's top ``k`` probed vectors.

    Ties are broken by lowest vector index. Candidates are selected by matrix multiplication, whose
    rounding depends on the block shape, so they are rescored with a shape-independent method.
    """
    top_scores = np.full((len(queries), k), -np.inf)
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for leaf_queries, leaf_vectors in leaf_groups:
        block, batch_size = (
            vectors[leaf_vectors].T,
            _SCORES_PER_BATCH // len(leaf_vectors) + 1,
        )
        for query_indices in (
            leaf_queries[i : i + batch_size]
            for i in range(0, len(leaf_queries), batch_size)
        ):
            scores = np.fmax(queries[query_indices] @ block, -np.inf)
            top_scores[query_indices] = batch_top = np.partition(
                np.hstack([top_scores[query_indices], scores]), -k
            )[:, -k:]
            rows, columns = np.nonzero(scores >= batch_top[:, :1])
            scores = scores[rows, columns]
            keep = (scores > batch_top[rows, 0]) | (
                concat_ranges(0, np.diff(find_run_offsets(rows))) < k
            )
            candidates.append(
                (query_indices[rows[keep]], leaf_vectors[columns[keep]], scores[keep])
            )
    query_indices, vector_indices, scores = map(
        np.concatenate, zip(*candidates, strict=True)
    )
    keep = scores >= top_scores[query_indices, 0]
    query_indices = query_indices[keep]
    vector_indices = vector_indices[keep]
    num_batches = len(vector_indices) * vectors.shape[1] // _SCORES_PER_BATCH + 1
    pairs = zip(
        np.array_split(query_indices, num_batches),
        np.array_split(vector_indices, num_batches),
        strict=True,
    )
    scores = np.concatenate(
        [np.einsum("ij,ij->i", queries[q], vectors[v]) for q, v in pairs]
    )
    order = np.lexsort((vector_indices, -scores, query_indices))
    order = order[concat_ranges(0, np.diff(find_run_offsets(query_indices[order]))) < k]
    return query_indices[order], vector_indices[order], scores[order]
