"""Test approximate nearest neighbour search against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from shelfcast.llm import jobs
from shelfcast.llm.forest import RandomProjectionForest
from shelfcast.llm.neighbours import SearchSettings, find_nearest_neighbours
from shelfcast.llm.reranking import find_top_k_pairs, group_by_leaf
from shelfcast.session import create_summary_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(rows: list, vectors: np.ndarray, k: int) -> float:
    """Validate ranks and scores for each query (every 20th vector) and return recall@k."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    for query_id, neighbours in neighbours_by_query.items():
        scores = vectors @ vectors[query_id]
        ids = [row.vec_id for row in neighbours]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == pytest.approx(
            scores[ids], rel=1e-12
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        scores[query_id] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores.round(10), kind="stable")[:k]))
    return hits / (k * len(neighbours_by_query))


def test_recall_with_split_leaves_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 16)) * rng.lognormal(0, 0.5, (9000, 1))
    vectors[rng.random(9000) < 1 / 3] = 2 * vectors[1]
    vectors_df = create_summary_df(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    settings = SearchSettings(sample_values=6000, task_values=1600)
    rows, repartitioned_rows = (
        find_nearest_neighbours(
            df.filter("vec_id % 20 = 0"), df, 10, settings=settings
        ).collect()
        for df in (vectors_df, vectors_df.repartition(7))
    )
    assert validate_and_compute_recall(rows, vectors, 10) >= 0.93
    assert sorted(rows) == sorted(repartitioned_rows)


def test_clustered_vectors_need_few_probes_and_full_search_visits_each_leaf_once():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(400, 32))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = np.repeat(centroids, 25, axis=0) + rng.normal(0, 0.03, (10_000, 32))
    forest = RandomProjectionForest(rng.permutation(vectors)[:3000], 8, 11, rng)
    queries = vectors[::100]
    leaf_ids = forest.leaves_of(vectors)
    true_neighbours = np.argsort(-queries @ vectors.T)[:, :10]
    candidate_mask = np.array(
        [
            np.isin(leaf_ids, probed_leaves).any(axis=1)
            for probed_leaves in forest.promising_leaves(queries, 12)
        ]
    )
    assert (
        candidate_mask.mean() < 0.05
        and np.take_along_axis(candidate_mask, true_neighbours, 1).mean() > 0.95
    )
    (all_leaves,) = forest.promising_leaves(queries[:1], forest.leaf_count)
    assert sorted(all_leaves) == list(range(forest.leaf_count))


@pytest.mark.parametrize("seed", range(20))
def test_reranking_is_exact_over_candidates_with_ties(seed):
    rng = np.random.default_rng(seed)
    queries, vectors = (rng.integers(-1, 2, (n, 3)).astype(float) for n in (9, 80))
    leaf_ids = rng.integers(6, size=80)
    probe_mask = rng.random((9, 7)) < 0.5
    top_k = find_top_k_pairs(
        queries, vectors, group_by_leaf(*np.nonzero(probe_mask), leaf_ids), 5
    )
    assert list(zip(*top_k, strict=True)) == [
        (query_id, i, scores[i])
        for query_id, scores in enumerate(queries @ vectors.T)
        for i in sorted(
            np.flatnonzero(probe_mask[query_id, leaf_ids]), key=lambda i: -scores[i]
        )[:5]
    ]


def test_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0, 9.0]),
        *[(2, [2.0, -1.0])] * 2,
        (4, [-1e-300]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = create_summary_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 id", "2 shard", "3 score"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 0 or vec_id >= 10"), vectors_df, 20
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1e-300),
    ]
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), 20).collect() == []
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 20).collect() == []


def test_neighbours_job_meets_recall_target_on_sample_embeddings(spark, tables):
    vectors = dict(
        jobs.read_table(spark, tables, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    vectors = np.array([vectors[vec_id] for vec_id in range(len(vectors))])
    assert (
        validate_and_compute_recall(
            jobs.embedding_neighbours(spark, tables).collect(), vectors, 20
        )
        >= 0.93
    )
