"""Approximate nearest neighbour search by inner product.

A forest of random-projection trees is built from a bounded sample, and every vector is assigned to
one leaf per tree. A query probes only the leaves selected by its priority queue, and the candidates
in them are reranked exactly. Adjacent leaves form a region that shares a task, so a query is
shuffled once for all of them. Identical vectors are deduplicated, and a region that is still too
large is split into blocks.

The number of leaves to probe depends on the data. Ground truth is first computed by brute force for
a sample of the queries, and all queries then probe as many leaves as that sample needs to reach the
target recall.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import concat_ranges, find_run_offsets
from shelfcast.llm.forest import RandomProjectionForest
from shelfcast.llm.frames import salted_join, store
from shelfcast.llm.reranking import find_top_k_pairs, group_by_leaf
from shelfcast.session import repartition_by_keys

log = logging.getLogger(__name__)

_TASK_KEY = ("region", "part", "block")
_CANDIDATE_SCHEMA = pa.schema(
    {"query": pa.int64(), "ids": pa.list_(pa.int64()), "score": pa.float64()}
)
# Even in a small index, a task covers at most one subtree rooted at this level.
_MAX_REGION_LEVEL = 2
_PROBES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchSettings:
    """Forest parameters, target recall, and size limits measured in vector components.

    ``sample_values`` limits the size of the sample and therefore of the forest, which is sent to
    every task: the defaults give at most 13 MB for 20 neighbours. Once the limit is reached, leaves
    exceed ``leaf_size``.
    """

    trees: int = 8
    leaf_size: int = 64
    recall: float = 0.96
    recall_sample: int = 200
    sample_values: int = 1 << 23
    task_values: int = 1 << 21
    seed: int = 0


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    return (
        df.select(
            col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
        )
        .dropna()
        .filter(
            forall("vector", is_finite) & exists("vector", lambda value: value != 0)
        )
        .distinct()
    )


def _deduplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Return each distinct vector with its ``k`` smallest ids; no other can be in the top ``k``."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first_copies = vectors.withColumn("place", row_number).filter(col("place") <= k)
    return first_copies.groupBy("vector").agg(
        sort_array(collect_list("id")).alias("ids")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros(len(vectors) * dim)
    lengths = vectors.value_lengths().to_numpy()
    matrix[concat_ranges(np.arange(len(vectors)) * dim, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix.reshape(-1, dim)


def _sample_vectors(
    df: DataFrame, n_rows: int, sample_size: int, dim: int
) -> np.ndarray:
    sample_df = df.select(xxhash64("vector").alias("draw"), "vector")
    sample_df = sample_df.filter(pmod("draw", lit(n_rows)) < sample_size)
    return _to_matrix(sample_df.toArrow().sort_by("draw")["vector"], dim)


def _select_top_k(
    df: DataFrame, group_column: str, tiebreak_column: str, k: int
) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy(group_column).orderBy(desc("score"), tiebreak_column)
    )
    return df.withColumn("rank", rank).filter(col("rank") <= k).distinct()


def _find_ground_truth_leaves(
    points: DataFrame, query_sample: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query index and leaves for each of the sampled queries' ``k`` exact neighbours."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(pc.list_element(batch["ids"], 0)))
            all_pairs = [(np.arange(len(query_sample)), np.arange(len(batch)))]
            vectors = _to_matrix(batch["vector"], query_sample.shape[1])
            query_indices, point_indices, scores = find_top_k_pairs(
                query_sample, vectors, all_pairs, k
            )
            neighbours = {
                name: batch[name].take(point_indices) for name in ("ids", "leaves")
            }
            yield pa.record_batch(
                {"query": query_indices, "score": scores, **neighbours}
            )

    schema = "query long, score double, ids array<long>, leaves array<int>"
    ground_truth = _select_top_k(
        points.mapInArrow(search_brute_force, schema), "query", "ids", k
    ).toArrow()
    return ground_truth["query"].to_numpy(), np.array(
        ground_truth["leaves"].to_pylist()
    )


def _estimate_probe_count(
    forest: RandomProjectionForest,
    points: DataFrame,
    query_sample: np.ndarray,
    k: int,
    target_recall: float,
) -> int:
    """Return the minimum number of leaves to probe for the sample to reach ``target_recall``."""
    query_indices, true_leaves = _find_ground_truth_leaves(points, query_sample, k)
    max_probes = forest.trees
    while True:
        max_probes = min(4 * max_probes, forest.leaf_count)
        probe_ranks = np.full(
            (len(query_sample), forest.leaf_count), max_probes + 1, np.int32
        )
        np.put_along_axis(
            probe_ranks,
            forest.promising_leaves(query_sample, max_probes),
            np.arange(1, max_probes + 1),
            1,
        )
        first_hit_ranks = probe_ranks[query_indices[:, None], true_leaves].min(axis=1)
        n_probes = max(
            int(np.quantile(first_hit_ranks, target_recall, method="higher")),
            forest.trees,
        )
        if n_probes <= max_probes:
            measured_recall = np.mean(first_hit_ranks <= n_probes)
            log.info(
                "%d of %d leaves give a recall of %.3f",
                n_probes,
                forest.leaf_count,
                measured_recall,
            )
            return n_probes


def _assign_leaves(forest: RandomProjectionForest, dim: int) -> Column:
    def find_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(forest.leaves_of(_to_matrix(vectors, dim))), pa.list_(pa.int32())
        )

    return arrow_udf(find_leaves, "array<int>")("vector")


def _select_probe_leaves(
    forest: RandomProjectionForest, dim: int, n_probes: int, region_bits: int
) -> Column:
    """Return the highest-priority leaves for each query, grouped into one list per region."""

    def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_size = _PROBES_PER_BATCH // n_probes + 1
        chunks = (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )
        for vectors in chunks:
            leaves = np.sort(
                forest.promising_leaves(_to_matrix(vectors, dim), n_probes)
            )
            query_indices = np.arange(len(leaves) + 1)
            region_offsets = find_run_offsets(
                (query_indices[:-1, None] << 32 | leaves >> region_bits).ravel()
            )
            regions = pa.ListArray.from_arrays(region_offsets, leaves.ravel())
            yield pa.ListArray.from_arrays(
                region_offsets.searchsorted(query_indices * n_probes), regions
            )

    return arrow_udf(route_queries, "array<array<int>>")("vector")


def _rerank(
    probes: DataFrame, leaf_points: DataFrame, dim: int, k: int, rows_per_task: int
) -> DataFrame:
    """Return ``query, ids, score`` for the top vectors in probed leaves, in size-bounded tasks."""

    def rerank_group(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not len(queries) or not len(points):
            return _CANDIDATE_SCHEMA.empty_table()
        points = points.take(pc.sort_indices(pc.list_element(points["ids"], 0)))
        probed_leaves = queries["leaves"].combine_chunks()
        leaf_groups = group_by_leaf(
            probed_leaves.value_parent_indices().to_numpy(),
            probed_leaves.flatten().to_numpy(),
            points["leaf"].to_numpy(),
        )
        matrices = (_to_matrix(table["vector"], dim) for table in (queries, points))
        query_indices, point_indices, scores = find_top_k_pairs(
            *matrices, leaf_groups, k
        )
        columns = [
            queries["query"].take(query_indices),
            points["ids"].take(point_indices),
            scores,
        ]
        return pa.table(columns, schema=_CANDIDATE_SCHEMA)

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        salt = pmod(F.hash("vector"), f"{salt_column}s").alias(salt_column)
        replica = explode(sequence(lit(0), col(f"{replica_column}s") - 1)).alias(
            replica_column
        )
        replicated = df.join(broadcast(split_counts), "region").select(
            *df.columns, salt, replica
        )
        return repartition_by_keys(replicated, _TASK_KEY)

    # Safe to broadcast: one row per region, and the bounded forest has no more regions than leaves.
    block_counts, part_counts = (
        df.groupBy("region").agg(
            ceil(count("*") / rows_per_task).cast("int").alias(name)
        )
        for df, name in ((probes, "blocks"), (leaf_points, "parts"))
    )
    split_counts = store(block_counts.join(part_counts, "region"), "cuts")
    tasks = salt_and_replicate(probes, "block", "part").groupBy(*_TASK_KEY)
    tasks = tasks.cogroup(
        salt_and_replicate(leaf_points, "part", "block").groupBy(*_TASK_KEY)
    )
    return tasks.applyInArrow(rerank_group, "query long, ids array<long>, score double")


def _search_candidates(
    queries: DataFrame, points: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    """Return ``query, ids, score`` candidates that include the top ``k`` points found per query."""
    (n_queries, query_dim), (n_points, point_dim) = (
        df.select(count("*"), F.max(size("vector"))).first() for df in (queries, points)
    )
    if not n_queries or not n_points:
        return queries.sparkSession.createDataFrame(_CANDIDATE_SCHEMA.empty_table())
    dim = max(query_dim, point_dim)
    sample_size = min(n_points * k // settings.leaf_size, settings.sample_values // dim)
    rng = np.random.default_rng(settings.seed)
    forest = RandomProjectionForest(
        _sample_vectors(points, n_points, sample_size, dim), settings.trees, k, rng
    )
    points = store(points.withColumn("leaves", _assign_leaves(forest, dim)), "index")

    query_sample = _sample_vectors(queries, n_queries, settings.recall_sample, dim)
    n_probes = _estimate_probe_count(forest, points, query_sample, k, settings.recall)
    rows_per_task = max(settings.task_values // dim, 1)
    region_level = max((2 * n_points // rows_per_task).bit_length(), _MAX_REGION_LEVEL)
    region_bits = max(forest.depth - region_level, 0)
    routed_queries = queries.withColumn(
        "leaves", _select_probe_leaves(forest, dim, n_probes, region_bits)
    )

    probes = store(routed_queries, "visits").withColumn("leaves", explode("leaves"))
    probes = probes.withColumn("region", shiftright(col("leaves")[0], region_bits))
    leaf_points = points.select("vector", "ids", explode("leaves").alias("leaf"))
    leaf_points = leaf_points.withColumn("region", shiftright("leaf", region_bits))
    return _rerank(probes, leaf_points, dim, k, rows_per_task)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` neighbours.

    Scores are exact double-precision inner products, and ties go to the smaller id. A query never
    matches a row with its own id. Rows are dropped if their id is null or their vector is null,
    empty, all zeros, or contains a null or non-finite value. Shorter vectors are zero-padded.
    Duplicate rows count once, and queries with the same id share one result list. Other columns are
    ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, vectors = (
        _select_valid_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    distinct_queries = queries.select("vector").distinct()
    distinct_queries = store(
        distinct_queries.withColumn("query", monotonically_increasing_id()), "queries"
    )
    # Search for k + 1 neighbours, as one of them may be a self-match.
    points = store(_deduplicate_vectors(vectors, k + 1), "points")
    candidates = _search_candidates(distinct_queries, points, k + 1, settings)
    candidates = candidates.select("query", explode("ids").alias("vec_id"), "score")
    neighbour_lists = _select_top_k(candidates, "query", "vec_id", k + 1).groupBy(
        "query"
    )
    neighbour_lists = neighbour_lists.agg(
        collect_list(struct("vec_id", "score")).alias("nearest")
    )
    query_results = salted_join(
        queries, distinct_queries.join(neighbour_lists, "query"), ["vector"], ["id"]
    )
    neighbours = query_results.select(col("id").alias("query_id"), inline("nearest"))
    ranked = _select_top_k(
        neighbours.filter("vec_id != query_id"), "query_id", "vec_id", k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
