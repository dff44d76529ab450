"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shelfcast.llm.arrays import rebatch_by_key
from shelfcast.llm.frames import salted_join, store

EDGE_SCHEMA = "node long, parent long"
_EDGES_PER_BATCH = 1 << 20


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into ``roots``, which maps each index to the smallest index in its component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root."""
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _contract_batch(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    return build_star_edges(
        nodes, union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each batch of edges into star graphs, before and after repartitioning by node.

    The first pass leaves each node at most one outgoing edge per batch, which limits partition
    skew from high-degree nodes.
    """
    contracted_df = edges.mapInArrow(
        lambda batches: map(_contract_batch, batches), EDGE_SCHEMA
    )
    partitioned_df = contracted_df.repartition("node").sortWithinPartitions("node")
    return partitioned_df.mapInArrow(
        lambda batches: map(
            _contract_batch, rebatch_by_key(batches, "node", _EDGES_PER_BATCH)
        ),
        EDGE_SCHEMA,
    )


def _jump_pointers(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, halving the length of long paths."""
    grandparents_df = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
    joined_df = salted_join(edges, grandparents_df, ["parent"], ["node"], "left")
    return joined_df.select("node", coalesce("above", "parent").alias("parent"))


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has a single parent and every parent is a root."""
    with_self_loops_df = edges.unionByName(edges.withColumn("node", col("parent")))
    conflicts_df = with_self_loops_df.groupBy("node").agg(
        (F.min("parent") < F.max("parent")).alias("torn")
    )
    return conflicts_df.filter("torn").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node. A component's root is its smallest node.

    ``edges`` has two long columns and is treated as undirected. Self-loops, duplicate edges and
    edges with a null endpoint are ignored. Each iteration is materialized, so losing an executor
    requires recomputing only part of one iteration.
    """
    edges = store(_contract_edges(edges.toDF("node", "parent").dropna()), "edges")
    while not _has_converged(edges):
        edges = store(_contract_edges(_jump_pointers(edges)), "edges")
    return edges.distinct().toDF("node", "root")
