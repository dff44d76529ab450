"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Only distinct fingerprints are compared. Their bits are split into ``max_distance + 1`` bands, so
any two within that distance match on at least one band and share its bucket. A bucket that is too
large for a task is split recursively on its remaining bits. A Gray-order index finds the edges in
the buckets, and tasks emit spanning stars instead of all pairs. Every step preserves connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import rebatch_by_key
from shelfcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_components,
    build_star_edges,
)
from shelfcast.llm.frames import (
    salted_join,
    map_texts,
    build_join_key,
    store,
    get_unique_column_name,
    filter_by_group_aggregates,
)
from shelfcast.llm.gray_index import GrayIndex
from shelfcast.session import repartition_by_keys


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts. A text shorter than ``shingle_words`` is one shingle; null or blank text yields zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words, seed) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(text, lambda: compute_fingerprints, "long")


def _expand_mask(mask: int, num_bands: int) -> Column:
    """Split the unset bits of ``mask`` into bands and return each ``mask | band`` as a signed long."""
    unset_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return array(
        *(
            lit(mask | sum(unset_bits[band::num_bands])).cast("long")
            for band in range(num_bands)
        )
    )


def _assign_buckets(
    members: DataFrame, masks: list[int], max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return ``bucket, fingerprint`` rows where close ``members`` matching on a mask share a bucket."""
    expanded_masks = array(*(_expand_mask(mask, max_distance + 1) for mask in masks))
    expanded_masks = map_from_arrays(lit(masks).cast("array<long>"), expanded_masks)[
        col("mask")
    ]
    exploded = members.distinct().select(
        "fingerprint", explode(expanded_masks).alias("mask")
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    can_split = 64 - F.max(bit_count("mask")) > max_distance
    bucketed = filter_by_group_aggregates(
        exploded.withColumn("bucket", bucket),
        ["bucket"],
        ["fingerprint"],
        ((count("*") > max_bucket_size) & can_split).alias("hot"),
        having=count("*") > 1,
    )
    bucketed = store(bucketed, "buckets")
    final_buckets = bucketed.filter("not hot").select("bucket", "fingerprint")
    hot_members = bucketed.filter("hot").select("fingerprint", "mask")
    # Safe to collect: the number of masks depends on distance and recursion depth, not row count.
    if masks := [mask for (mask,) in hot_members.select("mask").distinct().collect()]:
        return final_buckets.unionByName(
            _assign_buckets(hot_members, masks, max_distance, max_bucket_size)
        )
    return final_buckets


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 1 << 18
) -> DataFrame:
    """Return ``fingerprint, root`` for each fingerprint that is connected to a smaller one."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "bucket"):
            values = np.unique(rows["fingerprint"].to_numpy())
            roots = np.arange(len(values))
            for left, right in GrayIndex(values).close_pairs(max_distance):
                roots = union_components(roots, left, right)
            yield build_star_edges(values, roots)

    members = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    buckets = repartition_by_keys(
        _assign_buckets(members, [0], max_distance, bucket_size), ["bucket"]
    )
    edges = buckets.sortWithinPartitions("bucket").mapInArrow(find_edges, EDGE_SCHEMA)
    # Materialize the edges first to avoid running a second Python worker per task.
    return connected_components(store(edges, "links")).toDF("fingerprint", "root")


def _cluster_documents(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``key, fingerprint, root`` for every row, where ``root`` identifies its component."""
    fingerprints = documents.select(
        build_join_key(id_column, text_column).alias("key"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    fingerprints = store(fingerprints, "fingerprints")
    roots = find_fingerprint_components(fingerprints, max_distance)
    clustered = salted_join(fingerprints, roots, ["fingerprint"], ["key"], "left")
    return clustered.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is a group, and ``component_id`` is its smallest id, or null if all its ids
    are null. Null and blank texts have fingerprint zero and are matched like any other. Grouping
    depends only on the text, even if ids are null or duplicated. Other columns are ignored.
    """
    clustered = _cluster_documents(
        documents, shingle_words, max_distance, id_column, text_column
    )
    component_id = F.min("key.id").alias("component_id")
    labeled = filter_by_group_aggregates(
        store(clustered, "groups"), ["root"], ["key"], component_id
    )
    return labeled.select(col("key.id").alias("doc_id"), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last and ties broken by text hash.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    clustered = _cluster_documents(
        documents, shingle_words, max_distance, id_column, text_column
    )
    key_column = get_unique_column_name(documents, "key")
    canonical_key = min_by("key", struct(isnull("key.id"), "key")).alias(key_column)
    keyed = documents.withColumn(
        key_column, build_join_key(id_column, text_column)
    ).dropDuplicates([key_column])
    return keyed.join(
        clustered.groupBy("root").agg(canonical_key), key_column, "left_semi"
    ).drop(key_column)
