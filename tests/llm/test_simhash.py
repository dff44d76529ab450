"""Test SimHash fingerprints, the Gray-code index and grouping against an all-pairs reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from shelfcast.llm import gray_index, jobs, simhash
from shelfcast.llm.components import connected_components
from shelfcast.session import create_summary_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_roots(fingerprints: list[int], max_distance: int) -> dict[int, int]:
    roots = {fingerprint: fingerprint for fingerprint in fingerprints}
    for left, right in combinations(list(roots), 2):
        if (
            roots[left] != roots[right]
            and hamming_distance(left, right) <= max_distance
        ):
            low, high = sorted((roots[left], roots[right]))
            roots = {
                fingerprint: low if root == high else root
                for fingerprint, root in roots.items()
            }
    return roots


def reference_groups(rows: list) -> Counter:
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_roots([fingerprint for _, fingerprint in hashed_rows], 2)
    min_id_by_root = {}
    for doc_id, fingerprint in sorted(row for row in hashed_rows if row[0] is not None):
        min_id_by_root.setdefault(roots[fingerprint], doc_id)
    return Counter(
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in hashed_rows
    )


def make_clustered_hashes(seed: int, count: int, num_clusters: int) -> list[int]:
    rng = random.Random(seed)
    hashes = [rng.getrandbits(64) for _ in range(num_clusters)]
    while len(hashes) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 3))
        hashes.append(
            rng.choice(hashes[: count // 20 + 1])
            ^ sum(1 << bit for bit in bits_to_flip)
        )
    return list({to_signed_int64(value) for value in hashes})


@pytest.mark.parametrize(
    ("count", "max_distance"), [(1, 2), (2, 3), (17, 2), (600, 1), (600, 4)]
)
def test_gray_index_finds_each_close_pair_once(count, max_distance, monkeypatch):
    monkeypatch.setattr(gray_index, "_FRONTIER", 100)
    fingerprints = make_clustered_hashes(count, count, count // 100 + 1)
    batches = gray_index.GrayIndex(np.array(fingerprints)).close_pairs(max_distance)
    pairs = [
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch, strict=True)
    ]
    assert sorted(pairs) == [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if hamming_distance(fingerprints[i], fingerprints[j]) <= max_distance
    ]


def test_gray_index_stores_each_bit_once_per_root_to_leaf_path():
    codes = np.array([rank ^ rank >> 1 for rank in range(64)], np.uint64)
    assert gray_index.compute_gray_rank(codes).tolist() == list(range(64))
    levels = gray_index.GrayIndex(codes[::-1]).levels
    assert [set(np.bitwise_count(masks)) for masks, _ in levels] == [
        {58},
        {2},
        {2},
        {2},
    ]


def test_splitting_skewed_buckets_limits_size_and_preserves_components(spark):
    fingerprints = make_clustered_hashes(1, 500, 1)
    df = create_summary_df(
        spark,
        [(fingerprint, 0) for fingerprint in fingerprints * 2],
        "fingerprint long, mask long",
    )
    assert (
        max(to_multiset(simhash._assign_buckets(df, [0], 2, 40), "bucket").values())
        <= 40
    )
    expected = {
        pair: 1
        for pair in reference_roots(fingerprints, 2).items()
        if pair[0] != pair[1]
    }
    assert (
        to_multiset(simhash.find_fingerprint_components(df, 2, bucket_size=40), "*")
        == expected
    )


def test_connected_components_handles_long_chains_and_stars_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain_nodes = random.Random(2).sample(range(150), 150)
    star_edges = [(9000, leaf) for leaf in range(1000, 1200)]
    edges = [*pairwise(chain_nodes), *star_edges, *star_edges, (None, 3), (7000, 7000)]
    edges_df = create_summary_df(session, edges, "a long, b long").repartition(6)
    expected = [(node, 0) for node in range(1, 150)]
    expected += [(node, 1000) for node in (*range(1001, 1200), 9000)]
    assert to_multiset(connected_components(edges_df), "*") == Counter(expected)


def test_groups_edge_case_rows_and_keeps_one_document_per_group(spark):
    text = make_random_text(1, 3000)
    near_duplicates = [(300 + n, f"{text} {'more ' * n}") for n in range(6)]
    rows = [
        *make_edge_case_rows(5000),
        *near_duplicates,
        (299, text.upper().replace(" ", "\t\x0b")),
    ]
    df = documents(spark, rows, "key root fingerprint _salt")
    expected = reference_groups(rows)
    result = simhash.find_near_duplicate_groups(df).collect()
    assert (
        Counter(
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in result
        )
        == expected
    )
    assert {row.component_id for row in result if row.doc_id in (300, 301)} == {299}

    deduped_df = simhash.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    roots = reference_roots([fingerprint for _, fingerprint, _ in expected], 2)
    assert Counter(
        (roots[reference_fingerprint(row.text)], row.doc_id)
        for row in deduped_df.collect()
    ) == {
        (roots[fingerprint], component_id): 1
        for _, fingerprint, component_id in expected
    }


def test_empty_input_produces_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_job_matches_brute_force(spark, tiny_tables):
    groups = reference_groups(
        list(to_multiset(jobs.read_table(spark, tiny_tables), "doc_id", "text"))
    )
    expected = {
        (doc_id, f"{fingerprint:016x}", component_id): 1
        for doc_id, fingerprint, component_id in groups
    }
    assert to_multiset(jobs.simhash_groups(spark, tiny_tables), "*") == expected
