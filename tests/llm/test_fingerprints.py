"""Test paragraph diffs decoded from fingerprints against exact set differences."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import col

from shelfcast.llm.fingerprints import (
    DEFAULT_TABLE_WIDTH,
    compare_versions,
    fingerprint,
    diff_fingerprints,
)
from shelfcast.session import create_summary_df
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan


def hash_paragraphs(text: str | None) -> set[int]:
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(p.encode(), 42), signed=True)
        for p in paragraphs
    }


def make_numbered_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(4)
    version_pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *[("a\nb\na\n\n", " b\r\na")] * 2,
        (
            make_numbered_paragraphs(range(20_000)),
            make_numbered_paragraphs(range(2, 20_003)),
        ),
        (
            make_numbered_paragraphs(range(1500)),
            make_numbered_paragraphs(range(1000, 3000)),
        ),
        *[
            [make_numbered_paragraphs(rng.choices(range(n), k=n)) for _ in range(2)]
            for n in range(1, 120)
        ],
    ]
    old_text, new_text = col("old"), col("new")
    df = create_summary_df(spark, version_pairs, "old string, new string").repartition(
        3
    )
    df = df.selectExpr("*", "1 cell", "2 width", "3 digest").withColumns(
        {
            "of_old": fingerprint(old_text),
            "of_new": fingerprint(new_text),
            "found": compare_versions(old_text, new_text),
        }
    )
    return df.withColumn("from_stored", diff_fingerprints(col("of_old"), col("of_new")))


@pytest.fixture(scope="module")
def rows(compared):
    return compared.collect()


def test_decoded_diff_matches_exact_set_difference(rows):
    for row in rows:
        old = hash_paragraphs(row.old)
        new = hash_paragraphs(row.new)
        assert (row.found.removed, row.found.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.found.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )


def test_table_width_scales_with_diff_size_not_text_size(rows):
    widths = {len(hash_paragraphs(row.old)): row.found.width for row in rows}
    assert widths[20_000] == DEFAULT_TABLE_WIDTH and widths[1500] >= 1024
    assert max(len(row.of_old) for row in rows) < 2000


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(rows):
    for row in rows:
        assert (row.of_old == row.of_new) == (
            hash_paragraphs(row.old) == hash_paragraphs(row.new)
        )
        assert row.from_stored == (
            row.found[:2] if row.found.width == DEFAULT_TABLE_WIDTH else None
        )


def test_uses_no_python_udfs_and_handles_empty_input(compared):
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(compared))
    assert compared.where("old = 'absent'").collect() == []
