"""Test suffix arrays and substring deduplication against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import frames, jobs, repeats
from shelfcast.llm.anchors import split_passages, find_short_word_spans
from shelfcast.llm.arrays import flatten_to_bytes, rebatch_by_key
from shelfcast.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    make_random_text,
)

REPETITIVE_FRAGMENTS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"]), max_size=80
)


def find_repeats_brute_force(
    texts: list[bytes], min_length: int
) -> dict[bytes, list[tuple[int, int]]]:
    window_counts = Counter(
        text[pos : pos + min_length] for text in texts for pos in range(len(text))
    )
    spans = {}
    for text in texts:
        covered = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if window_counts[text[pos : pos + min_length]] > 1:
                covered[pos : pos + min_length] = b"x" * min_length
        spans[text] = [run.span() for run in re.finditer(b"x+", covered)]
    return spans


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def assert_matches_reference(spark, rows: list, min_length: int, **options) -> None:
    df = documents(spark, rows, "key start end anchor repeats _salt")
    marked_df = repeats.mark_repeats(df, min_length, **options)
    result = marked_df.withColumn(
        "kept", repeats.remove_repeated_bytes("text")
    ).collect()
    expected = find_repeats_brute_force(
        [(text or "").encode() for _, text in rows], min_length
    )
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        text = (row.text or "").encode()
        assert list(map(tuple, row.repeats)) == expected[text]
        assert (row.kept, row.key) == (remove_spans(text, expected[text]), "clash")


@settings(max_examples=300, deadline=None)
@given(REPETITIVE_FRAGMENTS.map(b"".join).filter(len) | st.binary(min_size=1))
def test_suffix_array_and_lcp_match_naive_sort(text):
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    suffixes = [b"", *(text[pos:] for pos in suffix_array)]
    expected = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert (
        compute_permuted_lcp(symbols, suffix_array)[1][suffix_array].tolist()
        == expected
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(REPETITIVE_FRAGMENTS.map(b"".join), min_size=1, max_size=4),
    st.integers(1, 9),
    st.data(),
)
def test_each_window_is_in_one_passage_and_equal_windows_share_an_anchor(
    texts, window_size, data
):
    flat_bytes, offsets = flatten_to_bytes(pa.array(texts))
    passages = split_passages(
        flat_bytes, offsets, window_size, data.draw(st.integers(1, window_size))
    )
    anchors, positions = {}, []
    for text_idx, start, length, anchor, may_repeat in zip(*passages, strict=True):
        starts = range(start, start + length - window_size + 1)
        windows = {flat_bytes[pos : pos + window_size].tobytes() for pos in starts}
        assert may_repeat or len(windows) == len(starts)
        assert {anchors.setdefault(content, anchor) for content in windows} == {anchor}
        positions += [(text_idx, pos - offsets[text_idx]) for pos in starts]
    assert positions == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - window_size + 1)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aé \n\x1c"), min_size=1), st.integers(1, 4), st.integers(1, 12)
)
def test_short_word_spans_match_brute_force(texts, word_count, byte_limit):
    texts, expected = [text.encode() for text in texts], []
    flat_bytes, offsets = flatten_to_bytes(pa.array(texts))
    for text_idx, text in enumerate(texts):
        spans = [word.span() for word in re.finditer(rb"\S+", text)]
        covered = bytearray(len(text))
        for (start, _), (_, end) in zip(spans, spans[word_count - 1 :]):
            if end - start < byte_limit:
                covered[start:end] = b"x" * (end - start)
        runs = re.finditer(b"x+", covered)
        expected += [(text_idx, *(offsets[text_idx] + run.span())) for run in runs]
    assert (
        list(zip(*find_short_word_spans(flat_bytes, offsets, word_count, byte_limit)))
        == expected
    )


@given(st.lists(st.lists(st.booleans(), max_size=4), max_size=6), st.integers(1, 6))
def test_rebatch_by_key_does_not_split_groups(key_increments, min_rows):
    keys = np.cumsum(
        [increment for batch in key_increments for increment in batch], dtype=np.int64
    )
    chunks = np.split(
        keys, np.cumsum([len(batch) for batch in key_increments], dtype=np.int64)
    )
    rebatched = rebatch_by_key(
        [pa.record_batch({"key": chunk}) for chunk in chunks], "key", min_rows
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatched]
    assert sum(rebatched, []) == keys.tolist()
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
    assert all(len(batch) >= min_rows for batch in rebatched[:-1])


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark):
    passage = make_random_text(1, 200)
    other_passage = make_random_text(2, 200)
    split_text = make_random_text(3, 200)
    rows = [
        (201, f"<{passage[:400]}>"),
        (202, f"[{passage[:400]}]{make_random_text(4, 50)}"),
        (203, f"<{other_passage[:399]}>"),
        (204, f"[{other_passage[:399]}]"),
        (205, split_text[:300]),
        (206, split_text[300:600]),
        (207, split_text[:600]),
        (208, "z" * 401),
        (209, "y" * 400),
        (210, "é語" * 3000),
        (
            211,
            f"{make_random_text(5, 80)}|{make_random_text(6, 80)}|{make_random_text(5, 80)}",
        ),
        (212, make_random_text(100, 30_000)[65_000:66_000]),
    ]
    assert_matches_reference(spark, [*make_edge_case_rows(), *rows], 400)


def test_skewed_anchors_are_resplit_to_fit_shard_size_limit(spark, monkeypatch):
    max_shard_sizes = []
    original_search = repeats._search_shards

    def spy_search(passages_df, window, shard_bytes):
        bytes_by_anchor = Counter()
        for row in passages_df.collect():
            bytes_by_anchor[row.anchor] += len(row.text)
        max_shard_sizes.append(max(bytes_by_anchor.values(), default=0))
        return original_search(passages_df, window, shard_bytes)

    monkeypatch.setattr(repeats, "_search_shards", spy_search)
    rng = random.Random(7)
    shared_text = make_random_text(7, 20)
    rows = [
        (
            n,
            make_random_text(n, 8)
            + shared_text[: rng.choice([30, 38, 70])]
            + make_random_text(n + 900, 8, "ab"),
        )
        for n in range(300)
    ]
    assert_matches_reference(
        spark, [*rows, *[(None, rows[0][1])] * 150], 40, shard_bytes=300
    )
    assert len(max_shard_sizes) == 3 and max(max_shard_sizes) <= 300


@settings(max_examples=300, deadline=None)
@given(
    st.lists(REPETITIVE_FRAGMENTS.map(b"".join), min_size=1, max_size=5),
    st.integers(1, 12),
)
def test_shard_repeats_match_brute_force(texts, window_size):
    covered = [bytearray(len(text)) for text in texts]
    for text, start, end in zip(
        *repeats._find_shard_repeats(pa.array(texts), window_size), strict=True
    ):
        covered[text][start:end] = b"x" * (end - start)
    expected = find_repeats_brute_force(texts, window_size)
    for text, mask in zip(texts, covered, strict=True):
        assert [run.span() for run in re.finditer(b"x+", mask)] == expected[text]


def test_frequent_phrase_does_not_inflate_suffix_sort_input(monkeypatch):
    input_sizes = []
    original_search = repeats.repeated_ranges
    monkeypatch.setattr(
        repeats,
        "repeated_ranges",
        lambda *args: input_sizes.append(len(args[0])) or original_search(*args),
    )
    shared_text = make_random_text(1, 100)[:260]
    texts = [f"{n:04}|{shared_text}|".encode() for n in range(1000)]
    text_indices, _, _ = repeats._find_shard_repeats(pa.array(texts), 250)
    assert set(text_indices) == set(range(1000))
    assert 0 < sum(input_sizes) < sum(map(len, texts)) / 5


def test_marks_large_duplicate_group_without_joining_on_digest(spark):
    duplicate_text = make_random_text(1, 20)
    unique_text = make_random_text(2, 20)
    marked_df = repeats.mark_repeats(
        documents(spark, list(enumerate([unique_text, *[duplicate_text] * 500]))), 40
    )
    assert not re.search(r"Join \[digest", get_physical_plan(marked_df))
    repeat_counts = to_multiset(marked_df.selectExpr("text", "size(repeats)"), "*")
    assert repeat_counts == {(duplicate_text, 1): 500, (unique_text, 0): 1}


def test_finds_passages_with_shared_anchor_without_join(spark, monkeypatch):
    def spy_store(df, name):
        plans[name] = get_physical_plan(df)
        return frames.store_and_release(df, name)

    plans = {}
    duplicate_text = make_random_text(1, 20)
    unique_text = make_random_text(2, 20)
    periodic_text = "abc" * 20
    monkeypatch.setattr(repeats, "store_and_release", spy_store)
    docs_df = documents(
        spark, list(enumerate([unique_text, periodic_text, *[duplicate_text] * 500]))
    )
    repeat_counts = to_multiset(
        repeats.mark_repeats(docs_df, 40).selectExpr("text", "size(repeats)"), "*"
    )
    assert repeat_counts == {
        (duplicate_text, 1): 500,
        (periodic_text, 1): 1,
        (unique_text, 0): 1,
    }
    assert "Join" not in plans["shared"]


@pytest.mark.parametrize("salts", [1, 2, 4096])
def test_finds_all_duplicates_regardless_of_salt_count(spark, monkeypatch, salts):
    monkeypatch.setattr(frames, "SALTS", salts)
    texts = [str(n) for n in range(40) for _ in range(n % 4)]
    duplicates_df = frames.filter_duplicate_keys(
        documents(spark, list(enumerate(texts))), ["text"], ["doc_id"]
    )
    assert to_multiset(duplicates_df, "*") == Counter(
        row for row in enumerate(texts) if texts.count(row[1]) > 1
    )


def test_removing_repeats_leaves_no_partial_utf8_characters(spark):
    marked_df = repeats.mark_repeats(
        documents(spark, [(1, "1¢ shared é1"), (2, "2â shared è2")]), 6
    )
    assert to_multiset(marked_df, repeats.remove_repeated_text("text")) == {
        ("11",): 1,
        ("22",): 1,
    }


def test_mark_repeats_handles_empty_input_and_rejects_zero_length(spark):
    assert repeats.mark_repeats(documents(spark, []), 400).collect() == []
    with pytest.raises(ValueError, match="positive"):
        repeats.mark_repeats(documents(spark, []), 0)


def test_suffix_array_dedup_job_matches_brute_force(spark, tiny_tables):
    texts = {
        doc_id: text.encode()
        for doc_id, text in to_multiset(
            jobs.read_table(spark, tiny_tables), "doc_id", "text"
        )
    }
    spans = find_repeats_brute_force(list(texts.values()), 400)
    expected = {}
    for doc_id, text in texts.items():
        deduped_text = remove_spans(text, spans[text])
        stats = len(text), len(text) - len(deduped_text), len(spans[text])
        expected[doc_id, *stats, sha256(deduped_text).hexdigest()] = 1
    assert to_multiset(jobs.suffix_array_dedup(spark, tiny_tables), "*") == expected
