"""Test that sequence packing is lossless and efficient, and check its bounds by exhaustive search."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import jobs
from shelfcast.llm.bins import best_fit_decreasing, compute_bin_lower_bound
from shelfcast.llm.packing import (
    assemble_sequences,
    get_partition_bounds,
    tokenize_and_split,
    pack_pieces,
)
from shelfcast.llm.tokenizing import read_tokenizer_definition
from shelfcast.session import create_summary_df
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows

PIECE_SCHEMA = "doc_id long, piece int, length long"


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidate_loads = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(
        min_bin_count(rest, capacity, candidate) for candidate in candidate_loads
    )


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    """Assert that pieces are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None)
@given(st.data(), st.integers(1, 30))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    )
    loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    assert loads.max() <= capacity
    lower_bound = compute_bin_lower_bound(lengths, capacity)
    assert (
        lengths.sum() / capacity
        <= lower_bound
        <= min_bin_count(list(lengths), capacity)
        <= len(loads)
    )


def test_best_fit_assigns_item_to_fullest_feasible_bin():
    assert best_fit_decreasing(np.array([1, 12, 10, 9]), 20).tolist() == [1, 0, 1, 1]


@pytest.mark.parametrize(
    ("lengths", "bound"), [([34] * 30, 15), ([70] * 10 + [31] * 9, 13)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert (
        sum(lengths) / 100 + 2
        < compute_bin_lower_bound(np.array(lengths), 100)
        == bound
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    definition = read_tokenizer_definition(jobs.WORD_VOCABULARY)
    rows = make_edge_case_rows(long_words=3000)
    tokenizer = Tokenizer.from_str(definition)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, *ids[start : start + 64]) for start in range(0, len(ids), 64)
        )

    pieces_df = tokenize_and_split(
        documents(spark, rows, "piece length ids"), definition, 0, 64
    )
    conflicting_df = pieces_df.withColumns(
        {name: pieces_df.piece for name in ("offset", "tie", "_row")}
    )
    packed_df = pack_pieces(conflicting_df, 64)
    validate_and_count_sequences(packed_df.collect(), 64)
    assert packed_df.filter("start != 64 * piece or tie != piece").isEmpty()
    actual = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual.update(
            (doc_id, *ids) for doc_id, ids in zip(sequence.doc_ids, parts, strict=True)
        )
    assert actual == expected


def test_exchange_rounds_reduce_sequence_count_and_preserve_optimal_partitions(spark):
    rng = random.Random(1)
    pieces_df = create_summary_df(
        spark, [(n, 0, rng.randint(18, 55)) for n in range(1500)], PIECE_SCHEMA
    )
    baseline_rows = pack_pieces(
        pieces_df, 100, partition_pieces=30, exchange_rounds=0
    ).collect()
    exchanged_df = pack_pieces(pieces_df.repartition(5), 100, partition_pieces=30)
    rows = exchanged_df.collect()

    assert sorted(row.doc_id for row in rows) == list(range(1500))
    assert validate_and_count_sequences(rows, 100) < validate_and_count_sequences(
        baseline_rows, 100
    )
    optimal_rows = {
        row for row in baseline_rows if row.partition_sequences == row.partition_bound
    }
    assert optimal_rows and optimal_rows <= set(rows)
    for partition, num_sequences, lower_bound in get_partition_bounds(
        exchanged_df
    ).collect():
        partition_rows = [row for row in rows if row.partition == partition]
        assert (
            lower_bound
            <= num_sequences
            == validate_and_count_sequences(partition_rows, 100)
        )


def test_duplicate_rows_are_distributed_across_partitions(spark):
    pieces_df = create_summary_df(spark, [(None, 0, 10)] * 2000, PIECE_SCHEMA)
    rows = pack_pieces(pieces_df, 100, partition_pieces=200).collect()
    assert len(rows) == 2000
    assert max(Counter(row.partition for row in rows).values()) < 500


def test_empty_input_produces_no_sequences(spark):
    assert pack_pieces(jobs.training_pieces(documents(spark, [])), 100).collect() == []


def test_rejects_invalid_piece_lengths(spark):
    pieces_df = create_summary_df(
        spark, [(1, 0, None), (2, 0, 0), (3, 0, 101), (4, 0, 100)], PIECE_SCHEMA
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces_df, 100)


def test_packing_job_is_near_optimal_on_sample_corpus(spark, tables):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(jobs.WORD_VOCABULARY))
    expected = set()
    for doc_id, text in to_multiset(jobs.read_table(spark, tables), "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.add(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    rows = jobs.best_fit_packing(spark, tables).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )
