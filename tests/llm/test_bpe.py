"""Test that BPE encoding and decoding match the tokenizers library on arbitrary text."""

from __future__ import annotations

import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import bpe, jobs, tokenizing
from shelfcast.session import create_summary_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)

FRAGMENTS = [*" \n\t.,'sSΣé1\u0301\u00a0\u2028語", "ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[jobs.WORD_VOCABULARY, jobs.BYTE_VOCABULARY])
def definition(request) -> str:
    return tokenizing.read_tokenizer_definition(request.param)


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


def encode_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_and_decode_match_library_on_edge_cases(spark, definition, library):
    rows = [*make_edge_case_rows(), (200, make_random_text(200, 1500).replace(" ", ""))]
    encoded_df = documents(spark, rows, "ids").withColumn(
        "ids", bpe.encode("text", definition)
    )
    result = encoded_df.withColumn("decoded", bpe.decode("ids", definition)).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.ids == encode_reference(library, row.text)
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_chunk_caching_preserves_token_ids(definition, library, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    encoders = [
        tokenizing.build_library_encoder(definition),
        bpe.build_bpe_encoder(definition),
    ]
    text_strategy = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(
        "".join
    )

    @settings(max_examples=200, deadline=None)
    @given(st.lists(text_strategy, min_size=1, max_size=5))
    def assert_matches_reference(texts):
        for encode in encoders:
            assert encode(pa.array(texts)).to_pylist() == [
                encode_reference(library, text) for text in texts
            ]

    assert_matches_reference()


def test_cross_word_normalizer_disables_chunking():
    spec = json.loads(tokenizing.read_tokenizer_definition(jobs.BYTE_VOCABULARY))
    spec["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "one two"},
        "content": "three",
    }
    modified_definition = json.dumps(spec)
    expected = encode_reference(Tokenizer.from_str(modified_definition), "one two, one")
    assert bpe.build_bpe_encoder(modified_definition)(
        pa.array(["one two, one"])
    ).to_pylist() == [expected]


def test_out_of_order_merges_are_applied_sequentially():
    vocabulary = {"a": 0, "b": 1, "ab": 2, "aba": 3}
    merge_table = bpe.MergeTable(vocabulary, [["ab", "a"], ["a", "b"]])
    symbols, _ = merge_table.merge(np.array([0, 1, 0, 1]), np.zeros(4, int))
    assert symbols.tolist() == [3, 1]


def test_decode_skips_null_and_unknown_ids(spark, definition, library):
    rows = [(None,), ([],), ([500, None, -1, 10**8, 600],), ([162, 500],)]
    ids_df = create_summary_df(spark, rows, "ids array<int>").coalesce(1)
    expected = ["", "", library.decode([500, 600]), library.decode([162, 500])]
    assert [
        text for (text,) in ids_df.select(bpe.decode("ids", definition)).collect()
    ] == expected


def test_empty_input_returns_no_rows(spark, definition):
    assert documents(spark, []).select(bpe.encode("text", definition)).collect() == []


def test_rejects_non_bpe_models():
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.encode("text", json.dumps({"model": {"type": "Unigram"}}))


def test_round_trip_job_reports_full_document_digests(spark, tiny_tables):
    tokenizer = Tokenizer.from_str(
        tokenizing.read_tokenizer_definition(jobs.WORD_VOCABULARY)
    )
    expected = {}
    for doc_id, text in to_multiset(
        jobs.read_table(spark, tiny_tables), "doc_id", "text"
    ):
        ids = encode_reference(tokenizer, text)
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected[
            doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts)
        ] = 1
    assert to_multiset(jobs.bpe_round_trip(spark, tiny_tables), "*") == expected
