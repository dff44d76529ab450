"""Test token file round trips, Zstandard seekable format compliance and corruption detection."""

from __future__ import annotations

import shutil
import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from shelfcast.llm import jobs
from shelfcast.llm.seekable import CorruptTokenFile, TokenFileReader, TokenFileWriter
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.tokenizing import read_tokenizer_definition
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer_definition(jobs.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def packed_ids(definition):
    tokenizer = Tokenizer.from_str(definition)

    def encode_and_pack(text: str | None, eos_token_id: int = 2) -> bytes:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*token_ids, eos_token_id], "<u4").tobytes()

    return encode_and_pack


def make_small_token_file() -> bytes:
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, id_bytes=2, level=3)
    writer.append(7, np.array([1, 2, 3]))
    writer.append(9, np.array([50_000]))
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(
    spark, tmp_path, definition, packed_ids
):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "with space")
    df = documents(spark, rows, "digest origin start ids")
    manifest_df = write_token_files(df, output_dir, definition, 2, file_documents=2)
    assert max(row.n_documents for row in manifest_df.collect()) == 2

    result = read_token_files(spark, output_dir).collect()
    result.sort(key=lambda row: row.start)
    assert Counter((row.doc_id, row.ids) for row in result) == Counter(
        (doc_id, packed_ids(text)) for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in result] == [None, None, *non_null_ids]
    assert [row.start for row in result] == [
        0,
        *accumulate(row.n_tokens for row in result[:-1]),
    ]


def test_decompresses_only_requested_documents_from_committed_files(
    spark, tmp_path, definition, packed_ids
):
    rows = [(doc_id, make_random_text(doc_id, 30)) for doc_id in range(40)]
    manifest_df = write_token_files(
        documents(spark, rows), str(tmp_path), definition, 70_000
    )
    first_file = tmp_path / manifest_df.orderBy("start").first().file
    shutil.copy(first_file, tmp_path / "tokens-left-by-a-lost-executor.zst")
    # Simulate corruption by flipping one byte in the first document's frame.
    content = bytearray(first_file.read_bytes())
    content[40] ^= 0xFF
    first_file.write_bytes(content)

    selected_df = read_token_files(spark, str(tmp_path), [1, 33, 1, 999])
    expected = {(doc_id, packed_ids(rows[doc_id][1], 70_000)): 1 for doc_id in (1, 33)}
    assert to_multiset(selected_df, "doc_id", "ids") == expected
    with pytest.raises(PythonException, match="CorruptTokenFile"):
        read_token_files(spark, str(tmp_path), [0]).collect()


def test_empty_corpus_round_trips_and_cannot_be_overwritten(
    spark, tmp_path, definition
):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), definition, 2).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), str(tmp_path), definition, 2)


def test_file_is_valid_zstandard_with_trailing_seek_table():
    content = make_small_token_file()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert decompressed == struct.pack("<4H", 1, 2, 3, 50_000)
    assert struct.unpack("<IBI", content[-9:]) == (3, 0x80, 0x8F92EAB1)
    magic, frame_size, compressed_size, decompressed_size, checksum = (
        struct.unpack_from("<5I", content, len(content) - 53)
    )
    assert (magic, frame_size, decompressed_size) == (0x184D2A5E, 45, 6)
    assert (
        checksum
        == xxhash.xxh64_intdigest(zstandard.decompress(content[:compressed_size]))
        % 2**32
    )


def test_corrupted_token_id_fails_checksum():
    content = make_small_token_file().replace(
        struct.pack("<3H", 1, 2, 3), struct.pack("<3H", 1, 9, 3)
    )
    reader = TokenFileReader(pa.BufferReader(content))
    assert reader.read(1).tolist() == [50_000]
    with pytest.raises(CorruptTokenFile, match="checksum"):
        reader.read(0)


@pytest.mark.parametrize("kept", [slice(0), slice(-1), slice(1, None)])
def test_rejects_truncated_file(kept):
    with pytest.raises(CorruptTokenFile):
        TokenFileReader(pa.BufferReader(make_small_token_file()[kept]))


def test_round_trip_job_reports_offsets_and_checksums(spark, tiny_tables, packed_ids):
    expected, offset = {}, 0
    for doc_id, text in sorted(
        to_multiset(jobs.read_table(spark, tiny_tables), "doc_id", "text")
    ):
        token_bytes = packed_ids(text)
        expected[doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes)] = 1
        offset += len(token_bytes) // 4
    assert to_multiset(jobs.token_file_round_trip(spark, tiny_tables), "*") == expected
