"""Tokenizer loading and cached encoding that tokenizes each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.arrays import to_binary_array, flatten_to_bytes, lengths_to_offsets
from shelfcast.llm.frames import iter_text_slices

ID_LISTS = pa.list_(pa.int32())
CACHE_BYTES = 32 << 20
_CALL_BYTES = 256 << 10

# Split pattern for end-of-word vocabularies: contractions, letters, single digits or symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer steps that never operate across a chunk boundary from ``find_chunk_offsets``.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPING = {"type": "ByteLevel", "add_prefix_space": False}


def read_tokenizer_definition(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``directory``, which defaults to TOKENIZER_DIR.

    Operators ship the definition with their tasks, so executors do not need a copy of the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def _matches_any_config(step: dict, configs: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in config.items())
        for config in configs
    )


def supports_chunked_encoding(spec: dict) -> bool:
    """Return whether encoding chunk by chunk is known to match encoding the whole text."""
    normalizer = spec.get("normalizer")
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(_matches_any_config(step, _LOCAL_NORMALIZERS) for step in normalizers)
        and _matches_any_config(first_step, _WORD_SPLITTERS)
        and all(_matches_any_config(step, (_BYTE_MAPPING,)) for step in remaining_steps)
        and not spec["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in spec.get("added_tokens", [])
        )
    )


def find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets splitting UTF-8 texts before whitespace and between a letter and , or ."""
    is_visible_end = (data > 0x20) & (data < 0x7F)
    # No whitespace character starts with one of these lead bytes.
    is_visible_end[1:] |= ((data >= 0xC3) & (data <= 0xDF))[:-1]
    is_visible_end[2:] |= ((data == 0xE0) | (data >= 0xE4) & (data <= 0xEF))[:-2]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible_end[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkedEncoder:
    """Encodes texts chunk by chunk, caching token ids per chunk up to ``CACHE_BYTES``.

    If splitting could change the tokenizer's output, each text is treated as a single chunk.
    """

    def __init__(
        self, spec: dict, encode_chunks: Callable[[list[str]], pa.ListArray]
    ) -> None:
        self._cuts_words = supports_chunked_encoding(spec)
        self._encode_chunks = encode_chunks
        self._forget()

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], ID_LISTS
        )

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[hits]] = hits
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        encoded = [
            self._encode_chunks(
                [chunk.decode(errors="replace") for chunk in misses[batch].to_pylist()]
            )
            for batch in iter_text_slices(misses, _CALL_BYTES)
        ]
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_to_bytes(texts)
        chunk_offsets = (
            find_chunk_offsets(data, text_offsets)
            if self._cuts_words
            else np.unique(text_offsets)
        )
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        first_chunk_indices = chunk_offsets.searchsorted(text_offsets)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_chunk_indices), ids.values
        )


def build_library_encoder(definition: str) -> ChunkedEncoder:
    """Build a ``tokenizers`` encoder that does not add special tokens, truncate or pad."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        encode = tokenizer.encode
        return pa.array(
            [encode(chunk, add_special_tokens=False).ids for chunk in chunks], ID_LISTS
        )

    return ChunkedEncoder(json.loads(definition), encode_chunks)


def broadcast_encoder(
    spark: SparkSession, definition: str
) -> Callable[[pa.Array], pa.ListArray]:
    """Return an encode function that calls ``build_library_encoder`` once per worker and job.

    A Python worker reuses its copy of a broadcast value across tasks. The encoder is stored in
    that copy, so words cached by one task are available to the next.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> pa.ListArray:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = build_library_encoder(
                broadcast.value["definition"]
            )
        return broadcast.value["encoder"](texts)

    return encode


def append_end_id(ids: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text and return flat little-endian uint32 ids with offsets."""
    offsets = ids.offsets.to_numpy()
    terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype("<u4")
    return terminated_ids, lengths_to_offsets(np.diff(offsets) + 1)
