"""Byte-pair encoding and decoding, with the merges of many words done together in NumPy.

Both directions are column functions: they need no shuffle and leave all other columns alone, so
repeated rows, clashing names and empty tables need no care.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    find_run_offsets,
)
from shelfcast.llm.frames import map_texts
from shelfcast.llm.tokenizing import ChunkedEncoder

_NO_MERGE = np.iinfo(np.int32).max
_IDS_PER_BATCH = 1 << 19


def build_byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    spare = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(spare)
        for char in map(chr, range(256))
    ]


def _check_supported(definition: str) -> None:
    spec = json.loads(definition)
    model = spec["model"]
    added = spec.get("added_tokens", [])
    suffix = model.get("end_of_word_suffix") or ""
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("lstrip", "rstrip", "single_word", "normalized")
    if (
        model.get("type") != "BPE"
        or "ByteLevel" not in json.dumps(spec.get("pre_tokenizer"))
        or (spec.get("decoder") or {}).get("type") not in (None, "ByteLevel")
        or any(model.get(option) for option in options)
        or any(token[option] for token in added for option in token_options)
        or any(
            char + end not in model["vocab"]
            for char in build_byte_alphabet()
            for end in ("", suffix)
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, with or without word ends, is supported"
        )


class MergeTable:
    """A vocabulary's merges, as sorted pair keys with their ranks."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        triples = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, self._merged = np.array(triples, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        ranks = np.arange(len(triples))
        order = np.lexsort((-ranks, keys))
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        made_at = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(made_at, self._merged, ranks)
        # Trained merges use only earlier symbols. A merge then never makes a pair of lower rank,
        # and all of a word's pairs of one rank can merge in the same round.
        self._in_trained_order = bool(
            (np.maximum(made_at[left], made_at[right]) < ranks).all()
        )

    def _rank_pairs(
        self, symbols: np.ndarray, words: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """The rank of the pair that starts at each position of ``at``, by binary search."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at].astype(np.int64) << 32 | symbols[after]
        found = self._keys.searchsorted(keys)
        mergeable = (
            (self._keys[found] == keys) & (words[at] == words[after]) & (at < after)
        )
        return np.where(mergeable, self._ranks[found], _NO_MERGE)

    def _without_overlaps(self, at: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Every other one of pairs that overlap, as in "aaaa"; or else each word's leftmost."""
        if not self._in_trained_order:
            return at[find_run_offsets(words[at])[:-1]]
        return at[
            concat_ranges(0, np.diff(find_run_offsets(at - np.arange(len(at))))) % 2
            == 0
        ]

    def merge(
        self, symbols: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge flat ``symbols``, whose ascending word numbers are ``words``; return both anew.

        Each round merges the lowest-ranked pair of every word. Finished words leave the array,
        and only the pairs beside a merge are looked up again.
        """
        finished = [(symbols[:0], words[:0])]
        ranks = self._rank_pairs(symbols, words, np.arange(len(symbols)))
        while len(symbols):
            edges = find_run_offsets(words)
            lowest = np.repeat(np.minimum.reduceat(ranks, edges[:-1]), np.diff(edges))
            stays = lowest != _NO_MERGE
            finished.append((symbols[~stays], words[~stays]))
            at = self._without_overlaps(
                np.flatnonzero(stays & (ranks == lowest)), words
            )
            symbols[at], ranks[at], stays[at + 1] = self._merged[ranks[at]], -1, False
            symbols = symbols[stays]
            words = words[stays]
            ranks = ranks[stays]
            made = np.flatnonzero(ranks < 0)
            beside = np.concatenate([made, made[made > 0] - 1])
            ranks[beside] = self._rank_pairs(symbols, words, beside)
        symbols, words = map(np.concatenate, zip(*finished, strict=True))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]


class _Encoder:
    """Turns strings into ids. The file's own normalizer and splitter say what the words are."""

    def __init__(self, spec: dict) -> None:
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self._merges = MergeTable(vocabulary, spec["model"]["merges"])
        without_model = spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        steps = Tokenizer.from_str(json.dumps(without_model | {"added_tokens": []}))
        self._normalize = (
            steps.normalizer.normalize_str if spec.get("normalizer") else str
        )
        self._split = steps.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in spec.get("added_tokens", [])
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split
        self._inner_ids, self._final_ids = np.zeros((2, 512), np.int32)
        for char in build_byte_alphabet():
            self._inner_ids[ord(char)] = vocabulary[char]
            self._final_ids[ord(char)] = vocabulary[char + suffix]

    def __call__(self, chunks: list[str]) -> pa.ListArray:
        words, added_ids, word_offsets = [], {}, [0]
        for chunk in chunks:
            for part in self._around_added(chunk):
                if part in self._added:
                    # An added token is a word of one symbol, whose id is set below.
                    added_ids[len(words)] = self._added[part]
                    words.append("!")
                else:
                    words += [word for word, _ in self._split(self._normalize(part))]
            word_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        last = lengths.cumsum() - 1
        symbols = self._inner_ids[chars]
        symbols[last] = self._final_ids[chars[last]]
        symbols[last[list(added_ids)]] = list(added_ids.values())
        numbers = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ids, numbers = self._merges.merge(symbols, numbers)
        return pa.ListArray.from_arrays(
            numbers.searchsorted(word_offsets).astype(np.int32), ids
        )


class _Decoder:
    """Turns lists of ids into strings."""

    def __init__(self, spec: dict) -> None:
        tokens = {number: token for token, number in spec["model"]["vocab"].items()}
        tokens |= {
            token["id"]: token["content"] for token in spec.get("added_tokens", [])
        }
        byte_of = {char: byte for byte, char in enumerate(build_byte_alphabet())}
        pieces = [None] * (max(tokens) + 1)
        for number, token in tokens.items():
            as_bytes = spec.get("decoder") and all(char in byte_of for char in token)
            pieces[number] = (
                bytes(map(byte_of.get, token)) if as_bytes else token.encode()
            )
        self._pieces = pa.array(pieces, pa.binary())
        self._known = np.append(
            self._pieces.is_valid().to_numpy(zero_copy_only=False), False
        )
        self._separator = b"" if spec.get("decoder") else b" "

    def __call__(self, lists: pa.ListArray) -> Iterator[pa.Array]:
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        for part in iter_batch_slices(lengths, _IDS_PER_BATCH):
            ids = lists[part].flatten().fill_null(-1).to_numpy()
            known = self._known[ids.clip(-1, len(self._pieces))]
            offsets = lengths_to_offsets(known)[
                lengths_to_offsets(lengths[part])
            ].astype(np.int32)
            pieces = pa.ListArray.from_arrays(offsets, self._pieces.take(ids[known]))
            joined = pc.binary_join(pieces, self._separator).to_pylist()
            yield pa.array(
                [text.decode(errors="replace") for text in joined], pa.string()
            )


def build_bpe_encoder(definition: str) -> ChunkedEncoder:
    """The function that a task uses to encode an Arrow array of texts."""
    spec = json.loads(definition)
    return ChunkedEncoder(spec, _Encoder(spec))


def encode(text: Column | str, definition: str) -> Column:
    """A whole text's ids, as the tokenizers library gives them without special tokens added.

    ``definition`` is the JSON of a byte-level BPE tokenizer; its truncation and padding are not
    used. A special token that stands in the text gets its id. Null and empty texts have no ids.
    """
    _check_supported(definition)
    return map_texts(text, lambda: build_bpe_encoder(definition), "array<int>")


def decode(ids: Column | str, definition: str) -> Column:
    """The text of a list of ids, special tokens included.

    A tokenizer without a decoder gives its tokens joined by spaces. Null and unknown ids are
    skipped, broken UTF-8 becomes U+FFFD, and a null list gives the empty text.
    """
    _check_supported(definition)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = None
        for lists in batches:
            decoder = decoder or _Decoder(json.loads(definition))
            yield from decoder(lists)

    return arrow_udf(apply, "string")(ids)
