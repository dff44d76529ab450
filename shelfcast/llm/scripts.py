"""Split texts into single-script words, and words into hashed character n-grams."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

# Inclusive code point ranges of each script's Unicode blocks.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x36F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xFB00, 0xFB06)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFC),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script id 0 marks non-word characters, and id 1 covers the letters of all unlisted scripts.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2

NGRAM_BITS = 16
MAX_NGRAM_LENGTH = 4
# Sentinel bucket for n-grams that would extend past the end of their word.
NO_NGRAM = 1 << NGRAM_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Each word indexes a distinct spelling."""

    text: np.ndarray
    start: np.ndarray
    spelling: np.ndarray
    spelling_chars: np.ndarray
    spelling_lengths: np.ndarray
    spelling_scripts: np.ndarray
    visible_per_text: np.ndarray


class WordSplitter:
    """Split texts into words: single-script runs of letters and marks with at least one letter."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        chars = code_points.view("<U1")
        self._is_letter = np.strings.isalpha(chars)
        self._is_space = np.strings.isspace(chars)
        self._scripts = np.ones(len(code_points), np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=2):
            for first, last in blocks:
                self._scripts[first : last + 1] = script_id
        is_word_char = self._is_letter.copy()
        for code_point in np.flatnonzero(~is_word_char & (self._scripts > 1)).tolist():
            is_word_char[code_point] = unicodedata.category(chr(code_point)).startswith(
                "M"
            )
        self._scripts[~is_word_char] = 0
        self._lower = code_points.copy()
        for code_point in np.flatnonzero(np.strings.isupper(chars)).tolist():
            self._lower[code_point] = ord(chr(code_point).lower()[0])

    def __call__(self, texts: pa.Array) -> Words:
        decoded = [text.decode(errors="replace") + "\n" for text in texts.to_pylist()]
        text_offsets = lengths_to_offsets([len(text) for text in decoded])
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        scripts = self._scripts[code_points]
        run_offsets = find_run_offsets(scripts)
        word_runs = np.flatnonzero(
            np.logical_or.reduceat(self._is_letter[code_points], run_offsets[:-1])
        )
        spellings = (
            to_binary_array(code_points, run_offsets)
            .take(word_runs)
            .dictionary_encode()
        )
        data, offsets = flatten_to_bytes(spellings.dictionary)
        chars, offsets = data.view("<u4"), offsets // 4
        starts = run_offsets[word_runs]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(starts.searchsorted(text_offsets))
        )
        space_counts = np.diff(
            np.flatnonzero(self._is_space[code_points]).searchsorted(text_offsets)
        )
        return Words(
            text=text_indices,
            start=starts - text_offsets[text_indices],
            spelling=spellings.indices.to_numpy(),
            spelling_chars=self._lower[chars],
            spelling_lengths=np.diff(offsets),
            spelling_scripts=self._scripts[chars[offsets[:-1]]],
            visible_per_text=np.diff(text_offsets) - space_counts,
        )


def iter_ngram_buckets(words: Words) -> Iterator[np.ndarray]:
    """For each n, yield the n-gram hash bucket at every position of the space-padded spellings."""
    offsets = lengths_to_offsets(words.spelling_lengths + 2)
    padded = np.full(offsets[-1] + MAX_NGRAM_LENGTH, ord(" "), np.uint64)
    padded[concat_ranges(offsets[:-1] + 1, words.spelling_lengths)] = (
        words.spelling_chars
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + padded[shift:][: len(hashes)]) * _HASH_MULTIPLIER
        buckets = (hashes >> (64 - NGRAM_BITS)).view(np.int64)
        for i in range(shift):
            buckets[offsets[1:] - 1 - i] = NO_NGRAM
        yield buckets
