"""Span-level language identification.

A word's script restricts its candidates to the languages seen in that script during training. A
character n-gram naive Bayes model scores the word for each candidate, and Viterbi decoding with a
language-switch penalty labels the spans. Prediction is a column function and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, xxhash64

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.frames import map_texts, encode_utf8, iter_text_slices
from shelfcast.llm.scripts import (
    MAX_NGRAM_LENGTH,
    NO_NGRAM,
    SCRIPT_COUNT,
    Words,
    WordSplitter,
    iter_ngram_buckets,
)
from shelfcast.llm.viterbi import decode_best_spans

UNDETERMINED = "und"
# Caps the model size at 32 MB, since it is sent to every executor.
MAX_LANGUAGES = 256

_SPAN_TYPE = "struct<start: long, end: long, lang: string>"
_RESULT_SCHEMA = (
    f"lang string, score double, coverage double, spans array<{_SPAN_TYPE}>"
)
_ASSESSMENT_SCHEMA = "score double, coverage double, fit double"
_NUM_FEATURES = NO_NGRAM + SCRIPT_COUNT
_UNITS_PER_NAT = 64
_EXCLUDED_SCORE = -(1 << 24)
_UNSEEN_FREQUENCY = 1e-6
_MIN_SCRIPT_SHARE = 0.01
# Scoring batch size per task, measured as bytes of text times the number of languages.
_SCORES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by n-gram bucket and language, and the candidate languages for each script.

    ``usual_weights`` is the expected mean n-gram weight on unseen text in each language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    candidates: np.ndarray
    usual_weights: np.ndarray

    def likelihoods(self, words: Words) -> np.ndarray:
        """Return the sum of each spelling's n-gram weights for each language."""
        position_weights = sum(
            self.weights.take(buckets, axis=0) for buckets in iter_ngram_buckets(words)
        )
        starts = lengths_to_offsets(words.spelling_lengths + 2)[:-1]
        return np.add.reduceat(position_weights, starts, axis=0, dtype=np.int64)

    def spelling_scores(self, words: Words, likelihoods: np.ndarray) -> np.ndarray:
        """Score each spelling per language, with the best at 0. Unknown scripts score all zeros."""
        scores = np.where(
            self.candidates[words.spelling_scripts], likelihoods, -(1 << 60)
        )
        return np.maximum(
            scores - scores.max(axis=1, keepdims=True), _EXCLUDED_SCORE
        ).astype(np.int32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts followed by per-script character counts for each batch and language."""
    splitter = None
    for batch in batches:
        splitter, labels = splitter or WordSplitter(), batch["label"].to_numpy()
        for label in np.unique(labels):
            texts, counts = batch["text"].filter(labels == label), np.zeros(
                _NUM_FEATURES
            )
            for words in (
                splitter(texts[text_slice]) for text_slice in iter_text_slices(texts)
            ):
                spelling_counts = np.bincount(words.spelling)
                lengths = words.spelling_lengths
                position_counts = np.repeat(spelling_counts, lengths + 2)
                for buckets in iter_ngram_buckets(words):
                    counts[:NO_NGRAM] += np.bincount(
                        buckets, position_counts, NO_NGRAM + 1
                    )[:-1]
                letter_counts = spelling_counts * lengths
                counts[NO_NGRAM:] += np.bincount(
                    words.spelling_scripts, letter_counts, SCRIPT_COUNT
                )
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": int(label) * _NUM_FEATURES + feature_ids,
                    "uses": counts[feature_ids].astype(np.int64),
                }
            )


def _quantize_log_frequency(frequency: np.ndarray | float) -> np.ndarray:
    nats = np.log(frequency + _UNSEEN_FREQUENCY)
    # N-grams of different lengths cover the same letters, so average their contributions.
    return np.rint(nats * _UNITS_PER_NAT / MAX_NGRAM_LENGTH).astype(np.int16)


def _build_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    ngram_counts = counts[:, :NO_NGRAM].T
    script_counts = counts[:, NO_NGRAM:].T
    totals = np.maximum(ngram_counts.sum(axis=0), 1)
    weights = _quantize_log_frequency(ngram_counts / totals)
    # Use leave-one-out counts to estimate the mean n-gram weight on unseen text.
    expected_weights = (
        ngram_counts * _quantize_log_frequency(np.maximum(ngram_counts - 1, 0) / totals)
    ).sum(axis=0) / totals
    candidates = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    weights = np.ascontiguousarray(np.pad(weights, ((0, 1), (0, 0))))
    return LanguageModel(tuple(languages), weights, candidates, expected_weights)


def fit_language_model(
    labelled_df: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    documents_per_language: int = 10_000,
) -> LanguageModel:
    """Fit a model on labelled rows, sampling up to about ``documents_per_language`` per language.

    Sampling uses a hash of the text, so the model is independent of row order and partitioning.
    Null and empty texts contribute nothing, and rows are not deduplicated. If no row has a label,
    the model has a single language, "und", which is a candidate for every script.
    """
    training_df = labelled_df.select(
        col(label_column).cast("string").alias("label"),
        encode_utf8(text_column).alias("text"),
    ).dropna(subset="label")
    label_counts = dict(
        training_df.groupBy("label").count().orderBy("label").take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} different values"
        )
    if not label_counts:
        return _build_model([UNDETERMINED], np.ones((1, _NUM_FEATURES)))

    label_index = (array_position(lit(list(label_counts)), col("label")) - 1).cast(
        "int"
    )
    sample_bucket = pmod(
        xxhash64("text"), get(lit(list(label_counts.values())), label_index)
    )
    sample_df = training_df.filter(sample_bucket < documents_per_language).withColumn(
        "label", label_index
    )
    partial_counts_df = sample_df.mapInArrow(_count_features, "cell long, uses long")
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(len(label_counts) * _NUM_FEATURES)
    counts[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return _build_model(
        list(label_counts), counts.reshape(len(label_counts), _NUM_FEATURES)
    )


def _quantize_penalty(switch_penalty: float) -> int:
    penalty = round(switch_penalty * _UNITS_PER_NAT)
    if not 0 < penalty < -_EXCLUDED_SCORE // 2:
        raise ValueError("switch_penalty must be positive and below 100,000")
    return penalty


def _decode_language_spans(
    words: Words, likelihoods: np.ndarray, model: LanguageModel, penalty: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's first word and label, and known-script letter counts by text and language."""
    penalties = np.where(np.diff(words.text, prepend=-1), 0, penalty).astype(np.int32)
    scores = model.spelling_scores(words, likelihoods)
    first_words, labels = decode_best_spans(
        scores.take(words.spelling, axis=0), penalties
    )

    known_lengths = (
        words.spelling_lengths * model.candidates.any(axis=1)[words.spelling_scripts]
    )
    letter_counts = np.zeros(
        (len(words.visible_per_text), len(model.languages)), np.int64
    )
    letters_per_span = np.add.reduceat(known_lengths[words.spelling], first_words)
    np.add.at(letter_counts, (words.text[first_words], labels), letters_per_span)
    return first_words, labels, letter_counts


def _label_texts(words: Words, model: LanguageModel, penalty: int) -> pa.Array:
    n_texts = len(words.visible_per_text)
    languages = pa.array([*model.languages, UNDETERMINED])
    first_words, labels, letter_counts = _decode_language_spans(
        words, model.likelihoods(words), model, penalty
    )
    last_words = np.append(first_words, len(words.text))[1:] - 1
    text_indices = words.text[first_words]
    span_counts = np.bincount(text_indices, minlength=n_texts)
    ends = words.start[last_words] + words.spelling_lengths[words.spelling[last_words]]
    spans = pa.StructArray.from_arrays(
        [words.start[first_words], ends, languages.take(labels)],
        ["start", "end", "lang"],
    )
    visible_counts = np.maximum(words.visible_per_text, 1)
    fields = {
        "lang": languages.take(
            np.where(span_counts, letter_counts.argmax(axis=1), len(model.languages))
        ),
        "score": letter_counts.max(axis=1) / visible_counts,
        "coverage": letter_counts.sum(axis=1) / visible_counts,
        "spans": pa.ListArray.from_arrays(
            lengths_to_offsets(span_counts).astype(np.int32), spans
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def identify_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = 20.0
) -> Column:
    """Return a struct of ``lang``, ``score``, ``coverage`` and ``spans`` for the full text.

    Each span has a language and ``start`` and ``end`` (exclusive) offsets in code points. Switching
    language costs ``switch_penalty`` nats. ``lang`` is the language whose spans contain the most
    letters, with ties broken alphabetically. ``score`` is that letter count as a fraction of all
    non-whitespace characters, so mixed-language texts and texts dominated by digits or symbols
    score low. ``coverage`` is the same fraction summed over all languages.

    A null text or one without letters is "und" with score 0 and no spans. Words in a script not
    seen in training are merged into the surrounding span and do not contribute to the score.
    """
    penalty = _quantize_penalty(switch_penalty)

    def create_mapper() -> Callable[[pa.Array], pa.Array]:
        splitter = WordSplitter()
        return lambda texts: _label_texts(splitter(texts), model, penalty)

    return map_texts(
        text,
        create_mapper,
        _RESULT_SCHEMA,
        _SCORES_PER_BATCH // max(len(model.languages), 4),
    )


def _assess_texts(
    words: Words, digit_counts: np.ndarray, model: LanguageModel, penalty: int
) -> pa.Array:
    likelihoods = model.likelihoods(words)
    visible_counts = words.visible_per_text
    first_words, labels, letter_counts = _decode_language_spans(
        words, likelihoods, model, penalty
    )
    word_labels = np.repeat(labels, np.diff(first_words, append=len(words.text)))

    padded_lengths = words.spelling_lengths + 2
    ngram_counts = sum(
        np.maximum(padded_lengths - offset, 0) for offset in range(MAX_NGRAM_LENGTH)
    )[words.spelling]
    is_known_script = model.candidates.any(axis=1)[words.spelling_scripts][
        words.spelling
    ]
    observed, expected = (
        np.bincount(
            words.text,
            is_known_script
            * (word_scores - ngram_counts * int(_quantize_log_frequency(0))),
            len(visible_counts),
        )
        for word_scores in (
            likelihoods[words.spelling, word_labels],
            ngram_counts * model.usual_weights[word_labels],
        )
    )
    fields = {
        "score": letter_counts.max(axis=1) / np.maximum(visible_counts, 1),
        "coverage": letter_counts.sum(axis=1)
        / np.maximum(visible_counts - digit_counts, 1),
        "fit": np.divide(
            observed,
            expected,
            out=letter_counts.any(axis=1).astype(float),
            where=expected > 0,
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def assess_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = 20.0
) -> Column:
    """Return a struct measuring how closely the full text resembles prose in the model's languages.

    ``fit`` is the log likelihood of the known-script words, each under its span's language. It is
    normalized to 0 when all their n-grams are unseen and to 1 at the expected likelihood for those
    languages, so it does not grow with text length. ``score`` and ``coverage`` are as in
    ``identify_language``, except that digits are excluded from the ``coverage`` denominator.

    All three are 0 for a text that is null or has no letters in a known script.
    """
    penalty = _quantize_penalty(switch_penalty)
    target_bytes = _SCORES_PER_BATCH // max(len(model.languages), 4)

    def create_mapper() -> Callable[[pa.Array], pa.Array]:
        splitter = WordSplitter()

        def assess_batch(texts: pa.Array) -> pa.Array:
            digit_counts = pc.count_substring_regex(
                texts.cast(pa.large_string(), safe=False), r"\p{Nd}"
            )
            return _assess_texts(
                splitter(texts), digit_counts.to_numpy(), model, penalty
            )

        return assess_batch

    return map_texts(text, create_mapper, _ASSESSMENT_SCHEMA, target_bytes)
