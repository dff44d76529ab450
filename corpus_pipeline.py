"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input schema, including any extra columns. Texts are never truncated, and an empty input produces
an empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    lit,
    octet_length,
    regexp_count,
    size,
    substring,
    when,
)

from shelfcast.llm import jobs
from shelfcast.llm.frames import store_and_release, encode_utf8, get_unique_column_name
from shelfcast.llm.language import assess_language, fit_language_model
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.repeats import remove_repeated_text, mark_repeats
from shelfcast.llm.simhash import drop_near_duplicates

# Minimum fraction of a text (excluding digits) made up of words in known scripts, and minimum
# fraction of the full text in its dominant language. Prose mixing two or three languages passes.
MIN_COVERAGE = 0.7
MIN_LANGUAGE_SCORE = 0.3
# Minimum fit of a text's words to the language model. Texts in a learned language score about 1.
MIN_LANGUAGE_FIT = 0.8
# A duplicate span shorter than ``jobs.REPEAT_BYTES`` is removed only if it exceeds the word limit
# for quotations. All text is searched for duplicates of at least ``MIN_SEARCH_BYTES``. Regions of
# very short words, which could exceed the word limit in fewer bytes, get a second pass.
MIN_SEARCH_BYTES = 250
MAX_QUOTED_WORDS = 50


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the document labels and drop texts that match no known language.

    Texts that are null, empty or contain no letters are dropped. The filter uses only the text, so
    null labels and ids are allowed and duplicate rows are kept or dropped together. If there are no
    labels, all scripts are treated as known.
    """
    metrics = assess_language("text", fit_language_model(docs))
    return docs.filter(
        (metrics["coverage"] >= MIN_COVERAGE)
        & (metrics["score"] >= MIN_LANGUAGE_SCORE)
        & (metrics["fit"] >= MIN_LANGUAGE_FIT)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows collapse to one. Null ids sort last, and ties on id are broken by a hash of the
    text. Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def _is_long_span(span: Column) -> Column:
    length = span["end"] - span["start"]
    passage = substring(encode_utf8("text"), span["start"] + 1, length).cast("string")
    exceeds_word_limit = regexp_count(passage, lit(r"\S+")) > MAX_QUOTED_WORDS
    return (length >= jobs.REPEAT_BYTES) | exceeds_word_limit


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages and drop documents whose entire text is duplicated.

    Every occurrence is removed, so a duplicate row loses its entire text if it is long enough.
    ``n_chars`` is recomputed for modified rows. Other rows are unchanged, including those with a
    null id or text.
    """
    spans_col = get_unique_column_name(docs, "repeats")
    marked_df = mark_repeats(
        docs, MIN_SEARCH_BYTES, min_words=MAX_QUOTED_WORDS + 1, output=spans_col
    )
    is_full_duplicate = exists(
        spans_col, lambda span: span["end"] - span["start"] == octet_length("text")
    )
    cleaned_df = marked_df.withColumn(
        spans_col, F.filter(spans_col, _is_long_span)
    ).filter(~is_full_duplicate)
    for name, value in (
        ("text", remove_repeated_text("text", spans_col)),
        ("n_chars", F.length("text")),
    ):
        if name in docs.columns:
            cleaned_df = cleaned_df.withColumn(
                name, when(size(spans_col) > 0, value).otherwise(col(name))
            )
    return cleaned_df.drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    one piece containing only the end-of-text token id. Other input columns are dropped.
    """
    return pack_pieces(jobs.training_pieces(docs), jobs.SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = jobs.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store_and_release(stage(spark, docs, sf_dir), name)
    return docs
