"""Test language identification against reference Viterbi and on mixed-language and held-out texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from shelfcast.llm import jobs
from shelfcast.llm.language import fit_language_model, identify_language
from shelfcast.llm.viterbi import decode_best_spans
from shelfcast.session import create_summary_df
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text

# Alphabets for three synthetic languages, two of which share a script and some letters.
ALPHABETS = {
    "front": "abcdefghijklmno",
    "back": "ijklmnopqrstuvw",
    "east": "абвгдежзик",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (make_random_text(n, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(60)
    ]
    edge_cases = [
        (None, "front"),
        ("", "back"),
        (make_random_text(1, 500, ALPHABETS["front"]), None),
    ]
    return create_summary_df(spark, [*rows, *edge_cases], "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def predict_languages(spark, texts: list, model, **options) -> list:
    df = documents(spark, list(enumerate(texts)), "lang score spans")
    rows = df.select("doc_id", identify_language("text", model, **options)).collect()
    return [prediction for _, prediction in sorted(rows)]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 2**32), st.integers(1, 200), st.integers(1, 4), st.integers(1, 40)
)
def test_decoded_spans_match_reference_viterbi_score(
    seed, num_steps, num_labels, penalty
):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-4, 1, (num_steps, num_labels), dtype=np.int32)
    penalties = np.where(rng.random(num_steps) < 0.03, 0, penalty).astype(np.int32)
    best_scores = np.zeros(num_labels)
    for step in range(num_steps):
        best_scores = (
            np.maximum(best_scores, best_scores.max() - penalties[step]) + scores[step]
        )
    starts, span_labels = decode_best_spans(scores, penalties)
    path = np.repeat(span_labels, np.diff(starts, append=num_steps))
    assert (
        scores[np.arange(num_steps), path].sum() - penalties[starts[1:]].sum()
        == best_scores.max()
    )
    assert set(np.flatnonzero(penalties == 0)) <= set(starts)


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        make_random_text(901, 20, "abcdefgh"),
        make_random_text(902, 50, "pqrstuvw"),
        make_random_text(903, 1, "абвг"),
    ]
    text = "🙂 " + ". ".join(parts).upper() + "!"
    (prediction,) = predict_languages(spark, [text], model)
    assert [
        (span.lang, text[span.start : span.end].lower()) for span in prediction.spans
    ] == list(zip(ALPHABETS, parts, strict=True))
    dominant_chars, non_space_chars = (
        len("".join(words.split())) for words in (parts[1], text)
    )
    assert (prediction.lang, prediction.score) == (
        "back",
        dominant_chars / non_space_chars,
    )
    assert prediction.coverage == (non_space_chars - 4) / non_space_chars


def test_switch_penalty_prevents_split_on_single_foreign_word(spark, model):
    text = f"{make_random_text(904, 20, 'abcdefgh')} vu {make_random_text(905, 20, 'abcdefgh')}"
    assert len(predict_languages(spark, [text], model)[0].spans) == 1
    assert (
        len(predict_languages(spark, [text], model, switch_penalty=0.5)[0].spans) == 3
    )


def test_edge_case_texts_are_undetermined_only_without_letters(spark, model):
    texts = [
        *(text for _, text in make_edge_case_rows()),
        "12 345 ?!",
        "\u0301",
        "ελληνικά",
        "a" * 50_000,
    ]
    predictions = predict_languages(spark, texts, model)
    for text, prediction in zip(texts, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction.lang in ALPHABETS
                and 0 <= prediction.score <= 1
                and prediction.spans
            )
        else:
            assert prediction == ("und", 0, 0, [])
    assert predictions[-2].score == 0
    assert predict_languages(spark, texts[::-1], model) == predictions[::-1]
    assert predict_languages(spark, [None], model) == [("und", 0, 0, [])]
    assert predict_languages(spark, [], model) == []


def test_training_sample_is_independent_of_partitioning(labelled, model):
    single_partition_model, multi_partition_model = (
        fit_language_model(labelled.repartition(n), documents_per_language=9)
        for n in (1, 5)
    )
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)
    assert not np.array_equal(single_partition_model.weights, model.weights)


def test_unlabelled_model_scores_as_undetermined_and_too_many_labels_raise(
    spark, labelled
):
    model = fit_language_model(labelled.filter("lang is null"))
    assert [
        prediction[:2]
        for prediction in predict_languages(spark, ["abc 1", "123"], model)
    ] == [("und", 0.75), ("und", 0)]
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(
            spark.range(999).select(col("id").alias("lang"), lit("a").alias("text"))
        )


def test_language_job_is_accurate_on_held_out_documents(spark, tables, tmp_path):
    df = jobs.read_table(spark, tables)
    true_labels = dict(df.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "hidden").otherwise(
        col("lang")
    )
    df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = jobs.language_holdout(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows if row.held_out) == sorted(held_out_ids)
    assert len(rows) == len(true_labels) and {row.lang_pred for row in rows} == set(
        true_labels.values()
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
