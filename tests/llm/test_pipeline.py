"""Test that each pipeline stage applies its changes and leaves clean documents unchanged."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
from pyspark.sql.functions import col, length, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import jobs
from shelfcast.llm.frames import store
from shelfcast.llm.tokenizing import read_tokenizer_definition
from shelfcast.session import create_summary_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)


def make_documents_df(spark, rows: list):
    df = documents(spark, rows, "source key row repeats kept score length")
    lang_col = when(col("doc_id") % 7 != 6, "xx")
    return df.withColumns({"lang": lang_col, "n_chars": length("text").cast("long")})


def test_each_stage_processes_previous_stage_output(spark):
    clean = {n: make_random_text(n, 150) for n in range(20)}
    passage = make_random_text(50, 80)
    long_text = make_random_text(51, 6000)
    rejected = {
        30: None,
        31: "",
        32: "1234 5678 ### " * 30,
        33: "ελληνικά γράμματα " * 20,
    }
    duplicates = {41: long_text, 42: f"{long_text} end", 43: clean[3].upper()}
    overlapping = {
        60: f"{make_random_text(60, 99)}<{passage}>",
        61: f"[{passage}]{make_random_text(61, 99)}",
        62: passage,
    }
    trimmed = {60: f"{make_random_text(60, 99)}<>", 61: f"[]{make_random_text(61, 99)}"}
    clean |= {40: long_text, None: make_random_text(70, 50)}
    rows = [*(clean | rejected | duplicates | overlapping).items(), (5, clean[5])]

    docs_df = source_df = make_documents_df(spark, rows)
    expected_by_stage = [
        [*(clean | duplicates | overlapping).items(), (5, clean[5])],
        list((clean | overlapping).items()),
        list((clean | trimmed).items()),
    ]
    for (name, stage), expected_rows in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs_df = store(stage(spark, docs_df, "unused"), name)
        assert docs_df.dtypes == source_df.dtypes
        assert to_multiset(docs_df, "*") == to_multiset(
            make_documents_df(spark, expected_rows), "*"
        )

    tokenizer = Tokenizer.from_str(read_tokenizer_definition(jobs.WORD_VOCABULARY))
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused")
        .orderBy("piece")
        .collect()
    )
    assert {piece.doc_id for piece in pieces} == set(clean | trimmed)
    for doc_id, text in (clean | trimmed).items():
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


def test_removes_repeated_passages_over_fifty_words_and_keeps_edge_case_rows(spark):
    quotation = make_random_text(1, 50)
    passage = make_random_text(2, 51)
    assert 250 < len(quotation) < 400 and len(passage) < 400
    base_rows = [
        *make_edge_case_rows(3000),
        (201, f"<{quotation}>"),
        (202, f"[{quotation}]"),
    ]
    df = make_documents_df(
        spark, [*base_rows, (203, f"<{passage}é>"), (204, f"[{passage}è]")]
    )
    result_df = corpus_pipeline.cut_repeated_passages(spark, df, "unused")
    expected = [row for row in base_rows if row[0] != 106] + [(203, "<>"), (204, "[]")]
    assert to_multiset(result_df, "*") == to_multiset(
        make_documents_df(spark, expected), "*"
    )


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(spark):
    def make_passage(alphabet: str, word_count: int, word_length: int) -> str:
        rng = random.Random(word_length)
        return " ".join(
            "".join(rng.choices(alphabet, k=word_length)) for _ in range(word_count)
        )

    rows, expected = [], []
    for alphabet, word_count in (("abcdefgh", 50), ("stuvwxyz", 51)):
        for word_length, (opening, closing) in product((1, 2, 3, 4), ("<>", "[]")):
            prefix = make_random_text(len(rows), 30) + opening
            suffix = closing + make_random_text(-len(rows) - 99, 30)
            rows.append(
                (
                    len(rows),
                    prefix + make_passage(alphabet, word_count, word_length) + suffix,
                )
            )
            expected.append(
                rows[-1] if word_count == 50 else (rows[-1][0], prefix + suffix)
            )
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, make_documents_df(spark, rows), "unused"
    )
    assert to_multiset(result_df, "*") == to_multiset(
        make_documents_df(spark, expected), "*"
    )


def get_retained_unlabelled_texts(spark, texts: list[str]) -> set[str]:
    alphabets = {"front": "abcdefgh", "back": "pqrstuvw"}
    labelled_rows = [
        (make_random_text(n, 80, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for n in range(60)
    ]
    df = create_summary_df(
        spark, labelled_rows + [(t, None) for t in texts], "text string, lang string"
    )
    retained_rows = corpus_pipeline.keep_known_languages(spark, df, "unused").collect()
    assert sorted(tuple(row) for row in retained_rows if row.lang) == sorted(
        labelled_rows
    )
    return {row.text for row in retained_rows if not row.lang}


def test_rejects_unknown_language_in_known_script(spark):
    front_text = make_random_text(901, 60, "abcdefgh")
    back_text = make_random_text(902, 60, "pqrstuvw")
    known_lang_texts = {
        front_text,
        back_text,
        f"{front_text} {back_text}",
        f"{front_text} {make_random_text(903, 3)}",
    }
    unknown_lang_texts = [
        make_random_text(904, 60, "aeiklmno"),
        make_random_text(905, 8, "aeiklmno"),
        make_random_text(906, 900, "abcdpqrs"),
    ]
    assert (
        get_retained_unlabelled_texts(spark, [*known_lang_texts, *unknown_lang_texts])
        == known_lang_texts
    )


def test_keeps_short_prose_with_numbers_and_rejects_mostly_numeric_text(spark):
    # The phone and card numbers are synthetic.
    words = make_random_text(907, 8, "abcdefgh")
    numbers = " +1 (000) 555-0100 0000111122223333"
    assert get_retained_unlabelled_texts(
        spark, [words + numbers, words + numbers * 20]
    ) == {words + numbers}


def test_unlabelled_corpus_only_drops_texts_with_too_few_letters(spark):
    df = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "lang", lit(None).cast("string")
    )
    result_df = corpus_pipeline.keep_known_languages(spark, df, "unused")
    has_too_few_letters = "text is null or doc_id in (1, 2, 3, 5, 8, 11)"
    assert to_multiset(result_df, "*") == to_multiset(
        df.filter(f"({has_too_few_letters}) is not true"), "*"
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and {"ids", "sequence_id", "offset"} <= set(
        result_df.columns
    )
