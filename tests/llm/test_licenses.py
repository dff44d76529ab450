"""Test the license scan against brute-force matching of all segments and spans to all templates."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import pytest

from shelfcast.llm import jobs, license_templates
from shelfcast.llm.licenses import SEGMENT_DELIMITERS, scan_licenses
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    make_random_text,
)

TEMPLATES = license_templates.build_default_templates()


def bigrams(text: str) -> set:
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


def reference_match(text: str, templates: list, min_dice: float) -> tuple | None:
    text_bigrams = bigrams(text)
    neg_dice, neg_overlap, name = min(
        (
            -2 * len(text_bigrams & template) / (len(text_bigrams) + len(template)),
            -len(text_bigrams & template),
            name,
        )
        for name, template in templates
    )
    return (neg_overlap, neg_dice, name) if -neg_dice >= min_dice else None


def reference_matches(text: str, templates: list, min_dice: float) -> list[tuple]:
    segments = {
        text,
        *(
            segment
            for delimiter in SEGMENT_DELIMITERS
            for segment in re.split(delimiter, text)
        ),
    }
    matches = [
        match
        for segment in segments
        if (match := reference_match(segment, templates, min_dice))
    ]
    fragments = [
        fragment
        for fragment in re.split("|".join(SEGMENT_DELIMITERS), text)
        if re.search(r"[^\W_]", fragment)
    ]
    span_matches = [
        (match[:2], end - start, start, match)
        for start, end in combinations(range(len(fragments) + 1), 2)
        if (
            match := reference_match(
                " ".join(fragments[start:end]), templates, min_dice
            )
        )
    ]
    covered_indices = set()
    for _, length, start, match in sorted(span_matches):
        if covered_indices.isdisjoint(range(start, start + length)):
            covered_indices.update(range(start, start + length))
            matches.append(match)
    best_by_license = {}
    for neg_overlap, neg_dice, name in sorted(matches):
        best_by_license.setdefault(name, (name, -neg_dice, -neg_overlap))
    return list(best_by_license.values())


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruned_scan_matches_brute_force_on_noisy_templates(spark, min_dice):
    # Add noise to the license texts by randomly dropping and replacing words.
    rng, rows = random.Random(3), []
    for doc_id, (_, text) in enumerate(TEMPLATES * 2):
        words = [
            rng.choices([word, "", "other"], [30, 1, 2])[0] for word in text.split(" ")
        ]
        separator = rng.choice(["\n\n", "\n", ". ", " "])
        rows.append((doc_id, make_random_text(doc_id, 3) + separator + " ".join(words)))
    templates = [(name, bigrams(text)) for name, text in TEMPLATES]
    result = scan_licenses(documents(spark, rows), min_dice=min_dice).collect()
    assert 20 < sum(row.license is not None for row in result) < len(rows)
    for row in result:
        assert list(map(tuple, row.license_matches)) == reference_matches(
            row.text, templates, min_dice
        )


def test_identifies_license_from_notices_and_full_texts(spark):
    bsd = license_templates.BSD_TEXT.format(license_templates.BSD_THIRD_CLAUSE)
    cases = {
        f"{make_random_text(1, 9000)}\nRELEASED  under the (MIT) Licence!": "MIT",
        f"{make_random_text(2, 30)}. Licensed under CC BY-NC 4.0. {make_random_text(3, 30)}": "CC-BY-NC-4.0",
        f"{license_templates.APACHE_NOTICE}\n\n{make_random_text(4, 500)}".replace(
            "\n", "\r\n"
        ): "Apache-2.0",
        f"Copyright 2001 Nobody. All rights reserved.\n\n{bsd}": "BSD-3-Clause",
        "The licensed premises have reserved all the rights to a table under the stairs.": None,
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(cases))))
    assert dict(scanned_df.select("text", "license").collect()) == cases


def test_detects_multi_paragraph_license_in_long_document(spark):
    bsd2, bsd3 = (
        re.sub(r"\n(?=\d\.)", "\n\n", license_templates.BSD_TEXT.format(clause))
        for clause in ("", license_templates.BSD_THIRD_CLAUSE)
    )
    body = "\n\n".join(
        f"{make_random_text(n, 12)}. {make_random_text(n + 100, 20)}."
        for n in range(60)
    )
    cases = {
        f"{body}\n\n{bsd2}\n\n{body}": ["BSD-2-Clause"],
        f"{body}\n\n{bsd3}\n\n{body}": ["BSD-3-Clause"],
        f"{body} {bsd3} {body}".replace("\n", "\r\n * "): ["BSD-3-Clause"],
        f"{bsd3}\n\n{body}\n\n{bsd3}": ["BSD-3-Clause"],
        f"{bsd2}\n\n{bsd3}\n\n{body}": ["BSD-3-Clause", "BSD-2-Clause"],
        f"All rights reserved.\n{bsd2}\n{body}": [
            "BSD-2-Clause",
            "LicenseRef-All-Rights-Reserved",
        ],
        f"{body}\nReleased under\nthe\nMIT License\n{body}": ["MIT"],
    }
    for row in scan_licenses(documents(spark, list(enumerate(cases)))).collect():
        assert [match[:2] for match in row.license_matches] == [
            (name, 1) for name in cases[row.text]
        ]


def test_span_match_tolerates_many_repeated_lines(spark):
    padded_license = license_templates.BSD_TEXT.format("\nnext page" * 3000)
    text = (
        f"{make_random_text(1, 400)}\n\n{padded_license}\n\n{make_random_text(2, 400)}"
    )
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    expected_overlap = len(bigrams(license_templates.BSD_TEXT.format(""))) - 1
    assert [(m.license, m.shared) for m in row.license_matches] == [
        ("BSD-2-Clause", expected_overlap)
    ]


def test_edge_case_rows_are_preserved_without_matches(spark):
    df = documents(spark, make_edge_case_rows(), "license dice license_matches shared")
    scanned_df = scan_licenses(df)
    assert to_multiset(scanned_df, "doc_id", "text", "shared") == to_multiset(
        df, "doc_id", "text", "shared"
    )
    assert scanned_df.filter(
        "license is not null or dice is not null or size(license_matches) > 0"
    ).isEmpty()
    assert scan_licenses(df, [("none", "")]).filter("license is not null").isEmpty()
    assert scan_licenses(documents(spark, [])).collect() == []


def test_scan_job_detects_sample_notices_without_shuffle_or_python_udfs(spark, tables):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    scanned_df = jobs.license_scan(spark, tables)
    assert not re.search(
        "Exchange|Python|Arrow|from_json", get_physical_plan(scanned_df)
    )
    licenses_by_doc = {
        row.doc_id: set(row.all_licenses.split()) for row in scanned_df.collect()
    }
    assert any(licenses_by_doc.values()) and licenses_by_doc == {
        doc_id: {name for notice, name in notices.items() if notice in text}
        for doc_id, text in to_multiset(
            jobs.read_table(spark, tables), "doc_id", "text"
        )
    }
