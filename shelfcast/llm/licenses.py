"""Detect licence statements by the Dice coefficient of word bigrams, using only Spark built-ins.

A statement may be a whole document, a paragraph, a line or a sentence, so each of these is compared
with the templates. It may also span several segments, so every run of consecutive lines and
sentences is compared too. The templates are literals in the query plan, so the scan needs no join
or shuffle.

Two lossless filters prune nearly all comparisons. Length filter: sets of sizes a and b have a
coefficient of at most 2 min(a, b) / (a + b), so a segment is compared only with templates of
similar size. Prefix filter: a match needs most of a template's bigrams, so it must contain one of
the longest few (the "cues"), which most documents do not. The remaining documents are compared only
with templates that share enough bigrams with them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import pairwise
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfcast.llm.frames import let
from shelfcast.llm.license_templates import build_default_templates

# Regexes for paragraph, line and sentence boundaries.
SEGMENT_DELIMITERS = (r"\n[ \t\r]*\n", r"\n", r"[.!?]\s")
_TEMPLATES_TYPE = (
    "array<struct<license: string, fewest: long, most: long,"
    " bigrams: array<string>, cues: array<string>>>"
)
_MATCH_TYPE = "struct<license: string, dice: double, shared: int>"
_MATCHES_TYPE = f"array<{_MATCH_TYPE}>"
_RUNS_TYPE = f"array<struct<first: int, last: int, match: {_MATCH_TYPE}>>"
_RECENT_BIGRAMS_TYPE = "array<struct<bigram: string, piece: int>>"
_ROUNDING_TOLERANCE = 1e-9


def _tokenize(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, normalizing "licence" to "license"."""
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return array_remove(split(normalized, r"[^\p{L}\p{N}]+"), "")


def _extract_template_bigrams(text: str) -> list[str]:
    """Return a template's distinct bigrams, longest first."""
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return sorted(dict.fromkeys(map(" ".join, pairwise(words))), key=len, reverse=True)


def _join_adjacent_words(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return transform(next_words, lambda word, i: concat(words[i], lit(" "), word))


def _extract_bigrams(text: Column) -> Column:
    return let(_tokenize(text), _join_adjacent_words)


def _pieces(text: Column) -> Column:
    """Split text on all delimiters; return each segment's ``number`` and ``bigrams`` ending in it.

    A bigram's ``piece`` field is the index of the segment where it starts. The bigram that crosses
    the segment boundary is listed last and has the previous segment's index.
    """
    tokenized_segments = transform(
        split(text, "|".join(SEGMENT_DELIMITERS)), lambda segment: _tokenize(segment)
    )

    def build_segment(words: Column, previous_words: Column, index: Column) -> Column:
        boundary_bigram = concat(
            try_element_at(previous_words, lit(-1)), lit(" "), words[0]
        )
        bigrams = let(
            array_distinct(_join_adjacent_words(words)),
            lambda inner_bigrams: transform(
                array_union(inner_bigrams, array_compact(array(boundary_bigram))),
                lambda bigram, i: struct(
                    bigram.alias("bigram"),
                    when(i < size(inner_bigrams), index)
                    .otherwise(index - 1)
                    .alias("piece"),
                ),
            ),
        )
        return struct(index.alias("number"), bigrams.alias("bigrams"))

    def build_segments(segments: Column) -> Column:
        return transform(
            segments, lambda words, i: build_segment(words, get(segments, i - 1), i)
        )

    return let(
        F.filter(tokenized_segments, lambda words: size(words) > 0), build_segments
    )


def _prepare_templates(
    templates: Sequence[tuple[str, str]], min_dice: float
) -> tuple[Column, Column]:
    """Build literal arrays of the templates with their size bounds, and of all cue bigrams."""
    prepared, cues = [], set()
    for name, text in templates:
        if bigrams := _extract_template_bigrams(text):
            min_size = max(
                ceil(len(bigrams) * min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE), 1
            )
            max_size = floor(
                len(bigrams) * (2 - min_dice) / min_dice + _ROUNDING_TOLERANCE
            )
            template_cues = bigrams[: len(bigrams) - min_size + 1]
            prepared.append(
                {
                    "license": name,
                    "fewest": min_size,
                    "most": max_size,
                    "bigrams": bigrams,
                    "cues": template_cues,
                }
            )
            cues.update(template_cues)
    return (
        from_json(lit(json.dumps(prepared)), _TEMPLATES_TYPE),
        from_json(lit(json.dumps(sorted(cues))), "array<string>"),
    )


def _filter_candidate_templates(bigrams: Column, templates: Column) -> Column:
    """Keep the templates that share enough bigrams with a text for some part of it to match."""
    return let(
        array_intersect(bigrams, array_distinct(flatten(templates["bigrams"]))),
        lambda shared_bigrams: F.filter(
            templates,
            lambda t: size(array_intersect(t["bigrams"], shared_bigrams))
            >= t["fewest"],
        ),
    )


def _sort_matches(matches: Column, primary_field: str, secondary_field: str) -> Column:
    """Sort matches by two numeric fields, both descending, and then by licence."""
    keyed = transform(
        matches,
        lambda match: struct(
            (-match[primary_field]).alias("first"),
            (-match[secondary_field]).alias("second"),
            match.alias("match"),
        ),
    )
    return sort_array(keyed)["match"]


def _find_best_match(
    bigrams: Column, templates: Column, cues: Column, min_dice: float
) -> Column:
    """Return the best template match for distinct bigrams, or null if none reaches ``min_dice``."""

    def score_template(template: Column) -> Column:
        total_size = size(bigrams) + size(template["bigrams"])
        return let(
            size(array_intersect(bigrams, template["bigrams"])),
            lambda shared_count: struct(
                template["license"].alias("license"),
                (2 * shared_count / total_size).alias("dice"),
                shared_count.alias("shared"),
            ),
        )

    candidates = F.filter(
        templates, lambda t: size(bigrams).between(t["fewest"], t["most"])
    )
    matches = F.filter(
        transform(candidates, score_template), lambda match: match["dice"] >= min_dice
    )
    return when(
        arrays_overlap(bigrams, cues), get(_sort_matches(matches, "dice", "shared"), 0)
    )


def _find_matching_runs(
    text: Column, templates: Column, cues: Column, min_dice: float
) -> Column:
    """Return the runs of segments that match a template, with their ``first`` and ``last`` index.

    A single pass buffers the distinct bigrams seen, most recent first, so the runs that end at a
    segment are prefixes of the buffer. The buffer needs one more bigram than any template allows. A
    segment that adds no bigram starts no run, so repeated lines do not multiply the comparisons.
    """
    buffer_size = array_max(templates["most"]) + 1

    def find_runs_ending_at(last: Column, recent: Column) -> Column:
        def match_run_from(first: Column) -> Column:
            bigrams = F.filter(recent, lambda entry: entry["piece"] >= first)["bigram"]
            match = let(
                bigrams,
                lambda run_bigrams: _find_best_match(
                    run_bigrams, templates, cues, min_dice
                ),
            )
            return struct(
                first.alias("first"), last.alias("last"), match.alias("match")
            )

        runs = transform(array_distinct(recent["piece"]), match_run_from)
        return F.filter(runs, lambda run: run["match"].isNotNull())

    def process_segment(state: Column, segment: Column) -> Column:
        def update_state(recent: Column) -> Column:
            extended_runs = concat(
                state["runs"], find_runs_ending_at(segment["number"], recent)
            )
            runs = when(
                arrays_overlap(recent["bigram"], cues), extended_runs
            ).otherwise(state["runs"])
            return struct(recent.alias("recent"), runs.alias("runs"))

        older = let(
            segment["bigrams"]["bigram"],
            lambda new_bigrams: F.filter(
                state["recent"], lambda b: ~array_contains(new_bigrams, b["bigram"])
            ),
        )
        recent = let(
            buffer_size,
            lambda n: F.filter(concat(segment["bigrams"], older), lambda _, i: i < n),
        )
        return let(recent, update_state)

    initial_state = struct(
        array().cast(_RECENT_BIGRAMS_TYPE).alias("recent"),
        array().cast(_RUNS_TYPE).alias("runs"),
    )
    return aggregate(_pieces(text), initial_state, process_segment)["runs"]


def _without_overlaps(runs: Column) -> Column:
    """Resolve overlapping runs by most shared bigrams, then highest Dice, shortest and earliest.

    Otherwise two clauses of a three-clause BSD licence would count as a two-clause licence.
    """
    keyed = transform(
        runs,
        lambda run: struct(
            (-run["match"]["shared"]).alias("shared"),
            (-run["match"]["dice"]).alias("dice"),
            (run["last"] - run["first"]).alias("length"),
            run.alias("run"),
        ),
    )

    def append_if_disjoint(acc: Column, run: Column) -> Column:
        has_overlap = exists(
            acc, lambda r: (r["first"] <= run["last"]) & (run["first"] <= r["last"])
        )
        return when(has_overlap, acc).otherwise(concat(acc, array(run)))

    return aggregate(
        sort_array(keyed)["run"], array().cast(_RUNS_TYPE), append_if_disjoint
    )


def _deduplicate_by_license(matches: Column) -> Column:
    names = matches["license"]
    return F.filter(
        matches, lambda match, i: array_position(names, match["license"]) == i + 1
    )


def license_matches(
    text: Column,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> Column:
    """Return the longest match per licence, with its ``dice`` score and ``shared`` bigram count.

    ``templates`` holds (licence name, text) pairs. The whole text and each segment are matched to
    their most similar template, as is each run of segments that does not overlap a better one.
    Matches are sorted by ``shared`` and ``dice``, both descending, and then by licence name. Null,
    empty and one-word texts match nothing.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    prepared, cues = _prepare_templates(
        build_default_templates() if templates is None else templates, min_dice
    )

    def find_matches(candidates: Column, candidate_cues: Column) -> Column:
        def match_segment(segment: Column) -> Column:
            segment_bigrams = array_distinct(_extract_bigrams(segment))
            return let(
                segment_bigrams,
                lambda bigrams: _find_best_match(
                    bigrams, candidates, candidate_cues, min_dice
                ),
            )

        segments = concat(
            array(text), *(split(text, delimiter) for delimiter in SEGMENT_DELIMITERS)
        )
        segment_matches = array_compact(
            transform(array_distinct(segments), match_segment)
        )
        run_matches = _without_overlaps(
            _find_matching_runs(text, candidates, candidate_cues, min_dice)
        )["match"]
        matches = concat(segment_matches, run_matches)
        return let(_sort_matches(matches, "shared", "dice"), _deduplicate_by_license)

    def match_candidates(candidates: Column) -> Column:
        matches = let(
            array_distinct(flatten(candidates["cues"])),
            lambda candidate_cues: find_matches(candidates, candidate_cues),
        )
        return when(size(candidates) > 0, matches)

    def scan_document(bigrams: Column) -> Column:
        matches = let(_filter_candidate_templates(bigrams, prepared), match_candidates)
        return when(arrays_overlap(bigrams, cues), matches)

    return coalesce(
        let(_extract_bigrams(text), scan_document), array().cast(_MATCHES_TYPE)
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``license_matches`` and the top match's ``license`` and ``dice`` (null if no match).

    Each row is scanned independently. All rows and other columns are preserved; existing columns
    with these names are overwritten.
    """
    matches = license_matches(col(text_column), templates, min_dice)
    best_match = get("license_matches", 0)
    return documents.withColumn("license_matches", matches).withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )
