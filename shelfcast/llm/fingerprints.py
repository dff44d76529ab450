"""Text fingerprints that can be diffed to recover the paragraphs changed between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011). The
64-bit digest of each distinct paragraph is inserted into three cells, each holding a count, the
XOR of its digests and the XOR of their checksums. Subtracting two tables cancels all shared
paragraphs. A pure cell (one with a single paragraph left) reveals its digest, and peeling that
digest from its other cells exposes more pure cells.

All functions are row-level Spark column expressions, so there is no shuffle, and duplicate rows,
extra columns and empty tables need no special handling. Tables are sparse: only non-empty cells
are stored. They are built by sorting, in O(n log n) time for a text of n paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.llm.frames import let

NUM_HASHES = 3
# Cells per hash function. A table can decode about twice this many differing paragraphs.
DEFAULT_TABLE_WIDTH = 16

_WIDTH_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 16
_PEELING_ROUNDS = 40
_CELL_FIELDS = ("cell", "count", "digest", "check")


def paragraph_digests(text: Column) -> Column:
    """Return the XXH64 digest of each distinct paragraph (a trimmed, non-empty line)."""
    lines = split(coalesce(text, lit("")), "\n")
    paragraphs = array_remove(
        transform(lines, lambda line: btrim(line, lit(" \t\r"))), ""
    )
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def _make_cell(*values: Column) -> Column:
    return struct(
        *(value.alias(name) for name, value in zip(_CELL_FIELDS, values, strict=True))
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 24)


def _entries(digests: Column, count: int, width: Column) -> Column:
    """Return the cell updates that insert each digest ``count`` times, one per hash function."""

    def make_digest_cells(digest: Column) -> Column:
        indices = (
            pmod(xxhash64(digest, lit(n)), width) + width * n for n in range(NUM_HASHES)
        )
        return array(
            *(
                _make_cell(index, lit(count), digest, _checksum(digest))
                for index in indices
            )
        )

    return flatten(transform(digests, make_digest_cells))


def _add_cells(cell: Column, other: Column) -> Column:
    digest, checksum = (
        cell[name].bitwiseXOR(other[name]) for name in ("digest", "check")
    )
    return _make_cell(cell["cell"], cell["count"] + other["count"], digest, checksum)


def _build_table(*entries: Column) -> Column:
    """Aggregate the entries by cell index and drop cells that cancel to zero."""

    def aggregate_runs(sorted_entries: Column) -> Column:
        def is_run_boundary(index: Column) -> Column:
            return ~get(sorted_entries, index - 1)["cell"].eqNullSafe(
                get(sorted_entries, index)["cell"]
            )

        def sum_run(start: Column, end: Column) -> Column:
            return aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                sorted_entries[start],
                _add_cells,
            )

        return let(
            F.filter(sequence(lit(0), size(sorted_entries)), is_run_boundary),
            lambda boundaries: transform(
                F.slice(boundaries, 2, size(boundaries)),
                lambda end, i: sum_run(boundaries[i], end),
            ),
        )

    return F.filter(
        let(sort_array(concat(*entries)), aggregate_runs),
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["check"] != 0),
    )


def _subtract_tables(table: Column, other: Column) -> Column:
    negated = transform(
        other, lambda c: _make_cell(c["cell"], -c["count"], c["digest"], c["check"])
    )
    return _build_table(table, negated)


def _get_pure_cell_digests(table: Column, count: int) -> Column:
    def is_pure(cell: Column) -> Column:
        return (cell["count"] == count) & (cell["check"] == _checksum(cell["digest"]))

    return array_distinct(F.filter(table, is_pure)["digest"])


def _changes(removed: Column, added: Column) -> Column:
    return struct(removed.alias("removed"), added.alias("added"))


def _peel_table(difference: Column, width: Column) -> Column:
    """Decode a table difference into removed (+1) and added (-1) digests; null if cells remain."""

    def make_state(table: Column, changes: Column, is_stalled: Column) -> Column:
        return struct(
            table.alias("table"), changes.alias("found"), is_stalled.alias("stuck")
        )

    def peel_round(state: Column, _: Column) -> Column:
        def peel_digests(pure_digests: Column) -> Column:
            inverse_entries = _entries(pure_digests["removed"], -1, width), _entries(
                pure_digests["added"], 1, width
            )
            decoded = (
                concat(state["found"][side], pure_digests[side])
                for side in ("removed", "added")
            )
            return when(
                size(pure_digests["removed"]) + size(pure_digests["added"]) > 0,
                make_state(
                    _build_table(state["table"], *inverse_entries),
                    _changes(*decoded),
                    lit(False),
                ),
            ).otherwise(make_state(state["table"], state["found"], lit(True)))

        pure_digests = _changes(
            _get_pure_cell_digests(state["table"], 1),
            _get_pure_cell_digests(state["table"], -1),
        )
        return when(state["stuck"], state).otherwise(let(pure_digests, peel_digests))

    def finish(state: Column) -> Column:
        decoded = (sort_array(state["found"][side]) for side in ("removed", "added"))
        return when(size(state["table"]) == 0, _changes(*decoded))

    empty_digests = array().cast("array<long>")
    initial_state = make_state(
        difference, _changes(empty_digests, empty_digests), lit(False)
    )
    return aggregate(
        sequence(lit(1), lit(_PEELING_ROUNDS)), initial_state, peel_round, finish
    )


def fingerprint(text: Column, width: int = DEFAULT_TABLE_WIDTH) -> Column:
    """Serialize the IBLT of a full text to a string whose length is bounded by ``width``.

    The format is "width;cell:count:digest:check;...". Paragraph order and duplicate paragraphs do
    not affect the result. A null, empty or blank text produces no cells.
    """

    def serialize_cell(cell: Column) -> Column:
        return concat_ws(":", *(F.hex(cell[name]) for name in _CELL_FIELDS))

    table = _build_table(_entries(paragraph_digests(text), 1, lit(width).cast("long")))
    return concat_ws(";", lit(str(width)), transform(table, serialize_cell))


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Recover the ``removed`` and ``added`` paragraph digests from two stored fingerprints.

    Returns null if either fingerprint is null, their widths differ, or the width is too small to
    decode the difference. ``compare_versions`` has the texts, so it can retry with wider tables.
    """

    def parse_cell(parts: Column) -> Column:
        index, count, *xor_sums = (
            conv(parts[i], 16, -10).cast("long") for i in range(4)
        )
        return _make_cell(index, count.cast("int"), *xor_sums)

    def parse_table(serialized: Column) -> Column:
        cells = F.filter(split(serialized, ";"), lambda _, i: i > 0)
        return transform(cells, lambda cell: let(split(cell, ":"), parse_cell))

    width, new_width = (
        substring_index(serialized, ";", 1).cast("long") for serialized in (old, new)
    )
    return when(
        width == new_width,
        _peel_table(_subtract_tables(parse_table(old), parse_table(new)), width),
    )


def compare_versions(
    old: Column, new: Column, width: int = DEFAULT_TABLE_WIDTH
) -> Column:
    """Diff two full texts into a struct of ``removed``, ``added``, ``width`` and ``likeness``.

    Their tables are subtracted and peeled, retrying at four times the width whenever decoding
    fails. ``removed`` and ``added`` are sorted paragraph digests, and ``width`` is the width that
    succeeded. ``likeness`` is the Jaccard similarity of the paragraph sets. A null text is treated
    as empty, and two texts without paragraphs have similarity 1.
    """

    def compare_digests(digests: Column) -> Column:
        def try_decode(last_attempt: Column, _: Column) -> Column:
            def decode_at_width(table_width: Column) -> Column:
                tables = transform(
                    digests,
                    lambda text_digests: _build_table(
                        _entries(text_digests, 1, table_width)
                    ),
                )
                changes = _peel_table(
                    let(tables, lambda pair: _subtract_tables(pair[0], pair[1])),
                    table_width,
                )
                return struct(changes.alias("found"), table_width.alias("width"))

            next_width = coalesce(
                last_attempt["width"] * _WIDTH_GROWTH_FACTOR, lit(width).cast("long")
            )
            return when(
                last_attempt["found"].isNull(), let(next_width, decode_at_width)
            ).otherwise(last_attempt)

        def finish(last_attempt: Column) -> Column:
            removed = last_attempt["found"]["removed"]
            added = last_attempt["found"]["added"]
            intersection_size = size(digests[0]) - size(removed)
            union_size = size(digests[0]) + size(added)
            return struct(
                removed.alias("removed"),
                added.alias("added"),
                last_attempt["width"].alias("width"),
                coalesce(try_divide(intersection_size, union_size), lit(1.0)).alias(
                    "likeness"
                ),
            )

        attempt_schema = "struct<found: struct<removed: array<long>, added: array<long>>, width: long>"
        attempts = sequence(lit(1), lit(_MAX_ATTEMPTS))
        return aggregate(attempts, lit(None).cast(attempt_schema), try_decode, finish)

    return let(transform(array(old, new), paragraph_digests), compare_digests)
