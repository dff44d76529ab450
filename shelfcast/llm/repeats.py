"""Find and remove every long byte string that occurs more than once in a corpus.

A suffix array of the whole corpus would not fit on one machine, so the corpus is split into
passages such that equal strings share an anchor (see ``anchors``). Passages are sharded by anchor,
and each shard gets its own suffix array. Four lossless optimizations keep the shards small:

* A passage with a unique anchor cannot contain a repeat, so its text is never shuffled.
* Passages are deduplicated by their 128-bit digest, and only one representative is searched.
* A hot anchor, with too many distinct passages for one shard, is split again with longer anchors.
  The recursion terminates because an anchor as long as the window has only identical passages.
* Within a shard, windows with a unique hash are skipped, and the spans covered by the remaining
  windows are deduplicated before suffix sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    lit,
    sort_array,
    struct,
)

from shelfcast.llm.anchors import (
    find_candidate_spans,
    split_passages,
    find_short_word_spans,
)
from shelfcast.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    find_run_offsets,
    rebatch_by_key,
)
from shelfcast.llm.frames import (
    ROW_KEY,
    filter_duplicate_keys,
    let,
    build_join_key,
    store,
    store_and_release,
    encode_utf8,
    iter_text_slices,
    get_unique_column_name,
    filter_by_group_aggregates,
)
from shelfcast.llm.suffix_array import repeated_ranges
from shelfcast.session import repartition_by_keys

_KEY = f"key {ROW_KEY}"
_PLACE = ("key", "start")
_SPANS = "array<struct<start: long, end: long>>"
# Shorter anchors produce fewer passages, but this length exceeds that of most common phrases.
_FIRST_ANCHOR = 100
# Each recursive split divides the difference between window and anchor length by this factor.
_NARROWING = 20


def _extract_passages(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Split ``key, start, text`` rows into passage positions, anchors and digests, without bytes.

    Offsets are relative to the start of the document; ``origin`` is the offset of the source row.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            data, offsets = flatten_to_bytes(rows["text"])
            passages = split_passages(data, offsets, window, anchor_length)
            view, ranges = memoryview(data), zip(
                passages.start.tolist(), passages.length.tolist()
            )
            digests = [
                xxhash.xxh3_128_digest(view[pos : pos + length])
                for pos, length in ranges
            ]
            yield pa.record_batch(
                {
                    "key": rows["key"].take(passages.text),
                    "origin": rows["start"].take(passages.text),
                    "start": passages.start
                    + (rows["start"].to_numpy() - offsets[:-1])[passages.text],
                    "length": passages.length,
                    "anchor": passages.anchor,
                    "recurs": passages.recurs,
                    "digest": pa.array(digests, pa.binary()),
                }
            )

    schema = "origin long, start long, length long, anchor long, recurs boolean, digest binary"
    return texts.filter(F.length("text") >= window).mapInArrow(
        split_partition, f"{_KEY}, {schema}"
    )


def _extract_short_word_spans(
    texts: DataFrame, num_words: int, byte_limit: int
) -> DataFrame:
    """Return ``key, start, text`` spans where ``num_words`` words take under ``byte_limit`` bytes."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            data, offsets = flatten_to_bytes(rows["text"])
            text_indices, starts, ends = find_short_word_spans(
                data, offsets, num_words, byte_limit
            )
            span_bytes = [
                data[start:end].tobytes()
                for start, end in zip(starts, ends, strict=True)
            ]
            yield pa.record_batch(
                {
                    "key": rows["key"].take(text_indices),
                    "start": starts - offsets[text_indices],
                    "text": pa.array(span_bytes, pa.binary()),
                }
            )

    return texts.mapInArrow(extract_spans, f"{_KEY}, start long, text binary")


def _attach_passage_bytes(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``key, start, anchor, hot, text`` per passage, shuffling each source text only once."""

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            data, offsets = flatten_to_bytes(rows["text"])
            requested = pa.RecordBatch.from_struct_array(rows["wanted"].flatten())
            text_indices = rows["wanted"].value_parent_indices().to_numpy()
            starts = (
                requested["start"].to_numpy()
                + (offsets[:-1] - rows["origin"].to_numpy())[text_indices]
            )
            ranges = zip(starts.tolist(), requested["length"].to_pylist())
            passage_bytes = pa.array(
                [data[pos : pos + length].tobytes() for pos, length in ranges]
            )
            columns = {name: requested[name] for name in ("start", "anchor", "hot")}
            yield pa.record_batch(
                {
                    "key": rows["key"].take(text_indices),
                    **columns,
                    "text": passage_bytes,
                }
            )

    join_key = (
        struct("key", "origin").cast(f"struct<{_KEY}, origin long>").alias("source")
    )
    passage_list = collect_list(struct("start", "length", "anchor", "hot")).alias(
        "wanted"
    )
    return (
        texts.withColumnRenamed("start", "origin")
        .select(join_key, "text")
        .dropDuplicates(["source"])
        .join(passages.groupBy(join_key).agg(passage_list), "source")
        .select("source.*", "text", "wanted")
        .mapInArrow(
            extract_bytes, f"{_KEY}, start long, anchor long, hot boolean, text binary"
        )
    )


def _find_shard_repeats(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of the ranges covered by a shard's repeated windows."""
    data, offsets = flatten_to_bytes(texts)
    text_indices, starts, ends = find_candidate_spans(data, offsets, window)
    if not len(text_indices):
        return text_indices, starts, ends
    lengths = ends - starts
    candidates = to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    codes = candidates.dictionary_encode().indices.to_numpy()
    _, unique_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    match_indices, match_starts, match_ends = repeated_ranges(
        *flatten_to_bytes(candidates.take(unique_indices)), window
    )
    duplicates = np.flatnonzero(counts[codes] > 1)
    selected = np.append(unique_indices[match_indices], duplicates)
    base = (starts - offsets[text_indices])[selected]
    match_starts = np.append(match_starts, np.zeros_like(duplicates))
    match_ends = np.append(match_ends, lengths[duplicates])
    return text_indices[selected], base + match_starts, base + match_ends


def _search_shards(passages: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Search each shard with a suffix array and return its repeats as ``key, start, end`` rows."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "anchor"):
            row_offsets = find_run_offsets(rows["anchor"].to_numpy())
            byte_offsets = flatten_to_bytes(rows["text"])[1][row_offsets]
            for anchor_slice in iter_batch_slices(
                byte_offsets[1:] - byte_offsets[:-1], max(shard_bytes // 2, 1)
            ):
                shard = rows[
                    row_offsets[anchor_slice.start] : row_offsets[anchor_slice.stop]
                ]
                text_indices, starts, ends = _find_shard_repeats(shard["text"], window)
                base = shard["start"].to_numpy()[text_indices]
                yield pa.record_batch(
                    {
                        "key": shard["key"].take(text_indices),
                        "start": base + starts,
                        "end": base + ends,
                    }
                )

    by_anchor = repartition_by_keys(passages, ["anchor"]).sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(search_partition, f"{_KEY}, start long, end long")


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor_length: int, shard_bytes: int
) -> DataFrame:
    """Return ``key, start, end`` ranges, possibly overlapping, that cover all repeated windows."""
    may_repeat = (count("*") > 1) | bool_or("recurs")
    passages = store(_extract_passages(texts, window, anchor_length), "passages")
    shared_anchor_passages = filter_duplicate_keys(
        passages, ["anchor"], _PLACE, also="recurs"
    )
    shared_anchor_passages = store_and_release(shared_anchor_passages, "shared")

    distinct_passages = shared_anchor_passages.groupBy(
        "digest", "anchor", "length", "recurs"
    ).agg(count("*").alias("copies"), F.min(struct(*_PLACE, "origin")).alias("first"))
    candidates = filter_by_group_aggregates(
        distinct_passages.select("*", "first.*"),
        ["anchor"],
        ["digest"],
        ((F.sum("length") > shard_bytes) & lit(anchor_length < window)).alias("hot"),
        having=may_repeat & (F.min("copies") == 1),
    )
    candidates = store_and_release(
        _attach_passage_bytes(candidates, texts), "undecided"
    )

    duplicates = filter_duplicate_keys(shared_anchor_passages, ["digest"], _PLACE)
    repeats = _search_shards(
        candidates.filter("not hot"), window, shard_bytes
    ).unionByName(
        duplicates.select(*_PLACE, (col("start") + col("length")).alias("end"))
    )
    hot_passages = candidates.filter("hot").select(*_PLACE, "text")
    if hot_passages.isEmpty():
        return repeats
    next_anchor_length = window - (window - anchor_length) // _NARROWING
    return repeats.unionByName(
        _find_repeated_ranges(hot_passages, window, next_anchor_length, shard_bytes)
    )


def _search_repeats(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    return _find_repeated_ranges(
        texts, window, min((window + 1) // 2, _FIRST_ANCHOR), shard_bytes
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; a gap occurs where an end precedes the next start.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        return arrays_zip(
            F.filter(
                starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
            ),
            F.filter(
                ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
            ),
        ).cast(_SPANS)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(
        starts, lambda starts: let(ends, lambda ends: merge_sorted(starts, ends))
    )


def mark_repeats(
    documents: DataFrame,
    min_bytes: int,
    *,
    min_words: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "repeats",
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Add an ``output`` column of the spans covered by repeated strings of at least ``min_bytes``.

    Every occurrence is marked, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Spans are maximal, sorted, end-exclusive byte ranges.
    Null and short texts have no spans. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats of each other. All rows and other columns are preserved; an
    existing ``output`` column is replaced. ``shard_bytes`` limits task memory to about 150 times
    its value and does not affect the result.

    If ``min_words`` is set, a repeated sequence of that many words is marked regardless of its
    byte length. A second pass compares the spans where that many words take under ``min_bytes``
    with each other, using a window as long as ``min_words`` single-byte words.
    """
    if min_bytes < 1 or (min_words is not None and min_words < 1):
        raise ValueError("min_bytes and min_words must be positive")
    join_key = build_join_key(id_column, text_column)
    texts = documents.select(
        join_key.alias("key"),
        lit(0).cast("long").alias("start"),
        encode_utf8(text_column).alias("text"),
    )
    repeats = _search_repeats(texts, min_bytes, shard_bytes)
    if min_words:
        short_word_spans = store(
            _extract_short_word_spans(texts, min_words, min_bytes), "stretches"
        )
        if not short_word_spans.isEmpty():
            repeats = repeats.unionByName(
                _search_repeats(short_word_spans, 2 * min_words - 1, shard_bytes)
            )
    key_column = get_unique_column_name(documents, "key")
    spans = repeats.groupBy(col("key").alias(key_column)).agg(
        _merged(collect_set(struct("start", "end"))).alias(output)
    )
    marked = (
        documents.drop(output)
        .withColumn(key_column, join_key)
        .join(spans, key_column, "left")
        .drop(key_column)
    )
    return marked.withColumn(output, coalesce(output, array().cast(_SPANS)))


def _iter_unmarked_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, marked_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        offsets = [
            0,
            *(pos for span in marked_spans for pos in (span["start"], span["end"])),
            len(text),
        ]
        yield [
            text[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        ]


def remove_repeated_bytes(
    text: Column | str, repeats: Column | str = "repeats"
) -> Column:
    """Concatenate the bytes outside the marked spans. A span may split a multi-byte character."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_unmarked_segments(texts, spans)), pa.binary()
        )

    return arrow_udf(remove_spans, "binary")(encode_utf8(text), repeats)


def remove_repeated_text(
    text: Column | str, repeats: Column | str = "repeats"
) -> Column:
    """Return the text outside the marked spans, dropping any partially covered characters."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        unmarked = _iter_unmarked_segments(texts, spans)
        cleaned = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in unmarked
        ]
        return pa.array(cleaned, pa.string())

    return arrow_udf(remove_spans, "string")(encode_utf8(text), repeats)
