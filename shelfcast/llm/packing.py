"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hashed into partitions of bounded size, and each partition is bin-packed with best-fit
decreasing. A partition that reaches its lower bound is provably optimal and left unchanged. The
others are paired, and each pair repacks the pieces of its partially filled sequences. Packing uses
only the lengths; token ids stay in a materialized table until their placements are known.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from shelfcast.llm.bins import (
    best_fit_decreasing,
    compute_bin_lower_bound,
    repack_partial_bins,
)
from shelfcast.llm.frames import store, encode_utf8, iter_text_slices
from shelfcast.llm.tokenizing import append_end_id, broadcast_encoder
from shelfcast.session import repartition_by_keys

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = (
    "_row long, tie long, length long, sequence_id long, offset long,"
    " partition long, partition_sequences long, partition_bound long"
)
_PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)
# Partitions are paired within groups of this size.
_PAIRING_GROUP_SIZE = 1024


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_definition: str,
    end_id: int,
    capacity: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian unsigned 32-bit
    integers. A null or empty text yields one piece containing only the end id. Every row is
    processed, including duplicates and rows with a null id. Other columns are ignored.
    """
    encode = broadcast_encoder(documents.sparkSession, tokenizer_definition)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                token_ids, doc_offsets = append_end_id(
                    encode(batch["text"][row_slice]), end_id
                )
                piece_counts = -(-np.diff(doc_offsets) // capacity)
                doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                piece_offsets = np.append(
                    doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": np.diff(piece_offsets),
                        "ids": to_binary_array(token_ids, piece_offsets).cast(
                            pa.binary()
                        ),
                    }
                )

    return documents.select(
        col(id_column).cast("long").alias("doc_id"),
        encode_utf8(text_column).alias("text"),
    ).mapInArrow(split_into_pieces, _PIECE_SCHEMA)


def _sort_pieces(pieces: pa.Table) -> pa.Table:
    return pieces.sort_by(
        [("length", "descending"), ("tie", "ascending"), ("_row", "ascending")]
    )


def _build_placements(
    pieces: pa.Table, bins: np.ndarray, partition_id: int, capacity: int
) -> pa.Table:
    """Build the placement rows for one partition, including its sequence count and lower bound."""
    order = np.argsort(bins, kind="stable")
    pieces, bins = pieces.take(order), bins[order]
    lengths = pieces["length"].to_numpy()
    bin_offsets = find_run_offsets(bins)
    token_offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            **{name: pieces[name] for name in ("_row", "tie", "length")},
            "sequence_id": partition_id << 32 | bins,
            "offset": token_offsets[:-1]
            - np.repeat(token_offsets[bin_offsets[:-1]], np.diff(bin_offsets)),
            "partition": np.full(len(bins), partition_id),
            "partition_sequences": np.full(len(bins), len(bin_offsets) - 1),
            "partition_bound": np.full(
                len(bins), compute_bin_lower_bound(lengths, capacity)
            ),
        }
    )


def _pack_partitions(lengths: DataFrame, capacity: int) -> DataFrame:
    def pack_partition(pieces: pa.Table) -> pa.Table:
        pieces = _sort_pieces(pieces)
        bins = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
        return _build_placements(pieces, bins, pieces["partition"][0].as_py(), capacity)

    return (
        repartition_by_keys(lengths, ["partition"])
        .groupBy("partition")
        .applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )


def get_partition_bounds(packed: DataFrame) -> DataFrame:
    """Return one row per partition with its sequence count and the lower bound on that count."""
    return packed.select(
        "partition", "partition_sequences", "partition_bound"
    ).distinct()


def _pair_partitions(placements: DataFrame, seed: int) -> DataFrame:
    """Return ``partition, pair`` for partitions above their lower bound, paired by seeded hash."""
    above_bound = get_partition_bounds(placements).filter(
        "partition_sequences > partition_bound"
    )
    group_window = Window.partitionBy(floor(col("partition") / _PAIRING_GROUP_SIZE))
    pairing_window = group_window.orderBy(xxhash64("partition", lit(seed)), "partition")
    partner = when(
        row_number().over(pairing_window) % 2 == 1,
        lead("partition").over(pairing_window),
    )
    paired = above_bound.withColumn(
        "partner", partner.otherwise(lag("partition").over(pairing_window))
    )
    return paired.dropna().select(
        "partition", least("partition", "partner").alias("pair")
    )


def _repack_partition_pairs(
    placements: DataFrame, pairs: DataFrame, capacity: int
) -> DataFrame:
    def repack_pair(pieces: pa.Table) -> pa.Table:
        pieces = _sort_pieces(pieces)
        bins = repack_partial_bins(
            pieces["length"].to_numpy(), pieces["sequence_id"].to_numpy(), capacity
        )
        return pa.concat_tables(
            _build_placements(
                pieces.filter(bins % 2 == side),
                bins[bins % 2 == side] // 2,
                partition_id,
                capacity,
            )
            for side, partition_id in enumerate(np.unique(pieces["partition"]).tolist())
        )

    paired = repartition_by_keys(placements.join(pairs, "partition"), ["pair"])
    repacked = paired.groupBy("pair").applyInArrow(repack_pair, _PLACEMENT_SCHEMA)
    return repacked.unionByName(placements.join(pairs, "partition", "left_anti"))


def _count_sequences(placements: DataFrame) -> int:
    return placements.filter("offset = 0").count()


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    *,
    partition_pieces: int = 100_000,
    exchange_rounds: int = 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id``, a contiguous ``offset`` and its partition's statistics.

    The statistics are the partition's sequence count and lower bound. Every ``length`` must be from
    1 to ``capacity``; otherwise ``ValueError`` is raised. A hash of ``keys`` partitions the pieces
    and breaks ties, so distinct pieces are packed deterministically on any cluster. Null keys are
    treated like any other key, and each duplicate row gets its own placement. Other columns are
    preserved unless an output column overwrites them. Repacking stops after ``exchange_rounds``
    rounds, or after the first round that does not reduce the sequence count.
    """
    with_row_ids = pieces.drop(*_PLACEMENT_COLUMNS).withColumn(
        "_row", monotonically_increasing_id()
    )
    pieces = store(with_row_ids, "pieces")
    n_pieces, n_valid = pieces.select(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces do not have a length from 1 to {capacity}"
        )

    # Number duplicate rows within their source task, which also spreads them across partitions.
    duplicate_window = Window.partitionBy(
        *keys, "length", shiftright("_row", 33)
    ).orderBy("_row")
    lengths = pieces.select(
        "_row",
        xxhash64(*keys, "length", row_number().over(duplicate_window)).alias("tie"),
        col("length").cast("long").alias("length"),
    ).withColumn(
        "partition", pmod("tie", lit(max(ceil(n_pieces / partition_pieces), 1)))
    )
    placements = store(_pack_partitions(lengths, capacity), "places")
    for seed in range(exchange_rounds):
        pairs = store(_pair_partitions(placements, seed), "pairs")
        if pairs.isEmpty():
            break
        previous_placements = placements
        placements = store(
            _repack_partition_pairs(placements, pairs, capacity), "places"
        )
        if _count_sequences(placements) == _count_sequences(previous_placements):
            break
    return pieces.join(placements.select("_row", *_PLACEMENT_COLUMNS), "_row").drop(
        "_row"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )
