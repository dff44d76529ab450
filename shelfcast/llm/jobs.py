"""Jobs that run the corpus operators on the tables in a data directory with production settings.

When an operator's output is as large as the corpus, its job reports sizes and digests instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from shelfcast.llm import bpe
from shelfcast.llm.frames import create_scratch_dir, encode_utf8
from shelfcast.llm.language import fit_language_model, identify_language
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.neighbours import find_nearest_neighbours
from shelfcast.llm.packing import tokenize_and_split, pack_pieces
from shelfcast.llm.repeats import remove_repeated_bytes, mark_repeats
from shelfcast.llm.simhash import find_near_duplicate_groups
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.tokenizing import read_tokenizer_definition

__all__ = [
    "language_holdout",
    "license_scan",
    "simhash_groups",
    "suffix_array_dedup",
    "embedding_neighbours",
    "bpe_round_trip",
    "token_file_round_trip",
    "best_fit_packing",
]

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 0
SEQUENCE_LENGTH = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
REPEAT_BYTES = 400


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    token_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to token files, read them back, and report their locations and checksums.

    If ``token_dir`` is not set, the files are deleted on application exit.
    """
    output_dir = token_dir or create_scratch_dir(spark, "tokens")
    definition = read_tokenizer_definition(BYTE_VOCABULARY, tokenizer_dir)
    write_token_files(read_table(spark, data_dir), output_dir, definition, FILE_END_ID)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def training_pieces(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of at most one training sequence, with token id checksums."""
    definition = read_tokenizer_definition(WORD_VOCABULARY, tokenizer_dir)
    pieces_df = tokenize_and_split(
        documents_df, definition, SEQUENCE_END_ID, SEQUENCE_LENGTH
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def best_fit_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces_df = training_pieces(read_table(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_LENGTH)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and decoded text."""
    definition = read_tokenizer_definition(WORD_VOCABULARY, tokenizer_dir)
    token_ids = bpe.encode("text", definition)
    encoded_df = read_table(spark, data_dir).select("doc_id", token_ids.alias("ids"))
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("ids", definition), 256).alias("decoded_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding with an id divisible by ``query_every``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.filter(col("vec_id") % query_every == 0), embeddings_df, k
    )


def license_scan(
    spark: SparkSession, data_dir: str, *, min_dice: float = 0.8
) -> DataFrame:
    """Report each document's primary license, its Dice coefficient and all matched license names."""
    scanned_df = scan_licenses(read_table(spark, data_dir), min_dice=min_dice)
    license_names = array_join("license_matches.license", " ")
    return scanned_df.select(
        "doc_id", "license", "dice", license_names.alias("all_licenses")
    )


def language_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then predict the language of every document."""
    fold = crc32(col("doc_id").cast("string")) % 3
    documents_df = read_table(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = fit_language_model(documents_df.filter("not held_out"))
    predictions_df = documents_df.select(
        "doc_id", "held_out", identify_language("text", model).alias("found")
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").alias("n_spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, *, min_bytes: int = REPEAT_BYTES
) -> DataFrame:
    """Remove long repeated substrings; report each document's removal counts and output digest."""
    marked_df = mark_repeats(read_table(spark, data_dir), min_bytes)
    removed_bytes = expr(
        "aggregate(repeats, 0L, (total, span) -> total + span.end - span.start)"
    )
    return marked_df.select(
        "doc_id",
        length(encode_utf8("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(remove_repeated_bytes("text"), 256).alias("kept_sha256"),
    )
