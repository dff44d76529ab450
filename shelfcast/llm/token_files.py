"""Write a corpus as seekable token files, and read all or some of its documents back.

Every task attempt writes uniquely named files, and Spark commits a manifest of the files from
successful attempts. Readers only open files in the manifest, so orphaned files from a lost
executor are never read. The folder must be on a file system that PyArrow can open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from shelfcast.llm.arrays import iter_batch_slices
from shelfcast.llm.frames import qualify_path, encode_utf8, iter_text_slices
from shelfcast.llm.seekable import TokenFileReader, TokenFileWriter
from shelfcast.llm.tokenizing import append_end_id, broadcast_encoder
from shelfcast.session import get_partition_count

MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_BATCH = 1 << 20


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            token_ids, offsets = append_end_id(encode(batch["text"][chunk]), end_id)
            yield from zip(
                batch["doc_id"][chunk].to_pylist(), np.split(token_ids, offsets[1:-1])
            )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    file_tokens: int = 1 << 28,
    file_documents: int = 1 << 18,
    level: int = 3,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write in document id order, and return the manifest.

    Files roll over once they reach ``file_tokens`` tokens or ``file_documents`` documents, and a
    document is never split across files. A null or empty text produces only ``end_id``. Every row
    is written, including duplicates. Null ids sort first, and equal ids are ordered by text hash.
    Other columns are ignored. Empty input produces an empty manifest. Nothing is overwritten:
    writing to a folder that already has a manifest raises an error.
    """
    spark = documents.sparkSession
    folder, encode = qualify_path(spark, folder), broadcast_encoder(
        spark, tokenizer_json
    )
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_token_id < 1 << 16 else 4

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        partition_id = TaskContext.get().partitionId()
        rows = _encode_documents(batches, encode, end_id)
        for file_index, first_row in enumerate(rows):
            filename = f"tokens-{partition_id:08d}-{file_index:06d}-{uuid4().hex}.zst"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{filename}", None, 1 << 20) as stream:
                writer = TokenFileWriter(stream, id_bytes, level)
                for row in chain([first_row], rows):
                    writer.append(*row)
                    if (
                        writer.n_tokens >= file_tokens
                        or len(writer.doc_ids) >= file_documents
                    ):
                        break
                writer.finish()
            yield _build_manifest_row(filename, writer)

    rows = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        encode_utf8(text_column).alias("text"),
    ).withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
    # Include the source partition id so a large group of identical rows can span partitions.
    partitioned = rows.repartitionByRange(
        get_partition_count(spark), "doc_id", "digest", "origin"
    )
    files = partitioned.sortWithinPartitions("doc_id", "digest").mapInArrow(
        write_files, _MANIFEST_SCHEMA
    )
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest = files.withColumn(
        "start", F.sum("n_tokens").over(preceding_files)
    ).fillna(0, "start")
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for all documents, or only those in ``doc_ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. Files are pruned by document id range, and only the requested documents are
    decompressed. Unknown ids are ignored; a corrupt frame fails the job.
    """
    folder = qualify_path(spark, folder)
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain_ids(entry, requested_ids):
                with fs.open_input_file(f"{path}/{entry['file']}") as file:
                    yield from _read_document_batches(
                        TokenFileReader(file), entry["start"], requested_ids
                    )

    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    return manifest.repartition(get_partition_count(spark)).mapInArrow(
        read_files, _DOCUMENT_SCHEMA
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def _build_manifest_row(filename: str, writer: TokenFileWriter) -> pa.RecordBatch:
    id_range = pc.min_max(pa.array(writer.doc_ids, pa.int64())).as_py()
    stats = {
        "first_doc_id": id_range["min"],
        "last_doc_id": id_range["max"],
        "n_documents": len(writer.doc_ids),
        "n_tokens": writer.n_tokens,
    }
    return pa.record_batch(
        {"file": [filename]}
        | {key: pa.array([value], pa.int64()) for key, value in stats.items()}
    )


def _may_contain_ids(entry: dict, requested_ids: np.ndarray) -> bool:
    min_id = entry["first_doc_id"]
    max_id = entry["last_doc_id"]
    return min_id is not None and requested_ids.searchsorted(
        min_id
    ) < requested_ids.searchsorted(max_id, "right")


def _read_document_batches(
    reader: TokenFileReader, base_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    doc_indices = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        doc_indices = np.flatnonzero(pc.is_in(reader.doc_ids, pa.array(requested_ids)))
    lengths = np.diff(reader.token_offsets)
    for chunk in iter_batch_slices(lengths[doc_indices], _IDS_PER_BATCH):
        batch_indices = doc_indices[chunk]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(batch_indices),
                "start": base_offset + reader.token_offsets[batch_indices],
                "n_tokens": lengths[batch_indices],
                "ids": [
                    reader.read(i).astype("<u4").tobytes()
                    for i in batch_indices.tolist()
                ],
            }
        )
