"""Columnar Parquet I/O with PyArrow, run inside the tasks that produce or consume the data.

Spark's built-in writer and reader pass values one at a time. For a wide table, that costs more
than computing or aggregating it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.packed import PackedRows
from shelfcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_GROUP = 150_000


def read_partitions(
    spark: SparkSession, directories: list[str], schema: StructType
) -> PackedRows:
    """Read ``directories``, which must be mounted on all executors. Each pack is a file path."""

    def read_files(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for path in batch["path"].to_pylist():
            with pq.ParquetFile(Path(path.removeprefix("file:"))) as file:
                yield from map(pa.table, file.iter_batches(use_threads=False))

    return PackedRows(
        spark.read.load(directories, "binaryFile").select("path"), read_files, schema
    )


def write_partitions(
    rows: PackedRows, output_dir: str, date_col: str, unit: str
) -> None:
    """Write ``rows`` to a new ``output_dir``, partitioned by ``date_col`` truncated to ``unit``.

    The directory must be mounted on all executors. Each task writes one hidden temporary file per
    output partition and renames it when complete. The final name depends only on the Spark
    partition ID, so task retries are idempotent.
    """
    unpack = rows.unpack
    schema = to_arrow_schema(rows.schema)
    # Parquet min/max statistics exclude NaN, which Spark's filters treat as the largest number.
    stats_cols = [
        field.name for field in schema if not pa.types.is_floating(field.type)
    ]
    options = {
        "compression": "zstd",
        "compression_level": 3,
        "write_statistics": stats_cols,
    }

    def split_by_partition(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
        start_dates = pc.floor_temporal(table[date_col].cast(pa.date32()), unit=unit)
        for start_date in start_dates.unique():
            indices = pc.indices_nonzero(pc.equal(start_dates, start_date))
            yield start_date.cast(pa.string()).as_py(), table.take(indices).cast(schema)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, writers = TaskContext.get(), {}
        name = f"part-{task.partitionId():05}.zstd.parquet"
        tables = (
            table.select(schema.names) for batch in batches for table in unpack(batch)
        )
        chunks = (chunk for table in tables for chunk in split_by_partition(table))
        with ExitStack() as stack:
            for part, table in _iter_row_groups(chunks):
                temp_path = Path(
                    output_dir, f"part={part}", f".{task.taskAttemptId()}-{name}.draft"
                )
                if temp_path not in writers:
                    temp_path.parent.mkdir(parents=True, exist_ok=True)
                    writer = pq.ParquetWriter(
                        temp_path, schema, store_schema=False, **options
                    )
                    writers[temp_path] = stack.enter_context(writer)
                writers[temp_path].write_table(table)
        for temp_path in writers:
            yield pa.record_batch(
                {"file": [str(temp_path.replace(temp_path.with_name(name)))]}
            )

    for (file,) in rows.packs.mapInArrow(write_files, "file string").collect():
        if not Path(file).exists():
            raise OSError(
                f"{output_dir} is not shared with the executor that wrote {file}"
            )


def _iter_row_groups(
    chunks: Iterable[tuple[str, pa.Table]],
) -> Iterator[tuple[str, pa.Table]]:
    """Combine each partition's chunks into large row groups, which compress better and read faster.

    Chunks are buffered in compressed form until their row group is full.
    """
    buffers, row_counts = defaultdict(list), Counter()
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)

    def flush(part: str) -> tuple[str, pa.Table]:
        del row_counts[part]
        read_options = pa.ipc.IpcReadOptions(use_threads=False)
        streams = (
            pa.ipc.open_stream(buffer, options=read_options)
            for buffer in buffers.pop(part)
        )
        return part, pa.concat_tables(stream.read_all() for stream in streams)

    for part, table in chunks:
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, table.schema, options=write_options) as stream:
            stream.write_table(table)
        buffers[part].append(buffer.getvalue().to_pybytes())
        row_counts[part] += len(table)
        if row_counts[part] >= ROWS_PER_GROUP:
            yield flush(part)
    yield from map(flush, list(buffers))
