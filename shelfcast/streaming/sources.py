"""Read an input table as a stream of files."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.sources.files import SharedPath
from shelfcast.sources.inputs import Inputs, configure_reader
from shelfcast.sources.workspace import Workspace

_FILES_PER_BATCH = 4


@dataclass(frozen=True)
class StreamOptions:
    """Options to read available data in about ``batches`` micro-batches of at most ``max_bytes``.

    Output tables retain the last ``keep_versions`` versions of a run; None retains all of them.
    """

    batches: int = 3
    max_bytes: int = 16 << 30
    keep_versions: int | None = 10

    def __post_init__(self) -> None:
        if min(self.batches, self.max_bytes) < 1:
            raise ValueError("a stream needs at least one batch, of at least one byte")


def stream_table(
    inputs: Inputs, name: str, workspace: Workspace, options: StreamOptions
) -> DataFrame:
    """Stream an input table with its declared schema. Files are never split across batches.

    A directory is streamed in place, so later runs pick up newly arrived files. A single-file
    table is split once into smaller files in the workspace, which are then replayed.
    """
    source = inputs.locate(name)
    if not source.is_folder():
        num_batches = max(options.batches, math.ceil(source.size() / options.max_bytes))
        source = _split_into_files(
            inputs, name, workspace, num_batches * _FILES_PER_BATCH
        )
    # Allow half a file of headroom so that slightly uneven files still fill a batch.
    batch_bytes = math.ceil(
        source.size() / options.batches * (1 + 0.5 / _FILES_PER_BATCH)
    )
    reader = inputs.spark.readStream.option(
        "maxBytesPerTrigger", min(batch_bytes or 1, options.max_bytes)
    )
    return configure_reader(reader, name, source.location).load(source.location)


def _split_into_files(
    inputs: Inputs, name: str, workspace: Workspace, num_files: int
) -> SharedPath:
    source_signature = inputs.signature(name)

    def write_files(output_dir: str) -> dict:
        df = inputs.table(name)
        rows_per_file = max(math.ceil(df.count() / num_files), 1)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{output_dir}/files"
        )
        return {"source": source_signature}

    replay = workspace.finished("replay") or workspace.publish("replay", write_files)
    if replay.manifest["source"] != source_signature:
        raise ValueError(
            f"{name} changed under a running stream; new rows need a folder of files"
        )
    return SharedPath(inputs.spark, f"{replay.location}/files")
