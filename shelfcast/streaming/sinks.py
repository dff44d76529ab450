"""Apply micro-batches to stored tables with exactly-once semantics.

Late rows must never be dropped, so no watermark could evict a key and Spark's state store would
grow without bound. The stored table holds the state instead: each batch is aggregated on its own
and then merged into only the affected partitions. The batch ID is committed atomically with the
data, so batches that Spark replays after a restart are detected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.sources.tables import VersionedTable, create_empty_df

Transform = Callable[[DataFrame], DataFrame]

_BEFORE_FIRST_BATCH = -1


def _is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    last_batch_id = table.notes().get("batch_id")
    return last_batch_id is not None and last_batch_id >= batch_id


@dataclass(frozen=True)
class MergeSink:
    """Upserts each micro-batch into ``table``.

    ``summarise`` reduces a batch to one row per ``key``, and ``combine`` merges such rows.
    ``regroup`` is passed to ``VersionedTable.merge``.
    """

    table: VersionedTable
    key: list[str]
    summarise: Transform
    combine: Transform
    regroup: bool = True

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if not _is_batch_applied(self.table, batch_id):
            updates_df = self.summarise(batch_df)
            self.table.merge(
                updates_df, self.key, self.combine, self.regroup, batch_id=batch_id
            )


@dataclass(frozen=True)
class ViewSink:
    """Maintains ``table`` as a materialized view of ``state.table``, defined by ``derive``.

    Both tables must have the same partition layout. Only partitions changed by a batch are
    recomputed. After a failure between the two writes, the replayed batch skips the state update
    and completes the view update.
    """

    table: VersionedTable
    state: MergeSink
    derive: Transform

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.state(batch_df, batch_id)
        if _is_batch_applied(self.table, batch_id):
            return
        source = self.state.table
        parts = (
            source.last_written_parts() if self.table.exists() else list(source.parts())
        )
        self.table.replace(parts, self.derive(source.read(parts)), batch_id=batch_id)


def run_available_now(
    stream_df: DataFrame, sink: MergeSink | ViewSink, checkpoint_dir: str
) -> DataFrame:
    """Process all data available since the last checkpoint and return the sink's table."""
    query = (
        stream_df.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not sink.table.exists():
        sink(
            create_empty_df(stream_df.sparkSession, stream_df.schema),
            _BEFORE_FIRST_BATCH,
        )
    return sink.table.read()
