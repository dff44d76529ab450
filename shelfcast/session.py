"""Spark session configuration and helpers for checkpointing, partitioning and job execution."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.files import SharedPath

K = TypeVar("K")
V = TypeVar("V")

_PARTITION_COUNT_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "shelfcast") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which do not affect results."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    It is also made the target of ``DataFrame.checkpoint``. Only a single-machine session may
    leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class RollingCheckpoint:
    """A sequence of checkpoints that retains only the latest one."""

    def __init__(self) -> None:
        self._files: SharedPath | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, invalidating the DataFrame returned by the previous call."""
        checkpointed_df = checkpoint(df)
        self.close()
        path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._files = SharedPath(df.sparkSession, path)
        return checkpointed_df

    def close(self) -> None:
        """Delete the files of the latest checkpoint."""
        if self._files:
            self._files.remove()
        self._files = None


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_summary_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of summary values, such as model error metrics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_partition_count(spark: SparkSession) -> int:
    """Return a partition count large enough to use the whole cluster."""
    counts = [spark.conf.get(key, None) for key in _PARTITION_COUNT_KEYS]
    if not _is_local_mode(spark):
        # A cluster that is still scaling up reports few cores, so include Spark's default too.
        counts.append(spark.conf.get("spark.sql.shuffle.partitions"))
    counts.append(spark.sparkContext.defaultParallelism)
    return max(int(count) for count in counts if count)


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across the cluster before a row-expanding or compute-heavy step.

    Adaptive query execution (AQE) sizes partitions by stage input, so it would coalesce the small
    input of such a step into a few tasks. An explicit partition count prevents this.
    """
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``overrides``, leaving it unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if inherited_conf.get(key) != value:
            # Application-wide settings cannot be set per session, and do not need to be.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return ``df`` for use in a single action, after which Spark deletes its shuffle files.

    Otherwise the files stay on the executors' disks until the JVM garbage-collects the plan.
    """
    session = clone_session(df.sparkSession, {SHUFFLE_CLEANUP_KEY: "true"})
    dataset_cls = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_cls.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[K, Callable[[], V]],
    max_workers: int | None = None,
) -> dict[K, V]:
    """Run independent Spark actions concurrently to make use of idle cores.

    ``max_workers`` limits concurrency. All actions run to completion before the first failure is
    raised.
    """
    with ThreadPoolExecutor(max_workers or max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
