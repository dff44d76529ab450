"""Versioned Parquet tables with atomic, partition-level appends and upserts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from shelfcast.domain import Period
from shelfcast.packed import PackedRows
from shelfcast.sources.files import SharedPath
from shelfcast.sources.packed_files import read_partitions, write_partitions
from shelfcast.sources.versions import Version, VersionedFolder

_UNPARTITIONED = "whole"
# Functions that truncate a date to the start of each time unit.
_DATE_TRUNCATORS: dict[str, Callable[[date], date]] = {
    "day": lambda day: day,
    "week": lambda day: day - timedelta(day.weekday()),
    "month": lambda day: day.replace(day=1),
    "quarter": lambda day: date(day.year, day.month - (day.month - 1) % 3, 1),
    "year": lambda day: date(day.year, 1, 1),
}

# Maps each partition name to its directory, relative to the table root.
PartitionPaths = dict[str, str]


@dataclass(frozen=True)
class PartitionLayout:
    """Partitions a table by time ``unit`` and into ``store_buckets`` buckets of stores.

    Updates rewrite whole partitions, so large chains should use daily partitions and many buckets.
    """

    unit: str = "month"
    store_buckets: int = 4

    def __post_init__(self) -> None:
        if self.unit not in _DATE_TRUNCATORS or self.store_buckets < 1:
            raise ValueError(f"cannot split a table by {self}")

    def formula(self, date_col: str) -> str:
        """Return the SQL expression for a row's partition name, prefixed with its start date."""
        start = (
            f"date({date_col})"
            if self.unit == "day"
            else f"trunc({date_col}, '{self.unit}')"
        )
        if self.store_buckets == 1:
            return start
        return f"concat_ws('_', {start}, pmod(store_id, {self.store_buckets}))"

    def overlaps(self, part: str, period: Period) -> bool:
        """Return whether the partition's date range overlaps ``period``."""
        lower_bound = _DATE_TRUNCATORS[self.unit](period.start or date.min)
        return lower_bound <= date.fromisoformat(part[:10]) < (period.end or date.max)


MONTHLY = PartitionLayout(store_buckets=1)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*exprs).filter("false")


class VersionedTable:
    """A table whose current manifest maps each partition to a Parquet directory.

    A commit writes only the affected partitions and references the others by path. The metadata
    in ``notes``, such as the last applied micro-batch ID, is committed atomically with the data,
    which lets a job apply each change exactly once.

    ``layout`` partitions the table by the ``dated_by`` column, which must not contain nulls. If
    ``gather`` is set, rows are shuffled into a few files per partition; otherwise each task writes
    its own. If ``keep_versions`` is set, this instance deletes data it wrote once that many later
    versions no longer reference it. It never deletes data it did not write.
    """

    def __init__(
        self,
        root: SharedPath,
        layout: PartitionLayout | None = None,
        dated_by: str = "date",
        gather: bool = True,
        keep_versions: int | None = None,
    ) -> None:
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        self.root = root
        self._versions = VersionedFolder(root)
        self._layout = layout
        self._split_by = layout and layout.formula(dated_by)
        self._dated_by = dated_by
        self._gather = gather
        self._keep_versions = keep_versions
        self._own_versions: list[Version] = []
        self._own_folders: set[str] = set()

    def through(self, spark: SparkSession) -> VersionedTable:
        """Return a handle for reading this table from another session."""
        return VersionedTable(SharedPath(spark, self.root.location), self._layout)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def notes(self) -> dict[str, Any]:
        return self._manifest()["notes"]

    def parts(self) -> PartitionPaths:
        """Return the current partition paths. All other data directories are historical."""
        return self._manifest()["parts"]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the partitions in ``parts``."""
        manifest = self._manifest()
        if "schema" not in manifest:
            raise FileNotFoundError(f"no complete table in {self.root.location}")
        paths = [
            path
            for part, path in manifest["parts"].items()
            if parts is None or part in parts
        ]
        return self._read(paths, StructType.fromJson(manifest["schema"]))

    def read_by_column(self) -> DataFrame | PackedRows:
        """Read the current version for columnar processing, as ``PackedRows`` if locally mounted."""
        df = self.read()
        paths = [f"{self.root.location}/{path}" for path in self.parts().values()]
        if paths and self.root.mounted_at():
            return read_partitions(self.root.spark, paths, df.schema)
        return df

    def during(self, period: Period) -> DataFrame:
        """Read the rows whose ``date`` falls in ``period``, with partition pruning."""
        parts = self._layout and [
            p for p in self.parts() if self._layout.overlaps(p, period)
        ]
        return self.read(parts).filter(period.holds())

    def write(self, rows: DataFrame | PackedRows, **notes: Any) -> None:
        """Overwrite the whole table, including its ``notes`` metadata."""
        self._publish(
            rows.schema, notes, lambda path: self._write(rows, f"{path}/rows")
        )

    def append(self, df: DataFrame, part: str, **notes: Any) -> None:
        """Append ``df`` as the new partition ``part`` to a table with no partition layout."""
        existing = self._parts_to_change()
        if self._split_by is not None or part in existing:
            raise ValueError(f"cannot append part {part!r} to {self.root.location}")

        def write_version(version_dir: str) -> PartitionPaths:
            return existing | {
                part: self._write(df, f"{version_dir}/rows")[_UNPARTITIONED]
            }

        self._publish(df.schema, self.notes() | notes, write_version)

    def replace(self, parts: Collection[str], df: DataFrame, **notes: Any) -> None:
        """Overwrite the named partitions with ``df``."""
        retained = {
            part: path
            for part, path in self._parts_to_change().items()
            if part not in parts
        }

        def write_version(version_dir: str) -> PartitionPaths:
            written = self._write(df, f"{version_dir}/rows")
            if conflicts := sorted(written.keys() & retained.keys()):
                raise ValueError(
                    f"rows fall into parts that are not being replaced: {conflicts}"
                )
            return retained | written

        self._publish(df.schema, self.notes() | notes, write_version)

    def merge(
        self,
        updates_df: DataFrame,
        key: list[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        regroup: bool = False,
        **notes: Any,
    ) -> None:
        """Upsert ``updates_df``, replacing existing rows that have the same ``key``.

        If ``combine`` is given, the updates must have one row per key, and ``combine`` reduces
        them and the matching existing rows to one row per key. Unmatched rows in affected
        partitions are copied unchanged, and updates for new partitions are written as is.

        Use ``regroup`` when a large share of the keys change. It passes all rows of the affected
        partitions through ``combine``, with one shuffle and no join. The table must have one row
        per key, and ``combine`` must leave single-row groups unchanged.
        """
        existing = self._parts_to_change()

        def write_version(version_dir: str) -> PartitionPaths:
            if combine and regroup:
                return self._regroup(existing, updates_df, key, combine, version_dir)
            incoming = self._write(updates_df, f"{version_dir}/changes")
            overlap = sorted(incoming.keys() & existing.keys())
            if not overlap:
                return existing | incoming
            old_df = self._read([existing[part] for part in overlap], updates_df.schema)
            new_df = self._read([incoming[part] for part in overlap], updates_df.schema)
            merged_df = (
                combine(old_df.join(new_df, key, "left_semi").unionByName(new_df))
                if combine
                else new_df
            )
            result_df = merged_df.unionByName(old_df.join(new_df, key, "left_anti"))
            retained = {
                part: path
                for part, path in (existing | incoming).items()
                if part not in overlap
            }
            return retained | self._write(result_df, f"{version_dir}/rows")

        self._publish(updates_df.schema, self.notes() | notes, write_version)

    def last_written_parts(self) -> list[str]:
        """Return the partitions written by the latest commit."""
        version = self._versions.latest()
        parts = version.manifest["parts"] if version else {}
        return [
            part for part, path in parts.items() if path.startswith(f"{version.name}/")
        ]

    def _manifest(self) -> dict[str, Any]:
        version = self._versions.latest()
        return version.manifest if version else {"parts": {}, "notes": {}}

    def _parts_to_change(self) -> PartitionPaths:
        manifest = self._manifest()
        if manifest["parts"] and manifest["split_by"] != self._split_by:
            raise ValueError(f"{self.root.location} is split by {manifest['split_by']}")
        return manifest["parts"]

    def _regroup(
        self,
        existing: PartitionPaths,
        updates_df: DataFrame,
        key: list[str],
        combine: Callable[[DataFrame], DataFrame],
        version_dir: str,
    ) -> PartitionPaths:
        staging_dir = f"{version_dir}/changes"
        updates_df.write.parquet((self.root / staging_dir).location)
        self._own_folders.add(staging_dir)
        new_df = self._read([staging_dir], updates_df.schema)
        part_col = (
            expr(self._split_by).cast("string")
            if self._split_by
            else lit(_UNPARTITIONED)
        )
        affected = {part for (part,) in new_df.select(part_col).distinct().collect()}
        if not affected:
            return existing
        old_df = self._read(
            [path for part, path in existing.items() if part in affected],
            updates_df.schema,
        )
        # Range partitioning by date colocates each key's rows and limits output partitions per task.
        range_cols = sorted(key, key=lambda name: name != self._dated_by)
        merged_df = combine(old_df.unionByName(new_df).repartitionByRange(*range_cols))
        retained = {
            part: path for part, path in existing.items() if part not in affected
        }
        return retained | self._write(merged_df, f"{version_dir}/rows", gathered=True)

    def _publish(
        self,
        schema: StructType,
        notes: Mapping[str, Any],
        write: Callable[[str], PartitionPaths],
    ) -> None:
        version = self._versions.publish(
            lambda location: {"parts": write(location.rsplit("/", 1)[1])},
            schema=schema.jsonValue(),
            split_by=self._split_by,
            notes=notes,
        )
        if self._keep_versions:
            self._expire(version)

    def _expire(self, latest: Version) -> None:
        self._own_folders.add(latest.name)
        self._own_versions = retained = [*self._own_versions, latest][
            -self._keep_versions :
        ]
        referenced_paths = {
            path
            for version in retained
            for path in (version.name, *version.manifest["parts"].values())
        }
        referenced_paths |= {path.split("/")[0] for path in referenced_paths}
        for path in sorted(self._own_folders - referenced_paths):
            (self.root / path).remove()
        self._own_folders &= referenced_paths

    def _read(self, subdirs: Iterable[str], schema: StructType) -> DataFrame:
        spark = self.root.spark
        paths = [f"{self.root.location}/{subdir}" for subdir in subdirs]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def _write(
        self, rows: DataFrame | PackedRows, subdir: str, gathered: bool = False
    ) -> PartitionPaths:
        target = self.root / subdir
        if isinstance(rows, PackedRows):
            is_date_only_layout = self._layout and self._layout.store_buckets == 1
            if (
                is_date_only_layout
                and not self._gather
                and (local_path := target.mounted_at())
            ):
                write_partitions(rows, local_path, self._dated_by, self._layout.unit)
                return self._written_parts(subdir)
            rows = rows.frame()
        if self._split_by is None:
            rows.write.parquet(target.location)
            return {_UNPARTITIONED: subdir}
        output_df = rows.withColumn("part", expr(self._split_by))
        if self._gather and not gathered:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(target.location)
        return self._written_parts(subdir)

    def _written_parts(self, subdir: str) -> PartitionPaths:
        names = (self.root / subdir).names()
        parts = {name.removeprefix("part="): f"{subdir}/{name}" for name in names}
        self._own_folders.update(parts.values())
        return parts
