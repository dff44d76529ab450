"""The working directory for a job's intermediate tables, models and exports."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.packed import PackedRows
from shelfcast.session import ensure_checkpoint_dir
from shelfcast.sources.files import SharedPath
from shelfcast.sources.tables import PartitionLayout, VersionedTable
from shelfcast.sources.versions import Version, VersionedFolder


@dataclass(frozen=True)
class Workspace:
    """Named results cached under one directory.

    Each result is stored with its ``basis``, a fingerprint of the inputs and settings passed to
    ``given``. Later runs in the same directory reuse committed results with a matching
    fingerprint, and rebuild any that are missing, incomplete or stale.
    """

    root: SharedPath
    basis: str = ""

    @classmethod
    def open(cls, spark: SparkSession, work_dir: str | None = None) -> Workspace:
        """Resume in ``work_dir``, or start a new workspace under the checkpoint directory."""
        location = (
            work_dir or f"{ensure_checkpoint_dir(spark)}/shelfcast-{uuid.uuid4().hex}"
        )
        return cls(SharedPath(spark, location))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def given(self, *inputs: object) -> Workspace:
        """Return a workspace in the same directory whose fingerprint also covers ``inputs``."""
        return replace(
            self, basis=hashlib.sha256(repr((self.basis, inputs)).encode()).hexdigest()
        )

    def inside(self, name: str) -> Workspace:
        return replace(self, root=self.root / name)

    def location(self, name: str) -> str:
        return f"{self.root.location}/{name}"

    def table(
        self, name: str, layout: PartitionLayout | None = None, **options: Any
    ) -> VersionedTable:
        return VersionedTable(self.root / name, layout, **options)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table ``name``, materializing it first if it is missing or stale."""
        return self.ensure_table(name, build).read()

    def ensure_table(
        self,
        name: str,
        build: Callable[[], DataFrame | PackedRows],
        layout: PartitionLayout | None = None,
        **options: Any,
    ) -> VersionedTable:
        table = self.table(name, layout, **options)
        if table.notes().get("basis") != self.basis:
            table.write(build(), basis=self.basis)
        return table

    def finished(self, name: str) -> Version | None:
        """Return the latest committed version of artifact ``name``, or None if missing or stale."""
        version = VersionedFolder(self.root / name).latest()
        return (
            version if version and version.manifest.get("basis") == self.basis else None
        )

    def publish(
        self, name: str, write: Callable[[str], dict[str, Any] | None]
    ) -> Version:
        """Commit a new version of artifact ``name``; ``write`` receives the output directory."""
        return VersionedFolder(self.root / name).publish(write, basis=self.basis)

    def export(self, name: str, write: Callable[[str], None]) -> str:
        """Return the directory of artifact ``name``, calling ``write`` if it is missing or stale."""
        return (self.finished(name) or self.publish(name, write)).location
