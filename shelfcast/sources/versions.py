"""Versioned output directories with atomic commits.

Each write goes to a new numbered directory, which is committed by writing its manifest.
An interrupted write therefore leaves the previous version current, and nothing is overwritten.
Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from shelfcast.sources.files import SharedPath

_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Version:
    location: str
    manifest: dict[str, Any]

    @property
    def name(self) -> str:
        return self.location.rsplit("/", 1)[1]

    @property
    def number(self) -> int:
        return int(self.name[1:])


class VersionedFolder:
    """A directory containing the numbered versions of one output."""

    def __init__(self, root: SharedPath) -> None:
        self.root = root
        self._published: Version | None = None

    def latest(self) -> Version | None:
        """Return the latest committed version, skipping directories left by interrupted runs."""
        if self._wrote_last():
            return self._published
        for number in reversed(self._numbers()):
            version_dir = self._folder(number)
            manifest_path = version_dir / _MANIFEST
            if manifest_path.exists():
                return Version(
                    version_dir.location, json.loads(manifest_path.read_text())
                )
        return None

    def publish(
        self, write: Callable[[str], dict[str, Any] | None], **metadata: Any
    ) -> Version:
        """Call ``write`` with a new version directory, then commit that version.

        The manifest contains ``metadata`` and any entries that ``write`` returns.
        """
        last = (
            self._published.number
            if self._wrote_last()
            else max(self._numbers(), default=0)
        )
        version_dir = self._folder(last + 1)
        manifest = {**metadata, **(write(version_dir.location) or {})}
        (version_dir / _MANIFEST).publish_text(json.dumps(manifest))
        self._published = Version(version_dir.location, manifest)
        return self._published

    def _wrote_last(self) -> bool:
        """Return whether this instance wrote the latest version, avoiding a directory listing."""
        return (
            bool(self._published)
            and not self._folder(self._published.number + 1).exists()
        )

    def _numbers(self) -> list[int]:
        return sorted(
            int(name[1:]) for name in self.root.names() if re.fullmatch(r"v\d+", name)
        )

    def _folder(self, number: int) -> SharedPath:
        return self.root / f"v{number:06d}"
