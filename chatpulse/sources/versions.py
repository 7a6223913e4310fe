"""Versioned output folders, in which every write goes to a new, numbered subfolder.

A write becomes visible once its commit marker exists. As a result, a failed write leaves the output
unchanged, a replayed micro-batch supersedes its earlier attempt, and a job can read the output as
it was before the current batch. Files from earlier runs are never modified.

A write may be partitioned by the `PART` column, for example by day. A *fold* is a partition
overwrite: it supersedes earlier writes to the given partitions only.
"""

import json
import re
import time
from collections.abc import Collection, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, substr, substring_index

from chatpulse.sources.files import Folder

PART = "part"
UNPARTITIONED = ""

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLD = "fold"
_WRITE_NAME_PATTERN = re.compile(rf"v(-?\d+)_(\d+)_({_SNAPSHOT}|{_CHANGES}|{_FOLD})")
_COMMIT_MARKER_FILE = "_COMPLETE"


class _VersionedWrite(NamedTuple):
    version: int
    attempt: int
    kind: str

    @property
    def name(self) -> str:
        return f"v{self.version:08d}_{self.attempt}_{self.kind}"

    def folder_of(self, partition: str) -> str:
        return (
            self.name
            if partition == UNPARTITIONED
            else f"{self.name}/{PART}={partition}"
        )


class _CommitMarker(NamedTuple):
    holds: list[str]
    replaces: list[str]


class VersionedFolder:
    """A folder whose contents are its latest snapshot plus all subsequent changes.

    Assumes a single writer, so the folder listing is cached after this instance's first write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._complete: dict[_VersionedWrite, _CommitMarker] = {}
        self._own_writes: set[_VersionedWrite] = set()
        self._last_kind = _CHANGES

    def write(
        self, writer: DataFrameWriter, *, snapshot: bool, version: int | None = None
    ) -> str:
        """Commit a write as `version` (by default the next one) and return its path."""
        if version is None:
            version = self.last_version() + 1
        return self._save(
            writer, version, _SNAPSHOT if snapshot else _CHANGES, replaces=()
        )

    def fold(
        self, writer: DataFrameWriter, partitions: Collection[str], version: int
    ) -> None:
        """Overwrite `partitions` with the output of `writer`, as part of `version`."""
        self._save(writer, version, _FOLD, partitions)

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((write.version for write in self._writes()), default=-1)

    def purge(self) -> list[str]:
        """Delete this instance's superseded data and return superseded paths from other runs."""
        active_partitions = dict(self._needed(None))
        stale_paths = []
        for write, marker in self._writes().items():
            for partition in set(marker.holds) - active_partitions.get(write, set()):
                if write in self._own_writes:
                    self._folder.remove(write.folder_of(partition))
                elif self._folder.holds(write.folder_of(partition)):
                    stale_paths.append(self._path(write, partition))
        return sorted(stale_paths)

    def parts(self, before: int | None = None) -> dict[str, list[str]]:
        """Map each partition to its active paths, oldest first, optionally `before` a version."""
        paths: dict[str, list[str]] = {}
        for write, partitions in self._needed(before):
            for partition in partitions:
                paths.setdefault(partition, []).insert(0, self._path(write, partition))
        return paths

    def current(self, before: int | None = None) -> list[str]:
        """Return the paths of the active writes, oldest first."""
        return [self._path(write) for write, _ in self._needed(before)][::-1]

    def _needed(self, before: int | None) -> Iterator[tuple[_VersionedWrite, set[str]]]:
        """Yield each write that is not superseded, with its active partitions, newest first."""
        writes, seen_versions, superseded = self._writes(), set(), set()
        for write in sorted(writes, reverse=True):
            is_too_new = before is not None and write.version >= before
            if is_too_new or write.version in seen_versions:
                continue
            if write.kind != _FOLD:
                seen_versions.add(write.version)
            active, overwritten = (
                set(partitions) - superseded for partitions in writes[write]
            )
            if active or overwritten or write.kind == _SNAPSHOT:
                yield write, active
            if write.kind == _SNAPSHOT:
                return
            superseded |= overwritten

    def _save(
        self,
        writer: DataFrameWriter,
        version: int,
        kind: str,
        replaces: Collection[str],
    ) -> str:
        writes = self._writes()
        write = _VersionedWrite(version, time.time_ns(), kind)
        writer.save(self._path(write))
        entries = [
            name for name in self._folder.names(write.name) if name[0] not in "._"
        ]
        marker = _CommitMarker(
            sorted({name.partition("=")[2] for name in entries}), sorted(replaces)
        )
        self._folder.write_text(
            f"{write.name}/{_COMMIT_MARKER_FILE}", json.dumps(marker._asdict())
        )
        writes[write] = marker
        self._own_writes.add(write)
        if kind != _CHANGES or self._last_kind != _CHANGES:
            self._remove_own_superseded_writes(version)
        self._last_kind = kind
        return self._path(write)

    def _writes(self) -> dict[_VersionedWrite, _CommitMarker]:
        """Return the committed writes. Commit markers are immutable, so each is read only once."""
        if not self._own_writes:
            matches = filter(
                None, map(_WRITE_NAME_PATTERN.fullmatch, self._folder.names())
            )
            writes = (
                _VersionedWrite(int(match[1]), int(match[2]), match[3])
                for match in matches
            )
            markers = {
                write: self._complete.get(write) or self._marker(write)
                for write in writes
            }
            self._complete = {
                write: marker for write, marker in markers.items() if marker
            }
        return self._complete

    def _marker(self, write: _VersionedWrite) -> _CommitMarker | None:
        text = self._folder.read_text(f"{write.name}/{_COMMIT_MARKER_FILE}")
        return None if text is None else _CommitMarker(**json.loads(text))

    def _path(self, write: _VersionedWrite, partition: str = UNPARTITIONED) -> str:
        return f"{self._folder.path}/{write.folder_of(partition)}"

    def _remove_own_superseded_writes(self, version: int) -> None:
        """Delete this instance's older writes, except those needed to retry `version`."""
        retained = {write for write, _ in self._needed(before=version)}
        for write in [w for w in self._own_writes - retained if w.version < version]:
            self._folder.remove(write.name)
            self._own_writes.remove(write)
            del self._complete[write]


def written_version() -> Column:
    """Extract each row's write version from its source file path."""
    parent_folders = substring_index(
        substring_index("_metadata.file_path", "/", -3), "/", 2
    )
    version_folder = substring_index(
        substring_index(parent_folders, f"/{PART}=", 1), "/", -1
    )
    return substr(substring_index(version_folder, "_", 1), lit(2)).cast("bigint")
