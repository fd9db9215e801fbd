"""Basic file operations for jobs, on whichever file system a path resolves to.

This module never deletes a caller-supplied path. Replaced or dropped contents are moved to a
hidden sibling ``.replaced`` directory, where they remain until an operator or a storage
lifecycle rule removes them.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tableferry.threads import parallel_map

REPLACED_MARKER = ".replaced"
STAGING_PREFIX = ".staging-"
BACKUP_PREFIX = ".previous-"


class Location:
    """A path to a file or directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._parse(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return self._on_same_system(self._parse(f"{str(self).rstrip('/')}/{name}"))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return self._on_same_system(self._path.getParent())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def listing(self) -> dict[str, float]:
        """Map each name in this directory to its modification time in epoch seconds."""
        if not self.exists():
            return {}
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in self._files.listStatus(self._path)
        }

    def find(self, *patterns: str) -> list[str]:
        """Return the paths that match the glob patterns, relative to this directory."""
        jvm = self.spark._jvm
        prefix_length = len(str(self).rstrip("/")) + 1
        to_paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        to_scala_seq = getattr(jvm, "scala.Predef").genericWrapArray
        escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(self).rstrip("/"))

        def expand_glob(pattern: str) -> list[str]:
            # Fetch all paths as a single string to avoid one JVM call per path.
            statuses = self._files.globStatus(self._parse(f"{escaped_dir}/{pattern}"))
            return (
                [
                    path[prefix_length:]
                    for path in to_scala_seq(to_paths(statuses))
                    .mkString("\0")
                    .split("\0")
                ]
                if statuses
                else []
            )

        return [path for paths in parallel_map(expand_glob, patterns) for path in paths]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(
                getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").toByteArray(
                    stream
                )
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist."""
        target.parent.make_folder()
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def set_aside(self) -> Location:
        """Archive this path in the ``.replaced`` directory, hidden from readers, and return its new location."""
        timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S")
        archive_path = (
            self.parent
            / REPLACED_MARKER
            / f"{self.name.removeprefix(BACKUP_PREFIX)}.{timestamp}.{uuid.uuid4().hex[:8]}"
        )
        self.move_to(archive_path)
        return archive_path

    @contextmanager
    def temporary_child(
        self, prefix: str, keep_while: str | None = None
    ) -> Iterator[Location]:
        """Yield a unique temporary path in this directory.

        The path is deleted on exit, unless it contains a file named ``keep_while`` at that point.
        """
        child = self / f"{prefix}{uuid.uuid4().hex}"
        try:
            yield child
        finally:
            if not (keep_while and (child / keep_while).exists()):
                self._files.delete(child._path, True)

    @contextmanager
    def replacement(self) -> Iterator[Location]:
        """Yield a staging path that replaces this path if the block succeeds.

        Until then readers see the previous contents, which a failure leaves intact. During the swap they are
        kept at a fixed backup path, from which :meth:`undo_cut_off_swap` restores them after a crash.
        """
        self._settle_swap()
        with self.parent.temporary_child(f"{STAGING_PREFIX}{self.name}.") as staging:
            yield staging
            try:
                if self.exists():
                    self.move_to(self._previous)
                staging.move_to(self)
            finally:
                self._settle_swap()

    def undo_cut_off_swap(self, grace_seconds: float = 0.0) -> None:
        """Restore the previous contents if a replacement was interrupted between its two renames.

        If a writer may still be active, pass ``grace_seconds`` to give it time to finish the second rename.
        """
        for delay in (0.0, grace_seconds):
            time.sleep(delay)
            if self.exists() or not self._previous.exists():
                return
        self._previous.move_to(self)

    @property
    def _previous(self) -> Location:
        return self.parent / f"{BACKUP_PREFIX}{self.name}"

    def _settle_swap(self) -> None:
        self.undo_cut_off_swap()
        if self._previous.exists():
            self._previous.set_aside()

    def _on_same_system(self, path) -> Location:
        location = copy(self)
        location._path = path
        return location
