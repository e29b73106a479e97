"""Path utilities for any file system that Spark supports, built on Hadoop's FileSystem API."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from contextlib import ExitStack, closing
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder path. Its write methods never overwrite existing data."""

    def __init__(self, spark: SparkSession, uri: str | os.PathLike):
        self.spark = spark
        self.uri = os.fspath(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def full_uri(self) -> str:
        """The fully qualified URI, for readers that do not know the cluster's default file system."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """List this folder's entry names in sorted order, excluding the hidden ones that Spark also ignores."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str, staged_write: StagedWrite | None = None) -> None:
        self.write_bytes(text.encode(), staged_write)

    def write_bytes(
        self, content: bytes, staged_write: StagedWrite | None = None
    ) -> None:
        """Create a small file atomically."""

        def write_content(staging: Location) -> None:
            with closing(self._file_system.create(staging._path, False)) as stream:
                stream.write(content)

        self.create(write_content, staged_write)

    def create(
        self,
        write_fn: Callable[[Location], None],
        staged_write: StagedWrite | None = None,
    ) -> None:
        """Run `write_fn` on a hidden staging path, then rename it to this path, now or when `staged_write` commits.

        An existing location is therefore always complete, and partial writes are never visible.
        """
        with StagedWrite() as standalone_write:
            write_fn((staged_write or standalone_write).of(self))

    def _hidden_sibling(self, prefix: str) -> Location:
        return Location(
            self.spark,
            f"{self._path.getParent().toString()}/_{prefix}-{uuid.uuid4().hex}",
        )

    def _move_to(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")


class StagedWrite:
    """Context manager that stages writes in hidden paths, then commits all on success or rolls all back on failure.

    With `replace`, an existing target is moved to a hidden `_replaced-*` sibling rather than deleted.
    """

    def __init__(self, replace: bool = False):
        self._replace = replace
        self._waiting: list[tuple[Location, Location]] = []

    def of(self, target: Location) -> Location:
        """Register and return a staging location that is renamed to `target` on commit."""
        staging = target._hidden_sibling("draft")
        self._waiting.append((staging, target))
        return staging

    def __enter__(self) -> StagedWrite:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        with ExitStack() as rollback:
            for staging, _ in self._waiting:
                rollback.callback(staging._file_system.delete, staging._path, True)
            if exc_type:
                return
            for staging, target in self._waiting:
                backup_moves = (
                    [(target, target._hidden_sibling("replaced"))]
                    if self._replace and target.exists()
                    else []
                )
                for source, destination in [*backup_moves, (staging, target)]:
                    source._move_to(destination)
                    rollback.callback(destination._move_to, source)
            rollback.pop_all()


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted on close or, failing that, on application exit.

    The library deletes only these folders and the staging paths of its own failed writes.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def close(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
