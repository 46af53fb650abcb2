"""Path helpers for directory listings and small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from tablewarden.errors import WriteRejectedError


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0] or ".")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[Location]:
        """List the directory's entries sorted by name, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content).encode() + b"\n")

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically. Never overwrites an existing file."""
        temp_file = self.parent / f"_{self.name}.{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Move a fully written file or directory to ``target``, which must not already exist."""
        if not target.parent.exists():
            self._file_system.mkdirs(target.parent._hadoop_path)
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise WriteRejectedError(
                f"could not create {target}; another writer may have done so"
            )

    def new_scratch_folder(self) -> ScratchFolder:
        """Create an empty temporary subdirectory that is deleted on application exit, if not removed earlier."""
        return ScratchFolder(self)

    @contextmanager
    def new_draft_folder(self) -> Iterator[Location]:
        """Yield a new staging subdirectory that is hidden from readers and deleted when the block exits."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._hadoop_path, True)

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchFolder(Location):
    """A uniquely named temporary directory that this application owns and can safely delete."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/scratch-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
