"""Manage output directories and small files, such as reports, on any file system Spark supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Archive directory for replaced output. Spark readers ignore names that start with an underscore.
SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class StoragePath:
    """A local, HDFS or object store path, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.location.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.location.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "StoragePath":
        """The parent directory."""
        return StoragePath(
            self.spark, self.location.rstrip("/").removesuffix(self.name) or "."
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def numbers(self, pattern: str) -> list[int]:
        """Return the integer in the pattern's single capture group for each matching entry name."""
        matches = [re.fullmatch(pattern, name) for name in self.names()]
        return [int(match[1]) for match in matches if match]

    def read_text(self) -> str:
        """Read the file as UTF-8 text."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write the file through a staging path, creating any missing parent directories."""
        with self.replacing() as staging_path:
            fs, path = staging_path._resolve()
            stream = fs.create(path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    def publish_text(self, text: str) -> None:
        """Write the file like `write_text`, but raise `FileExistsError` if it already exists."""
        if self.exists():
            raise FileExistsError(self.location)
        self.write_text(text)

    @contextmanager
    def replacing(self) -> Iterator["StoragePath"]:
        """Yield a staging path that replaces this path when the block succeeds.

        Readers never see partial output, and a failed write leaves the existing output intact.
        """
        with self.parent.scratch("_draft") as staging_path:
            yield staging_path
            staging_path.take_place_of(self)

    def take_place_of(self, target: "StoragePath") -> None:
        """Move this file or directory to `target`, first archiving any existing target."""
        target.set_aside()
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if not (
            fs.mkdirs(target.parent._resolve()[1]) and fs.rename(path, target_path)
        ):
            raise OSError(f"could not move {self} to {target}")

    def set_aside(self) -> None:
        """Archive this path, if it exists, in the sibling `_superseded` directory."""
        if self.exists():
            self.take_place_of(
                self.parent
                / SUPERSEDED
                / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{self.name}"
            )

    def unused(self, prefix: str) -> "StoragePath":
        """Return a new, unique path in this directory."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def scratch(self, prefix: str) -> Iterator["StoragePath"]:
        """Yield a unique temporary path and delete it on exit."""
        temp_path = self.unused(prefix)
        try:
            yield temp_path
        finally:
            temp_path.remove()

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in the current run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _resolve(self):
        """Return the Hadoop `FileSystem` and `Path` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
