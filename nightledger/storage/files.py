"""File operations on any Hadoop-compatible file system, through Spark's Hadoop client."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path: absolute and including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, folder: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def empty_files(self, folder: str) -> list[tuple[str, int]]:
        """Return the name and modification time (epoch milliseconds) of each zero-byte file."""
        entries = self._system.listStatus(self._path(folder))
        empty = (entry for entry in entries if entry.getLen() == 0 and entry.isFile())
        return [
            (entry.getPath().getName(), entry.getModificationTime()) for entry in empty
        ]

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        entries = self._system.globStatus(self._path(pattern)) or ()
        return [entry.getPath().toString() for entry in entries]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob pattern, or None."""
        entries = self._system.globStatus(self._path(pattern))
        return entries[len(entries) - 1].getPath().toString() if entries else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, folder: str, name: str, text: str) -> None:
        self.create(folder, name, text.encode())

    def create(self, folder: str, name: str, content: bytes) -> None:
        """Create a file atomically. Fails if it already exists."""
        temp_path = f"{folder}/_{uuid4().hex}.pending"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, f"{folder}/{name}")

    def move(self, source: str, target: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")


class ManagedFolder(FileSystem):
    """A newly created, uniquely named folder. This library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = self.qualified(f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder(self.path)

    def remove(self) -> None:
        self._system.delete(self._path(self.path), True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path(self.path))
