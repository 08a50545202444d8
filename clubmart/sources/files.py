"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(path)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(root)

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def locate(self, name: str = ".") -> str:
        """Return the fully qualified path of ``name``."""
        return self._path(name).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(name))

    def children(self, name: str) -> list[str]:
        """List the file and directory names in a subdirectory, in sorted order."""
        entries = self._system.listStatus(self._path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_number(self, pattern: str) -> int:
        """Return the highest ``n`` for which ``pattern.format(n)`` exists, or 0 if there is none.

        Uses exponential search to avoid a directory listing, so numbers must be contiguous from 1.
        """
        number, step = 0, 1
        while step:
            if self.exists(pattern.format(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def size(self) -> int:
        """Return the total size of the directory in bytes."""
        return self._system.getContentSummary(self._root).getLength()

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._path(name))

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory, yield its path and delete it on exit."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield self.locate(name)
        finally:
            self._system.delete(self._path(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the destination exists."""
        if self.exists(new_name) or not self._system.rename(
            self._path(name), self._path(new_name)
        ):
            error_cls = FileExistsError if self.exists(new_name) else OSError
            raise error_cls(
                f"Cannot move {self.locate(name)} to {self.locate(new_name)}"
            )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
