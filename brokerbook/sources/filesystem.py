"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

_EPOCH = datetime(1970, 1, 1)
_MILLISECOND = timedelta(milliseconds=1)

# In partition folder names, Spark escapes these characters as %XX and uses the Hive default for empty values.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def format_partition_folder(column: str, value: str) -> str:
    """Return the ``column=value`` folder name that Spark uses for a partition."""
    return f"{column}={_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value) or _HIVE_DEFAULT_PARTITION}"


def parse_partition_value(column: str, folder: str) -> str | None:
    """Parse the partition value from a folder name, or return None if it is not a partition of ``column``."""
    value = folder.removeprefix(f"{column}=")
    if value == folder:
        return None
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


class FileInfo(NamedTuple):
    """A file's URI (as in Spark's ``_metadata.file_path``), UTC modification time and size in bytes."""

    uri: str
    changed_at: datetime
    size: int


class FileSystem:
    """Wrapper for the Hadoop file system containing ``location``. Creates and renames, but never overwrites."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        )

    def files_under(self, path: str, pattern: str = "*") -> list[FileInfo]:
        """Recursively list files at or under ``path`` whose names match a glob, skipping those hidden to Spark."""
        glob_filter = self._name_filter(pattern)
        files = []
        stack = [self._path(path)]
        while stack:
            for status in self._files.listStatus(stack.pop()):
                entry_path = self._path(status.getPath().toString())
                if entry_path.getName().startswith((".", "_")):
                    continue
                if status.isDirectory():
                    stack.append(entry_path)
                elif glob_filter.accept(entry_path):
                    changed_at = _EPOCH + status.getModificationTime() * _MILLISECOND
                    files.append(
                        FileInfo(
                            entry_path.toUri().toString(), changed_at, status.getLen()
                        )
                    )
        return sorted(files)

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents."""
        self._files.mkdirs(self._path(folder))

    def make_temporary_folder(self, folder: str) -> None:
        """Create a folder that is deleted on application exit. Does nothing if the folder already exists."""
        if not self.exists(folder):
            self.make_folder(folder)
            self._files.deleteOnExit(self._path(folder))

    @contextmanager
    def own_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent`` and delete it when the context exits."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a fully written file or folder to its final path, which must not already exist."""
        if self.exists(path) or not self._files.rename(
            self._path(staging_path), self._path(path)
        ):
            raise (
                FileExistsError(path)
                if self.exists(path)
                else OSError(f"cannot rename {staging_path} to {path}")
            )
