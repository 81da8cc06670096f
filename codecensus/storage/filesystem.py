"""File operations missing from the DataFrame API, for any storage that Spark supports."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(path).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(path))
        ]

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of all files at or under the paths matching a glob."""
        matches = self._files.globStatus(self._path(pattern)) or []
        return sum(
            self._files.getContentSummary(entry.getPath()).getLength()
            for entry in matches
        )

    def walk(
        self, pattern: str, skip: Callable[[str], object]
    ) -> Iterator[tuple[str, list[str]]]:
        """Yield the URI and relative path components of each file at or under a glob's matches."""
        stack = [
            (entry, None) for entry in self._files.globStatus(self._path(pattern)) or []
        ]
        while stack:
            entry, parent_parts = stack.pop()
            path = entry.getPath()
            parts = [*(parent_parts or []), path.getName()]
            if skip(parts[-1]):
                continue
            if entry.isDirectory():
                dir_parts = [] if parent_parts is None else parts
                stack.extend(
                    (child, dir_parts) for child in self._files.listStatus(path)
                )
            else:
                yield path.toUri().toASCIIString(), parts

    def make_folder(self, path: str) -> None:
        if not self._files.mkdirs(self._path(path)):
            raise OSError(f"Could not create {path}")

    def rename(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory that this run created at a ``unique_path``."""
        self._files.delete(self._path(path), True)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a temporary directory in ``parent`` and delete only that directory on exit."""
        temp_dir = unique_path(parent, prefix)
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self.remove(temp_dir)


def unique_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def to_local_path(location: str) -> str:
    """Convert a location on a mounted file system to a plain path for tools without URI support."""
    parts = urlsplit(location)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{location} is not on a mounted file system")
    return parts.path if parts.scheme else location
