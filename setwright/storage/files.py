"""File metadata operations for any file system Spark supports. Not used to read or write table data."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or subdirectory in a directory listing."""

    path: str
    is_file: bool
    n_bytes: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def entries(self, directory: str) -> list[FileEntry]:
        """List a directory's immediate children, sorted by name. Return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._hadoop.listStatus(self._path(directory))
        entries = [
            FileEntry(status.getPath().toString(), status.isFile(), status.getLen())
            for status in statuses
        ]
        return sorted(entries, key=lambda entry: entry.name)

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under a directory that match a glob pattern."""
        statuses = self._hadoop.globStatus(
            self._path(f"{literal_path(directory)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in statuses or [])

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise ``OSError`` rather than overwrite an existing target."""
        destination = self._path(target)
        self._hadoop.mkdirs(destination.getParent())
        if self._hadoop.exists(destination) or not self._hadoop.rename(
            self._path(source), destination
        ):
            raise OSError(f"cannot move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._hadoop.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, path: str) -> bytes:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def first_line(self, path: str) -> str | None:
        """Return the first line of a UTF-8 file with a non-space character, or None. Lines end at LF or CRLF."""
        scanner = getattr(self._jvm, "java.util.Scanner")(
            self._hadoop.open(self._path(path)), "UTF-8"
        ).useDelimiter("\n")
        try:
            while scanner.hasNext():
                line = (
                    scanner.next()
                    .removeprefix("\N{BYTE ORDER MARK}")
                    .removesuffix("\r")
                )
                if line.strip(" "):
                    return line
            if io_error := scanner.ioException():
                raise OSError(f"cannot read {path}: {io_error}")
            return None
        finally:
            scanner.close()

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def make_temporary(self, directory: str) -> Callable[[], None]:
        """Create a temporary directory that is deleted on application exit or by the returned cleanup function."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self.make_folder(directory)
        temp_path = self._path(directory)
        self._hadoop.deleteOnExit(temp_path)

        def cleanup() -> None:
            self._hadoop.delete(temp_path, True)
            self._hadoop.cancelDeleteOnExit(temp_path)

        return cleanup
