"""File utilities that work on any file system Spark can write to."""

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# The cleaning filters are pushed down to the Parquet scan but never prune a row group. Checking
# them against column dictionaries in addition to statistics would take 40% of the scan time.
SCAN_OPTIONS = {"parquet.filter.dictionary.enabled": "false"}

# Spark's readers ignore files whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")

# Maximum micro-batch size when a stream processes a backlog. A larger file gets its own batch.
BATCH_BYTES = 32 * 1024**3


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader with recursive file lookup and a bounded micro-batch size."""
    # By default, Spark skips files that are more than a week older than the newest one.
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


def to_uris(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Convert paths to absolute, percent-encoded URIs, the format Spark uses for source files."""
    return [FileSystem(spark, path).uri(path) for path in paths]


class FileSystem:
    """Wrapper around the Hadoop file system for `location`. Only deletes paths it created."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def count(self, folder: str, pattern: str) -> int:
        """Count the directory entries that match a glob pattern."""
        return len(self._matches(folder, pattern))

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches a glob pattern, or None."""
        matches = self._matches(folder, pattern)
        return matches[-1].getPath().getName() if matches else None

    def uri(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, without percent-encoding."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def modification_times(self, folder: str) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, by the file system's clock."""
        entries = self._fs.listStatus(self._path(folder))
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def touch(self, marker_path: str) -> None:
        """Update a marker file's modification time by overwriting it with an empty file."""
        self._fs.create(self._path(marker_path), True).close()

    @contextmanager
    def marker(self, path: str) -> Iterator[None]:
        """Create a new empty marker file and delete it when the context exits."""
        marker_path = self._path(path)
        self._fs.create(marker_path, False).close()
        try:
            yield
        finally:
            self._fs.delete(marker_path, False)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def new_folder(self, parent: str, prefix: str) -> str:
        """Register and return a unique directory path under `parent`, without creating it."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def remove_own(self, folders: Iterable[str]) -> None:
        """Delete the given directories, skipping any not from this instance's `new_folder`."""
        for folder in self._own_folders.intersection(folders):
            self._fs.delete(self._path(folder), True)
            self._own_folders.discard(folder)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a unique directory under `parent` that is deleted when the application exits."""
        folder = self.new_folder(parent, prefix)
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory without overwriting an existing target."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write bytes to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_path, text.encode())
        if self._link(temp_path, path):
            self._fs.delete(self._path(temp_path), False)
        else:
            self.move(temp_path, path)

    def _link(self, source: str, target: str) -> bool:
        """Try to hard-link a locally mounted file. Unlike a rename, this never overwrites."""
        source_uri = urlsplit(self.uri(source))
        target_uri = urlsplit(self.uri(target))
        if source_uri.scheme != "file":
            return False
        try:
            os.link(unquote(source_uri.path), unquote(target_uri.path))
        except FileExistsError:
            raise
        except OSError:
            return False
        return True

    def _matches(self, folder: str, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(self._path(f"{without_wildcards(folder)}/{pattern}"))
            or ()
        )
