"""Path utilities for any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Hadoop and Parquet error messages that indicate a corrupt file.
_CORRUPTION_PATTERN = re.compile(
    "ChecksumException|is not a Parquet file|corrupted file|can not read class"
    "|ParquetDecodingException|FAILED_TO_UNCOMPRESS|could not decompress|EOFException"
)


class MissingInputError(FileNotFoundError):
    """Raised when a job's input does not exist."""


def is_corruption_error(error: Exception) -> bool:
    """Return whether a read failed due to corrupt data, rather than access or configuration."""
    return bool(_CORRUPTION_PATTERN.search(str(error)))


def generate_sortable_id() -> str:
    """Generate a unique directory name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def path_of_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to a path."""
    return unquote(uri.replace(":///", ":/", 1))


def without_globs(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path, which may be a glob, matches anything."""
        return bool(self._system.globStatus(self._path))

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._system.isDirectory(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def require(self, description: str, hint: str = "") -> str:
        """Return the path to read this input from, or raise ``MissingInputError``.

        Falls back to the staged ``_ready`` copy if ``replacing`` was interrupted mid-swap.
        """
        if self.exists():
            return self.path
        if (ready_dir := self._beside("_ready/{}")).exists():
            return ready_dir.path
        raise MissingInputError(f"No {description} at {self.path}. {hint}".strip())

    def names(self) -> list[str]:
        """Return the base names matching this glob, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path) or ()
        ]

    def matches(self) -> list[str]:
        """Return the fully qualified paths matching this glob."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or ()
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when files under this path are added, removed or resized."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return (
            f"{self.path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create this file atomically via a temporary file. Never overwrites an existing file."""
        parent, name = self.path.rsplit("/", 1)
        temp_file = Location(self.spark, f"{parent}/.{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a staging path that replaces this directory once the write succeeds.

        A failed write leaves the old data in place. A successful one moves it to the sibling
        ``_replaced`` directory for manual cleanup, since jobs never delete pre-existing data.
        After an interruption at any point, ``require`` finds a complete old or new version.
        """
        ready_dir = self._beside("_ready/{}")
        if ready_dir.exists():
            self._give_way_to(ready_dir)
        staging_dir = self._beside(f"_unfinished-{{}}-{generate_sortable_id()}")
        yield staging_dir.path
        if self.exists():
            staging_dir.move_to(ready_dir)
            staging_dir = ready_dir
        self._give_way_to(staging_dir)

    def _beside(self, template: str) -> Location:
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return Location(self.spark, f"{parent}{slash}{template.format(name)}")

    def _give_way_to(self, replacement: Location) -> None:
        if self.exists():
            self.move_to(self._beside(f"_replaced/{{}}-{generate_sortable_id()}"))
        replacement.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Never overwrites an existing ``target``."""
        if target.exists():
            raise FileExistsError(f"Another job has already written {target.path}.")
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories the current job created."""
        self._system.delete(self._path, True)

    def make_temporary_child(self, name: str) -> Location:
        """Create a subdirectory that is deleted when the application exits."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        child.make_folder()
        self._system.deleteOnExit(child._path)
        return child
