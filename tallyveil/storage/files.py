"""Small-file I/O through the Hadoop FileSystem API, for any file system that Spark supports."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

# Output directories allocated by this process. Only these are ever deleted.
_own_folders: set[str] = set()


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def fingerprint(self, path: str) -> str:
        """Return the file count, size and modification time, for cheap change detection."""
        summary = self._system.getContentSummary(self._path(path))
        modified_at = self._system.getFileStatus(self._path(path)).getModificationTime()
        return f"{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def new_folder(self, parent: str, prefix: str = "") -> str:
        """Return a unique output path and mark it as owned by this process."""
        folder = f"{parent}/{prefix}{uuid4().hex}"
        _own_folders.add(folder)
        return folder

    def remove_if_own(self, folder: str) -> bool:
        """Delete a directory if this process got it from ``new_folder``. Return True if deleted."""
        return folder in _own_folders and self._system.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        final_path = self._path(path)
        temp_path = self._path(final_path.getParent(), f"_pending-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(path)


@dataclass(frozen=True)
class RecordLog:
    """An append-only log stored as a directory of small JSON records, numbered from 1."""

    files: FileSystem
    path: str

    def latest(self) -> int:
        """Return the highest record number, or 0 if the log is empty."""
        filenames = [
            name for name in self.files.names(self.path) if name.endswith(".json")
        ]
        return max((int(name.removesuffix(".json")) for name in filenames), default=0)

    def read(self, number: int) -> str:
        return self.files.read_text(self._record(number))

    def newest(self) -> str | None:
        """Return the text of the latest record, or None if the log is empty."""
        number = self.latest()
        return self.read(number) if number else None

    def append(self, text: str) -> None:
        self.add(self.latest() + 1, text)

    def add(self, number: int, text: str) -> None:
        """Write record ``number``. Raise ``FileExistsError`` if another writer already wrote it."""
        self.files.create_text(self._record(number), text)

    def _record(self, number: int) -> str:
        return f"{self.path}/{number:08d}.json"
