"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder path with the metadata operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which other programs resolve to the same location."""
        return self._system.makeQualified(self._location).toString()

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        entries = self._system.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def new_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted on exit."""
        temp_folder = self / f"{prefix}-{uuid4().hex}"
        temp_folder.create()
        temp_folder._system.deleteOnExit(temp_folder._location)
        return temp_folder

    def move_to(self, target: Folder) -> None:
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file, such as a completion marker, to the folder."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._system.create((self / name)._location, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        file_path = self / name
        if not file_path.exists():
            return None
        stream = self._system.open(file_path._location)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()
