"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in any session."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def children(self) -> list[Location]:
        """Return this directory's entries sorted by name, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return [self / name for name in sorted(names)]

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified_at(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. Fails if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Move a staging directory created by this application to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"{self.path} cannot become {target.path}")

    def remove_scratch(self) -> None:
        """Recursively delete a scratch directory created by this application."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        self._file_system.deleteOnExit(self._hadoop_path)
