"""Path utilities for non-table I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

# For stored messages and lake tables. IDs, timestamp strings and JSON compress poorly with Snappy, Spark's default.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def create_file_stream_reader(
    spark: SparkSession, options: Mapping[str, str]
) -> DataStreamReader:
    """Create a stream reader that picks up every new file regardless of age.

    By default, Spark ignores files more than a week older than the newest one.
    """
    return spark.readStream.option("maxFileAge", "36500d").options(**options)


@cache
def _get_hadoop_path_class(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return _get_hadoop_path_class(self.spark)(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def path_for(self, reader: DataFrameReader | DataStreamReader) -> str:
        """Return the path to pass to ``reader``. Streams reject a plain file path but accept a matching glob."""
        if isinstance(reader, DataStreamReader) and self.file_system.isFile(
            self.hadoop_path
        ):
            return re.sub(r"(\w)\Z", r"[\1]", self.path)
        return self.path

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self.file_system.getFileStatus(self.hadoop_path).getLen()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        statuses = self.file_system.globStatus(self.hadoop_path) or ()
        return [status.getPath().toString() for status in statuses]

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        statuses = self.file_system.listStatus(self.hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def rename_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(f"Could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self)
