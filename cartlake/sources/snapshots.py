"""Tables that support atomic overwrites, either in full or by partition.

Spark's overwrite mode deletes the old files first, so a failed job loses the table. Here new data
is written to a new folder, and a small versioned manifest then lists the folders in the table.
Readers use the latest manifest. A table supports only one writer at a time.

Nothing is deleted: ``retired_folders`` lists the folders a retention job may remove when there are
no active readers or writers. Manifests must never be deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.operators.frames import empty_frame
from cartlake.sources.files import Location


@dataclass(frozen=True)
class Manifest:
    """A table version: its data paths by label, oldest first, and writer-supplied metadata."""

    version: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """Stores data folders under ``data/`` and manifests, numbered from 1, under ``versions/``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._data = Location(spark, path) / "data"
        self._versions = Location(spark, path) / "versions"

    def latest(self) -> Manifest:
        """Return the latest manifest, or version 0 if nothing has been committed."""
        # A stream commits thousands of versions a day, so use exponential search instead of listing them.
        version, step = 0, 1
        while step:
            if self._manifest_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return Manifest()
        return Manifest(version, **json.loads(self._manifest_file(version).read_text()))

    def commit(
        self, base_manifest: Manifest, parts: dict[str, str], **notes: Any
    ) -> None:
        """Commit the version after ``base_manifest``. Fails if another writer already committed it."""
        manifest_json = json.dumps(
            {"parts": parts, "notes": {**base_manifest.notes, **notes}}
        )
        self._manifest_file(base_manifest.version + 1).create_text(manifest_json)

    def new_part(self) -> str:
        """Generate a unique name for a data folder."""
        return uuid.uuid4().hex

    def path_of(self, part: str) -> str:
        return (self._data / part).path

    def retired_folders(self) -> list[str]:
        """List the data folders that the latest version does not reference."""
        active_folders = {part.split("/")[0] for part in self.latest().parts.values()}
        return [
            self.path_of(name)
            for name in self._data.child_names()
            if name not in active_folders
        ]

    def _manifest_file(self, version: int) -> Location:
        return self._versions / f"{version:012}.json"


class SnapshotTable(VersionedFolder):
    """A Parquet or JSON table that is atomically overwritten on each rerun."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path)
        self.file_format = file_format

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the given partitions."""
        manifest = self.latest()
        if not manifest.version:
            raise FileNotFoundError(f"No version of the table in {self._versions.path}")
        schema = StructType.fromJson(manifest.notes["schema"])
        labels = (
            manifest.parts.keys()
            if partitions is None
            else manifest.parts.keys() & partitions
        )
        if not labels:
            return empty_frame(self.spark, schema)
        paths = [self.path_of(manifest.parts[label]) for label in sorted(labels)]
        return self.spark.read.format(self.file_format).schema(schema).load(paths)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored snapshot."""
        base_manifest = self.latest()
        part = self.new_part()
        rows.write.format(self.file_format).save(self.path_of(part))
        self.commit(base_manifest, {"all": part}, schema=rows.schema.jsonValue())
        return self.read()

    def replace_partitions(
        self, rows: DataFrame, partition_col: Column, emptied: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving other partitions' files untouched.

        ``partition_col`` must be a non-null string for every row. Partitions in ``emptied`` are
        dropped even if no new rows replace them.
        """
        base_manifest = self.latest()
        part = self.new_part()
        writer = rows.withColumn("part", partition_col).write.partitionBy("part")
        writer.format(self.file_format).save(self.path_of(part))
        new_parts = {
            unquote(name.removeprefix("part=")): f"{part}/{name}"
            for name in (self._data / part).child_names()
            if name.startswith("part=")
        }
        retained_parts = {
            label: base_manifest.parts[label]
            for label in sorted(base_manifest.parts.keys() - set(emptied))
        }
        self.commit(
            base_manifest,
            {**retained_parts, **new_parts},
            schema=rows.schema.jsonValue(),
        )
