"""Storage paths, schemas, and read and append operations for the lake's tables."""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from cartlake.contracts import SOURCES, Contract
from cartlake.functions.times import month_partition_column, utc_month
from cartlake.lake.erased_ids import ErasedIds
from cartlake.operators.frames import empty_frame
from cartlake.plans.bronze import LINEAGE_FIELDS
from cartlake.plans.flows import FLOWS
from cartlake.scratch import create_temp_folder
from cartlake.sources.files import (
    COMPACT_PARQUET_OPTIONS,
    Location,
    create_file_stream_reader,
)
from cartlake.sources.snapshots import Manifest, VersionedFolder
from cartlake.sources.topics import TopicPartitionedLog
from cartlake.streaming import runner

APPEND_COLUMN = "appended_at"
LAST_APPEND = "last_append"


@dataclass(frozen=True)
class LakeTable:
    """An append-only Parquet table written by a single stream.

    The schema is declared, so a downstream stream can start before the first file exists. Each append
    is written to a partition named after its batch timestamp. If ``by_month_of`` names a timestamp
    column, these are nested within monthly partitions.
    """

    spark: SparkSession
    name: str
    path: str
    schema: StructType
    progress: str
    compactions: VersionedFolder
    erased: ErasedIds
    stream_options: Mapping[str, str]
    by_month_of: str | None = None

    @property
    def month_columns(self) -> list[str]:
        return [month_partition_column(self.by_month_of)] if self.by_month_of else []

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Return all committed rows, or an empty DataFrame if the table does not exist."""
        return self.scan().drop(*self.month_columns)

    def scan(self) -> DataFrame:
        """Like ``read``, but include the month column so that date filters can prune partitions."""
        columns = [*self.schema.names, *self.month_columns]
        if not self.exists():
            return empty_frame(self.spark, self._stored_schema).select(*columns)
        manifest = self.compactions.latest()
        rows = self.appended_after(manifest).select(*columns)
        return (
            rows.union(self.compacted(manifest.parts.values()).select(*columns))
            if manifest.parts
            else rows
        )

    def appended_after(self, manifest: Manifest) -> DataFrame:
        """Return the appended rows not covered by the given compaction manifest."""
        rows = self.spark.read.schema(self._stored_schema).parquet(self.path)
        return (
            rows.filter(F.col(APPEND_COLUMN) > manifest.notes[LAST_APPEND])
            if manifest.parts
            else rows
        )

    def compacted(self, parts: Iterable[str]) -> DataFrame:
        """Read the given compacted parts."""
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.compactions.path_of("")
        )
        return reader.parquet(*map(self.compactions.path_of, parts))

    def stored_columns(self) -> list[str]:
        """Return the columns present in the data files. Compaction writes all declared columns."""
        return (
            self.schema.names
            if self.compactions.latest().parts
            else self.spark.read.parquet(self.path).columns
        )

    def superseded(self) -> list[str]:
        """List the files and folders that compactions and erasures have replaced for batch readers."""
        manifest = self.compactions.latest()
        if not manifest.parts:
            return self.compactions.retired_folders()
        folder = Location(
            self.spark,
            "/".join([self.path, *(f"{name}=*" for name in self.month_columns)]),
        )
        append_paths = (folder / f"{APPEND_COLUMN}=*").matches()
        superseded_paths = [
            path
            for path in append_paths
            if int(path.rpartition("=")[2]) <= manifest.notes[LAST_APPEND]
        ]
        return [
            *(folder / "*.parquet").matches(),
            *superseded_paths,
            *self.compactions.retired_folders(),
        ]

    def stream(self) -> DataFrame:
        """Return a stream of appended rows. Compaction does not affect this stream."""
        reader = create_file_stream_reader(self.spark, self.stream_options).schema(
            self._stored_schema
        )
        return reader.parquet(self.path).select(*self.schema.names)

    def append(self, stream: DataFrame, trigger_interval: str | None) -> StreamingQuery:
        """Start appending ``stream`` to the table, resuming from its checkpoint and filtering out erased ids."""
        rows = self._filed(self.erased.without(stream))
        return runner.start_parquet_append(
            rows,
            self.path,
            self.progress,
            trigger_interval,
            [*self.month_columns, APPEND_COLUMN],
        )

    def create(self, rows: DataFrame) -> None:
        """Create a table that has no streaming writer in one batch write. The table must not exist yet."""
        writer = (
            self._filed(rows)
            .drop(APPEND_COLUMN)
            .write.options(**COMPACT_PARQUET_OPTIONS)
        )
        writer.partitionBy(*self.month_columns).parquet(self.path)

    @property
    def _stored_schema(self) -> StructType:
        month_fields = [StructField(name, DateType()) for name in self.month_columns]
        return StructType(
            [*self.schema, *month_fields, StructField(APPEND_COLUMN, LongType())]
        )

    def _filed(self, rows: DataFrame) -> DataFrame:
        # New append timestamps must exceed the compaction high-water mark, even if the clock was set back.
        min_append_ms = self.compactions.latest().notes.get(LAST_APPEND, 0) + 1
        clock_offset_ms = max(min_append_ms - time.time_ns() // 1_000_000, 0)
        timestamped = rows.withColumn(
            APPEND_COLUMN, F.unix_millis(F.current_timestamp()) + clock_offset_ms
        )
        if not self.by_month_of:
            return timestamped
        # Rebalance so a small month is written to one file and a large one is split across tasks.
        month_column = month_partition_column(self.by_month_of)
        return timestamped.withColumn(month_column, utc_month(self.by_month_of)).hint(
            "rebalance", month_column
        )


class Layer(dict[Contract, LakeTable]):
    """A layer's tables, keyed by the contract of their source table."""

    def read(self, contract: Contract) -> DataFrame:
        return self[contract].read()

    def stream(self, contract: Contract) -> DataFrame:
        return self[contract].stream()


class Lake:
    """Tables in ``<root>/<layer>/<table>``, with streaming checkpoints in ``<progress>/<layer>_<table>``.

    ``stream_options``, such as ``maxBytesPerTrigger``, apply to streaming reads between layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        progress: str | None = None,
        stream_options: Mapping[str, str] | None = None,
    ):
        def build_table(
            layer: str,
            name: str,
            fields: Mapping[str, StructField],
            **partitioning: str,
        ) -> LakeTable:
            return LakeTable(
                spark=spark,
                name=f"{layer}/{name}",
                path=f"{root}/{layer}/{name}",
                schema=StructType(list(fields.values())),
                progress=f"{progress}/{layer}_{name}",
                compactions=VersionedFolder(spark, f"{root}/compacted/{layer}/{name}"),
                erased=self.erased,
                stream_options=stream_options or {},
                **partitioning,
            )

        self.spark = spark
        progress = progress or f"{root}/progress"
        self.erased = ErasedIds(spark, f"{root}/erased")
        self.routed = TopicPartitionedLog(
            spark, f"{root}/routed", f"{progress}/routed", stream_options or {}
        )
        self.bronze = Layer()
        self.silver = Layer()
        self.gold = Layer()
        for contract in SOURCES:
            bronze_fields = {
                field.name: field for field in (*contract.schema, *LINEAGE_FIELDS)
            }
            self.bronze[contract] = build_table("bronze", contract.name, bronze_fields)
        for flow in FLOWS:
            fields = (
                *self.bronze[flow.source].schema,
                *StructType.fromDDL(flow.derived),
            )
            silver_fields = {field.name: field for field in fields}
            gold_fields = {name: silver_fields[name] for name in flow.gold_columns}
            self.silver[flow.source] = build_table(
                "silver", flow.source.name, silver_fields
            )
            self.gold[flow.source] = build_table(
                "gold", flow.gold_table, gold_fields, by_month_of=flow.gold_time
            )

    @property
    def layers(self) -> dict[str, Layer]:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    @property
    def tables(self) -> list[LakeTable]:
        return [table for layer in self.layers.values() for table in layer.values()]

    def superseded(self) -> list[str]:
        """List the paths a retention job may delete once all streams have caught up and no other job is running.

        After they are deleted, a new stream cannot replay a table from the beginning.
        """
        return [path for table in self.tables for path in table.superseded()]


class TemporaryLake(Lake):
    """A lake in a new temporary folder. The current run creates all its files, so it may also delete them."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, create_temp_folder(spark))

    def remove_superseded(self) -> None:
        for path in self.superseded():
            location = Location(self.spark, path)
            if not location.file_system.delete(location.hadoop_path, True):
                raise OSError(f"Could not remove {path}")
