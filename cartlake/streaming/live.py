"""Base classes for tables maintained by a streaming query.

These tables never drop late rows, and their contents are independent of micro-batch boundaries and
arrival order.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake import scratch
from cartlake.sources.keyed import KeyedTable
from cartlake.streaming import runner

DEFAULT_INTERVAL = "30 seconds"


class LiveTable(ABC):
    """A table stored under ``base_path``, along with the checkpoint of its streaming query.

    A table that consumes messages lists its ``topics``; an empty sequence means all topics.
    """

    schema: str
    topics: Sequence[str] = ()
    state_grows_with_data = False

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.path = f"{base_path}/table"
        self.progress = f"{base_path}/progress"

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan. Aggregations emit the groups updated by each micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    @abstractmethod
    def _write(
        self, changes: DataFrame, trigger_interval: str | None
    ) -> StreamingQuery: ...

    def start(
        self, stream: DataFrame, trigger_interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the last checkpoint."""
        with (
            runner.state_on_disk(self.spark)
            if self.state_grows_with_data
            else nullcontext()
        ):
            return self._write(self.changes(stream), trigger_interval)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the table's current rows."""
        runner.await_streams(self.start(stream, runner.TRIGGER_AVAILABLE_NOW))
        return self.read()


class AppendOnlyTable(LiveTable):
    """A live table whose rows never change once they are written."""

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _write(
        self, changes: DataFrame, trigger_interval: str | None
    ) -> StreamingQuery:
        return runner.start_parquet_append(
            changes, self.path, self.progress, trigger_interval
        )


class UpsertTable(LiveTable):
    """A live table with one row per ``key``. Set ``searched`` if batches look up rows by the first key column."""

    key: Sequence[str]
    searched = False

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        key_hash = F.xxhash64(self.key[0]) if self.searched else None
        self.table = KeyedTable(spark, self.path, self.schema, self.key, key_hash)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of ``changes``. Subclasses with auxiliary tables must write ``table`` last."""
        self.table.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _write(
        self, changes: DataFrame, trigger_interval: str | None
    ) -> StreamingQuery:
        return runner.start_foreach_batch(
            changes, self._handle, self.progress, trigger_interval
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # The batch is already in the table, but Spark only commits streaming state if it is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with scratch.scope(self.spark):
            self.apply(batch, batch_id)
