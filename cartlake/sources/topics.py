"""Message transports: a Kafka cluster, a file-based log, or a table of historical messages.

Every transport gives consumers the columns of ``MESSAGE_SCHEMA``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.frames import empty_frame
from cartlake.sources.files import (
    COMPACT_PARQUET_OPTIONS,
    Location,
    create_file_stream_reader,
)
from cartlake.streaming import runner

MESSAGE_SCHEMA = "topic string, partition_no int, msg_offset bigint, sent_at timestamp, payload string"

# Sort key that orders a topic's messages from earliest to latest.
MESSAGE_ORDER = ("sent_at", "partition_no", "msg_offset")

# The low 33 bits of monotonically_increasing_id hold the row number within a partition.
_ROW_BITS = 33


class MessageSource(Protocol):
    """Reads messages from the given topics (all by default), starting at the earliest offset."""

    def read(self, *topics: str) -> DataFrame: ...

    def subscribe(self, *topics: str) -> DataFrame: ...


class Transport(MessageSource, Protocol):
    """A message source that also supports publishing."""

    def send(self, messages: DataFrame, send_id: str) -> bool:
        """Publish rows of ``topic`` and ``payload``. Return False if ``send_id`` already completed."""


@dataclass(frozen=True)
class MessageTable:
    """Historical messages from all topics, stored in one Parquet table."""

    spark: SparkSession
    path: str
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def read(self, *topics: str) -> DataFrame:
        return self._only(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path), topics
        )

    def subscribe(self, *topics: str) -> DataFrame:
        reader = create_file_stream_reader(self.spark, self.stream_options).schema(
            MESSAGE_SCHEMA
        )
        return self._only(
            reader.parquet(Location(self.spark, self.path).path_for(reader)), topics
        )

    @staticmethod
    def _only(messages: DataFrame, topics: tuple[str, ...]) -> DataFrame:
        return messages.filter(F.col("topic").isin(*topics)) if topics else messages


@dataclass(frozen=True)
class TopicPartitionedLog:
    """A copy of a message table, partitioned by topic so that consumers scan only their own topics."""

    spark: SparkSession
    path: str
    progress: str
    stream_options: Mapping[str, str] = field(default_factory=dict)

    # Spark places the partition column last on read.
    _SCHEMA = "partition_no int, msg_offset bigint, sent_at timestamp, payload string, topic string"

    def route(self, messages: DataFrame, every: str | None) -> StreamingQuery:
        """Start a streaming query that copies each message to its topic's partition exactly once."""
        return runner.start_parquet_append(
            messages, self.path, self.progress, every, partition_by=["topic"]
        )

    def subscribe(self, *topics: str) -> DataFrame:
        messages = (
            create_file_stream_reader(self.spark, self.stream_options)
            .schema(self._SCHEMA)
            .parquet(self.path)
        )
        return messages.filter(F.col("topic").isin(*topics))


@dataclass(frozen=True)
class FileTopics:
    """Topics stored as folders of Parquet files, for a data lake without a message broker.

    Each send is written to a staging folder and then renamed into the log, so it appears atomically.
    Sends are partitioned by topic, so consumers scan only their own topics.
    """

    spark: SparkSession
    path: str
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def send(self, messages: DataFrame, send_id: str) -> bool:
        """Append messages with all their columns, preserving partition, offset and timestamp from another log."""
        root = Location(self.spark, self.path)
        target_dir = root / "sends" / f"send-{send_id}"
        if target_dir.exists():
            return False
        if "msg_offset" not in messages.columns:
            base_offset = len((root / "sends").child_names()) << _ROW_BITS
            row_in_partition = F.monotonically_increasing_id().bitwiseAND(
                (1 << _ROW_BITS) - 1
            )
            messages = messages.withColumns(
                {
                    "partition_no": F.spark_partition_id(),
                    "msg_offset": row_in_partition + base_offset,
                    "sent_at": F.current_timestamp(),
                }
            )
        staging_dir = root / "drafts" / uuid.uuid4().hex
        routed_messages = messages.withColumn("route", F.col("topic"))
        routed_messages.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
            "route"
        ).parquet(staging_dir.path)
        staging_dir.rename_to(target_dir)
        return True

    def sent(self, send_id: str, schema: StructType | str) -> DataFrame:
        """Read the stored messages of a completed send with the given schema."""
        send_dir = Location(self.spark, self.path) / "sends" / f"send-{send_id}"
        return self.spark.read.schema(schema).parquet(send_dir.path).drop("route")

    def read(self, *topics: str) -> DataFrame:
        folders = self._folders(topics).matches()
        if not folders:
            return empty_frame(self.spark, MESSAGE_SCHEMA)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(*folders)

    def subscribe(self, *topics: str) -> DataFrame:
        reader = create_file_stream_reader(self.spark, self.stream_options).schema(
            MESSAGE_SCHEMA
        )
        return reader.parquet(self._folders(topics).path)

    def _folders(self, topics: tuple[str, ...]) -> Location:
        topic_glob = "{" + ",".join(topics) + "}" if topics else "*"
        return Location(self.spark, self.path) / "sends" / "*" / f"route={topic_glob}"


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    The idempotent producer deduplicates retried requests, and a marker file in the ``receipts``
    folder stops a completed send from being repeated. Spark's Kafka sink is not transactional, so a
    failed task can still produce duplicates; ``streaming.replays`` removes them.
    """

    spark: SparkSession
    servers: str
    receipts: str
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, messages: DataFrame, send_id: str) -> bool:
        success_marker = Location(self.spark, self.receipts) / f"send-{send_id}"
        if success_marker.exists():
            return False
        to_kafka_records(messages).write.format("kafka").options(
            **self.producer_options()
        ).save()
        success_marker.create_text(self.servers)
        return True

    def read(self, *topics: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.consumer_options(*topics)
        )
        return from_kafka_records(reader.load())

    def subscribe(self, *topics: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.consumer_options(*topics)
        )
        return from_kafka_records(reader.load())

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.retries": "5",
            **self.options,
        }

    def consumer_options(self, *topics: str) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **subscription,
            **self.options,
        }


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records with UTF-8 values and no key."""
    return messages.select("topic", F.encode("payload", "UTF-8").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )
