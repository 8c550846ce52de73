"""A consumer for the dead-letter topic that stores every rejected message with its failure reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartlake.contracts import SOURCES
from cartlake.functions.logic import case_when
from cartlake.functions.payloads import parse_json_object
from cartlake.operators.frames import with_columns_once
from cartlake.plans.publish import DEAD_LETTER_TOPIC
from cartlake.sources.topics import MESSAGE_SCHEMA
from cartlake.streaming.live import AppendOnlyTable


class DeadLetters(AppendOnlyTable):
    """Dead letters with their raw payload and, where known, source topic, reason and missing fields."""

    topics = (DEAD_LETTER_TOPIC,)
    schema = f"{MESSAGE_SCHEMA}, source_topic string, dead_reason string, missing_fields string"

    def changes(self, stream: DataFrame) -> DataFrame:
        record = F.col("record")
        required_by_table = {
            contract.name: sorted(contract.required_columns) for contract in SOURCES
        }
        # Parse fields as strings so that they count as present regardless of their JSON type.
        field_names = sorted(
            {"_source_topic", "_dead_reason"}.union(*required_by_table.values())
        )
        schema = StructType([StructField(name, StringType()) for name in field_names])
        missing_by_table = {
            table: F.concat_ws(
                ",", *[F.when(record[name].isNull(), name) for name in names]
            )
            for table, names in required_by_table.items()
        }
        return with_columns_once(
            stream, {"record": parse_json_object(F.col("payload"), schema)}
        ).select(
            *stream.columns,
            record["_source_topic"].alias("source_topic"),
            record["_dead_reason"].alias("dead_reason"),
            case_when(record["_source_topic"], missing_by_table).alias(
                "missing_fields"
            ),
        )


def summarize_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Count ``DeadLetters`` rows by source, reason and missing fields, with each group's time range."""
    return dead_letters.groupBy("source_topic", "dead_reason", "missing_fields").agg(
        F.count("*").alias("messages"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
