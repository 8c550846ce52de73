"""Bronze layer: decode messages into each table's declared schema, without cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cartlake.contracts import Contract
from cartlake.functions.payloads import parse_json_object, validate_string_field
from cartlake.operators.frames import with_columns_once
from cartlake.sources.topics import MESSAGE_ORDER

LINEAGE_FIELDS = (
    StructField("_source_topic", StringType()),
    StructField("_ingested_at", TimestampType()),
)


def decode(
    messages_df: DataFrame, contract: Contract, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse messages from a table's topic into all or selected columns, plus the message ordering columns.

    A payload that is not a JSON object produces a row of nulls. A type mismatch nulls only the affected
    column, except that integers are accepted in string columns.
    """
    schema = StructType([contract.schema[name] for name in columns or contract.columns])
    payload = F.col("payload")
    record = F.col("record")
    field_exprs = [
        (
            validate_string_field(payload, field.name, record[field.name]).alias(
                field.name
            )
            if isinstance(field.dataType, StringType)
            else record[field.name].alias(field.name)
        )
        for field in schema
    ]
    topic_df = messages_df.filter(F.col("topic") == contract.name)
    parsed_df = with_columns_once(
        topic_df, {"record": parse_json_object(payload, schema)}
    )
    return parsed_df.select(*field_exprs, *MESSAGE_ORDER)


def to_bronze(messages_df: DataFrame, contract: Contract) -> DataFrame:
    """Decode messages into bronze rows, adding the source topic and ingestion timestamp."""
    return decode(messages_df, contract).select(
        *contract.columns,
        F.lit(contract.name).alias("_source_topic"),
        F.current_timestamp().alias("_ingested_at"),
    )


def latest_per_key(decoded_df: DataFrame, key: str) -> DataFrame:
    """Return the latest message for each non-null key, with ``first_sent_at`` and a ``messages`` count.

    Uses an aggregate rather than a window, so hot keys are reduced map-side before the shuffle
    and streaming input is supported.
    """
    attributes = [
        name for name in decoded_df.columns if name not in (key, *MESSAGE_ORDER)
    ]
    return (
        decoded_df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(F.struct(*MESSAGE_ORDER, *attributes)).alias("latest"),
            F.min("sent_at").alias("first_sent_at"),
            F.count("*").alias("messages"),
        )
        .select(key, "latest.*", "first_sent_at", "messages")
    )
