"""Serialize source rows as messages, routed to their table's topic or the dead-letter topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.contracts import Contract
from cartlake.functions.logic import any_of
from cartlake.functions.payloads import to_json_object, encode_infinities
from cartlake.operators.frames import named, union_by_name, without_nan

DEAD_LETTER_TOPIC = "dead_letter"
MISSING_FIELDS_REASON = "missing_required_fields"
SCHEMA = "source_topic string, record_id string, topic string, dead_reason string, payload string"


def to_messages(df: DataFrame, contract: Contract) -> DataFrame:
    """Convert each row to a ``topic`` and JSON ``payload``, with its source and any ``dead_reason``.

    A row with a missing, null or NaN required field is routed to the dead-letter topic, with the
    reason and source topic added to the payload.
    """
    columns = [named(name) for name in df.columns]
    is_incomplete = any_of(
        F.col(name).isNull() if name in df.columns else F.lit(True)
        for name in contract.required_columns
    )
    error_metadata = {
        "_dead_reason": MISSING_FIELDS_REASON,
        "_source_topic": contract.name,
    }
    dead_letter_payload = to_json_object(
        *[named(name) for name in df.columns if name not in error_metadata],
        *[F.lit(value).alias(name) for name, value in error_metadata.items()],
    )
    payload = F.when(is_incomplete, dead_letter_payload).otherwise(
        to_json_object(*columns)
    )
    double_columns = [name for name, type_name in df.dtypes if type_name == "double"]
    return without_nan(df).select(
        F.lit(contract.name).alias("source_topic"),
        columns[0].cast("string").alias("record_id"),
        F.when(is_incomplete, DEAD_LETTER_TOPIC)
        .otherwise(contract.name)
        .alias("topic"),
        F.when(is_incomplete, MISSING_FIELDS_REASON).alias("dead_reason"),
        encode_infinities(payload, double_columns).alias("payload"),
    )


def routing_counts(tables: Mapping[Contract, DataFrame]) -> DataFrame:
    """Count the rows per table that ``to_messages`` would send or dead-letter, without building payloads."""
    dead_letter_count = F.count("dead_reason")
    return union_by_name(
        to_messages(df, contract).agg(
            F.lit(contract.name).alias("source_topic"),
            (F.count("*") - dead_letter_count).alias("sent"),
            dead_letter_count.alias("dead"),
        )
        for contract, df in tables.items()
    )
