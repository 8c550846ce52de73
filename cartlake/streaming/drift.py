"""Detect schema drift in incoming messages, which the bronze layer would otherwise hide."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.contracts import SOURCE_NAMES, SOURCES, declarations
from cartlake.functions.numbers import or_zero
from cartlake.functions.payloads import is_object
from cartlake.operators.frames import union_by_name, with_columns_once
from cartlake.operators.joins import lookup
from cartlake.sources.files import Location
from cartlake.streaming.live import UpsertTable

_DECLARED_TYPES = {
    table.name: {column.name: column.dataType.simpleString() for column in table.schema}
    for table in SOURCES
}


def _build_declared_types_map() -> Column:
    return F.from_json(
        F.lit(json.dumps(_DECLARED_TYPES)), "map<string, map<string, string>>"
    )


def _matches_declared_type(
    value: Column, json_type: Column, declared_type: Column
) -> Column:
    """Check whether a JSON value, parsed as a variant, matches the declared type."""
    is_integer = json_type == "BIGINT"
    return (
        F.when(declared_type == "string", json_type == "STRING")
        .when(declared_type == "int", is_integer & value.try_cast("int").isNotNull())
        .when(
            declared_type == "double",
            is_integer | json_type.startswith("DECIMAL") | (json_type == "DOUBLE"),
        )
        .otherwise(False)
    )


class SchemaDrift(UpsertTable):
    """Schema drift metrics for every declared or observed field of each source topic.

    Only JSON object payloads are counted. The stored row with a null field name holds the topic's total,
    from which each field's absent count is derived. The ``declarations`` file is stored next to the table.
    """

    topics = SOURCE_NAMES
    schema = """
        topic string, field_name string, present bigint, null_values bigint, valid_values bigint,
        first_drift_at timestamp, last_drift_at timestamp"""
    key = ("topic", "field_name")
    state_grows_with_data = True

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.declarations = Location(spark, base_path) / "declarations.json"

    def changes(self, stream: DataFrame) -> DataFrame:
        payload = F.col("payload")
        field_map = F.col("members")
        value = F.col("value")
        object_messages = stream.filter(
            F.col("topic").isin(*self.topics) & is_object(payload)
        )
        parsed_messages = with_columns_once(
            object_messages, {"members": F.from_json(payload, "map<string, variant>")}
        )
        field_names = F.array_append(
            F.array_distinct(F.coalesce(F.map_keys(field_map), F.array())), F.lit(None)
        )
        fields = F.transform(
            field_names,
            lambda name: F.struct(
                name.alias("field_name"), field_map[name].alias("value")
            ),
        )
        typed_fields = with_columns_once(
            parsed_messages.select("topic", "sent_at", F.inline(fields)),
            {"json_type": F.coalesce(F.schema_of_variant(value), F.lit("VOID"))},
        )

        is_null = F.col("json_type") == "VOID"
        is_valid = _matches_declared_type(
            value,
            F.col("json_type"),
            _build_declared_types_map()[F.col("topic")][F.col("field_name")],
        )
        drifted_at = F.when(~is_null & ~is_valid, F.col("sent_at"))
        return typed_fields.groupBy(*self.key).agg(
            F.count("*").alias("present"),
            F.count_if(is_null).alias("null_values"),
            F.count_if(is_valid).alias("valid_values"),
            F.min(drifted_at).alias("first_drift_at"),
            F.max(drifted_at).alias("last_drift_at"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.declarations.exists():
            self.declarations.create_text(declarations())
        super().apply(batch, batch_id)

    def read(self) -> DataFrame:
        metrics = self.table.read()
        declared_fields = (
            self.spark.range(0, 1, 1, 1)
            .select(F.explode(_build_declared_types_map()).alias("topic", "types"))
            .select("topic", F.explode("types").alias("field_name", "declared_type"))
        )
        fields = union_by_name(
            [metrics.filter("field_name IS NOT NULL"), declared_fields]
        )
        field_metrics = fields.groupBy(*self.key).agg(
            *[F.max(c).alias(c) for c in fields.columns if c not in self.key]
        )
        # Safe to broadcast: there is only one row for each of the seven topics.
        topic_totals = F.broadcast(
            metrics.filter("field_name IS NULL").select(
                "topic", F.col("present").alias("messages")
            )
        )
        present_count, null_count, valid_count = map(
            or_zero, ("present", "null_values", "valid_values")
        )
        return lookup(field_metrics, topic_totals, "topic").select(
            *self.key,
            "declared_type",
            (or_zero("messages") - present_count).alias("absent_values"),
            null_count.alias("null_values"),
            valid_count.alias("valid_values"),
            (present_count - null_count - valid_count).alias("drifted_values"),
            "first_drift_at",
            "last_drift_at",
        )
