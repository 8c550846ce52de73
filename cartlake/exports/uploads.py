"""Load and inspect CSV exports whose headers and quoting vary from file to file.

Spark's CSV reader applies one header to all files, so each file is parsed with built-in expressions
instead. Only splitting a file into records needs its full text; the records are then parsed in chunks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.contracts import SOURCE_FIELDS, SOURCE_NAMES, SOURCES, Contract
from cartlake.functions import delimited
from cartlake.functions.logic import case_when
from cartlake.functions.payloads import to_json_value
from cartlake.functions.times import parse_time
from cartlake.operators.frames import with_columns_once
from cartlake.plans.publish import DEAD_LETTER_TOPIC, MISSING_FIELDS_REASON
from cartlake.quality.validation import ERROR, PASSED

RECORDS_PER_CHUNK = 10_000


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<path>/<source table>/<name>.csv`` files, one per row. A numeric name becomes the ``file_id``."""
    path_parts = F.split("path", "/")
    numeric_id = F.regexp_extract(
        F.element_at(path_parts, -1), r"\A(\d+)\.csv\z", 1
    ).try_cast("long")
    return spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select(
        F.coalesce(numeric_id, F.xxhash64(F.slice(path_parts, -2, 2))).alias("file_id"),
        F.element_at(path_parts, -2).alias("source_table"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").cast("string").alias("csv_text"),
    )


def _parse_files(exports_df: DataFrame) -> DataFrame:
    """Split each file into its ``header`` fields and unparsed data ``records``."""
    lines = F.col("lines")
    header = F.coalesce(delimited.fields(F.get(lines, 0)), F.array())
    return (
        with_columns_once(exports_df, {"lines": delimited.records(F.col("csv_text"))})
        .transform(with_columns_once, {"header": header})
        .select(
            "file_id",
            "source_table",
            "header",
            F.slice(lines, 2, F.size(lines)).alias("records"),
        )
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file's records into chunks and repartition them. ``skipped`` is the chunk's record offset."""
    offsets = F.sequence(F.lit(0), F.size("records"), F.lit(RECORDS_PER_CHUNK))

    def build_chunk(offset: Column) -> Column:
        records = F.slice("records", offset + 1, RECORDS_PER_CHUNK)
        return F.struct(offset.alias("skipped"), records.alias("records"))

    chunks_df = files.select(
        "file_id", "source_table", "header", F.inline(F.transform(offsets, build_chunk))
    )
    return chunks_df.repartition("file_id", "skipped")


def _filter_source_tables(exports_df: DataFrame) -> DataFrame:
    return exports_df.filter(F.col("source_table").isin(*SOURCE_NAMES))


def _columns_for_source_table(columns: Callable[[Contract], list[str]]) -> Column:
    """Return an array of the column names that ``columns`` selects for each row's source table."""
    return case_when(
        F.col("source_table"),
        {contract.name: F.lit(columns(contract)) for contract in SOURCES},
    )


def _explode_records(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into one row per record, adding ``record_no`` and the parsed ``fields``."""
    return (
        chunks_df.select("*", F.posexplode("records").alias("index", "record"))
        .transform(with_columns_once, {"fields": delimited.fields(F.col("record"))})
        .withColumn("record_no", F.col("skipped") + F.col("index") + 1)
    )


def load(exports_df: DataFrame) -> DataFrame:
    """Return one row per record, with fields mapped by the file's header and cast to their declared types.

    The result has the columns of all source tables. Columns that belong to other tables are null, as are
    fields that are missing, empty or cannot be cast.
    """
    expected_columns = _columns_for_source_table(lambda contract: contract.columns)
    header_indices = F.transform(
        expected_columns, lambda name: F.array_position("header", name).cast("int") - 1
    )
    records_df = _explode_records(
        _split_into_chunks(_parse_files(_filter_source_tables(exports_df))).withColumn(
            "places", header_indices
        )
    )

    def get_field(name: str) -> Column:
        index_by_table = {
            c.name: F.lit(c.columns.index(name)) for c in SOURCES if name in c.columns
        }
        return F.get(
            "fields", F.get("places", case_when(F.col("source_table"), index_by_table))
        )

    return records_df.select(
        "file_id",
        "record_no",
        "source_table",
        *[get_field(field.name).alias(field.name) for field in SOURCE_FIELDS],
    ).withColumns(
        {f.name: delimited.cast_field(F.col(f.name), f.kind) for f in SOURCE_FIELDS}
    )


def to_messages(exports_df: DataFrame) -> DataFrame:
    """Convert each record to a ``topic`` and a JSON ``payload`` containing every column in its file's header.

    Declared columns are cast as in ``load``; others remain strings. A record missing a required field
    is routed to the dead-letter topic, with the reason and source topic added to its payload.
    """

    def is_declared_as(kind: str, name: Column) -> Column:
        return F.array_contains(
            _columns_for_source_table(
                lambda contract: [f.name for f in contract.fields if f.kind == kind]
            ),
            name,
        )

    def build_entry(name: Column, value: Column) -> Column:
        return F.struct(name.alias("name"), value.alias("value"))

    def field_to_entry(name: Column) -> Column:
        field = F.get("fields", F.array_position("header", name).cast("int") - 1)
        json_by_kind = {
            kind: to_json_value(delimited.cast_field(field, kind), kind)
            for kind in ("int", "double", "text")
        }
        value = F.when(is_declared_as("int", name), json_by_kind["int"])
        return build_entry(
            name,
            value.when(
                is_declared_as("double", name), json_by_kind["double"]
            ).otherwise(json_by_kind["text"]),
        )

    entries = F.transform(F.array_except("header", F.lit([""])), field_to_entry)
    records_df = with_columns_once(
        _explode_records(
            _split_into_chunks(_parse_files(_filter_source_tables(exports_df)))
        ),
        {"members": entries},
    )

    populated_columns = F.filter("members", lambda entry: entry["value"] != "null")[
        "name"
    ]
    is_dead_letter = (
        F.size(
            F.array_except(
                _columns_for_source_table(lambda contract: contract.required_columns),
                populated_columns,
            )
        )
        > 0
    )
    error_metadata = {
        "_dead_reason": F.lit(MISSING_FIELDS_REASON),
        "_source_topic": F.col("source_table"),
    }
    dead_letter_entries = F.concat(
        F.filter("members", lambda entry: ~entry["name"].isin(*error_metadata)),
        F.array(
            *[
                build_entry(F.lit(name), to_json_value(value, "text"))
                for name, value in error_metadata.items()
            ]
        ),
    )
    json_pairs = F.transform(
        F.when(is_dead_letter, dead_letter_entries).otherwise(F.col("members")),
        lambda entry: F.concat_ws(
            ":", to_json_value(entry["name"], "text"), entry["value"]
        ),
    )
    return records_df.select(
        "file_id",
        "record_no",
        "source_table",
        F.when(is_dead_letter, DEAD_LETTER_TOPIC)
        .otherwise(F.col("source_table"))
        .alias("topic"),
        F.concat(F.lit("{"), F.array_join(json_pairs, ","), F.lit("}")).alias(
            "payload"
        ),
    )


def check_headers(exports_df: DataFrame) -> DataFrame:
    """Report each file's missing non-nullable columns and unknown columns. Only missing columns are errors."""
    missing_columns = F.array_except(
        _columns_for_source_table(lambda contract: contract.not_null_columns), "header"
    )
    unknown_columns = F.array_except(
        "header", _columns_for_source_table(lambda contract: ["", *contract.columns])
    )
    has_missing_columns = F.size("missing_columns") > 0
    return (
        _parse_files(_filter_source_tables(exports_df))
        .select(
            "file_id",
            "source_table",
            F.size("records").cast("long").alias("records"),
            F.sort_array(missing_columns).alias("missing_columns"),
            F.sort_array(unknown_columns).alias("unknown_columns"),
        )
        .withColumn("severity", F.when(has_missing_columns, ERROR).otherwise(PASSED))
        .withColumn(
            "affected_rows", F.when(has_missing_columns, F.col("records")).otherwise(0)
        )
    )


def infer_types(exports_df: DataFrame) -> DataFrame:
    """Count each column's values by type and infer its data type.

    Shows where schema inference differs from the declared schema, e.g. for zip codes and ``5.0``.
    """
    value = F.col("value")
    # arrays_zip pads with nulls: extra fields get a null name, and header-only files get null values.
    cells = F.arrays_zip(
        F.col("header").alias("column_name"), F.col("fields").alias("value")
    )
    value_type = (
        F.when(value.rlike(r"\A-?\d+\z"), "integer")
        .when(value.rlike(r"\A-?\d+\.\d+\z"), "decimal")
        .when(parse_time(value).isNotNull(), "time")
        .when(value != "", "other")
    )
    type_names = ("integer", "decimal", "time", "other")
    integer_count, decimal_count, time_count, other_count = (
        F.col(f"{name}_values") for name in type_names
    )
    inferred_type = (
        F.when((time_count + other_count == 0) & (decimal_count > 0), "double")
        .when((time_count + other_count == 0) & (integer_count > 0), "integer")
        .when(
            (integer_count + decimal_count + other_count == 0) & (time_count > 0),
            "timestamp",
        )
        .otherwise("string")
    )
    return (
        _split_into_chunks(_parse_files(exports_df))
        .select("source_table", "header", F.explode_outer("records").alias("record"))
        .withColumn("fields", F.coalesce(delimited.fields(F.col("record")), F.array()))
        .select("source_table", F.inline(cells))
        .filter(F.col("column_name") != "")
        .withColumn("kind", value_type)
        .groupBy("source_table", "column_name")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(f"{name}_values")
                for name in type_names
            ]
        )
        .withColumn("inferred_type", inferred_type)
    )
