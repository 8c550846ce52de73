"""Query entry points that run on the ``csv_exports`` table in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.exports import uploads
from cartlake.lake import load
from cartlake.scratch import create_temp_folder
from cartlake.sources.tables import SourceFolder
from cartlake.sources.topics import FileTopics

SEND_ID = "csv-exports"


def csv_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records from all exports using the declared source schemas."""
    return uploads.load(SourceFolder(spark, data_dir).csv_exports())


def publish_csv_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all export records, preserving every column, and return the published messages."""
    messages_df = uploads.to_messages(SourceFolder(spark, data_dir).csv_exports())
    topics = FileTopics(spark, f"{output or create_temp_folder(spark)}/topics")
    load.send(messages_df, "source_table", topics, SEND_ID)
    return topics.sent(SEND_ID, messages_df.schema)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each exported column's data type from its values."""
    return uploads.infer_types(SourceFolder(spark, data_dir).csv_exports())


def csv_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and unknown columns in each export."""
    return uploads.check_headers(SourceFolder(spark, data_dir).csv_exports())
