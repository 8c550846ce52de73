"""Build and store a JSON data quality report per table, and derive quality scores from the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.functions import bands
from cartlake.functions.times import current_timestamp_string
from cartlake.quality import profile
from cartlake.scratch import materialize
from cartlake.sources.snapshots import SnapshotTable


def _collect_column_profiles(profile_df: DataFrame) -> Column:
    """Aggregate a table's profile rows (one per column) into a map of column name to metrics."""
    metrics = F.struct(
        *[name for name in profile_df.columns if name not in profile.COLUMN_KEY]
    )
    return F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("column_name", metrics)))
    )


def _build_completeness_section(counts_df: DataFrame) -> DataFrame:
    completeness_df = profile.summarize_completeness(counts_df)
    return completeness_df.groupBy("table_name").agg(
        F.count("*").cast("int").alias("column_count"),
        F.sum(F.rint(F.col("completeness_pct") * 100)).alias("hundredths"),
        _collect_column_profiles(completeness_df).alias("completeness"),
    )


def _build_numeric_section(tables: Mapping[str, DataFrame]) -> DataFrame:
    stats_df = profile.numeric_statistics(tables)
    return stats_df.groupBy("table_name").agg(
        _collect_column_profiles(stats_df).alias("numeric_stats")
    )


def build_reports(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one nested report row per table.

    Each table is scanned twice: once in full and once for its numeric columns. The overall score is
    the mean completeness percentage minus the duplicate row percentage.
    """
    counts_df, stats_df = run_concurrently(
        spark,
        lambda build_section: materialize(build_section(tables)),
        (profile.census, _build_numeric_section),
    )
    duplicates_df = profile.summarize_duplicates(counts_df)
    completeness_df = _build_completeness_section(counts_df)
    penalty = F.rint(F.col("full_duplicate_pct") * 100) * F.col("column_count")
    score = (F.col("hundredths") - penalty) / (F.col("column_count") * 100)
    return (
        duplicates_df.join(completeness_df, "table_name")
        .join(stats_df, "table_name", "left")
        .select(
            "table_name",
            F.lit(current_timestamp_string()).alias("timestamp"),
            "row_count",
            "column_count",
            "completeness",
            F.struct("full_duplicate_rows", "unique_rows", "full_duplicate_pct").alias(
                "duplicates"
            ),
            "numeric_stats",
            F.bround(F.when(score < 0, 0.0).otherwise(score), 2).alias("overall_score"),
        )
    )


class ReportStore:
    """Stores the latest report for every table that has been profiled."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, "json")

    def save(self, reports_df: DataFrame) -> None:
        """Overwrite the reports for the tables in ``reports_df``, leaving other reports unchanged."""
        self.table.replace_partitions(reports_df, F.col("table_name"))

    def read(self) -> DataFrame:
        return self.table.read()


def scores(reports_df: DataFrame, worst_columns: int = 3) -> DataFrame:
    """Return each table's counts, score and least complete columns. Empty tables have a null score."""

    def build_sort_key(entry: Column) -> Column:
        metrics = entry["value"]
        return F.struct(
            metrics["completeness_pct"], metrics["position"], entry["key"].alias("name")
        )

    ranked_columns = F.sort_array(
        F.transform(F.map_entries("completeness"), build_sort_key)
    )
    has_rows = F.col("row_count") > 0
    return reports_df.select(
        "table_name",
        "row_count",
        "column_count",
        "duplicates.*",
        "overall_score",
        F.when(has_rows, bands.QUALITY_SCORE.band("overall_score")).alias("score_band"),
        F.when(has_rows, F.slice(ranked_columns["name"], 1, worst_columns)).alias(
            "worst_columns"
        ),
    )
