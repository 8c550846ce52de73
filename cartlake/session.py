"""Build a SparkSession configured for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, these timestamps have statistics, so date filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Fifteen streams rerun their plans every micro-batch, overflowing the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds session artifacts, and disabling isolation lets streams share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the spark-submit value is used."""
    builder = SparkSession.builder.appName("cartlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
