"""The validation log (one JSON line per validated table) and the reports derived from it."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions.numbers import or_zero
from cartlake.functions.payloads import parse_json_object, to_json_object
from cartlake.functions.times import current_timestamp_string, parse_time
from cartlake.operators.frames import empty_frame, with_columns_once
from cartlake.operators.joins import lookup
from cartlake.operators.ordered import with_preceding_aggregates
from cartlake.quality.validation import ERROR, PASSED, WARNING
from cartlake.scratch import materialize
from cartlake.sources.files import Location
from cartlake.sources.tables import LOG_LINES_SCHEMA

_FINDINGS_SCHEMA = "array<struct<check: string, details: string, affected_rows: bigint, severity: string>>"
ENTRY_SCHEMA = f"""
    table_name string, timestamp string, total_rows bigint, is_valid boolean,
    violations {_FINDINGS_SCHEMA}, warnings {_FINDINGS_SCHEMA}, passed_checks array<string>"""


class ValidationLog:
    """An append-only JSON Lines log, partitioned by run start time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def lines(self) -> DataFrame:
        """Read all lines as ``line_no`` and ``line_text``; empty if nothing has been logged yet."""
        if not Location(self.spark, self.path).exists():
            return empty_frame(self.spark, LOG_LINES_SCHEMA)
        return self._lines_in(self.path)

    def _lines_in(self, directory: str) -> DataFrame:
        log_df = (
            self.spark.read.schema("line_text string, run bigint")
            .option("basePath", self.path)
            .text(directory)
        )
        position_in_run = F.row_number().over(
            Window.partitionBy("run").orderBy("line_text")
        )
        return log_df.select(
            (F.col("run") + position_in_run).alias("line_no"), "line_text"
        )

    def append(self, findings: DataFrame) -> DataFrame:
        """Append validation findings, one line per table, and return the written lines."""
        severity = F.col("severity")
        finding = F.struct(
            F.col("check_name").alias("check"), "details", "affected_rows", severity
        )

        def collect_by_severity(value: Column, target_severity: str) -> Column:
            return F.sort_array(
                F.collect_list(F.when(severity == target_severity, value))
            )

        results_df = findings.groupBy("table_name").agg(
            F.lit(current_timestamp_string()).alias("timestamp"),
            F.max("total_rows").alias("total_rows"),
            (F.count_if(severity == ERROR) == 0).alias("is_valid"),
            collect_by_severity(finding, ERROR).alias("violations"),
            collect_by_severity(finding, WARNING).alias("warnings"),
            collect_by_severity(F.col("check_name"), PASSED).alias("passed_checks"),
        )
        # A timestamp-based run ID keeps runs in order without reading the log.
        run_path = f"{self.path}/run={time.time_ns()}"
        results_df.select(to_json_object(*results_df.columns)).write.text(run_path)
        return self._lines_in(run_path)


def entries(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse the given fields (all by default) from lines that are JSON objects with a table name."""
    schema = StructType.fromDDL(ENTRY_SCHEMA)
    if fields:
        schema = StructType([schema[name] for name in ("table_name", *fields)])
    entry = parse_json_object(F.col("line_text"), schema)
    parsed_df = with_columns_once(lines, {"entry": entry}).select("line_no", "entry.*")
    return parsed_df.filter(F.col("table_name").isNotNull())


def parse_logged_checks(lines: DataFrame) -> DataFrame:
    """Return one row per logged error, warning and passed check."""

    def to_finding(name: Column) -> Column:
        return F.struct(name, F.lit(None), F.lit(0), F.lit(PASSED))

    passed_findings = F.transform("passed_checks", to_finding).cast(_FINDINGS_SCHEMA)
    return (
        entries(lines)
        .select(
            "table_name", F.inline(F.concat("violations", "warnings", passed_findings))
        )
        .select(
            "table_name",
            F.col("check").alias("check_name"),
            "severity",
            "affected_rows",
        )
    )


def summary(lines: DataFrame) -> DataFrame:
    """Return one validation result per entry, with the total violation count across all entries."""
    counts = {
        name: or_zero(F.array_size(name)).cast("long")
        for name in ("violations", "warnings", "passed_checks")
    }
    results_df = entries(lines).withColumns(counts)
    return results_df.select(
        "table_name",
        "total_rows",
        *counts,
        "is_valid",
        results_df.agg(F.sum("violations")).scalar().alias("total_violations"),
        parse_time(F.col("timestamp")).alias("logged_at"),
    )


def recent_violations(lines: DataFrame, last_lines: int = 20) -> DataFrame:
    """Return the violations in the last ``last_lines`` lines, counting malformed and passing lines too."""
    return (
        entries(lines.orderBy(F.desc("line_no")).limit(last_lines))
        .filter(~F.col("is_valid").eqNullSafe(True))
        .select(
            "line_no",
            "table_name",
            F.posexplode("violations").alias("index", "violation"),
        )
        .select(
            "line_no",
            (F.col("index") + 1).alias("position"),
            F.upper("table_name").alias("table_name"),
            F.col("violation.check").alias("check_name"),
            "violation.details",
            "violation.affected_rows",
        )
    )


def violation_history(lines: DataFrame) -> DataFrame:
    """Report the failure count, longest failure streak and current status per table and check."""
    check_key = ["table_name", "check_name"]
    entries_df = entries(lines, "violations")
    runs_df = materialize(
        entries_df.select(
            "table_name", "line_no", "violations.check", "violations.affected_rows"
        )
    )
    failures_df = (
        with_preceding_aggregates(
            runs_df, ["table_name"], ["line_no"], sums={"run": F.lit(1)}
        )
        .select("table_name", "run", F.inline(F.arrays_zip("check", "affected_rows")))
        .filter(F.col("check").isNotNull())
        .groupBy("table_name", F.col("check").alias("check_name"), "run")
        .agg(or_zero(F.sum("affected_rows")).alias("affected_rows"))
    )
    # Gaps and islands: consecutive failures have the same number of preceding passing runs.
    streak_id = (F.col("run") - F.col("failure")).alias("passes_before")
    history_df = (
        with_preceding_aggregates(
            failures_df, check_key, ["run"], sums={"failure": F.lit(1)}
        )
        .groupBy(*check_key, streak_id)
        .agg(
            F.count("*").alias("streak"),
            F.sum("affected_rows").alias("affected_rows"),
            F.max("run").alias("last_run"),
        )
        .groupBy(*check_key)
        .agg(
            F.sum("streak").alias("failed_runs"),
            F.sum("affected_rows").alias("affected_rows"),
            F.max("streak").alias("longest_streak"),
            F.max("last_run").alias("last_run"),
        )
    )
    run_counts_df = runs_df.groupBy("table_name").agg(F.count("*").alias("runs"))
    return lookup(history_df, run_counts_df, "table_name").select(
        *check_key,
        "runs",
        "failed_runs",
        "affected_rows",
        "longest_streak",
        (F.col("last_run") == F.col("runs") - 1).alias("still_failing"),
    )
