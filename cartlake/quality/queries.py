"""Batch entry points that run each data quality job over a directory of input tables.

If an ``output`` directory is given, the log, reports or quarantine tables are persisted there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.contracts import FACTS, ITEMS, PAYMENTS, PRODUCTS, SOURCES, Contract
from cartlake.operators.frames import union_by_name
from cartlake.quality import audits, keys, log, profile, report, validation
from cartlake.quality.quarantine import Quarantine
from cartlake.scratch import create_temp_folder
from cartlake.sources.tables import SourceFolder


def _load_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        contract.name: df
        for contract, df in SourceFolder(spark, data_dir).as_found().items()
    }


def _validate_and_log(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    findings = validation.validate_tables(
        spark, SourceFolder(spark, data_dir).as_found()
    )
    return log.ValidationLog(spark, output or create_temp_folder(spark)).append(
        findings
    )


def validate_source_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the source tables, log the results, and return every error, warning and passed check."""
    return log.parse_logged_checks(_validate_and_log(spark, data_dir, output))


def validation_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the source tables, log the results, and return one summary row per table."""
    return log.summary(_validate_and_log(spark, data_dir, output))


def invalid_value_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside each column's allowed set, with up to five examples."""
    return validation.invalid_values(SourceFolder(spark, data_dir).as_found())


def recent_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations in the last 20 lines of the validation log."""
    return log.recent_violations(SourceFolder(spark, data_dir).validation_log())


def violation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure counts and streaks for each check in the validation log."""
    return log.violation_history(SourceFolder(spark, data_dir).validation_log())


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of every source column."""
    return profile.completeness(_load_source_tables(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in every source table."""
    return profile.summarize_duplicates(
        profile.census(_load_source_tables(spark, data_dir))
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every numeric source column."""
    return profile.numeric_statistics(_load_source_tables(spark, data_dir))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for every numeric source column."""
    return profile.approximate_quantiles(_load_source_tables(spark, data_dir))


def quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a quality report per source table and return each table's score and lowest-quality columns."""
    store = report.ReportStore(spark, output or create_temp_folder(spark))
    store.save(report.build_reports(spark, _load_source_tables(spark, data_dir)))
    return report.scores(store.read())


def contract_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split every source table into clean and rejected rows, and return the rejected ones."""
    sources = SourceFolder(spark, data_dir)
    quarantine = Quarantine(spark, output or create_temp_folder(spark))

    def quarantine_invalid_rows(contract: Contract) -> DataFrame:
        quarantine.gate(sources.read(contract), contract)
        return quarantine.rejected(contract).select(
            F.lit(contract.name).alias("table_name"),
            F.col(contract.columns[0]).alias("record_id"),
            "copies",
            "reasons",
        )

    return union_by_name(run_concurrently(spark, quarantine_invalid_rows, SOURCES))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphans, unreferenced parent keys and join fan-out for every foreign key."""
    return keys.check_referential_integrity(SourceFolder(spark, data_dir).read)


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the source tables, distinguishing exact duplicates from conflicting rows."""
    sources = SourceFolder(spark, data_dir)

    def find_table_duplicates(contract: Contract) -> DataFrame:
        return (
            keys.find_duplicate_keys(sources.read(contract), contract)
            .withColumnsRenamed(dict(zip(contract.key, ("key_id", "key_number"))))
            .withColumn("table_name", F.lit(contract.name))
        )

    return union_by_name(
        run_concurrently(spark, find_table_duplicates, SOURCES)
    ).select(
        "table_name",
        "key_id",
        "key_number",
        "row_count",
        "variants",
        "differing_columns",
    )


def business_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each of the eight business rules."""
    return audits.business_rules(
        *map(SourceFolder(spark, data_dir).read, (*FACTS, PRODUCTS))
    )


def time_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable timestamps per column that the silver jobs would silently set to null."""
    sources = SourceFolder(spark, data_dir)
    return audits.audit_timestamp_parsing(
        {
            contract: sources.read(contract)
            for contract in SOURCES
            if contract.time_columns
        }
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's payments with its item totals."""
    sources = SourceFolder(spark, data_dir)
    return audits.reconcile_payments(sources.read(ITEMS), sources.read(PAYMENTS))
