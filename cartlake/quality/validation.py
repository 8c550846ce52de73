"""Validate tables against their data contracts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.contracts import Contract, Field
from cartlake.functions.numbers import or_zero
from cartlake.operators.frames import explode_records, union_by_name
from cartlake.operators.repeats import count_rows_where, deduplicate_with_counts
from cartlake.quality.rules import KEY_RULE, is_disallowed_value, value_rules
from cartlake.scratch import materialize

ERROR = "ERROR"
WARNING = "WARNING"
PASSED = "PASSED"
HIGH_NULL_PCT = 80
MAX_EXAMPLES = 5


def _count_disallowed_values(df: DataFrame, field: Field) -> DataFrame:
    return (
        df.filter(is_disallowed_value(field))
        .groupBy(F.col(field.name).alias("value"))
        .count()
    )


def _collect_examples(disallowed_df: DataFrame, max_examples: int) -> Column:
    examples_df = disallowed_df.orderBy("value").limit(max_examples)
    return examples_df.agg(F.array_sort(F.collect_list("value"))).scalar()


def invalid_values(
    tables: Mapping[Contract, DataFrame], max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Summarize the violations in each column that has an allowed-values constraint.

    Reports the affected row count, the distinct invalid value count, and the smallest invalid values.
    """
    summaries = []
    for contract, df in tables.items():
        for field in contract.fields:
            if field.allowed is not None and field.name in df.columns:
                disallowed_df = _count_disallowed_values(df, field)
                totals_df = disallowed_df.agg(
                    F.lit(contract.name).alias("table_name"),
                    F.lit(field.name).alias("column_name"),
                    or_zero(F.sum("count")).alias("affected_rows"),
                    F.count("*").alias("invalid_values"),
                )
                summaries.append(
                    totals_df.withColumn(
                        "examples", _collect_examples(disallowed_df, max_examples)
                    )
                )
    return union_by_name(summaries)


class _Check(NamedTuple):
    """A validation check. ``affected`` aggregates to the affected row count, or null if the check passes."""

    name: str
    severity: str
    affected: Column
    fault: Column | str


def _positive_or_null(count: Column) -> Column:
    return F.when(count > 0, count)


def _row_checks(df: DataFrame, contract: Contract) -> Iterator[_Check]:
    total_rows = count_rows_where()
    missing_columns = [
        name for name in contract.not_null_columns if name not in df.columns
    ]
    affected_rows = F.when(F.lit(bool(missing_columns)), total_rows)
    yield _Check(
        "required_columns",
        ERROR,
        affected_rows,
        f"lack the columns {', '.join(missing_columns)}",
    )

    for rule in value_rules(contract, df.columns):
        message = F.lit(rule.fault)
        if rule.listed_field:
            examples = _collect_examples(
                _count_disallowed_values(df, rule.listed_field), MAX_EXAMPLES
            )
            message = F.concat_ws(" ", message, F.to_json(examples))
        yield _Check(
            rule.name, ERROR, _positive_or_null(count_rows_where(rule.broken)), message
        )

    for field in contract.fields:
        if field.nullable and field.name in df.columns:
            null_count = count_rows_where(F.col(field.name).isNull())
            affected_rows = F.when(
                null_count * 100 > total_rows * HIGH_NULL_PCT, null_count
            )
            yield _Check(
                f"high_null_{field.name}",
                WARNING,
                affected_rows,
                f"have no {field.name}",
            )

    yield _Check(
        "duplicate_rows",
        WARNING,
        _positive_or_null(total_rows - F.count("*")),
        "repeat another row",
    )


def _key_check(key_columns: list[str]) -> _Check:
    # Wrap the key in a struct so that count_distinct includes keys containing nulls.
    duplicate_count = count_rows_where() - F.count_distinct(F.struct(*key_columns))
    return _Check(
        KEY_RULE,
        ERROR,
        _positive_or_null(duplicate_count),
        f"repeat the key {', '.join(key_columns)}",
    )


def _evaluate(df: DataFrame, checks: list[_Check]) -> DataFrame:
    counts_df = df.agg(
        count_rows_where().alias("total_rows"),
        *[check.affected.alias(check.name) for check in checks],
    )
    exploded_checks = explode_records(
        check._replace(affected=F.col(check.name))._asdict() for check in checks
    )
    return counts_df.select("total_rows", exploded_checks)


def validate(df: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per check with its severity, affected row count and failure message.

    Warnings appear only when triggered, and checks on missing columns are skipped. All checks share
    a single scan and shuffle that groups identical rows. Only collecting examples of disallowed values
    needs a second scan, which reads just the relevant column.
    """
    distinct_df = deduplicate_with_counts(df)
    results = [_evaluate(distinct_df, list(_row_checks(df, contract)))]
    if key_columns := [name for name in contract.key if name in df.columns]:
        results.append(_evaluate(distinct_df, [_key_check(key_columns)]))
    failed = F.col("affected").isNotNull()
    return (
        union_by_name(results)
        .filter(failed | (F.col("severity") == ERROR))
        .select(
            F.lit(contract.name).alias("table_name"),
            F.col("name").alias("check_name"),
            F.when(failed, F.col("severity")).otherwise(PASSED).alias("severity"),
            or_zero("affected").alias("affected_rows"),
            F.when(failed, F.format_string("%d rows %s", "affected", "fault")).alias(
                "details"
            ),
            "total_rows",
        )
    )


def validate_tables(
    spark: SparkSession, tables: Mapping[Contract, DataFrame]
) -> DataFrame:
    """Run ``validate`` on several tables concurrently and union the results."""

    def validate_table(contract: Contract) -> DataFrame:
        return materialize(validate(tables[contract], contract))

    return union_by_name(run_concurrently(spark, validate_table, tables))
