"""Data profiling for tables keyed by name. NaN is treated as null; empty strings are not."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartlake.functions.numbers import exact_mean, percentage, remove_float_error
from cartlake.operators.frames import empty_frame, union_by_name, without_nan
from cartlake.operators.joins import lookup
from cartlake.operators.quantiles import distribution, quantile, value_counts
from cartlake.operators.repeats import count_rows_where, deduplicate_with_counts

COLUMN_KEY = ["table_name", "column_name"]
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _get_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def _pct_of_rows(count: Column) -> Column:
    return F.bround(percentage(count, F.col("row_count")), 2)


def census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count``, ``unique_rows`` and non-null counts by column (``filled``) in one scan per table."""
    return union_by_name(
        deduplicate_with_counts(df).agg(
            F.lit(table_name).alias("table_name"),
            count_rows_where().alias("row_count"),
            F.count("*").alias("unique_rows"),
            _counts_to_map(
                {name: count_rows_where(F.col(name).isNotNull()) for name in df.columns}
            ).alias("filled"),
        )
        for table_name, df in tables.items()
    )


def _counts_to_map(counts: Mapping[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(counts)), F.array(*counts.values()))


def completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count and completeness in one scan per table, without grouping."""
    return summarize_completeness(
        union_by_name(
            without_nan(df).agg(
                F.lit(table_name).alias("table_name"),
                F.count("*").alias("row_count"),
                _counts_to_map({name: F.count(name) for name in df.columns}).alias(
                    "filled"
                ),
            )
            for table_name, df in tables.items()
        )
    )


def summarize_completeness(counts_df: DataFrame) -> DataFrame:
    """Derive the ``completeness`` metrics from the output of ``census``."""
    column_counts_df = counts_df.select(
        "table_name",
        "row_count",
        F.posexplode("filled").alias("index", "column_name", "filled"),
    )
    null_count = F.col("row_count") - F.col("filled")
    return column_counts_df.select(
        *COLUMN_KEY,
        (F.col("index") + 1).alias("position"),
        null_count.alias("null_count"),
        _pct_of_rows(null_count).alias("null_pct"),
        _pct_of_rows(F.col("filled")).alias("completeness_pct"),
    )


def summarize_duplicates(counts_df: DataFrame) -> DataFrame:
    """Derive each table's row count and exact duplicate count from the output of ``census``."""
    duplicate_count = F.col("row_count") - F.col("unique_rows")
    return counts_df.select(
        "table_name",
        "row_count",
        duplicate_count.alias("full_duplicate_rows"),
        "unique_rows",
        _pct_of_rows(duplicate_count).alias("full_duplicate_pct"),
    )


def _unpivot_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all numeric columns into one row per non-null value."""
    unpivoted_dfs = [
        empty_frame(
            _get_session(tables), "table_name string, column_name string, value double"
        )
    ]
    for table_name, df in tables.items():
        numeric_columns = [
            f.name for f in df.schema if isinstance(f.dataType, NumericType)
        ]
        if numeric_columns:
            numeric_df = df.select(
                F.lit(table_name).alias("table_name"),
                *[F.col(name).cast("double") for name in numeric_columns],
            )
            unpivoted_dfs.append(
                numeric_df.unpivot(
                    "table_name", numeric_columns, "column_name", "value"
                )
            )
    return union_by_name(unpivoted_dfs).dropna(subset=["value"])


def numeric_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics, rounded to two decimals, for each numeric column with non-null values.

    The tables are scanned once to compute value counts, from which all statistics are derived.
    """
    value, frequency = F.col("value"), F.col("copies")
    counts_df = value_counts(_unpivot_numeric_columns(tables), COLUMN_KEY, "value")
    means_df = counts_df.groupBy(*COLUMN_KEY).agg(
        exact_mean(value, frequency).alias("mean")
    )
    variance = F.try_divide(
        F.sum(frequency * F.pow(value - F.col("mean"), 2)), F.sum(frequency) - 1
    )
    # The means are small enough to broadcast: one row per profiled column.
    stats_df = (
        lookup(counts_df, F.broadcast(means_df), COLUMN_KEY)
        .groupBy(*COLUMN_KEY, "mean")
        .agg(
            remove_float_error(F.sqrt(variance)).alias("std"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.sum(F.when(value < 0, frequency).otherwise(0)).alias("negative_count"),
            F.sum(F.when(value == 0, frequency).otherwise(0)).alias("zero_count"),
        )
    )
    medians_df = (
        distribution(counts_df, COLUMN_KEY, "value")
        .groupBy(*COLUMN_KEY)
        .agg(remove_float_error(quantile("value", 0.5)).alias("median"))
    )
    rounded_stats = [
        F.bround(stat, 2).alias(f"{stat}_value")
        for stat in ("mean", "median", "std", "min", "max")
    ]
    return stats_df.join(medians_df, COLUMN_KEY).select(
        *COLUMN_KEY, *rounded_stats, "negative_count", "zero_count"
    )


def approximate_quantiles(
    tables: Mapping[str, DataFrame], accuracy: int = 5000
) -> DataFrame:
    """Estimate five quantiles per numeric column in one pass, with rank error at most n / accuracy."""
    estimates = F.percentile_approx("value", list(QUANTILES.values()), accuracy)
    return (
        _unpivot_numeric_columns(tables)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
