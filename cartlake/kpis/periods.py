"""Date range filtering and half-period trend comparison for KPIs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions import bands
from cartlake.functions.numbers import or_zero, percentage, remove_float_error
from cartlake.functions.times import (
    month_partition_column,
    parse_time,
    utc_day,
    utc_timestamp_literal,
    utc_month,
)
from cartlake.scratch import materialize


@dataclass(frozen=True)
class Period:
    """An inclusive UTC time range. Dates are treated as midnight, including the end date."""

    start: date | datetime = date(2017, 1, 1)
    end: date | datetime = date(2018, 12, 31)

    def select(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to this period on a timestamp or timestamp string column; no-op if the column is missing."""
        dtypes = dict(df.dtypes)
        if column not in dtypes:
            return df
        start = utc_timestamp_literal(self.start)
        end = utc_timestamp_literal(self.end)
        timestamp = F.col(column)
        if dtypes[column] == "string":
            df = df.filter(self.may_hold(column))
            timestamp = parse_time(timestamp)
        if month_partition_column(column) in dtypes:
            df = df.filter(
                F.col(month_partition_column(column)).between(
                    utc_month(start), utc_month(end)
                )
            )
        return df.filter(timestamp.between(start, end))

    def may_hold(self, column: str) -> Column:
        """Build a pushdown filter on unparsed timestamps that matches all in-range values and few others."""
        first_day = utc_day(utc_timestamp_literal(self.start))
        last_day = utc_day(utc_timestamp_literal(self.end))
        return F.col(column).between(
            first_day.cast("string"), F.concat(last_day.cast("string"), F.lit("~"))
        )


DEFAULT_PERIOD = Period()


def compute_half_period_trend(
    df: DataFrame, timestamp_column: str, metric: Column
) -> DataFrame:
    """Compute the change in an aggregate between the two halves of the data's time range.

    The change is a percentage: 0 if the earlier value is 0, and null for a single row. Pass only the
    required columns, because the input is materialized for the extra pass that finds the midpoint.
    """
    timestamped_df = materialize(df.filter(F.col(timestamp_column).isNotNull()))
    epoch_micros = F.unix_micros(timestamp_column)
    doubled_midpoint = timestamped_df.agg(
        F.min(epoch_micros) + F.max(epoch_micros)
    ).scalar()
    metrics_by_half = (
        timestamped_df.withColumn("is_later", epoch_micros * 2 >= doubled_midpoint)
        .groupBy("is_later")
        .agg(F.count("*").alias("rows"), metric.alias("value"))
    )
    is_later = F.col("is_later")
    pivoted_df = metrics_by_half.agg(
        *[
            or_zero(F.max(F.when(in_half, F.col(measure)))).alias(f"{half}_{measure}")
            for measure in ("rows", "value")
            for half, in_half in (("earlier", ~is_later), ("later", is_later))
        ]
    )
    row_count = F.col("earlier_rows") + F.col("later_rows")
    change_pct = percentage(
        F.col("later_value") - F.col("earlier_value"), F.col("earlier_value")
    )
    return (
        pivoted_df.filter(row_count > 0)
        .withColumn(
            "trend_pct",
            F.when(row_count > 1, F.bround(remove_float_error(or_zero(change_pct)), 1)),
        )
        .withColumn("direction", F.when(row_count > 1, bands.TREND.band("trend_pct")))
    )
