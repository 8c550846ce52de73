"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import lookup
from cartlake.operators.ordered import with_preceding_aggregates
from cartlake.scratch import materialize


def value_counts(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Count the occurrences (``copies``) of each non-null value per group and materialize the result."""
    return materialize(
        rows.dropna(subset=[value])
        .groupBy(*group, value)
        .agg(F.count("*").alias("copies"))
    )


def distribution(counts: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Build each group's cumulative distribution from the output of ``value_counts``.

    ``below`` is the number of smaller values and ``group_size`` the total. Unlike Spark's ``percentile``,
    which holds a group's values in one task's memory, this stays distributed across the cluster.
    """
    group_sizes_df = counts.groupBy(*group).agg(F.sum("copies").alias("group_size"))
    cumulative_df = with_preceding_aggregates(
        counts, group, [value], sums={"below": F.col("copies")}
    )
    return lookup(cumulative_df, group_sizes_df, group, match_nulls=True)


def quantile(value: str, probability: float) -> Column:
    """Build a quantile aggregate over a ``distribution``, interpolating at zero-based position p * (n - 1)."""
    position = (F.col("group_size") - 1) * probability
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col(value)))
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col(value)))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )
