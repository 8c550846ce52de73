"""Deduplicate rows once, keeping their counts as weights for downstream aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import or_zero
from cartlake.operators.frames import without_nan

COPIES_COLUMN = "_copies"


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with their counts in ``COPIES_COLUMN``. NaN becomes null, and nulls compare equal."""
    return without_nan(df).groupBy(*df.columns).agg(F.count("*").alias(COPIES_COLUMN))


def count_rows_where(condition: Column | bool = True) -> Column:
    """Count the original rows matching the condition, as an aggregate over ``deduplicate_with_counts`` output."""
    return or_zero(F.sum(F.when(F.lit(condition), F.col(COPIES_COLUMN))))
