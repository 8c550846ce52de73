"""Shared helpers for building and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions.numbers import nan_to_null


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def without_nan(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        name for name, type_name in rows.dtypes if type_name in ("float", "double")
    ]
    return rows.withColumns({name: nan_to_null(named(name)) for name in float_cols})


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate expensive expressions such as parsing only once.

    Catalyst inlines a projected expression into every filter and join condition that uses it.
    A generator acts as a pushdown barrier, so each value is computed once per row.
    """
    computed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return (
        rows.withColumn("_computed", F.explode(F.array(computed)))
        .withColumns({name: F.col("_computed")[name] for name in columns})
        .drop("_computed")
    )


def explode_records(records: Iterable[Mapping[str, Column | str | int]]) -> Column:
    """Build a generator column that emits one row per record; plain Python values become literals.

    Use it to unpivot the metrics of a single aggregation into long format. All records must have the
    same field names and types.
    """
    first, *rest = records
    values = [F.lit(record[name]) for record in (first, *rest) for name in first]
    return F.stack(F.lit(1 + len(rest)), *values).alias(*first)
