"""Ranks and running aggregates that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import or_zero
from cartlake.operators.joins import lookup
from cartlake.scratch import materialize


def top_ranked(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits at most ``n`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, row_number)


def with_preceding_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each group, excluding the current row.

    ``order_by`` must be unique within a group. For a group's first row, sums are 0 and maxima are null.
    Summing 1 gives a zero-based row number, and the maximum of a struct that starts with the sort
    columns gives the previous row.

    A plain window would send each group to one task. Instead, rows are range-partitioned into partitions
    of similar size and each is scanned independently. Subtotals are then carried forward for groups
    that span several partitions.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    exprs = {**sums, **maxima}

    def build_preceding_window(
        partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ):
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    # Range boundaries are sampled, so materialize the rows to keep them consistent across both reads.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    subtotals_df = partitioned_df.groupBy(*group_by, "_slice").agg(
        *[fn(exprs[name]).alias(name) for name, fn in agg_funcs.items()]
    )
    offset_window = build_preceding_window(group_by, ["_slice"])
    offsets_df = subtotals_df.select(
        *group_by,
        "_slice",
        F.count("*").over(offset_window).alias("_earlier_slices"),
        *[
            fn(name).over(offset_window).alias(f"_{name}")
            for name, fn in agg_funcs.items()
        ],
    )
    # Safe to broadcast: only one group can span each boundary, so there are fewer rows than partitions.
    boundary_offsets_df = F.broadcast(
        offsets_df.filter("_earlier_slices > 0").drop("_earlier_slices")
    )

    local_window = build_preceding_window([*group_by, "_slice"], order_by)
    local_aggs_df = partitioned_df.withColumns(
        {name: fn(exprs[name]).over(local_window) for name, fn in agg_funcs.items()}
    )
    return lookup(
        local_aggs_df, boundary_offsets_df, [*group_by, "_slice"], match_nulls=True
    ).select(
        *df.columns,
        *[(or_zero(name) + or_zero(f"_{name}")).alias(name) for name in sums],
        *[F.greatest(name, f"_{name}").alias(name) for name in maxima],
    )
