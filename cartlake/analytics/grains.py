"""Subtotals by customer state and purchase month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cartlake.functions.times import utc_month
from cartlake.plans.silver import PURCHASED

# Indexed by grouping_id() for a cube over state and month.
GRAINS = ["state_month", "state", "month", "all"]


def group_by_state_and_month(deliveries: DataFrame) -> GroupedData:
    """Group silver or gold orders by customer state and purchase month, including null states."""
    return deliveries.groupBy(
        "customer_state", utc_month(PURCHASED).alias("purchase_month")
    )


def aggregate_all_grains(state_month_totals: DataFrame, *measures: Column) -> DataFrame:
    """Cube pre-aggregated state-month totals. Cubing orders directly would process each row four times."""
    grain = F.lit(GRAINS)[F.grouping_id()].alias("grain")
    cube = state_month_totals.cube("customer_state", "purchase_month").agg(
        grain, *measures
    )
    return cube.select("grain", *[name for name in cube.columns if name != "grain"])
