"""Delivery KPIs: late rate, delay distribution and performance by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions import bands
from cartlake.functions.numbers import exact_mean, mean_of_positive, or_zero, percentage
from cartlake.kpis.periods import DEFAULT_PERIOD, Period, compute_half_period_trend
from cartlake.operators.joins import lookup
from cartlake.operators.ordered import top_ranked
from cartlake.plans.silver import PURCHASED


def _filter_deliveries(
    deliveries: DataFrame, period: Period, state: str | None = None
) -> DataFrame:
    period_df = period.select(deliveries, PURCHASED)
    return (
        period_df
        if state is None
        else period_df.filter(F.col("customer_state") == state)
    )


def overview(deliveries: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Compute summary metrics; empty if there are no orders. A null ``is_late`` counts as on time."""
    total_count = F.count("*")
    late_count = F.count_if("is_late")
    late_pct = F.bround(percentage(late_count, total_count), 1)
    return (
        _filter_deliveries(deliveries, period)
        .agg(
            total_count.alias("total_orders"),
            late_count.alias("late"),
            (total_count - late_count).alias("on_time"),
            late_pct.alias("late_pct"),
            F.bround(100 - late_pct, 1).alias("on_time_pct"),
            F.bround(exact_mean(F.col("delivery_days")), 1).alias("avg_delivery_days"),
            F.bround(mean_of_positive(F.col("delay_days")), 1).alias("avg_delay_days"),
        )
        .filter("total_orders > 0")
        .withColumn("late_band", bands.LATE_RATE.band("late_pct"))
    )


def late_rate_trend(
    deliveries: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the late rate between the first and second halves of the purchase time range."""
    period_df = _filter_deliveries(deliveries, period).select(PURCHASED, "is_late")
    trend = compute_half_period_trend(
        period_df, PURCHASED, percentage(F.count_if("is_late"), F.count("*"))
    )
    return trend.withColumnsRenamed(
        {
            "earlier_rows": "earlier_orders",
            "later_rows": "later_orders",
            "earlier_value": "earlier_late_pct",
            "later_value": "later_late_pct",
        }
    )


def get_distinct_states(
    deliveries: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the sorted, distinct customer states available as report filters."""
    non_null_states = (
        _filter_deliveries(deliveries, period).select("customer_state").dropna()
    )
    return non_null_states.distinct().orderBy("customer_state")


def delay_histogram(
    deliveries: DataFrame,
    period: Period = DEFAULT_PERIOD,
    state: str | None = None,
    bins: int = 40,
) -> DataFrame:
    """Count delays in equal-width bins from min to max, per state and overall (null state)."""
    customer_state = F.col("customer_state")
    delay = F.col("delay")
    order_count = F.col("orders")
    # Use integer hundredths of a day so that delays on a bin edge are assigned to the correct bin.
    delay_counts = (
        _filter_deliveries(deliveries, period, state)
        .groupBy(
            "customer_state",
            F.rint(F.col("delay_days") * 100).cast("long").alias("delay"),
        )
        .agg(F.count("delay_days").alias("orders"))
        .filter(order_count > 0)
    )
    rollup_keys = F.array_distinct(F.array(F.lit(None), customer_state))
    exploded_df = delay_counts.withColumn("customer_state", F.explode(rollup_keys))
    avg_late_delay = F.try_divide(
        F.sum(F.when(delay > 0, delay * order_count)),
        F.sum(F.when(delay > 0, order_count)) * 100,
    )
    delay_stats = exploded_df.groupBy("customer_state").agg(
        F.min(delay).alias("low"),
        F.max(delay).alias("high"),
        or_zero(avg_late_delay).alias("mean"),
    )
    low, high = F.col("low"), F.col("high")
    bin_index = or_zero(F.floor(F.try_divide((delay - low) * bins, high - low)))
    return (
        lookup(exploded_df, delay_stats, "customer_state", match_nulls=True)
        .groupBy(
            "customer_state",
            F.least(bin_index + 1, F.lit(bins)).cast("int").alias("bin"),
        )
        .agg(
            F.sum(order_count).alias("orders"),
            (F.max(low) / 100).alias("min_delay"),
            (F.max(high) / 100).alias("max_delay"),
            F.max("mean").alias("avg_late_delay"),
        )
    )


def state_performance(
    deliveries: DataFrame, period: Period = DEFAULT_PERIOD, state: str | None = None
) -> DataFrame:
    """Aggregate volume, late rate and delivery time by state. ``orders`` counts non-null order IDs."""
    order_count = F.count("order_id")
    late_count = F.count_if("is_late")
    return (
        _filter_deliveries(deliveries, period, state)
        .filter(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            order_count.alias("orders"),
            late_count.alias("late"),
            F.bround(percentage(late_count, order_count), 1).alias("late_pct"),
            F.bround(exact_mean(F.col("delivery_days")), 1).alias("avg_delivery_days"),
        )
    )


def top_states(
    deliveries: DataFrame,
    period: Period = DEFAULT_PERIOD,
    state: str | None = None,
    top_n: int = 12,
) -> DataFrame:
    """Return the top states by order count. ``is_worst`` flags the highest late rate among them."""
    sort_keys = [F.desc("orders"), "customer_state"]
    ranked = top_ranked(
        state_performance(deliveries, period, state), top_n, sort_keys, "orders_rank"
    )
    late_rate_window = Window.orderBy(F.desc_nulls_last("late_pct"), "orders_rank")
    return ranked.select(
        "customer_state",
        "orders_rank",
        "orders",
        "late",
        "late_pct",
        "avg_delivery_days",
        (F.row_number().over(late_rate_window) == 1).alias("is_worst"),
    ).orderBy("orders_rank")
