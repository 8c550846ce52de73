"""Delivery time analytics by state, month, fulfilment stage, shipping lane and seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.analytics.grains import aggregate_all_grains, group_by_state_and_month
from cartlake.functions.numbers import exact_sum, or_zero, percentage
from cartlake.functions.times import HOUR_SECONDS, seconds_between
from cartlake.operators.effects import fit_crossed_effects
from cartlake.operators.frames import explode_records
from cartlake.operators.joins import lookup
from cartlake.operators.quantiles import distribution, quantile, value_counts
from cartlake.plans import per_order, silver

STAGES = {
    "approval": (silver.PURCHASED, silver.APPROVED),
    "handling": (silver.APPROVED, silver.HANDED_OVER),
    "transit": (silver.HANDED_OVER, silver.DELIVERED),
}
PROMISE_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def compute_delivery_rollup(deliveries: DataFrame) -> DataFrame:
    """Compute delivery KPIs from gold orders by state and month, with subtotals and a grand total."""
    late_delay = F.when(F.col("is_late"), F.col("delay_days"))
    state_month_totals = group_by_state_and_month(deliveries).agg(
        F.count("*").alias("orders"),
        F.count_if("is_late").alias("late"),
        exact_sum(F.col("delivery_days")).alias("days"),
        exact_sum(late_delay).alias("delay"),
    )
    order_count = F.sum("orders")
    late_count = F.sum("late")
    return aggregate_all_grains(
        state_month_totals,
        order_count.alias("orders"),
        late_count.alias("late"),
        percentage(late_count, order_count).alias("late_pct"),
        (exact_sum(F.col("days")) / order_count).alias("avg_delivery_days"),
        or_zero(F.try_divide(exact_sum(F.col("delay")), late_count)).alias(
            "avg_delay_days"
        ),
    )


def estimate_delivery_percentiles(
    deliveries: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of delivery days per state and month, with rank error at most n / accuracy."""
    estimates = F.percentile_approx(
        "delivery_days", list(PROMISE_QUANTILES.values()), accuracy
    )
    return group_by_state_and_month(deliveries).agg(
        F.count("*").alias("orders"),
        *[estimates[index].alias(name) for index, name in enumerate(PROMISE_QUANTILES)],
    )


def compute_stage_durations(silver_orders: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of approval, handling and transit hours per state.

    Negative durations are counted in ``reversed_rows`` and excluded from the statistics.
    """
    stages = explode_records(
        {"stage": name, "seconds": seconds_between(start, end)}
        for name, (start, end) in STAGES.items()
    )
    group_keys = ["customer_state", "stage"]
    is_reversed = F.col("is_reversed")
    durations = silver_orders.select("customer_state", stages).withColumn(
        "is_reversed", F.col("seconds") < 0
    )
    statistics = {
        "avg_hours": F.sum(F.col("seconds") * F.col("copies").cast("double"))
        / F.sum("copies"),
        "median_hours": quantile("seconds", 0.5),
        "p90_hours": quantile("seconds", 0.9),
    }
    return (
        durations.transform(value_counts, [*group_keys, "is_reversed"], "seconds")
        .transform(distribution, [*group_keys, "is_reversed"], "seconds")
        .groupBy(*group_keys, "is_reversed")
        .agg(
            F.sum("copies").alias("rows"),
            *[
                (seconds / HOUR_SECONDS).alias(name)
                for name, seconds in statistics.items()
            ],
        )
        .groupBy(*group_keys)
        .agg(
            or_zero(F.max(F.when(~is_reversed, F.col("rows")))).alias("measured_rows"),
            or_zero(F.max(F.when(is_reversed, F.col("rows")))).alias("reversed_rows"),
            *[
                F.max(F.when(~is_reversed, F.col(name))).alias(name)
                for name in statistics
            ],
        )
    )


def summarize_shipping_lanes(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate volume, late shipments, delivery time and freight by seller state and customer state.

    A shipment consists of one seller's items in a delivered order. Lanes with null states are included.
    """
    shipments = (
        per_order.deduplicate_rows(items, "order_id", "seller_id")
        .groupBy("order_id", "seller_id")
        .agg(exact_sum(F.col("freight_value")).alias("freight"))
    )
    deliveries = per_order.delivered_orders(orders, customers, "customer_state")
    # Pre-aggregate by seller and customer state so that high-volume sellers do not skew the join.
    destination_totals = (
        lookup(shipments, deliveries, "order_id", "inner")
        .groupBy("seller_id", "customer_state")
        .agg(
            F.count("*").alias("shipments"),
            F.count_if("is_late").alias("late"),
            F.sum("delivery_days").alias("days"),
            F.sum("freight").alias("freight"),
        )
    )
    return (
        destination_totals.join(
            per_order.least_per_key(sellers, "seller_id", "seller_state"),
            "seller_id",
            "left",
        )
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("shipments").alias("shipments"),
            F.sum("late").alias("late_shipments"),
            (F.sum("days") / F.sum("shipments")).alias("avg_delivery_days"),
            (F.sum("freight") / F.sum("shipments")).alias("avg_freight"),
        )
    )


def compute_delay_attribution(
    orders: DataFrame, customers: DataFrame, items: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Jointly estimate seller and customer state effects on delivery time using ridge regression.

    A typical seller who only ships to remote states has high ``raw_days`` but average ``adjusted_days``.
    """
    deliveries = per_order.delivered_orders(orders, customers, "customer_state")
    deliveries_with_state = deliveries.filter(F.col("customer_state").isNotNull())
    shipments = lookup(
        per_order.get_order_sellers(items), deliveries_with_state, "order_id", "inner"
    ).select(
        F.col("seller_id").alias("seller"),
        F.col("customer_state").alias("state"),
        "delivery_days",
    )
    effects = fit_crossed_effects(
        shipments, "seller", "state", "delivery_days", penalty
    )
    return effects.toDF("kind", "member", "observations", "raw_days", "adjusted_days")
