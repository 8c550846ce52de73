"""Seller performance analytics.

Items can be heavily skewed towards one seller, so rows are aggregated to daily grain before applying
a window partitioned by seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import exact_sum, is_finite, percentage, whole_cents
from cartlake.functions.times import utc_day
from cartlake.operators.joins import lookup
from cartlake.operators.ordered import with_preceding_aggregates
from cartlake.plans import per_order, silver
from cartlake.scratch import materialize_with_metrics


def build_scorecard(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute seller sales, late delivery and review metrics. Multi-seller orders count once per seller."""
    sales = (
        per_order.deduplicate_rows(items, "seller_id")
        .groupBy("seller_id", "order_id")
        .agg(
            F.count("*").alias("item_rows"),
            exact_sum(silver.item_total()).alias("revenue"),
        )
    )
    deliveries = per_order.delivered_orders(orders).select(
        "order_id", F.col("is_late").eqNullSafe(True).alias("is_late")
    )
    lowest_scores = per_order.least_per_key(reviews, "order_id", "review_score")
    order_outcomes = deliveries.join(lowest_scores, "order_id", "full")
    return (
        lookup(sales, order_outcomes, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            exact_sum(F.col("revenue")).alias("revenue"),
            F.count("order_id").alias("orders"),
            F.count("is_late").alias("delivered_orders"),
            F.count_if("is_late").alias("late_orders"),
            percentage(F.count_if("is_late"), F.count("is_late")).alias("late_pct"),
            F.count("review_score").alias("reviewed_orders"),
            F.avg("review_score").alias("avg_score"),
        )
    )


def compute_rolling_late_rate(
    items: DataFrame, orders: DataFrame, days: int = 30
) -> DataFrame:
    """Compute the rolling late delivery rate for each seller and purchase day with delivered orders."""
    deliveries = per_order.delivered_orders(orders)
    daily_counts = (
        lookup(per_order.get_order_sellers(items), deliveries, "order_id", "inner")
        .groupBy("seller_id", utc_day("purchased_at").alias("purchase_day"))
        .agg(F.count("*").alias("orders"), F.count_if("is_late").alias("late"))
    )
    rolling_window = (
        Window.partitionBy("seller_id")
        .orderBy(F.unix_date("purchase_day"))
        .rangeBetween(1 - days, 0)
    )
    order_count = F.sum("orders").over(rolling_window)
    late_count = F.sum("late").over(rolling_window)
    return daily_counts.select(
        "seller_id",
        "purchase_day",
        "orders",
        order_count.alias(f"orders_{days}d"),
        late_count.alias(f"late_{days}d"),
    ).withColumn(
        f"late_pct_{days}d",
        percentage(F.col(f"late_{days}d"), F.col(f"orders_{days}d")),
    )


def compute_revenue_concentration(items: DataFrame) -> DataFrame:
    """Rank sellers by sales excluding freight and compute their individual and cumulative shares."""
    price = F.col("price")
    sales = F.col("sales_cents")
    valid_items = per_order.deduplicate_rows(
        items.filter(is_finite(price) & (price > 0)), "seller_id"
    )
    seller_sales, totals = materialize_with_metrics(
        valid_items.groupBy("seller_id").agg(
            F.sum(whole_cents(price)).alias("sales_cents")
        ),
        sales=F.sum(sales),
    )
    preceding_sums = {"sellers_ahead": F.lit(1), "sales_ahead": sales}
    return with_preceding_aggregates(
        seller_sales, [], [sales.desc(), "seller_id"], sums=preceding_sums
    ).select(
        "seller_id",
        "sales_cents",
        (F.col("sellers_ahead") + 1).alias("sales_rank"),
        percentage(sales, F.lit(totals["sales"])).alias("share_pct"),
        percentage(F.col("sales_ahead") + sales, F.lit(totals["sales"])).alias(
            "cumulative_pct"
        ),
    )
