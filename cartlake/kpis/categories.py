"""Category KPIs: demand, revenue and freight as a share of total value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions import bands
from cartlake.functions.numbers import exact_mean, exact_sum, percentage
from cartlake.functions.text import display_label
from cartlake.operators.ordered import top_ranked

CATEGORY = "product_category_name_english"


def _freight_ratio() -> Column:
    """Compute the freight percentage from the rounded means, so it matches the displayed values."""
    price = F.rint(F.col("avg_price") * 10)
    freight = F.rint(F.col("avg_freight") * 10)
    return F.bround(percentage(freight, price + freight), 1)


def compute_overview(items: DataFrame) -> DataFrame:
    """Compute summary metrics for categorized items. Empty input produces no rows."""

    def amount_if_categorized(column: str) -> Column:
        return F.when(F.col(CATEGORY).isNotNull(), F.col(column))

    has_positive_total = F.col("avg_price") + F.col("avg_freight") > 0
    return (
        items.agg(
            F.count("*").alias("item_rows"),
            F.count_distinct(CATEGORY).alias("categories"),
            F.bround(exact_sum(amount_if_categorized("item_total_value"))).alias(
                "total_revenue"
            ),
            F.bround(exact_mean(amount_if_categorized("price"))).alias("avg_price"),
            F.bround(exact_mean(amount_if_categorized("freight_value"))).alias(
                "avg_freight"
            ),
        )
        .filter("item_rows > 0")
        .drop("item_rows")
        .withColumn(
            "freight_ratio", F.when(has_positive_total, _freight_ratio()).otherwise(0.0)
        )
        .withColumn("freight_band", bands.OVERALL_FREIGHT.band("freight_ratio"))
    )


def compute_performance(items: DataFrame) -> DataFrame:
    """Aggregate demand, revenue, price and freight by category. ``orders`` counts non-null order IDs."""
    return (
        items.filter(F.col(CATEGORY).isNotNull())
        .groupBy(F.col(CATEGORY).alias("category"))
        .agg(
            F.count("order_id").alias("orders"),
            F.bround(exact_sum(F.col("item_total_value")), 1).alias("revenue"),
            F.bround(exact_mean(F.col("price")), 1).alias("avg_price"),
            F.bround(exact_mean(F.col("freight_value")), 1).alias("avg_freight"),
        )
        .withColumn("freight_ratio", _freight_ratio())
    )


def _top_by_order_count(categories: DataFrame, top_n: int) -> DataFrame:
    ranked = top_ranked(
        categories, top_n, [F.desc("orders"), "category"], "orders_rank"
    )
    label = display_label(F.col("category")).alias("label")
    return ranked.select("category", label, "orders", "orders_rank", "freight_ratio")


def top_categories(items: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top categories by order count, with their freight ratio rank and band."""
    freight_window = Window.orderBy(F.asc_nulls_last("freight_ratio"), "orders_rank")
    return (
        _top_by_order_count(compute_performance(items), top_n)
        .withColumn("freight_rank", F.row_number().over(freight_window))
        .withColumn("freight_band", bands.CATEGORY_FREIGHT.band("freight_ratio"))
        .orderBy("orders_rank")
    )


def get_high_freight_categories(
    items: DataFrame, threshold_pct: float = 30, top_n: int = 3
) -> DataFrame:
    """Return the top categories by order count among those whose freight ratio exceeds the threshold."""
    return _top_by_order_count(
        compute_performance(items).filter(F.col("freight_ratio") > threshold_pct), top_n
    )
