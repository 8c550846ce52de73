"""Product analytics: monthly category revenue, top products and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import exact_sum, percentage, remove_float_error
from cartlake.functions.times import utc_month
from cartlake.kpis.categories import CATEGORY
from cartlake.operators.components import connected_components
from cartlake.operators.cooccurrence import find_repeated_pairs, find_spanning_edges
from cartlake.operators.joins import lookup
from cartlake.plans import per_order, silver
from cartlake.scratch import materialize


def get_sales_with_purchase_time(gold_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return gold items with a non-null ``category``, joined to their order's ``purchased_at``."""
    categorized = gold_items.withColumnRenamed(CATEGORY, "category").filter(
        "category IS NOT NULL"
    )
    return lookup(categorized, per_order.get_purchases(orders), "order_id", "inner")


def compute_monthly_revenue(gold_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly revenue, share of the monthly total and month-over-month ratio per category."""
    month = F.col("purchase_month")
    revenue = F.col("revenue")
    category_window = Window.partitionBy("category").orderBy(month)
    is_consecutive_month = F.lag(month).over(category_window) == F.add_months(month, -1)
    previous_revenue = F.when(
        is_consecutive_month, F.lag(revenue).over(category_window)
    )
    month_total = remove_float_error(F.sum(revenue).over(Window.partitionBy(month)))
    return (
        get_sales_with_purchase_time(gold_items, orders)
        .groupBy("category", utc_month("purchased_at").alias("purchase_month"))
        .agg(
            F.count("*").alias("item_rows"),
            exact_sum(F.col("item_total_value")).alias("revenue"),
        )
        .withColumn("share_pct", percentage(revenue, month_total))
        .withColumn("ratio_to_previous", F.try_divide(revenue, previous_revenue))
    )


def _get_basket_items(items: DataFrame) -> DataFrame:
    """Return distinct, non-null order-product pairs as ``basket`` and ``item`` columns."""
    return (
        items.select("order_id", "product_id")
        .toDF("basket", "item")
        .dropna()
        .distinct()
    )


def get_top_products(
    items: DataFrame, products: DataFrame, translations: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products in each category by order count.

    Spark applies the rank limit in each task before the shuffle, which avoids a full sort of
    large categories.
    """
    order_counts = (
        _get_basket_items(items).groupBy("item").count().toDF("product_id", "orders")
    )
    categories = silver.translate_products(products, translations).select(
        "product_id", F.col(CATEGORY).alias("category")
    )
    rank_window = Window.partitionBy("category").orderBy(F.desc("orders"), "product_id")
    return (
        order_counts.join(categories.dropna().distinct(), "product_id")
        .select(
            "category",
            F.row_number().over(rank_window).alias("orders_rank"),
            "product_id",
            "orders",
        )
        .filter(F.col("orders_rank") <= top_n)
    )


def find_copurchased_pairs(items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders and compute their lift."""
    baskets = materialize(_get_basket_items(items))
    total_orders = baskets.agg(F.count_distinct("basket").cast("double")).scalar()
    marginal_count_product = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        find_repeated_pairs(baskets)
        .toDF("product_a", "product_b", "orders_together", "orders_a", "orders_b")
        .withColumn(
            "lift", F.col("orders_together") * total_orders / marginal_count_product
        )
    )


def find_affinity_groups(items: DataFrame) -> DataFrame:
    """Assign each sold product to its connected component in the graph of repeated co-purchases.

    The ``group_id`` is the minimum product ID in the component.
    """
    components = connected_components(
        find_spanning_edges(materialize(_get_basket_items(items)))
    )
    products = items.select("product_id").dropna().distinct()
    members = materialize(
        products.join(
            components.toDF("product_id", "component"), "product_id", "left"
        ).withColumn("component", F.coalesce("component", "product_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, "component").drop("component")
