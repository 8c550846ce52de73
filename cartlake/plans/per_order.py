"""Order-level views over raw tables that contain duplicate orders, customers and full rows.

Analyses join these views rather than the raw tables, so that duplicates never inflate amounts and
at most one side of any join is skewed. Conflicting rows for an order resolve to the earliest
purchase time, the longest delivery time and the minimum string value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import exact_sum
from cartlake.functions.times import parse_time
from cartlake.operators.frames import without_nan
from cartlake.operators.joins import lookup
from cartlake.plans import silver


def deduplicate_rows(rows: DataFrame, *id_columns: str) -> DataFrame:
    """Drop rows with a null in any ID column, then deduplicate, treating NaN as null."""
    for name in id_columns:
        rows = rows.filter(F.col(name).isNotNull())
    return without_nan(rows).distinct()


def least_per_key(rows: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Return one row per non-null key, with the minimum non-null value of each attribute."""
    return (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.min(name).alias(name) for name in attributes])
    )


def with_customer(
    orders: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Join customer attributes onto orders without fan-out."""
    return lookup(
        orders, least_per_key(customers, "customer_id", *attributes), "customer_id"
    )


def get_purchases(orders: DataFrame, *attributes: str) -> DataFrame:
    """Return ``purchased_at`` and attributes per order with a parseable purchase time, in any status."""
    return (
        orders.withColumn("purchased_at", parse_time(F.col(silver.PURCHASED)))
        .transform(least_per_key, "order_id", "purchased_at", *attributes)
        .filter(F.col("purchased_at").isNotNull())
    )


def get_buyer_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per order with a known purchase time and buyer (``customer_unique_id``)."""
    buyer_key = "customer_unique_id"
    return get_purchases(with_customer(orders, customers, buyer_key), buyer_key).filter(
        F.col(buyer_key).isNotNull()
    )


def delivered_orders(
    orders: DataFrame, customers: DataFrame | None = None, *attributes: str
) -> DataFrame:
    """Return each delivered order's purchase time, durations, late flag and customer attributes.

    An order is late if any of its rows is late. The flag is null if no row has a delivery estimate.
    """
    deliveries_df = silver.deliveries(orders.filter(F.col("order_id").isNotNull()))
    if customers is not None:
        deliveries_df = with_customer(deliveries_df, customers, *attributes)
    return deliveries_df.groupBy("order_id").agg(
        F.min(silver.PURCHASED).alias("purchased_at"),
        F.max("delivery_days").alias("delivery_days"),
        F.min("estimated_days").alias("estimated_days"),
        F.max("is_late").alias("is_late"),
        *[F.min(name).alias(name) for name in attributes],
    )


def get_order_sellers(items: DataFrame) -> DataFrame:
    """Return the distinct (order, seller) pairs."""
    return deduplicate_rows(
        items.select("order_id", "seller_id"), "order_id", "seller_id"
    )


def get_paid_totals(payments: DataFrame) -> DataFrame:
    """Sum each order's distinct payments as ``paid_total``, clamping negative amounts to zero."""
    return (
        silver.refine_payments(deduplicate_rows(payments, "order_id"))
        .groupBy("order_id")
        .agg(exact_sum(F.col("payment_value")).alias("paid_total"))
    )
