"""Order-level analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import exact_sum, or_zero, percentage
from cartlake.functions.times import utc_day
from cartlake.operators.frames import explode_records
from cartlake.operators.joins import lookup
from cartlake.plans import per_order, silver

ABANDONED_STATUSES = ("canceled", "unavailable")


def build_order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build a fact table of customer, delivery, item, payment and review data with one row per order.

    Each input is aggregated to order grain first. This prevents join fan-out from inflating amounts
    and lets the joins reuse the partitioning of the aggregates.
    """
    customer_columns = ("customer_unique_id", "customer_state")
    parsed_orders = silver.with_durations(
        silver.parse_order_times(orders.filter("order_id IS NOT NULL"))
    )
    parsed_orders = parsed_orders.select(
        "order_id",
        "customer_id",
        silver.PURCHASED,
        F.when(silver.is_delivery(), F.col("delivery_days")).alias("delivery_days"),
        F.when(silver.is_delivery(), F.col("is_late")).alias("is_late"),
    )
    order_headers = (
        per_order.with_customer(parsed_orders, customers, *customer_columns)
        .groupBy("order_id")
        .agg(
            F.min(silver.PURCHASED).alias("purchased_at"),
            *[F.min(name).alias(name) for name in customer_columns],
            F.max("delivery_days").alias("delivery_days"),
            F.max("is_late").alias("is_late"),
        )
    )
    item_totals = (
        per_order.deduplicate_rows(items, "order_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_rows"),
            exact_sum(silver.item_total()).alias("item_total"),
        )
    )
    review_stats = (
        silver.refine_reviews(per_order.deduplicate_rows(reviews, "order_id"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("reviews"),
            F.min("review_score").alias("lowest_score"),
            F.max("is_delivery_complaint").alias("has_complaint"),
        )
    )
    return (
        order_headers.join(item_totals, "order_id", "left")
        .join(per_order.get_paid_totals(payments), "order_id", "left")
        .join(review_stats, "order_id", "left")
        .withColumns(
            {
                name: or_zero(name)
                for name in ("item_rows", "item_total", "paid_total", "reviews")
            }
        )
        .fillna(False, ["has_complaint"])
    )


def compare_reviews_by_lateness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare review metrics for late and on-time orders, including the relative risk of a bad review."""
    late_flags = (
        per_order.delivered_orders(orders).select("order_id", "is_late").dropna()
    )
    scored_reviews = silver.refine_reviews(
        per_order.deduplicate_rows(reviews, "order_id", "review_score")
    )
    review_stats = (
        lookup(scored_reviews, late_flags, "order_id", "inner")
        .groupBy("is_late")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if("is_bad_review").alias("bad_reviews"),
            F.count_if("delivery_complaint_in_bad_review").alias("complaints_in_bad"),
            F.avg("review_score").alias("avg_score"),
        )
        .withColumn("bad_pct", percentage(F.col("bad_reviews"), F.col("reviews")))
    )
    global_window = Window.partitionBy()
    on_time_bad_pct = F.max(F.when(~F.col("is_late"), F.col("bad_pct"))).over(
        global_window
    )
    return review_stats.withColumn(
        "bad_multiplier", F.try_divide("bad_pct", on_time_bad_pct)
    )


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count placed, open and overdue orders for each day of the purchase period.

    Each order emits a few +1/-1 events, which avoids exploding it into one row per open day. The
    backlog is the running sum of the daily totals, forward-filled to one row per calendar day.
    """
    purchase_date = F.col("bought")
    delivery_date = F.col("arrived")
    estimated_date = F.col("promised")
    order_dates = (
        silver.parse_order_times(orders.filter("order_id IS NOT NULL"))
        .groupBy("order_id")
        .agg(
            utc_day(F.min(silver.PURCHASED)).alias("bought"),
            utc_day(F.min(silver.DELIVERED)).alias("arrived"),
            utc_day(F.max(silver.ESTIMATED)).alias("promised"),
            F.count_if(F.col("order_status").isin(*ABANDONED_STATUSES)).alias(
                "abandoned"
            ),
        )
        .filter(purchase_date.isNotNull() & (F.col("abandoned") == 0))
    )

    def build_interval_events(
        measure: str, start: Column
    ) -> list[dict[str, Column | str | int]]:
        is_valid_interval = start.isNotNull() & (
            delivery_date.isNull() | (delivery_date > start)
        )
        return [
            {"day": F.when(is_valid_interval, start), "measure": measure, "change": 1},
            {
                "day": F.when(is_valid_interval, delivery_date),
                "measure": measure,
                "change": -1,
            },
        ]

    overdue_start = F.when(
        estimated_date.isNotNull(),
        F.greatest(purchase_date, F.date_add(estimated_date, 1)),
    )
    events = [
        {"day": purchase_date, "measure": "placed", "change": 1},
        *build_interval_events("open", purchase_date),
        *build_interval_events("overdue", overdue_start),
    ]
    daily_changes = (
        order_dates.select(explode_records(events))
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            *[
                F.sum(
                    F.when(F.col("measure") == name, F.col("change")).otherwise(0)
                ).alias(name)
                for name in ("placed", "open", "overdue")
            ]
        )
    )
    day = F.col("day")
    day_window = Window.orderBy("day")
    last_purchase_date = F.max(F.when(F.col("placed") > 0, day)).over(
        Window.partitionBy()
    )
    fill_end_date = F.least(
        F.date_sub(F.lead(day).over(day_window), 1), last_purchase_date
    )
    return (
        daily_changes.withColumns(
            {
                "open_orders": F.sum("open").over(day_window),
                "overdue_orders": F.sum("overdue").over(day_window),
                "until": fill_end_date,
            }
        )
        .filter(day <= F.col("until"))
        .withColumn("calendar_day", F.explode(F.sequence(day, "until")))
        .withColumn(
            "placed", F.when(F.col("calendar_day") == day, F.col("placed")).otherwise(0)
        )
        .select("calendar_day", "placed", "open_orders", "overdue_orders")
    )
