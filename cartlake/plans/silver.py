"""Silver-layer transforms: type conversion, derived columns and enrichment.

Neither these transforms nor the dimensions deduplicate, so a duplicate dimension key causes join
fan-out; the quality jobs report such keys. Extra columns, such as lineage metadata, pass through
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.contracts import ITEMS, ORDERS
from cartlake.functions.numbers import nan_to_null
from cartlake.functions.sentiment import (
    PATTERNS,
    Vocabulary,
    is_bad_score,
    pattern_sentiment,
)
from cartlake.functions.text import contains_any
from cartlake.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    duration_in_hundredths,
    parse_time,
    seconds_between,
)
from cartlake.operators.dimensions import Dimension
from cartlake.operators.frames import with_columns_once, without_nan

DELIVERED_STATUS = "delivered"

PURCHASED, APPROVED, HANDED_OVER, DELIVERED, ESTIMATED = ORDERS.time_columns


def parse_order_times(orders: DataFrame) -> DataFrame:
    """Parse the five order timestamp columns from strings."""
    # These two columns are used in filters. The rest stay in a projection that is pruned when unused.
    parsed_df = with_columns_once(
        orders, {name: parse_time(F.col(name)) for name in (PURCHASED, DELIVERED)}
    )
    return parsed_df.withColumns(
        {name: parse_time(F.col(name)) for name in (APPROVED, HANDED_OVER, ESTIMATED)}
    )


def is_delivery() -> Column:
    """Return a predicate that matches completed deliveries. Expects parsed order timestamps."""
    return (
        (F.col("order_status") == DELIVERED_STATUS)
        & F.col(PURCHASED).isNotNull()
        & F.col(DELIVERED).isNotNull()
    )


def with_durations(parsed_orders: DataFrame) -> DataFrame:
    """Add durations since purchase, rounded to two decimals, and a late flag.

    The delay is the difference of the rounded durations, so a few minutes past the estimate do not
    count as late. It is computed before a negative delivery duration is clamped to zero.
    """

    def duration_since_purchase(column: str, unit_seconds: int) -> Column:
        return duration_in_hundredths(seconds_between(PURCHASED, column), unit_seconds)

    actual_duration = duration_since_purchase(DELIVERED, DAY_SECONDS)
    estimated_duration = duration_since_purchase(ESTIMATED, DAY_SECONDS)
    return parsed_orders.withColumns(
        {
            "delivery_days": F.when(actual_duration < 0, 0).otherwise(actual_duration)
            / 100,
            "estimated_days": estimated_duration / 100,
            "delay_days": (actual_duration - estimated_duration) / 100,
            "is_late": actual_duration > estimated_duration,
            "approval_hours": duration_since_purchase(APPROVED, HOUR_SECONDS) / 100,
        }
    )


def deliveries(orders: DataFrame) -> DataFrame:
    """Return delivered order rows with parseable purchase and delivery times, adding durations."""
    return with_durations(parse_order_times(orders).filter(is_delivery()))


def refine_orders(orders: DataFrame, customers: Dimension) -> DataFrame:
    """Return deliveries enriched with the customer's unique ID and location."""
    customer_columns = ["customer_unique_id", "customer_state", "customer_city"]
    return customers.attach(deliveries(orders), customer_columns, ORDERS.key)


def translate_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add the English category name to products or items; null if there is no translation."""
    english_column = "product_category_name_english"
    lookup_df = translations.select("product_category_name", english_column)
    return products.join(lookup_df, "product_category_name", "left").select(
        *products.columns, english_column
    )


def item_total() -> Column:
    """Return price plus freight, or null if either is null or NaN."""
    return nan_to_null(F.col("price")) + nan_to_null(F.col("freight_value"))


def refine_items(
    items: DataFrame, products: Dimension, sellers: Dimension, translations: DataFrame
) -> DataFrame:
    """Enrich items with total value, original and English category names, and seller location."""
    return (
        without_nan(items)
        .withColumn("item_total_value", item_total())
        .transform(products.attach, ["product_category_name"], ITEMS.key)
        .transform(translate_products, translations)
        .transform(sellers.attach, ["seller_state", "seller_city"], ITEMS.key)
    )


def refine_payments(payments: DataFrame) -> DataFrame:
    """Clamp negative payment amounts to zero and flag installment plans."""
    value = nan_to_null(F.col("payment_value"))
    return payments.withColumns(
        {
            "payment_value": F.when(value < 0, 0.0).otherwise(value),
            "used_installments": F.col("payment_installments") > 1,
        }
    )


def refine_reviews(reviews: DataFrame, vocabulary: Vocabulary = PATTERNS) -> DataFrame:
    """Parse the review creation time and add the pattern classifier's labels."""
    message = F.col("_message")
    return (
        reviews.withColumn(
            "_message", F.lower(F.coalesce("review_comment_message", F.lit("")))
        )
        .withColumns(
            {
                "review_creation_date": parse_time(F.col("review_creation_date")),
                "is_bad_review": is_bad_score(F.col("review_score")),
                "is_delivery_complaint": contains_any(message, vocabulary.delivery),
                "sentiment": pattern_sentiment(message, vocabulary),
            }
        )
        .withColumn(
            "delivery_complaint_in_bad_review",
            F.col("is_bad_review") & F.col("is_delivery_complaint"),
        )
        .drop("_message")
    )
