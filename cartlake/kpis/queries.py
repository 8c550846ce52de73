"""Entry points that compute each KPI from a directory of source tables, using default parameters.

The four overviews write their gold table to a new lake and read it back, as a dashboard would.
The other queries apply the same silver and gold transforms inline in their query plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.kpis import categories, delivery, payments, reviews
from cartlake.kpis.periods import DEFAULT_PERIOD
from cartlake.lake.layout import Lake
from cartlake.plans.flows import ITEM_FLOW, ORDER_FLOW, PAYMENT_FLOW, REVIEW_FLOW, Flow
from cartlake.plans.silver import PURCHASED
from cartlake.scratch import create_temp_folder
from cartlake.sources.tables import SourceFolder


def _build_gold(spark: SparkSession, data_dir: str, flow: Flow) -> DataFrame:
    return flow.gold(SourceFolder(spark, data_dir))


def _build_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ORDER_FLOW.gold(
        SourceFolder(spark, data_dir), only=DEFAULT_PERIOD.may_hold(PURCHASED)
    )


def _materialize_gold(spark: SparkSession, data_dir: str, flow: Flow) -> DataFrame:
    table = Lake(spark, create_temp_folder(spark)).gold[flow.source]
    table.create(_build_gold(spark, data_dir, flow))
    return table.scan()


def delivery_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time and late rates, mean delivery time and mean delay."""
    return delivery.overview(_materialize_gold(spark, data_dir, ORDER_FLOW))


def late_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in late rate between the two halves of the period."""
    return delivery.late_rate_trend(_build_deliveries(spark, data_dir))


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer states with deliveries in the period."""
    return delivery.get_distinct_states(_build_deliveries(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of delays, overall and per state."""
    return delivery.delay_histogram(_build_deliveries(spark, data_dir))


def state_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, late rate and mean delivery time per state."""
    return delivery.state_performance(_build_deliveries(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 states by order count, flagging the one with the highest late rate."""
    return delivery.top_states(_build_deliveries(spark, data_dir))


def review_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score, bad review rate and share of bad reviews that mention delivery."""
    return reviews.overview(_materialize_gold(spark, data_dir, REVIEW_FLOW))


def review_overview_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview for reviews created in the period used by the delivery KPIs."""
    silver_reviews = REVIEW_FLOW.silver(SourceFolder(spark, data_dir))
    return reviews.overview(
        DEFAULT_PERIOD.select(silver_reviews, "review_creation_date")
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by score."""
    return reviews.score_distribution(_build_gold(spark, data_dir, REVIEW_FLOW))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by keyword-based sentiment."""
    return reviews.sentiment_distribution(_build_gold(spark, data_dir, REVIEW_FLOW))


def complaint_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews for each of the five complaint signals."""
    return reviews.complaint_signals(REVIEW_FLOW.silver(SourceFolder(spark, data_dir)))


def payment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, revenue, mean payment and installment usage."""
    return payments.overview(_materialize_gold(spark, data_dir, PAYMENT_FLOW))


def payment_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume, share, mean value and revenue per payment method."""
    return payments.summarize_by_method(_build_gold(spark, data_dir, PAYMENT_FLOW))


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of categories sold, revenue, mean price and freight ratio."""
    return categories.compute_overview(_materialize_gold(spark, data_dir, ITEM_FLOW))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, revenue, price and freight metrics per category."""
    return categories.compute_performance(_build_gold(spark, data_dir, ITEM_FLOW))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by order count, banded by freight ratio."""
    return categories.top_categories(_build_gold(spark, data_dir, ITEM_FLOW))


def high_freight_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 categories by order count among those with a freight ratio above 30%."""
    return categories.get_high_freight_categories(
        _build_gold(spark, data_dir, ITEM_FLOW)
    )
