"""Entry points that run each streaming query over all available data in a folder of input tables.

If ``output`` is given, the table is persisted there and later runs resume from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.contracts import ITEMS, REVIEWS
from cartlake.plans.flows import ORDER_FLOW
from cartlake.scratch import create_temp_folder
from cartlake.sources.tables import SourceFolder
from cartlake.streaming.dead_letters import DeadLetters, summarize_dead_letters
from cartlake.streaming.drift import SchemaDrift
from cartlake.streaming.live import LiveTable
from cartlake.streaming.monitors import DailyDeliveryKpis, ReviewWindows, TopicHealth
from cartlake.streaming.orders import CurrentOrders, OrderCustomers, UnpaidOrders
from cartlake.streaming.products import ProductHistory, join_product_versions_as_of_sale
from cartlake.streaming.replays import FreshMessages
from cartlake.streaming.reviews import LateReviews


def _build_table_from_messages(
    table_cls: type[LiveTable], spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    messages = SourceFolder(spark, data_dir).messages().subscribe(*table_cls.topics)
    return table_cls(spark, output or create_temp_folder(spark)).catch_up(messages)


def stream_replay_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate replayed messages on the source topics."""
    return _build_table_from_messages(FreshMessages, spark, data_dir, output)


def dead_letter_triage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rejected messages by source topic, reason and missing fields."""
    return summarize_dead_letters(
        _build_table_from_messages(DeadLetters, spark, data_dir, output)
    )


def stream_order_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest state of every order in the message log."""
    return _build_table_from_messages(CurrentOrders, spark, data_dir, output)


def stream_product_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every product version with its validity interval."""
    return _build_table_from_messages(ProductHistory, spark, data_dir, output)


def items_at_sale_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each sold item to the product version that was effective at the time of sale."""
    versions = _build_table_from_messages(ProductHistory, spark, data_dir, output)
    return join_product_versions_as_of_sale(
        SourceFolder(spark, data_dir).messages().read(ITEMS.name), versions
    )


def stream_late_customer_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich every order with its customer data, including late-arriving customers."""
    return _build_table_from_messages(OrderCustomers, spark, data_dir, output)


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return new orders that had no payment message within 48 hours."""
    return _build_table_from_messages(UnpaidOrders, spark, data_dir, output)


def stream_late_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return reviews that were more than 30 days behind the stream's event time when sent."""
    return _build_table_from_messages(LateReviews, spark, data_dir, output)


def stream_topic_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly volume and counts of null and malformed payloads per topic."""
    return _build_table_from_messages(TopicHealth, spark, data_dir, output)


def stream_schema_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count absent, null, valid and type-mismatched values for every field on the source topics."""
    return _build_table_from_messages(SchemaDrift, spark, data_dir, output)


def stream_review_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the share of delivery complaints among bad reviews in sliding seven-day windows."""
    table = ReviewWindows(spark, output or create_temp_folder(spark))
    return table.catch_up(SourceFolder(spark, data_dir).stream(REVIEWS))


def stream_daily_delivery_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute delivery KPIs per purchase day and customer state."""
    sources = SourceFolder(spark, data_dir)
    table = DailyDeliveryKpis(spark, output or create_temp_folder(spark))
    return table.catch_up(ORDER_FLOW.silver_stream(sources, sources))
