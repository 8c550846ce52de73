"""Entry points that run each analysis on a directory of source tables.

Queries that persist data write to the ``output`` directory if given, or to a temporary one otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics import (
    catalogue,
    delivery,
    orders,
    review_text,
    sampling,
    sellers,
)
from cartlake.contracts import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATIONS,
)
from cartlake.plans.flows import ITEM_FLOW, ORDER_FLOW
from cartlake.scratch import create_temp_folder
from cartlake.sources.snapshots import SnapshotTable
from cartlake.sources.tables import SourceFolder, read_tables


def _write_snapshot(df: DataFrame, output: str | None) -> DataFrame:
    spark = df.sparkSession
    return SnapshotTable(spark, output or create_temp_folder(spark)).replace(df)


def order_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a fact table of delivery, item, payment and review data with one row per order."""
    tables = read_tables(spark, data_dir, ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS)
    return _write_snapshot(orders.build_order_facts(*tables), output)


def late_delivery_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bad review rates for late and on-time deliveries."""
    return orders.compare_reviews_by_lateness(
        *read_tables(spark, data_dir, ORDERS, REVIEWS)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per day."""
    return orders.compute_daily_backlog(*read_tables(spark, data_dir, ORDERS))


def delivery_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write delivery KPIs by state and month so that dashboards do not have to scan every order."""
    return _write_snapshot(
        delivery.compute_delivery_rollup(
            ORDER_FLOW.gold(SourceFolder(spark, data_dir))
        ),
        output,
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery time percentiles per state and month, for setting promised delivery dates."""
    return delivery.estimate_delivery_percentiles(
        ORDER_FLOW.gold(SourceFolder(spark, data_dir))
    )


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval, handling and transit durations in hours per state."""
    return delivery.compute_stage_durations(
        ORDER_FLOW.silver(SourceFolder(spark, data_dir))
    )


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipments by seller state and customer state."""
    return delivery.summarize_shipping_lanes(
        *read_tables(spark, data_dir, ITEMS, ORDERS, CUSTOMERS, SELLERS)
    )


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of seller and customer state on delivery time."""
    return delivery.compute_delay_attribution(
        *read_tables(spark, data_dir, ORDERS, CUSTOMERS, ITEMS)
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, late delivery and review metrics per seller."""
    return sellers.build_scorecard(
        *read_tables(spark, data_dir, ITEMS, ORDERS, REVIEWS)
    )


def seller_rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's rolling 30-day late delivery rate."""
    return sellers.compute_rolling_late_rate(
        *read_tables(spark, data_dir, ITEMS, ORDERS)
    )


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by sales and compute their individual and cumulative shares."""
    return sellers.compute_revenue_concentration(*read_tables(spark, data_dir, ITEMS))


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, revenue share and month-over-month ratio per category."""
    sources = SourceFolder(spark, data_dir)
    return catalogue.compute_monthly_revenue(
        ITEM_FLOW.gold(sources), sources.read(ORDERS)
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products in each category by order count."""
    return catalogue.get_top_products(
        *read_tables(spark, data_dir, ITEMS, PRODUCTS, TRANSLATIONS)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs as candidates for bundles."""
    return catalogue.find_copurchased_pairs(*read_tables(spark, data_dir, ITEMS))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of co-purchased products to stock in the same warehouse."""
    return catalogue.find_affinity_groups(*read_tables(spark, data_dir, ITEMS))


def normalize_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize review titles and messages for keyword matching."""
    return review_text.normalize_reviews(*read_tables(spark, data_dir, REVIEWS))


def lexicon_review_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich reviews with majority-vote sentiment and flags for delivery complaints and bad reviews."""
    enriched = review_text.enrich(*read_tables(spark, data_dir, REVIEWS))
    return enriched.drop(review_text.TITLE, review_text.MESSAGE, *REVIEWS.time_columns)


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pattern and lexicon classifiers with each other and with review scores."""
    return review_text.compute_classifier_agreement(
        *read_tables(spark, data_dir, REVIEWS)
    )


def complaint_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and bad reviews that match each delivery term."""
    return review_text.count_complaint_terms(*read_tables(spark, data_dir, REVIEWS))


def frequent_bad_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent unigrams and bigrams in bad reviews to identify gaps in the keyword lists."""
    return review_text.find_frequent_bad_review_terms(
        *read_tables(spark, data_dir, REVIEWS)
    )


def consistent_order_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sample of 1,000 orders with all related rows and return the row counts per order."""
    sources = SourceFolder(spark, data_dir)
    sample = sampling.write_sample(spark, sources, output or create_temp_folder(spark))
    return sampling.count_rows_per_order(sample)
