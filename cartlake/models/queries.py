"""Entry points that fit each model on a folder of source tables and log its metrics.

If an ``output`` folder is given, the fitted model and its metrics are saved there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics import catalogue
from cartlake.contracts import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from cartlake.models import (
    delivery,
    demand,
    freight,
    recommendations,
    review_text,
    segments,
    themes,
)
from cartlake.models.store import ModelStore
from cartlake.plans.flows import ITEM_FLOW
from cartlake.scratch import create_temp_folder
from cartlake.sources.tables import SourceFolder, read_tables


def _get_model_store(spark: SparkSession, output: str | None) -> ModelStore:
    return ModelStore(spark, output or create_temp_folder(spark))


def _load_shipments(spark: SparkSession, data_dir: str) -> delivery.Shipments:
    return delivery.prepare(
        *read_tables(spark, data_dir, ORDERS, CUSTOMERS, ITEMS, SELLERS)
    )


def late_delivery_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict, as of purchase time, the probability that each held-out order arrives after its estimated date."""
    result = delivery.train_lateness_model(
        _load_shipments(spark, data_dir), _get_model_store(spark, output)
    )
    return result.report("late_delivery_model")


def delivery_days_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict, as of purchase time, how many days each held-out order takes to arrive."""
    result = delivery.train_delivery_days_model(
        _load_shipments(spark, data_dir), _get_model_store(spark, output)
    )
    return result.report("delivery_days_model")


def freight_cost_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each held-out item's freight cost from its size and route."""
    tables = read_tables(spark, data_dir, ITEMS, ORDERS, PRODUCTS, SELLERS, CUSTOMERS)
    result = freight.train_freight_model(
        freight.enrich_items(*tables), _get_model_store(spark, output)
    )
    return result.report("freight_cost_model")


def bad_review_text_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each held-out review with text is a bad review."""
    result = review_text.train_review_classifier(
        SourceFolder(spark, data_dir).read(REVIEWS), _get_model_store(spark, output)
    )
    return result.report("bad_review_text_model")


def complaint_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each bad review's topic distribution and the terms of its dominant topic."""
    result = themes.train_topic_model(
        SourceFolder(spark, data_dir).read(REVIEWS), _get_model_store(spark, output)
    )
    return result.report("complaint_topics")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products to every buyer in the training period."""
    tables = read_tables(spark, data_dir, ORDERS, CUSTOMERS, ITEMS)
    result = recommendations.train_recommender(
        recommendations.get_first_purchases(*tables)
    )
    return result.report("product_recommendations")


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's forecast and actual units for eight held-out weeks."""
    sources = SourceFolder(spark, data_dir)
    sales = catalogue.get_sales_with_purchase_time(
        ITEM_FLOW.gold(sources), sources.read(ORDERS)
    )
    return demand.forecast(sales).report("category_demand_forecast")
