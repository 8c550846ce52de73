"""Predict an order's delivery time and probability of late delivery at purchase time.

The features are the delivery estimate, the purchase month, the customer and seller states, and the
sellers' delays during the training period. To avoid leakage, an order is scored without using any
of its post-purchase data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import or_zero
from cartlake.functions.times import utc_day
from cartlake.models import features, holdout
from cartlake.models.store import ModelStore, ModelResult
from cartlake.operators.joins import lookup, salted_lookup
from cartlake.plans import per_order
from cartlake.scratch import materialize

# Prior weight, in orders, used to smooth a seller's mean delay towards the global mean.
PRIOR_ORDERS = 5


@dataclass(frozen=True)
class Shipments:
    """Delivered orders split by purchase time, and the sellers of every order with their states."""

    orders: holdout.TrainTestSplit
    sellers: DataFrame


def prepare(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    cutoff: date = holdout.CUTOFF,
) -> Shipments:
    """Build the training and test data shared by both delivery models."""
    delivered = per_order.delivered_orders(orders, customers, "customer_state")
    seller_states = per_order.least_per_key(sellers, "seller_id", "seller_state")
    order_sellers = materialize(per_order.get_order_sellers(items))
    return Shipments(
        holdout.split_by_time(delivered, "purchased_at", cutoff),
        materialize(
            salted_lookup(
                order_sellers, seller_states, "seller_id", spread_by="order_id"
            )
        ),
    )


def _with_seller_features(
    orders: DataFrame, sellers: DataFrame, seller_stats: DataFrame
) -> DataFrame:
    """Aggregate seller features per order, excluding its own ``slowness``, if any, from the stats (leave-one-out)."""
    other_order_count = or_zero("record_orders") - F.col("slowness").isNotNull().cast(
        "int"
    )
    smoothed_delay = (or_zero("record_slowness") - or_zero("slowness")) / (
        other_order_count + PRIOR_ORDERS
    )
    is_interstate = features.normalize_state(
        "seller_state"
    ) != features.normalize_state("customer_state")
    seller_features = (
        lookup(
            salted_lookup(sellers, seller_stats, "seller_id", spread_by="order_id"),
            orders,
            "order_id",
            "inner",
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("sellers"),
            F.max(smoothed_delay).alias("slowest_pace"),
            F.avg(smoothed_delay).alias("mean_pace"),
            F.avg(is_interstate.cast("int")).alias("crossing_share"),
            F.min("seller_state").alias("seller_state"),
        )
    )
    return orders.join(seller_features, "order_id", "left")


def _with_features(orders: DataFrame) -> DataFrame:
    feature_vector = features.assemble_vector(
        [
            features.log_scale("estimated_days"),
            F.col("estimated_days").isNull(),
            F.log1p("sellers"),
            F.col("slowest_pace"),
            F.col("mean_pace"),
            F.col("crossing_share"),
        ],
        features.one_hot_state("customer_state"),
        features.one_hot_state("seller_state"),
        features.one_hot(F.month(utc_day("purchased_at")), range(1, 13)),
    )
    return orders.withColumn("features", feature_vector)


def _fit(
    shipments: Shipments, estimator: Estimator, label: Column, store: ModelStore
) -> None:
    train_df = shipments.orders.training
    log_actual_days, log_estimated_days = map(
        features.log_scale, ("delivery_days", "estimated_days")
    )
    log_delay = F.when(
        F.col("estimated_days") > 0, log_actual_days - log_estimated_days
    )
    mean_log_delay = train_df.agg(F.avg(log_delay)).first()[0]
    train_df = train_df.withColumn("slowness", log_delay - mean_log_delay)
    seller_stats = materialize(
        lookup(shipments.sellers, train_df, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count("slowness").alias("record_orders"),
            F.sum("slowness").alias("record_slowness"),
        )
    )
    examples = materialize(
        _with_seller_features(train_df, shipments.sellers, seller_stats)
    )
    model = estimator.fit(_with_features(examples).withColumn("label", label))
    store.save(model=model, seller_records=seller_stats)


def _prepare_scoring_features(
    orders: DataFrame, sellers: DataFrame, store: ModelStore
) -> DataFrame:
    scoring_orders = orders.withColumn("slowness", F.lit(None).cast("double"))
    return _with_features(
        _with_seller_features(scoring_orders, sellers, store.table("seller_records"))
    )


def predict_lateness(
    orders: DataFrame, sellers: DataFrame, store: ModelStore
) -> DataFrame:
    """Add ``late_probability`` from the saved model to orders with the schema produced by ``prepare``."""
    scored = store.model("model", LogisticRegressionModel).transform(
        _prepare_scoring_features(orders, sellers, store)
    )
    return scored.select(
        *orders.columns, vector_to_array("probability")[1].alias("late_probability")
    )


def predict_days(orders: DataFrame, sellers: DataFrame, store: ModelStore) -> DataFrame:
    """Add ``predicted_days`` from the saved model to orders with the schema produced by ``prepare``."""
    scored = store.model("model", LinearRegressionModel).transform(
        _prepare_scoring_features(orders, sellers, store)
    )
    return scored.select(
        *orders.columns, features.from_log_scale("prediction").alias("predicted_days")
    )


def train_lateness_model(shipments: Shipments, store: ModelStore) -> ModelResult:
    """Fit and save a logistic regression, then score the held-out orders with the saved model."""
    has_label = F.col("is_late").isNotNull()
    train_df = shipments.orders.training.filter(has_label)
    test_df = shipments.orders.held_out.filter(has_label)
    split = holdout.TrainTestSplit(train_df, test_df, train_df.count())
    if not split.training_rows:
        return split.untrained("order_id", "is_late", prediction="late_probability")
    estimator = LogisticRegression(family="binomial", regParam=0.005, tol=1e-4)
    _fit(
        Shipments(split, shipments.sellers),
        estimator,
        F.col("is_late").cast("double"),
        store,
    )
    scored = predict_lateness(test_df, shipments.sellers, store)
    predictions = scored.select("order_id", "is_late", "late_probability")
    return store.record(
        holdout.evaluate_auc(predictions, "is_late", "late_probability")
    )


def train_delivery_days_model(shipments: Shipments, store: ModelStore) -> ModelResult:
    """Fit and save a ridge regression, then score the held-out orders with the saved model.

    The target is log-transformed so that rare long delays do not skew typical estimates.
    """
    split = shipments.orders
    if not split.training_rows:
        return split.untrained("order_id", "delivery_days", prediction="predicted_days")
    _fit(
        shipments,
        LinearRegression(regParam=0.001),
        features.log_scale("delivery_days"),
        store,
    )
    scored = predict_days(split.held_out, shipments.sellers, store)
    predictions = scored.select("order_id", "delivery_days", "predicted_days")
    return store.record(
        holdout.evaluate_mae(
            predictions, "delivery_days", "predicted_days", split.training
        )
    )
