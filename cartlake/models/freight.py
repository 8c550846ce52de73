"""Predict an item's freight cost from its size, price and route to detect overcharged shipments."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import is_finite
from cartlake.models import features, holdout
from cartlake.models.store import ModelStore, ModelResult
from cartlake.operators.joins import lookup, salted_lookup
from cartlake.plans import per_order
from cartlake.scratch import materialize

ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "freight_value")

# Volumetric weight divisor. Carriers charge by the greater of actual and volumetric weight.
CUBIC_CM_PER_KG = 6000

# Weight breakpoints at which the rate may change, as in a carrier's tariff.
TARIFF_STEPS_KG = (1, 3, 10, 30)


def enrich_items(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Deduplicate the items of orders with a purchase time, and add product weights and seller and customer states."""

    def null_if_invalid(weight_kg: Column) -> Column:
        return F.when(is_finite(weight_kg) & (weight_kg > 0), weight_kg)

    volume = (
        F.col("product_length_cm")
        * F.col("product_height_cm")
        * F.col("product_width_cm")
    )
    weights = products.select(
        "product_id",
        null_if_invalid(F.col("product_weight_g") / 1000).alias("kg"),
        null_if_invalid(volume / CUBIC_CM_PER_KG).alias("volume_kg"),
    )
    orders_with_state = per_order.with_customer(orders, customers, "customer_state")
    seller_states = per_order.least_per_key(sellers, "seller_id", "seller_state")
    return (
        materialize(per_order.deduplicate_rows(items))
        .transform(salted_lookup, seller_states, "seller_id", spread_by="order_id")
        .transform(
            lookup,
            per_order.get_purchases(orders_with_state, "customer_state"),
            "order_id",
            "inner",
        )
        .transform(
            lookup, per_order.least_per_key(weights, *weights.columns), "product_id"
        )
    )


def _with_features(enriched_items: DataFrame) -> DataFrame:
    log_weight, log_volumetric_weight = map(features.log_scale, ("kg", "volume_kg"))
    log_chargeable_weight = F.greatest(log_weight, log_volumetric_weight)
    is_interstate = features.normalize_state(
        "seller_state"
    ) != features.normalize_state("customer_state")
    feature_vector = features.assemble_vector(
        [
            log_weight,
            log_volumetric_weight,
            log_chargeable_weight,
            *[
                F.greatest(log_chargeable_weight - math.log1p(step), F.lit(0.0))
                for step in TARIFF_STEPS_KG
            ],
            F.col("kg").isNull(),
            is_interstate,
            F.when(is_interstate, log_chargeable_weight),
            features.log_scale("price"),
        ],
        features.one_hot_state("customer_state"),
        features.one_hot_state("seller_state"),
    )
    return enriched_items.withColumn("features", feature_vector)


def predict(enriched_items: DataFrame, store: ModelStore) -> DataFrame:
    """Add ``predicted_freight`` from the saved model to the output of ``enrich_items``."""
    scored = store.model("model", LinearRegressionModel).transform(
        _with_features(enriched_items)
    )
    return scored.select(
        *enriched_items.columns,
        features.from_log_scale("prediction").alias("predicted_freight"),
    )


def train_freight_model(
    enriched_items: DataFrame, store: ModelStore, cutoff: date = holdout.CUTOFF
) -> ModelResult:
    """Fit and save a log-scale ridge regression, then score the held-out items with the saved model."""
    freight = F.col("freight_value")
    valid_items = enriched_items.filter(is_finite(freight) & (freight >= 0))
    split = holdout.split_by_time(valid_items, "purchased_at", cutoff)
    if not split.training_rows:
        return split.untrained(*ITEM_COLUMNS, prediction="predicted_freight")
    train_df = split.training.withColumn("label", features.log_scale(freight))
    store.save(model=LinearRegression(regParam=0.001).fit(_with_features(train_df)))
    predictions = predict(split.held_out, store).select(
        *ITEM_COLUMNS, "predicted_freight"
    )
    return store.record(
        holdout.evaluate_mae(
            predictions, "freight_value", "predicted_freight", split.training
        )
    )
