"""Payment KPIs: revenue, payment methods and installment usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions import bands
from cartlake.functions.numbers import exact_mean, exact_sum, percentage
from cartlake.functions.text import display_label
from cartlake.scratch import materialize_with_metrics


def overview(payments: DataFrame) -> DataFrame:
    """Compute summary metrics, rounding amounts to whole units. Empty input produces no rows."""
    value = F.col("payment_value")
    transaction_count = F.count("*")
    installment_pct = percentage(F.count_if("used_installments"), transaction_count)
    return (
        payments.agg(
            transaction_count.alias("transactions"),
            F.bround(exact_sum(value)).alias("total_revenue"),
            F.bround(exact_mean(value)).alias("avg_payment"),
            F.bround(installment_pct, 1).alias("installment_pct"),
        )
        .filter("transactions > 0")
        .withColumn("installment_band", bands.INSTALLMENT_SHARE.band("installment_pct"))
        .withColumn("target_band", bands.INSTALLMENT_TARGET.band("installment_pct"))
    )


def summarize_by_method(payments: DataFrame) -> DataFrame:
    """Aggregate volume and value by payment type. ``is_top`` flags the highest rounded mean."""
    value = F.col("payment_value")
    method = F.col("payment_type")
    grouped = (
        payments.filter(method.isNotNull())
        .groupBy("payment_type")
        .agg(
            F.count("order_id").alias("orders"),
            F.bround(exact_mean(value)).alias("avg_value"),
            F.bround(exact_sum(value)).alias("revenue"),
        )
    )
    # Payment type is free text with unbounded cardinality, so avoid an unpartitioned window.
    sort_key = F.when(
        F.col("avg_value").isNotNull(), F.struct(-F.col("avg_value"), method)
    )
    methods_df, metrics = materialize_with_metrics(
        grouped, orders=F.sum("orders"), top=F.min_by(method, sort_key)
    )
    return methods_df.select(
        "payment_type",
        display_label(method).alias("label"),
        "orders",
        percentage(F.col("orders"), F.lit(metrics["orders"])).alias("share_pct"),
        "avg_value",
        "revenue",
        method.eqNullSafe(metrics["top"]).alias("is_top"),
    )
