"""Audits beyond the contracts' column rules: business rules, timestamp parsing and payments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.contracts import Contract
from cartlake.functions.numbers import nan_to_null, or_zero, whole_cents
from cartlake.functions.times import parse_time
from cartlake.operators.frames import explode_records, union_by_name
from cartlake.operators.joins import lookup
from cartlake.plans import silver
from cartlake.plans.per_order import deduplicate_rows


def _count_violations(df: DataFrame, **rules: Column) -> DataFrame:
    """Count checked and failed rows per rule. A rule evaluates to null where it does not apply."""
    counts_df = df.select(
        *[predicate.alias(name) for name, predicate in rules.items()]
    ).agg(
        *[F.count(name).alias(f"{name}_checked") for name in rules],
        *[F.count_if(~F.col(name)).alias(f"{name}_failed") for name in rules],
    )
    rule_results = [
        {
            "rule_name": name,
            "checked": F.col(f"{name}_checked"),
            "failed": F.col(f"{name}_failed"),
        }
        for name in rules
    ]
    return counts_df.select(explode_records(rule_results))


def business_rules(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Count the checked and failed rows or orders for each unenforced business rule."""
    purchased_at = F.col(silver.PURCHASED)
    delivered_at = F.col(silver.DELIVERED)
    parsed_orders = silver.parse_order_times(orders)
    has_delivered_status = F.col("order_status").eqNullSafe(silver.DELIVERED_STATUS)

    def aggregate_by_order(df: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            df.filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(*aggregates)
        )

    def is_positive(column: str) -> Column:
        return nan_to_null(F.col(column)) > 0

    item_id = F.col("order_item_id")
    row_count = F.count("*")
    is_sequential = (
        (F.count_distinct(item_id) == row_count)
        & (F.min(item_id) == 1)
        & (F.max(item_id) == row_count)
    )
    last_delivery_df = aggregate_by_order(
        orders, F.max(parse_time(delivered_at)).alias("last_delivery")
    )
    is_after_delivery = parse_time(F.col("review_creation_date")) > F.col(
        "last_delivery"
    )
    return union_by_name(
        [
            _count_violations(
                parsed_orders,
                delivery_after_purchase=delivered_at > purchased_at,
                delivery_only_if_delivered=F.when(
                    delivered_at.isNotNull(), has_delivered_status
                ),
            ),
            _count_violations(items, price_positive=is_positive("price")),
            _count_violations(payments, payment_positive=is_positive("payment_value")),
            _count_violations(
                products, weight_positive=is_positive("product_weight_g")
            ),
            _count_violations(
                aggregate_by_order(items, is_sequential.alias("ok")),
                item_numbers_sequential=F.col("ok"),
            ),
            _count_violations(
                aggregate_by_order(reviews, row_count.alias("n")),
                one_review_per_order=F.col("n") == 1,
            ),
            _count_violations(
                lookup(reviews, last_delivery_df, "order_id"),
                review_after_delivery=is_after_delivery,
            ),
        ]
    )


def audit_timestamp_parsing(tables: Mapping[Contract, DataFrame]) -> DataFrame:
    """Report null, parsed and unparseable counts and the time range for each timestamp column."""

    def audit_table(contract: Contract, df: DataFrame) -> DataFrame:
        time_columns = contract.time_columns
        parsed_df = df.withColumns(
            {f"{name}_parsed": parse_time(F.col(name)) for name in time_columns}
        )
        findings = [
            F.struct(
                F.lit(contract.name).alias("table_name"),
                F.lit(name).alias("column_name"),
                (F.count("*") - F.count(name)).alias("null_rows"),
                F.count(f"{name}_parsed").alias("parsed_rows"),
                (F.count(name) - F.count(f"{name}_parsed")).alias("unparseable_rows"),
                F.min(f"{name}_parsed").alias("earliest"),
                F.max(f"{name}_parsed").alias("latest"),
            )
            for name in time_columns
        ]
        return parsed_df.agg(F.array(*findings).alias("findings")).select(
            F.inline("findings")
        )

    return union_by_name(
        audit_table(contract, df)
        for contract, df in tables.items()
        if contract.time_columns
    )


def reconcile_payments(
    items: DataFrame, payments: DataFrame, tolerance_cents: int = 100
) -> DataFrame:
    """Reconcile each order's payments with its item prices plus freight, in cents, after deduplication."""

    def to_cents(column: str) -> Column:
        return or_zero(whole_cents(F.col(column)))

    billed_df = deduplicate_rows(items, "order_id").select(
        "order_id", (to_cents("price") + to_cents("freight_value")).alias("item_cents")
    )
    paid_df = deduplicate_rows(payments, "order_id").select(
        "order_id", to_cents("payment_value").alias("paid_cents")
    )
    difference = F.col("paid_cents") - F.col("item_cents")
    outcome = (
        F.when(F.col("item_cents").isNull(), "no_items")
        .when(F.col("paid_cents").isNull(), "no_payments")
        .when(F.abs(difference) <= tolerance_cents, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        union_by_name([billed_df, paid_df])
        .groupBy("order_id")
        .agg(
            F.sum("item_cents").alias("item_cents"),
            F.sum("paid_cents").alias("paid_cents"),
        )
        .withColumns({"difference_cents": difference, "outcome": outcome})
    )
