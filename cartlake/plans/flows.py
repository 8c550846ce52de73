"""Pipeline definitions for each fact table, from bronze through silver to gold."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame

from cartlake.contracts import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATIONS,
    Contract,
)
from cartlake.operators.dimensions import Dimension
from cartlake.plans import silver


class RawTables(Protocol):
    """A source of raw tables, such as a source directory or the lake's bronze layer."""

    def read(self, contract: Contract) -> DataFrame: ...

    def stream(self, contract: Contract) -> DataFrame: ...


@dataclass(frozen=True)
class Flow:
    """A fact table, its silver transform and its gold table.

    The transform takes the facts, then the ``dimensions``, then the manually maintained ``lookups``.
    ``derived`` declares the columns it adds or casts. Gold keeps every silver row, but only the columns used
    by the KPIs. ``watermark`` declares an event-time column and its delay threshold; flows are stateless,
    so late rows are not dropped. The gold table is partitioned by the month of ``gold_time``, if set.
    """

    source: Contract
    transform: Callable[..., DataFrame]
    derived: str
    gold_table: str
    gold_columns: tuple[str, ...]
    dimensions: tuple[Contract, ...] = ()
    lookups: tuple[Contract, ...] = ()
    watermark: tuple[str, str] | None = None
    gold_time: str | None = None

    def silver(self, tables: RawTables, only: Column | None = None) -> DataFrame:
        """Compute the silver table in one batch without a lake, optionally filtering the facts by ``only``."""
        facts_df = (
            tables.read(self.source)
            if only is None
            else tables.read(self.source).filter(only)
        )
        return self.transform(
            facts_df, *self._dimensions(tables), *map(tables.read, self.lookups)
        )

    def silver_stream(
        self, tables: RawTables, sources: RawTables, running: bool = False
    ) -> DataFrame:
        """Build the silver stream, joined to the current snapshot of each dimension.

        Lookup tables have no topic and are not ingested into bronze, so they are read from ``sources``. Set
        ``running`` for a long-running stream to partition the dimensions once and reuse them across micro-batches.
        """
        dimensions = [
            d.kept_partitioned() if running else d for d in self._dimensions(tables)
        ]
        silver_df = self.transform(
            tables.stream(self.source), *dimensions, *map(sources.read, self.lookups)
        )
        return silver_df.withWatermark(*self.watermark) if self.watermark else silver_df

    def narrow(self, silver_df: DataFrame) -> DataFrame:
        """Select the gold columns from a silver DataFrame."""
        return silver_df.select(*self.gold_columns)

    def gold(self, tables: RawTables, only: Column | None = None) -> DataFrame:
        """Compute the gold table in one batch, with the same arguments as ``silver``."""
        return self.narrow(self.silver(tables, only))

    def _dimensions(self, tables: RawTables) -> list[Dimension]:
        return [
            Dimension.prepare(
                tables.read(contract), contract.key[0], facts=tables.read(self.source)
            )
            for contract in self.dimensions
        ]


ORDER_FLOW = Flow(
    source=ORDERS,
    transform=silver.refine_orders,
    dimensions=(CUSTOMERS,),
    derived="""
        order_purchase_timestamp timestamp, order_approved_at timestamp,
        order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp,
        order_estimated_delivery_date timestamp, delivery_days double, estimated_days double,
        delay_days double, is_late boolean, approval_hours double, customer_unique_id string,
        customer_state string, customer_city string""",
    gold_table="delivery_kpis",
    gold_time=silver.PURCHASED,
    gold_columns=(
        "order_id",
        "customer_state",
        "delivery_days",
        "delay_days",
        "is_late",
        "estimated_days",
        "order_purchase_timestamp",
    ),
)

ITEM_FLOW = Flow(
    source=ITEMS,
    transform=silver.refine_items,
    dimensions=(PRODUCTS, SELLERS),
    lookups=(TRANSLATIONS,),
    derived="""
        item_total_value double, product_category_name string,
        product_category_name_english string, seller_state string, seller_city string""",
    gold_table="category_kpis",
    gold_columns=(
        "order_id",
        "product_category_name_english",
        "price",
        "freight_value",
        "item_total_value",
    ),
)

PAYMENT_FLOW = Flow(
    source=PAYMENTS,
    transform=silver.refine_payments,
    derived="used_installments boolean",
    gold_table="payment_kpis",
    gold_columns=(
        "order_id",
        "payment_type",
        "payment_value",
        "payment_installments",
        "used_installments",
    ),
)

REVIEW_FLOW = Flow(
    source=REVIEWS,
    transform=silver.refine_reviews,
    derived="""
        review_creation_date timestamp, is_bad_review boolean, is_delivery_complaint boolean,
        sentiment string, delivery_complaint_in_bad_review boolean""",
    watermark=("review_creation_date", "30 days"),
    gold_table="review_kpis",
    gold_columns=(
        "order_id",
        "review_score",
        "is_bad_review",
        "is_delivery_complaint",
        "delivery_complaint_in_bad_review",
        "sentiment",
    ),
)

FLOWS = (ORDER_FLOW, ITEM_FLOW, PAYMENT_FLOW, REVIEW_FLOW)
