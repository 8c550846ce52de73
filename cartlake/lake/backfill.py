"""Upsert late-arriving and corrected orders into a delivery table partitioned by purchase month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.contracts import CUSTOMERS, ORDERS
from cartlake.functions.times import utc_month
from cartlake.plans import bronze, silver
from cartlake.plans.flows import ORDER_FLOW
from cartlake.plans.per_order import with_customer
from cartlake.scratch import materialize
from cartlake.sources.snapshots import SnapshotTable
from cartlake.sources.topics import MessageSource


def build_corrections(topics: MessageSource, customers: DataFrame) -> DataFrame:
    """Return each order's latest message as a gold row; ``is_delivery`` is false for orders to delete.

    ``customer_state`` is the customer's minimum value across ``customers`` and the customer topic.
    """
    state_columns = ["customer_id", "customer_state"]
    streamed_customers = bronze.decode(
        topics.read(CUSTOMERS.name), CUSTOMERS, state_columns
    )
    customer_states = customers.select(*state_columns).unionByName(
        streamed_customers.select(*state_columns)
    )
    latest_orders = bronze.latest_per_key(
        bronze.decode(topics.read(ORDERS.name), ORDERS), "order_id"
    )
    enriched_orders = silver.with_durations(silver.parse_order_times(latest_orders))
    return with_customer(enriched_orders, customer_states, "customer_state").select(
        *ORDER_FLOW.gold_columns,
        silver.is_delivery().eqNullSafe(True).alias("is_delivery"),
    )


class MonthlyDeliveries:
    """Gold delivery rows, partitioned by purchase month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)
        self._month = utc_month(silver.PURCHASED).cast("string")

    def read(self) -> DataFrame:
        return self.table.read()

    def store(self, deliveries: DataFrame) -> None:
        """Overwrite the entire table with ``deliveries``."""
        self._rewrite(list(self.table.latest().parts), deliveries)

    def merge(self, changes: DataFrame) -> list[str]:
        """Apply the upserts and deletes from ``build_corrections`` and return the rewritten months.

        All partitions are replaced in one atomic commit, so readers never see an order that changes
        month as duplicated or missing, and an interrupted merge is safe to retry.
        """
        changes = materialize(changes)
        upserts = changes.filter("is_delivery").drop("is_delivery")
        stale_rows = self.table.read().join(changes, "order_id", "semi")
        affected_months = upserts.unionByName(stale_rows).select(self._month).distinct()
        months = sorted(month for (month,) in affected_months.collect())
        if months:
            unchanged_rows = self.table.read(months).join(changes, "order_id", "anti")
            self._rewrite(months, unchanged_rows.unionByName(upserts))
        return months

    def _rewrite(self, months: list[str], rows: DataFrame) -> None:
        # Rebalance so a small month is written to one file and a large one is split across tasks.
        rebalanced = (
            rows.withColumn("month", self._month)
            .hint("rebalance", "month")
            .drop("month")
        )
        self.table.replace_partitions(rebalanced, self._month, emptied=months)
