"""Live order tables, built from raw messages that may arrive out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.contracts import CUSTOMERS, ORDERS, PAYMENTS
from cartlake.operators.frames import union_by_name
from cartlake.operators.joins import lookup
from cartlake.plans import bronze
from cartlake.scratch import materialize
from cartlake.sources.keyed import KeyedTable
from cartlake.streaming.live import UpsertTable


class CurrentOrders(UpsertTable):
    """The latest state of each order. An older message that arrives late only increments the message count."""

    topics = (ORDERS.name,)
    schema = """
        order_id string, customer_id string, order_status string, order_purchase_timestamp string,
        order_approved_at string, order_delivered_carrier_date string,
        order_delivered_customer_date string, order_estimated_delivery_date string,
        sent_at timestamp, messages bigint"""
    key = ("order_id",)
    state_grows_with_data = True

    def changes(self, stream: DataFrame) -> DataFrame:
        return bronze.latest_per_key(bronze.decode(stream, ORDERS), "order_id")


class OrderCustomers(UpsertTable):
    """Orders enriched with the latest customer data, regardless of which was sent first.

    An order is stored immediately and updated when its customer arrives or changes. Two auxiliary tables,
    the customers and all customer-order pairs seen so far, let a micro-batch read only the affected rows.
    """

    topics = (ORDERS.name, CUSTOMERS.name)
    schema = """
        order_id string, customer_id string, customer_unique_id string, customer_state string,
        customer_city string, customer_was_late boolean, first_sent_at timestamp"""
    key = ("order_id",)
    searched = True
    state_grows_with_data = True

    _ATTRIBUTES = ("customer_unique_id", "customer_state", "customer_city")
    _CUSTOMER_SCHEMA = """
        customer_id string, customer_unique_id string, customer_state string, customer_city string,
        known_since timestamp"""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        key_hash = F.xxhash64("customer_id")
        index_key = ["customer_id", "order_id"]
        self.customers = KeyedTable(
            spark,
            f"{base_path}/customers",
            self._CUSTOMER_SCHEMA,
            ["customer_id"],
            key_hash,
        )
        self.placed = KeyedTable(
            spark,
            f"{base_path}/placed",
            "customer_id string, order_id string",
            index_key,
            key_hash,
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        def add_entity_key(df: DataFrame, id_column: str) -> DataFrame:
            entity_key = F.struct(
                F.lit(id_column).alias("kind"), F.col(id_column).alias("id")
            )
            return df.filter(F.col(id_column).isNotNull()).withColumn(
                "entity", entity_key
            )

        orders = bronze.decode(stream, ORDERS, ["order_id", "customer_id"])
        customers = bronze.decode(stream, CUSTOMERS, ["customer_id", *self._ATTRIBUTES])
        events = union_by_name(
            [
                add_entity_key(orders, "order_id"),
                add_entity_key(customers, "customer_id"),
            ]
        )
        return bronze.latest_per_key(events, "entity")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch, self.spark)
        order_columns = ["order_id", "customer_id", "first_sent_at"]
        order_updates = updates.filter("entity.kind = 'order_id'").select(
            *order_columns
        )
        customer_updates = updates.filter("entity.kind = 'customer_id'")
        self.customers.upsert(
            customer_updates.withColumnRenamed("first_sent_at", "known_since"), batch_id
        )

        stale_orders = self.table.matching(
            materialize(self.placed.matching(customer_updates))
        )
        self.placed.upsert(order_updates.dropna(subset="customer_id"), batch_id)

        orders = stale_orders.select(*order_columns).join(
            order_updates, "order_id", "anti"
        )
        orders = materialize(orders.unionByName(order_updates))
        enriched_orders = lookup(
            orders, self.customers.matching(orders), "customer_id"
        ).withColumn("customer_was_late", F.col("known_since") > F.col("first_sent_at"))
        self.table.upsert(enriched_orders, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("first_sent_at")


class UnpaidOrders(UpsertTable):
    """New orders that had no payment message by their deadline.

    Event time is the maximum ``sent_at`` across both topics. The table stores it along with every order
    that has no on-time payment yet. Orders are flagged on read, once event time has passed their deadline,
    so micro-batches never read stored rows. An on-time payment whose message arrives late clears the flag.
    """

    topics = (ORDERS.name, PAYMENTS.name)
    schema = """
        order_id string, first_seen_at timestamp, deadline timestamp, first_payment_at timestamp"""
    key = ("order_id",)
    state_grows_with_data = True

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        grace_period: timedelta = timedelta(hours=48),
    ):
        super().__init__(spark, base_path)
        self.grace = grace_period

    def changes(self, stream: DataFrame) -> DataFrame:
        sent_at = F.col("sent_at")
        orders = bronze.decode(stream, ORDERS, ["order_id", "order_status"])
        payments = bronze.decode(stream, PAYMENTS, ["order_id"]).withColumn(
            "paid_at", sent_at
        )
        grace_micros = self.grace // timedelta(microseconds=1)
        # Keep the group with a null order_id, because its messages also advance event time.
        return (
            union_by_name([orders, payments])
            .groupBy("order_id")
            .agg(
                F.min(F.when(F.col("order_status") == "created", sent_at)).alias(
                    "first_seen_at"
                ),
                F.min("paid_at").alias("first_payment_at"),
                F.max(F.unix_micros(sent_at)).alias("clock"),
            )
            .withColumn(
                "deadline",
                F.timestamp_micros(F.unix_micros("first_seen_at") + grace_micros),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch, self.spark)
        batch_event_time = updates.agg(F.max("clock")).first()[0]
        if batch_event_time is None:
            return
        max_event_time = max(
            self.table.latest().notes.get("clock", batch_event_time), batch_event_time
        )
        is_paid_on_time = F.col("first_payment_at") <= F.col("deadline")
        self.table.upsert(
            updates.dropna(subset=["order_id", "deadline"]),
            batch_id,
            is_paid_on_time,
            clock=max_event_time,
        )

    def read(self) -> DataFrame:
        max_event_time = self.table.latest().notes.get("clock")
        return self.table.read().filter(
            F.unix_micros("deadline") < F.lit(max_event_time)
        )
