"""Product catalogue history, stored as versions with validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.contracts import ITEMS, PRODUCTS
from cartlake.operators.frames import union_by_name
from cartlake.operators.joins import lookup
from cartlake.operators.ordered import with_preceding_aggregates
from cartlake.plans import bronze
from cartlake.scratch import materialize
from cartlake.sources.topics import MESSAGE_ORDER
from cartlake.streaming.live import UpsertTable

ATTRIBUTE_COLUMNS = PRODUCTS.columns[1:]


def assign_versions(messages: DataFrame) -> DataFrame:
    """Return one row per product and ``sent_at``, with a version number on rows that change the product.

    Ties on ``sent_at`` are broken by the highest partition and offset. A product's messages may be
    spread over any number of tasks.
    """
    deduplicated = (
        messages.groupBy("product_id", "sent_at")
        .agg(
            F.max(F.struct("partition_no", "msg_offset", *ATTRIBUTE_COLUMNS)).alias(
                "winner"
            )
        )
        .select("product_id", "sent_at", "winner.*")
    )
    attributes = F.struct(*ATTRIBUTE_COLUMNS)
    max_exprs = {"previous": F.struct("sent_at", attributes.alias("content"))}
    flagged = with_preceding_aggregates(
        deduplicated, ["product_id"], ["sent_at"], maxima=max_exprs
    ).select(
        *deduplicated.columns,
        (~attributes.eqNullSafe(F.col("previous.content"))).alias("is_change"),
    )
    sum_exprs = {"earlier_changes": F.col("is_change").cast("int")}
    numbered = with_preceding_aggregates(
        flagged, ["product_id"], ["sent_at"], sums=sum_exprs
    ).select(
        *deduplicated.columns,
        F.when(F.col("is_change"), F.col("earlier_changes") + 1)
        .cast("int")
        .alias("version_no"),
    )
    versions = numbered.filter("version_no IS NOT NULL")
    end_times = versions.select(
        "product_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("sent_at").alias("valid_to"),
    )
    return versions.join(end_times, ["product_id", "version_no"], "left").unionByName(
        numbered.filter("version_no IS NULL"), allowMissingColumns=True
    )


def join_product_versions_as_of_sale(
    item_messages: DataFrame, versions: DataFrame
) -> DataFrame:
    """Join each item's earliest message to the product version that was effective when it was sent.

    ``versions`` holds the rows of ``ProductHistory``. The as-of join sorts sales and versions together and
    gives each sale the latest preceding version, which avoids joining it to every version of its product.
    """
    first_message = F.min(F.struct(*MESSAGE_ORDER, "product_id", "price"))
    sales = (
        bronze.decode(item_messages, ITEMS, [*ITEMS.key, "product_id", "price"])
        .dropna(subset=ITEMS.key)
        .groupBy(*ITEMS.key)
        .agg(
            *[
                first_message[name].alias(name)
                for name in ("product_id", "price", "sent_at")
            ]
        )
    )
    category_col = "product_category_name"
    version_struct = F.struct("version_no", category_col, "product_weight_g").alias(
        "entry"
    )
    events = union_by_name(
        [
            sales,
            versions.select(
                "product_id", F.col("valid_from").alias("sent_at"), version_struct
            ),
        ]
    )
    # Versions have a null order_id, so they sort before sales with the same timestamp.
    versioned_events = with_preceding_aggregates(
        events,
        ["product_id"],
        ["sent_at", *ITEMS.key],
        maxima={"in_force": F.col("entry")},
    )
    current_categories = versions.filter("valid_to IS NULL").select(
        "product_id", F.col(category_col).alias("current_category_name")
    )
    is_recategorised = ~F.col("in_force")[category_col].eqNullSafe(
        F.col("current_category_name")
    )
    return lookup(
        versioned_events.filter("entry IS NULL"), current_categories, "product_id"
    ).select(
        *ITEMS.key,
        "product_id",
        "price",
        F.col("sent_at").alias("sold_at"),
        "in_force.*",
        "current_category_name",
        F.when(F.col("in_force").isNotNull(), is_recategorised).alias("recategorised"),
    )


class ProductHistory(UpsertTable):
    """SCD Type 2 product history. Each version is valid from its ``sent_at`` until the next change.

    Messages that change nothing are stored too: if a late message falls between two identical ones,
    the second can become a change. Each micro-batch recomputes only the products it contains.
    """

    topics = (PRODUCTS.name,)
    schema = """
        product_id string, product_category_name string, product_weight_g double,
        product_length_cm double, product_height_cm double, product_width_cm double,
        sent_at timestamp, partition_no int, msg_offset bigint, version_no int,
        valid_to timestamp"""
    key = ("product_id", "sent_at")
    searched = True

    def changes(self, stream: DataFrame) -> DataFrame:
        return bronze.decode(stream, PRODUCTS).filter(F.col("product_id").isNotNull())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_messages = materialize(batch, self.spark)
        messages = new_messages.unionByName(
            self.table.matching(new_messages).select(*new_messages.columns)
        )
        self.table.upsert(assign_versions(messages), batch_id)

    def read(self) -> DataFrame:
        versions = self.table.read().filter("version_no IS NOT NULL")
        valid_from = F.col("sent_at").alias("valid_from")
        return versions.select(
            "product_id", "version_no", *ATTRIBUTE_COLUMNS, valid_from, "valid_to"
        )
