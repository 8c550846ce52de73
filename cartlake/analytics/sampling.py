"""Source table sampling that preserves referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.contracts import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Contract,
)
from cartlake.operators.frames import union_by_name
from cartlake.operators.ordered import with_preceding_aggregates
from cartlake.plans.flows import RawTables
from cartlake.scratch import materialize
from cartlake.sources.tables import SourceFolder

ROW_COUNT_COLUMNS = {
    ORDERS: "order_rows",
    ITEMS: "item_rows",
    PAYMENTS: "payment_rows",
    REVIEWS: "review_rows",
}
FACT_BY_DIMENSION = {CUSTOMERS: ORDERS, PRODUCTS: ITEMS, SELLERS: ITEMS}


def sample_order_ids(orders: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample order IDs uniformly by smallest seeded hash, regardless of row order or duplicates.

    A hash pre-filter limits the shuffle to about ``2 * size`` IDs, and ranking is distributed across tasks.
    """
    order_hash = F.xxhash64(F.lit(seed), "order_id")
    fraction = F.try_divide(
        F.lit(2 * size + 100), orders.agg(F.approx_count_distinct("order_id")).scalar()
    )
    candidate_ids = (
        orders.select("order_id")
        .dropna()
        .filter(order_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
    )
    ranked_ids = with_preceding_aggregates(
        candidate_ids, [], [order_hash, "order_id"], sums={"earlier": F.lit(1)}
    )
    return ranked_ids.filter(F.col("earlier") < size).drop("earlier")


def write_sample(
    spark: SparkSession, sources: RawTables, path: str, size: int = 1000, seed: int = 0
) -> SourceFolder:
    """Write the sampled orders' fact rows and the dimension rows they reference to a new source folder."""
    sample = SourceFolder(spark, path)
    sampled_ids = materialize(sample_order_ids(sources.read(ORDERS), size, seed))

    def copy_facts(table: Contract) -> None:
        sample.write(table, sources.read(table).join(sampled_ids, "order_id", "semi"))

    def copy_dimension(table: Contract) -> None:
        sampled_facts = sample.read(FACT_BY_DIMENSION[table])
        sample.write(
            table, sources.read(table).join(sampled_facts, list(table.key), "semi")
        )

    run_concurrently(spark, copy_facts, ROW_COUNT_COLUMNS)
    run_concurrently(spark, copy_dimension, FACT_BY_DIMENSION)
    return sample


def count_rows_per_order(tables: RawTables) -> DataFrame:
    """Count the rows per order in each fact table."""
    tagged_rows = union_by_name(
        tables.read(table).select("order_id", F.lit(True).alias(name))
        for table, name in ROW_COUNT_COLUMNS.items()
    )
    return tagged_rows.groupBy("order_id").agg(
        *[F.count(name).alias(name) for name in ROW_COUNT_COLUMNS.values()]
    )
