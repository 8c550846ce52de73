"""Duplicate key and referential integrity audits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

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
from cartlake.functions.logic import names_where
from cartlake.functions.numbers import or_zero
from cartlake.operators.frames import union_by_name
from cartlake.operators.repeats import COPIES_COLUMN, deduplicate_with_counts


class ForeignKey(NamedTuple):
    """A reference from ``child`` to ``parent`` through a column present in both tables."""

    child: Contract
    parent: Contract
    column: str


FOREIGN_KEYS = (
    ForeignKey(ITEMS, ORDERS, "order_id"),
    ForeignKey(PAYMENTS, ORDERS, "order_id"),
    ForeignKey(REVIEWS, ORDERS, "order_id"),
    ForeignKey(ORDERS, CUSTOMERS, "customer_id"),
    ForeignKey(ITEMS, PRODUCTS, "product_id"),
    ForeignKey(ITEMS, SELLERS, "seller_id"),
    ForeignKey(PRODUCTS, TRANSLATIONS, "product_category_name"),
)


def check_referential_integrity(
    read_table: Callable[[Contract], DataFrame],
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Count orphans, unreferenced parent keys and fan-out from duplicate parents per foreign key.

    Both sides are counted per key in a single aggregation, which avoids a join.
    """

    def select_keys(
        fk_index: int, contract: Contract, column: str, role: str
    ) -> DataFrame:
        return read_table(contract).select(
            F.lit(fk_index).alias("link"),
            F.col(column).alias("key"),
            F.lit(True).alias(role),
        )

    key_dfs = [
        select_keys(fk_index, contract, fk.column, role)
        for fk_index, fk in enumerate(foreign_keys)
        for contract, role in ((fk.child, "child"), (fk.parent, "parent"))
    ]
    # Ensure every foreign key has an output row, even if both tables are empty.
    fk_index_df = key_dfs[0].sparkSession.range(0, len(foreign_keys), 1, 1).toDF("link")
    key_counts_df = (
        union_by_name([*key_dfs, fk_index_df])
        .groupBy("link", "key")
        .agg(F.count("child").alias("children"), F.count("parent").alias("parents"))
    )
    child_count = F.col("children")
    parent_count = F.col("parents")
    has_key = F.col("key").isNotNull()
    is_orphan = has_key & (parent_count == 0)

    def sum_where(condition: Column, count: Column) -> Column:
        return or_zero(F.sum(F.when(condition, count)))

    return (
        key_counts_df.groupBy("link")
        .agg(
            F.lit([fk.child.name for fk in foreign_keys])[F.col("link")].alias(
                "child_table"
            ),
            F.lit([fk.parent.name for fk in foreign_keys])[F.col("link")].alias(
                "parent_table"
            ),
            F.sum(child_count).alias("child_rows"),
            sum_where(~has_key, child_count).alias("null_key_rows"),
            sum_where(is_orphan, child_count).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            sum_where(
                has_key & (parent_count > 0), child_count * (parent_count - 1)
            ).alias("extra_rows"),
            F.count_if(has_key & (child_count == 0)).alias("unused_parent_keys"),
        )
        .drop("link")
    )


def find_duplicate_keys(df: DataFrame, contract: Contract) -> DataFrame:
    """Return each duplicate key with its row count, distinct row count and conflicting columns."""

    def has_conflict(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return is_partially_null | (F.min(name) != F.max(name))

    conflicts = {
        name: has_conflict(name) for name in df.columns if name not in contract.key
    }
    return (
        deduplicate_with_counts(df)
        .groupBy(*contract.key)
        .agg(
            F.sum(COPIES_COLUMN).alias("row_count"),
            F.count("*").alias("variants"),
            names_where(conflicts).alias("differing_columns"),
        )
        .filter("row_count > 1")
    )
