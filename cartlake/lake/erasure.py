"""Erase buyers and their orders from bronze, silver and gold.

The ids to erase are recorded first. The affected parts of each table are then rewritten in one atomic
commit per table. An interrupted erasure therefore loses no unrelated rows, and the next run
completes it. Checkpoints are not modified, and streams started afterwards filter out the recorded
ids, even if their messages are replayed. Topics and live tables are left unchanged.

Erased rows are no longer visible to readers, but their files remain until the lake's owner deletes
the paths listed by ``Lake.superseded``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.contracts import CUSTOMERS, ORDERS
from cartlake.functions.times import parse_time, utc_timestamp_literal
from cartlake.lake import compaction, load
from cartlake.lake.erased_ids import ID_COLUMNS
from cartlake.lake.layout import Lake, LakeTable
from cartlake.operators.frames import union_by_name
from cartlake.operators.joins import lookup
from cartlake.plans.silver import PURCHASED
from cartlake.scratch import materialize, scope

BUYER_ID_COLUMN = "customer_unique_id"
INACTIVE_SINCE = date(2017, 1, 1)


def find_inactive_buyers(
    lake: Lake, cutoff: date | datetime = INACTIVE_SINCE
) -> DataFrame:
    """Return buyers whose latest parseable purchase timestamp, for any order status, is before ``cutoff``."""
    purchases = (
        lake.bronze.read(ORDERS)
        .groupBy("customer_id")
        .agg(F.max(parse_time(F.col(PURCHASED))).alias("last"))
    )
    customers = lookup(lake.bronze.read(CUSTOMERS), purchases, "customer_id", "inner")
    buyers = customers.groupBy(BUYER_ID_COLUMN).agg(F.max("last").alias("last"))
    return (
        buyers.filter(F.col("last") < utc_timestamp_literal(cutoff))
        .select(BUYER_ID_COLUMN)
        .dropna()
    )


def _erase_from_table(table: LakeTable) -> int:
    """Rewrite the parts of a table that contain erased ids and return the number of rows removed.

    Only the id columns are scanned to find the affected parts.
    """
    id_columns = [name for name in ID_COLUMNS if name in table.schema.names]
    if not id_columns or not table.exists():
        return 0
    manifest = table.compactions.latest()
    scans = {
        "appended": table.appended_after(manifest),
        **{part: table.compacted([part]) for part in manifest.parts.values()},
    }
    rows = union_by_name(
        scan.select(F.lit(part).alias("part"), *id_columns)
        for part, scan in scans.items()
    )
    erased_counts = dict(
        table.erased.marked(rows).filter("is_erased").groupBy("part").count().collect()
    )
    if erased_counts:
        compaction.rewrite_table(table, erased_counts.keys(), table.erased.without)
    return sum(erased_counts.values())


def erase(lake: Lake, buyers: DataFrame) -> DataFrame:
    """Erase ``buyers``, identified by ``customer_unique_id``. The lake's streams must be stopped.

    Resolves the buyers to customer ids and order ids using bronze, then deletes every row containing one
    of those ids. Returns ``load.build_reconciliation_report`` with each table's ``removed_rows``.
    """
    with scope(lake.spark):
        customers = lake.bronze.read(CUSTOMERS).join(
            buyers.select(BUYER_ID_COLUMN), BUYER_ID_COLUMN, "semi"
        )
        customer_ids = materialize(customers.select("customer_id").distinct())
        order_ids = (
            lake.bronze.read(ORDERS)
            .join(customer_ids, "customer_id", "semi")
            .select("order_id")
        )
        lake.erased.add(customer_ids, order_ids)

    table_names = [
        F.lit(f"{layer}/{contract.name}")
        for layer, tables in lake.layers.items()
        for contract in tables
    ]
    counts = [
        F.lit(count).cast("long")
        for count in run_concurrently(lake.spark, _erase_from_table, lake.tables)
    ]
    removed_count = F.map_from_arrays(F.array(*table_names), F.array(*counts))[
        F.concat_ws("/", "layer", "source_table")
    ]
    report = load.build_reconciliation_report(lake)
    return report.select(
        "layer",
        "source_table",
        removed_count.alias("removed_rows"),
        "row_count",
        "control_total",
    )
