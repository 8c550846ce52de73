"""Tests for buyer data erasure on a small lake of synthetic buyers and orders."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cartlake.concurrency import run_concurrently
from cartlake.contracts import CUSTOMERS, ORDERS, PAYMENTS
from cartlake.lake import checks, compaction, erased_ids, erasure, load
from cartlake.lake.layout import Lake, TemporaryLake
from cartlake.operators.frames import union_by_name
from cartlake.plans import bronze
from cartlake.plans.publish import to_messages
from cartlake.sources.tables import SourceFolder
from cartlake.sources.topics import FileTopics
from cartlake.streaming.runner import TRIGGER_AVAILABLE_NOW, await_streams
from tests.awkward_tables import write_batches_incrementally
from tests.support import assert_same_rows, logged_events, settings, sum_shuffle_writes


def make_customer(name: str, buyer_id: str | None) -> tuple:
    return f"{name}-customer", buyer_id, "01000", "sao paulo", "SP"


def order(name: str, purchased_at: str | None) -> tuple:
    return (
        f"{name}-order",
        f"{name}-customer",
        "delivered",
        purchased_at,
        None,
        None,
        "2019-01-05",
        "2019-01-09",
    )


def make_payment(name: str) -> tuple:
    return f"{name}-order", 1, "boleto", 1, 10.0


def read_ids_on_disk(lake: Lake) -> set[str]:
    """Return the first-column values of every Parquet file in the lake's tables, including superseded files."""
    folders = [
        path
        for table in lake.tables
        for path in (table.path, table.compactions.path_of(""))
    ]
    files = [
        file
        for folder in folders
        for file in Path(urlparse(folder).path).rglob("*.parquet")
    ]
    return {
        value
        for file in files
        for value in pq.ParquetFile(file).read().column(0).to_pylist()
    }


def read_ids_by_table(lake: Lake) -> dict[str, list[str]]:
    id_lists = run_concurrently(
        lake.spark,
        lambda table: sorted(row[0] for row in table.read().collect()),
        lake.tables,
    )
    return {table.name: ids for table, ids in zip(lake.tables, id_lists) if ids}


def test_buyer_is_inactive_only_if_all_valid_purchase_times_precede_cutoff(
    spark, tmp_path
):
    purchases = {
        "a": ("left", "2016-12-31 23:59:59.9"),
        "b": ("left", "31/12/2018"),
        "c": ("came back", "2016-10-01"),
        "d": ("came back", "2017-01-01"),
        "e": ("no time", None),
        "f": (None, "2016-10-01"),
    }
    lake = Lake(spark, str(tmp_path))
    customers = [
        make_customer(name, buyer_id) for name, (buyer_id, _) in purchases.items()
    ]
    orders = [
        order(name, purchased_at) for name, (_, purchased_at) in purchases.items()
    ]
    lake.bronze[CUSTOMERS].create(
        spark.createDataFrame(
            [*customers, make_customer("g", "no order")], CUSTOMERS.schema
        )
    )
    lake.bronze[ORDERS].create(spark.createDataFrame(orders, ORDERS.schema))
    assert erasure.find_inactive_buyers(lake).collect() == [("left",)]

    files = set(tmp_path.rglob("*.parquet"))
    erasure.erase(lake, erasure.find_inactive_buyers(lake))
    assert read_ids_by_table(lake)["bronze/shop_orders"] == [
        "c-order",
        "d-order",
        "e-order",
        "f-order",
    ]
    assert all(file.exists() for file in files)
    assert {Path(urlparse(path).path) for path in lake.superseded()} == files


def test_interrupted_erasure_completes_on_retry_and_streams_resume(
    spark, empty_dir, tmp_path, monkeypatch
):
    lake = TemporaryLake(spark)
    topics = FileTopics(spark, str(tmp_path))
    sources = SourceFolder(spark, empty_dir)

    def publish_and_load(send_id: str, **purchase_dates: str) -> None:
        rows = {
            CUSTOMERS: [make_customer(name, name) for name in purchase_dates],
            ORDERS: [order(*purchase) for purchase in purchase_dates.items()],
            PAYMENTS: 2 * [make_payment(name) for name in purchase_dates],
        }
        topics.send(
            union_by_name(
                to_messages(spark.createDataFrame(rows[t], t.schema), t) for t in rows
            ),
            send_id,
        )
        load.catch_up(lake, topics, sources)

    def expected_ids(*names: str) -> dict[str, list[str]]:
        order_ids = [f"{name}-order" for name in names]
        payment_order_ids = sorted(2 * order_ids)
        return {
            "bronze/shop_customers": [f"{name}-customer" for name in names],
            **dict.fromkeys(
                ("bronze/shop_orders", "silver/shop_orders", "gold/delivery_kpis"),
                order_ids,
            ),
            **dict.fromkeys(
                ("bronze/order_payments", "silver/order_payments", "gold/payment_kpis"),
                payment_order_ids,
            ),
        }

    def simulate_crash(*_, **__):
        raise RuntimeError("simulated crash")

    publish_and_load("first", gone="2016-10-01", kept="2018-10-01")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="simulated"):
        patch.setattr(lake.gold[PAYMENTS].compactions, "commit", simulate_crash)
        erasure.erase(lake, erasure.find_inactive_buyers(lake))
    assert read_ids_by_table(lake) == expected_ids("kept") | {
        "gold/payment_kpis": expected_ids("gone", "kept")["gold/payment_kpis"]
    }

    report_df = erasure.erase(lake, erasure.find_inactive_buyers(lake))
    lake.remove_superseded()
    assert report_df.filter("removed_rows > 0").collect() == [
        ("gold", "order_payments", 2, 2, 20.0)
    ]
    assert read_ids_on_disk(lake) == {"kept-customer", "kept-order"}
    assert ("bronze_order_rows", 1, True) in checks.check_layers(lake).collect()

    publish_and_load("second", gone="2016-10-01", new="2018-11-01")
    assert read_ids_by_table(lake) == expected_ids("kept", "new")
    assert not any(record_id.startswith("gone") for record_id in read_ids_on_disk(lake))

    versions = [table.compactions.latest() for table in lake.tables]
    erasure.erase(lake, spark.createDataFrame([("gone",)], "customer_unique_id string"))
    assert [table.compactions.latest() for table in lake.tables] == versions
    assert not lake.superseded()


def test_sealed_parts_without_erased_rows_are_not_rewritten(spark, tmp_path):
    lake = TemporaryLake(spark)
    sources = SourceFolder(spark, str(tmp_path))
    lake.bronze[CUSTOMERS].create(
        spark.createDataFrame([make_customer("gone", "gone")], CUSTOMERS.schema)
    )
    lake.bronze[ORDERS].create(
        spark.createDataFrame([order("gone", "2016-10-01")], ORDERS.schema)
    )
    table = lake.bronze[PAYMENTS]
    for batch_index in write_batches_incrementally(
        tmp_path,
        PAYMENTS.name,
        [[make_payment(name)] for name in ("a", "b", "c", "gone")],
    ):
        await_streams(table.append(sources.stream(PAYMENTS), TRIGGER_AVAILABLE_NOW))
        if batch_index % 2:
            compaction.compact(table, target_bytes=4000)
    unaffected_part, affected_part = table.compactions.latest().parts

    erasure.erase(lake, erasure.find_inactive_buyers(lake))
    lake.remove_superseded()
    assert affected_part != compaction.OPEN_PART and set(
        table.compactions.latest().parts
    ) == {unaffected_part, compaction.OPEN_PART}
    assert read_ids_by_table(lake) == {table.name: ["a-order", "b-order", "c-order"]}
    assert read_ids_on_disk(lake) == {"a-order", "b-order", "c-order"}
    assert compaction.compact(table) == compaction.CompactionResult(2, 2)


@pytest.mark.parametrize("broadcast_ids", [10, 1000])
def test_retained_rows_skip_shuffle_above_and_below_broadcast_threshold(
    spark, tmp_path, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(erased_ids, "BROADCAST_IDS", broadcast_ids, raising=False)
    # A filter this small produces false positives; those rows must still be retained.
    monkeypatch.setattr(erased_ids, "FILTER_WORDS", 16, raising=False)
    names = [str(n) for n in range(10_000)]
    lake = Lake(spark, str(tmp_path / "lake"))
    erased = [order(name, None) for name in names[:100]] + [
        ("0-order", *[None] * 7),
        (None, "1-customer", *[None] * 6),
    ]
    retained = [order(name, None) for name in [*names[100:], names[-1]]] + [(None,) * 8]
    erased_df = spark.createDataFrame(erased, ORDERS.schema)
    lake.erased.add(erased_df.select("customer_id"), erased_df.select("order_id"))
    lake.bronze[ORDERS].create(
        spark.createDataFrame([*erased, *retained], ORDERS.schema)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), logged_events(
        spark, tmp_path
    ) as events:
        assert erasure._erase_from_table(lake.bronze[ORDERS]) == len(erased)
    assert_same_rows(
        lake.bronze.read(ORDERS).select(*ORDERS.columns).collect(), retained
    )
    assert sum_shuffle_writes(events, "Records") < len(retained) / 2


def test_messages_appends_and_rewrites_use_zstd_compression(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    topics = FileTopics(spark, str(tmp_path / "topics"))
    table = lake.bronze[PAYMENTS]
    topics.send(
        to_messages(
            spark.createDataFrame([make_payment("kept")], PAYMENTS.schema), PAYMENTS
        ),
        "first",
    )
    await_streams(
        table.append(
            bronze.to_bronze(topics.subscribe(PAYMENTS.name), PAYMENTS),
            TRIGGER_AVAILABLE_NOW,
        )
    )
    compaction.rewrite_table(table, (), lambda df: df)
    for folder in ("topics", "bronze", "compacted"):
        files = (tmp_path / folder).rglob("*.parquet")
        assert {
            pq.read_metadata(file).row_group(0).column(0).compression for file in files
        } == {"ZSTD"}
