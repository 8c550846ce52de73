"""Tests for publishing, ingestion, stream restarts, layer checks, compaction and backfills."""

from __future__ import annotations

import json
import logging
import math
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartlake.contracts import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
    SOURCE_NAMES,
    SOURCES,
)
from cartlake.kpis import dashboard
from cartlake.lake import backfill, checks, compaction, load, queries, replay, sql
from cartlake.lake.layout import Lake
from cartlake.operators import dimensions
from cartlake.plans import bronze
from cartlake.plans.flows import FLOWS, ORDER_FLOW, PAYMENT_FLOW, REVIEW_FLOW
from cartlake.plans.publish import to_messages
from cartlake.sources.tables import SourceFolder
from cartlake.sources.topics import FileTopics
from cartlake.streaming.runner import TRIGGER_AVAILABLE_NOW, await_streams
from tests import awkward_tables
from tests.awkward_tables import (
    MESSAGES_TABLE,
    write_batches_incrementally,
    make_message,
)
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def inbox(spark, tmp_path) -> SourceFolder:
    return SourceFolder(spark, str(tmp_path))


def fail(*_, **__):
    raise RuntimeError("simulated crash")


def test_publish_routes_every_row(spark, data_dir):
    messages = queries.publish_source_tables(spark, data_dir)
    assert_matches_sql(messages.drop("payload"), sql.ROUTED_RECORDS, data_dir)


def test_publish_is_idempotent_and_payloads_match_source_rows(
    spark, awkward_dir, tmp_path, caplog
):
    topics = FileTopics(spark, str(tmp_path))
    with caplog.at_level(logging.INFO, "cartlake"):
        for _ in range(2):
            load.publish(SourceFolder(spark, awkward_dir), topics)
    assert "shop_sellers: " in caplog.text

    received = []
    for row in topics.read().collect():
        record = json.loads(row.payload)
        if row.topic == "dead_letter":
            assert record.pop("_dead_reason") == "missing_required_fields"
        received.append(
            (record.pop("_source_topic", row.topic), *record.keys(), *record.values())
        )
    expected = [
        (
            table.name,
            *table.columns,
            *[value if value == value else None for value in row],
        )
        for table in SOURCES
        for row in awkward_tables.generate_tables()[table.name]
    ]
    assert_same_rows(received, expected)


def test_publish_keeps_undeclared_columns_and_reports_zero_for_empty_tables(
    spark, inbox, tmp_path
):
    for name in set(SOURCE_NAMES) - {SELLERS.name}:
        awkward_tables.write_table(tmp_path / f"{name}.parquet", name, [])
    sellers = spark.createDataFrame(
        [(4.5, "s1"), (math.nan, None)], "`shop.rating` double, seller_id string"
    )
    sellers.write.parquet(str(tmp_path / "shop_sellers.parquet"))
    topics = FileTopics(spark, str(tmp_path / "topics"))
    assert load.publish(inbox, topics) == {
        **dict.fromkeys(SOURCE_NAMES, (0, 0)),
        SELLERS.name: (1, 1),
    }
    ratings = {
        row.topic: json.loads(row.payload)["shop.rating"]
        for row in topics.read().collect()
    }
    assert ratings == {"shop_sellers": 4.5, "dead_letter": None}


def test_missing_required_column_routes_all_rows_to_dead_letter(spark, awkward_dir):
    items = SourceFolder(spark, awkward_dir).read(ITEMS).drop("price")
    assert to_messages(items, ITEMS).select("topic").distinct().collect() == [
        ("dead_letter",)
    ]


def test_bronze_preserves_infinite_amounts(spark, tmp_path):
    # The last payment type is a synthetic value that mimics the JSON field rewritten for infinite amounts.
    rows = [
        ("o", 1, "boleto", 1, -math.inf),
        ("o", 2, '"payment_value":"Infinity"', 1, math.inf),
    ]
    topics = FileTopics(spark, str(tmp_path))
    topics.send(
        to_messages(spark.createDataFrame(rows, PAYMENTS.schema), PAYMENTS), "first"
    )
    assert_same_rows(
        bronze.decode(topics.read(), PAYMENTS).select(*PAYMENTS.columns).collect(), rows
    )


def test_bronze_ingests_every_message(spark, data_dir):
    bronze_df = queries.bronze_ingest(spark, data_dir)
    ingested_df = bronze_df.filter("_ingested_at IS NOT NULL").drop("_ingested_at")
    assert_matches_sql(ingested_df, sql.BRONZE_ROWS, data_dir)


@pytest.mark.parametrize("flow", FLOWS, ids=lambda flow: flow.gold_table)
def test_declared_schemas_match_transform_output(spark, lake, empty_dir, flow):
    bronze_table = lake.bronze[flow.source]
    bronze_table.create(bronze_table.read())
    silver_df = flow.silver_stream(lake.bronze, SourceFolder(spark, empty_dir))
    assert silver_df.dtypes == lake.silver.read(flow.source).dtypes
    assert flow.narrow(silver_df).dtypes == lake.gold.read(flow.source).dtypes


def test_silver_keeps_reviews_far_behind_watermark(lake, inbox, tmp_path):
    batches = [
        [("r", "o", 5, None, None, day, None)]
        for day in ("2019-01-01", None, "2017-01-01")
    ]
    for _ in write_batches_incrementally(tmp_path, REVIEWS.name, batches):
        await_streams(
            *load.start_silver(
                lake, inbox, TRIGGER_AVAILABLE_NOW, [REVIEW_FLOW], landed=inbox
            )
        )
    assert lake.silver.read(REVIEWS).count() == 3


def test_silver_resumes_after_join_keys_become_skewed(
    spark, lake, inbox, awkward_dir, tmp_path, monkeypatch
):
    shutil.copy(f"{awkward_dir}/shop_customers.parquet", tmp_path)
    for _ in write_batches_incrementally(tmp_path, ORDERS.name):
        await_streams(
            *load.start_silver(
                lake, inbox, TRIGGER_AVAILABLE_NOW, [ORDER_FLOW], landed=inbox
            )
        )
        for name, value in {
            "SMALL_TABLE_BYTES": 0,
            "SAMPLE_SHARE": 1.0,
            "HOT_KEY_ROWS": 3,
        }.items():
            monkeypatch.setattr(dimensions, name, value)
    customers = dimensions.Dimension.prepare(
        inbox.read(CUSTOMERS), "customer_id", inbox.read(ORDERS)
    )
    assert customers.busy and customers.crowded
    silver_df = lake.silver.read(ORDERS).drop("_source_topic", "_ingested_at")
    assert_matches_sql(silver_df, sql.SILVER_ORDERS, awkward_dir)


def test_running_streams_propagate_new_messages_to_gold(
    spark, lake, empty_dir, tmp_path
):
    topics = FileTopics(spark, str(tmp_path / "topics"))
    trigger_interval = "1 second"
    streams = [
        *load.start_bronze(lake, topics, trigger_interval),
        *load.start_silver(
            lake, SourceFolder(spark, empty_dir), trigger_interval, [PAYMENT_FLOW]
        ),
        *load.start_gold(lake, trigger_interval, [PAYMENT_FLOW]),
    ]
    try:
        payment = spark.createDataFrame([("o", 1, "boleto", 3, -1.0)], PAYMENTS.schema)
        topics.send(to_messages(payment, PAYMENTS), "later")
        for stream in streams:
            # Wait twice: the first call may return after a trigger that started before the data arrived.
            stream.processAllAvailable()
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    assert lake.gold.read(PAYMENTS).collect() == [("o", "boleto", 0.0, 3, True)]


def test_stage_failure_aborts_load(spark, lake, inbox, tmp_path):
    (tmp_path / "topic_messages.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    with pytest.raises(StreamingQueryException):
        load.catch_up(lake, inbox.messages(), inbox)
    assert not spark.streams.active
    assert not lake.silver[ORDERS].exists()


def test_missing_tables_and_columns_fail_only_affected_checks(spark, lake, caplog):
    lake.gold[PAYMENTS].create(
        spark.createDataFrame([("credit_card",)], "payment_type string")
    )
    results = checks.check_layers(lake).collect()
    assert len(results) == 15
    assert [row for row in results if row[1:] != (None, False)] == [
        ("gold_credit_card_rows", 1, True)
    ]
    assert "bronze/shop_orders is missing" in caplog.text
    assert "gold/payment_kpis lacks order_id, payment_value" in caplog.text


def test_kpis_are_empty_when_lake_is_missing(lake):
    panels = dashboard.build_panels(lake)
    assert [row.reviews for row in panels.pop("complaint_signals").collect()] == [0] * 5
    assert all(df.isEmpty() for df in panels.values())


def test_compaction_preserves_bronze_rows(spark, data_dir):
    result = queries.lake_compaction(spark, data_dir)
    assert_matches_sql(
        result.drop("files_before", "files_after"), sql.BRONZE_SIZES, data_dir
    )
    assert all(row.files_after == min(row.files_before, 1) for row in result.collect())


def test_compaction_between_appends_preserves_rows(
    spark, lake, inbox, tmp_path, monkeypatch
):
    table = lake.bronze[PAYMENTS]
    results, manifest_sizes = [], []
    for batch_id in write_batches_incrementally(tmp_path, PAYMENTS.name):
        await_streams(table.append(inbox.stream(PAYMENTS), TRIGGER_AVAILABLE_NOW))
        if batch_id == 1:
            assert compaction.compact(
                table, target_bytes=10
            ) == compaction.CompactionResult(2, 2)
            with monkeypatch.context() as patch, pytest.raises(
                RuntimeError, match="differ"
            ):
                patch.setattr(compaction, "fingerprint", lambda df: object())
                compaction.compact(table)
        results.append(compaction.compact(table))
        manifest_sizes.append(len(repr(table.compactions.latest())))
        assert_same_rows(
            table.read().select(*PAYMENTS.columns).collect(),
            inbox.read(PAYMENTS).collect(),
        )
    assert [(result.files_before, result.files_after) for result in results] == [
        (1, 1),
        (2, 1),
        (2, 1),
    ]
    assert table.read().select(F.input_file_name()).distinct().count() == 1
    assert manifest_sizes[1] == manifest_sizes[2]

    await_streams(
        *load.start_silver(lake, inbox, TRIGGER_AVAILABLE_NOW, [PAYMENT_FLOW])
    )
    assert lake.silver.read(PAYMENTS).count() == inbox.read(PAYMENTS).count()


@pytest.mark.parametrize("target_bytes", [4000, compaction.TARGET_FILE_BYTES])
def test_partitioned_table_resumes_and_compacts_per_month(
    lake, inbox, awkward_dir, tmp_path, target_bytes
):
    shutil.copy(f"{awkward_dir}/shop_customers.parquet", tmp_path)
    table = lake.gold[ORDERS]
    for _ in write_batches_incrementally(tmp_path, ORDERS.name):
        await_streams(
            table.append(
                ORDER_FLOW.narrow(ORDER_FLOW.silver_stream(inbox, inbox)),
                TRIGGER_AVAILABLE_NOW,
            )
        )
        result = compaction.compact(table, target_bytes)
    files = (
        table.scan()
        .select(F.input_file_name(), *table.month_columns)
        .distinct()
        .collect()
    )
    assert result.files_before >= result.files_after == len(files)
    assert len(files) == len({month for _, month in files}) or target_bytes == 4000
    assert_matches_sql(table.read(), sql.GOLD_DELIVERY, awkward_dir)


def test_replay_batches_contain_each_message_exactly_once(spark, awkward_dir):
    messages = SourceFolder(spark, awkward_dir).messages().read()
    batches = [
        batch_df.collect()
        for batch_df in replay.split_into_batches(messages, 3, first=[CUSTOMERS.name])
    ]
    assert all(batches)
    assert_same_rows(sum(batches, []), messages.collect())
    assert not any(row.topic == CUSTOMERS.name for row in batches[1] + batches[2])


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, inbox, tmp_path, monkeypatch
):
    def make_order(order_id: str, month: int, status: str = "delivered") -> tuple:
        return (
            order_id,
            "c",
            status,
            f"2018-0{month}-01",
            None,
            None,
            f"2018-0{month}-09",
            None,
        )

    existing = [
        make_order("kept", 1),
        make_order("moved", 2),
        make_order("canceled", 3),
        make_order("beside", 3),
    ]
    updates = [
        make_order("moved", 4),
        make_order("canceled", 3, "canceled"),
        make_order("new", 4),
    ]
    messages = [
        make_message(ORDERS.name, i, **dict(zip(ORDERS.columns, row)))
        for i, row in enumerate(updates)
    ]
    awkward_tables.write(tmp_path, {ORDERS.name: existing, MESSAGES_TABLE: messages})
    deliveries = backfill.MonthlyDeliveries(spark, str(tmp_path / "deliveries"))
    deliveries.store(ORDER_FLOW.gold(inbox))
    january_files = deliveries.table.read(["2018-01-01"]).inputFiles()
    changes = backfill.build_corrections(inbox.messages(), inbox.read(CUSTOMERS))

    def collect_order_months() -> list[tuple]:
        return sorted(
            (row.order_id, row.order_purchase_timestamp.month)
            for row in deliveries.read().collect()
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="simulated"):
        patch.setattr(deliveries.table, "commit", fail)
        deliveries.merge(changes)
    assert collect_order_months() == [
        ("beside", 3),
        ("canceled", 3),
        ("kept", 1),
        ("moved", 2),
    ]

    for rewritten_partitions in (
        ["2018-02-01", "2018-03-01", "2018-04-01"],
        ["2018-04-01"],
    ):
        assert deliveries.merge(changes) == rewritten_partitions
        assert collect_order_months() == [
            ("beside", 3),
            ("kept", 1),
            ("moved", 4),
            ("new", 4),
        ]
    assert january_files == deliveries.table.read(["2018-01-01"]).inputFiles()
