"""Live tables must not depend on batch boundaries, arrival order, restarts or retries."""

from __future__ import annotations

import random
import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cartlake.contracts import ORDERS, REVIEWS
from cartlake.plans.flows import ORDER_FLOW
from cartlake.sources.tables import SourceFolder
from cartlake.streaming import queries, sql
from cartlake.streaming.dead_letters import DeadLetters, summarize_dead_letters
from cartlake.streaming.drift import SchemaDrift
from cartlake.streaming.monitors import DailyDeliveryKpis, ReviewWindows, TopicHealth
from cartlake.streaming.orders import CurrentOrders, OrderCustomers, UnpaidOrders
from cartlake.streaming.products import ProductHistory
from cartlake.streaming.replays import FreshMessages
from cartlake.streaming.reviews import LateReviews
from cartlake.streaming.runner import TRIGGER_AVAILABLE_NOW, await_streams
from tests.awkward_tables import (
    MESSAGES_TABLE,
    START_TIME,
    write_batches_incrementally,
    make_message,
)
from tests.support import assert_matches_sql

LIVE_TABLES = {
    CurrentOrders: (MESSAGES_TABLE, sql.CURRENT_ORDERS),
    OrderCustomers: (MESSAGES_TABLE, sql.ORDER_CUSTOMERS),
    UnpaidOrders: (MESSAGES_TABLE, sql.UNPAID_ORDERS),
    ProductHistory: (MESSAGES_TABLE, sql.PRODUCT_HISTORY),
    LateReviews: (MESSAGES_TABLE, sql.LATE_REVIEWS),
    SchemaDrift: (MESSAGES_TABLE, sql.SCHEMA_DRIFT),
    TopicHealth: (MESSAGES_TABLE, sql.TOPIC_HEALTH),
    ReviewWindows: (REVIEWS.name, sql.REVIEW_WINDOWS),
    DailyDeliveryKpis: (ORDERS.name, sql.DAILY_DELIVERY_KPIS),
}


def inject_commit_failure(live_table, after: bool) -> None:
    original_commit = live_table.table.commit

    def failing_commit(*args, **kwargs):
        if after:
            original_commit(*args, **kwargs)
        raise RuntimeError("simulated crash")

    live_table.table.commit = failing_commit


@pytest.mark.parametrize("kind", LIVE_TABLES)
def test_out_of_order_stream_with_crashes_matches_batch_result(
    spark, awkward_dir, tmp_path, kind
):
    source_name, reference_sql = LIVE_TABLES[kind]
    sources = SourceFolder(spark, str(tmp_path))
    table_dir = str(tmp_path / "live")
    shutil.copy(f"{awkward_dir}/shop_customers.parquet", tmp_path)

    def read_stream():
        if source_name == ORDERS.name:
            return ORDER_FLOW.silver_stream(sources, sources)
        return (
            sources.stream(REVIEWS)
            if source_name == REVIEWS.name
            else sources.messages().subscribe()
        )

    for batch_index in write_batches_incrementally(tmp_path, source_name):
        if batch_index < 2:
            failing_table = kind(spark, table_dir)
            inject_commit_failure(failing_table, after=batch_index == 0)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                failing_table.catch_up(read_stream())
        result_df = kind(spark, table_dir).catch_up(read_stream())
    assert result_df.count() > 0
    assert_matches_sql(result_df, reference_sql, awkward_dir)


def test_unpaid_order_is_flagged_after_deadline_and_cleared_by_on_time_payment(
    spark, tmp_path
):
    batches = [
        [make_message("shop_orders", 0, order_id="o", order_status="created")],
        [make_message("order_payments", 48)],
        [make_message("order_payments", 49)],
        [make_message("order_payments", 47, order_id="o")],
    ]
    log = SourceFolder(spark, str(tmp_path)).messages()
    table = UnpaidOrders(spark, f"{tmp_path}/live")
    flagged_counts = [
        table.catch_up(log.subscribe()).count()
        for _ in write_batches_incrementally(tmp_path, MESSAGES_TABLE, batches)
    ]
    assert flagged_counts == [0, 0, 1, 0]


def test_late_arriving_change_splits_product_version_into_three(spark, tmp_path):
    def make_category_change(hour: int, category: str) -> tuple:
        return make_message(
            "shop_products", hour, product_id="p", product_category_name=category
        )

    log = SourceFolder(spark, str(tmp_path)).messages()
    table = ProductHistory(spark, f"{tmp_path}/live")
    histories = [
        [
            row.product_category_name
            for row in table.catch_up(log.subscribe()).sort("version_no").collect()
        ]
        for _ in write_batches_incrementally(
            tmp_path,
            MESSAGES_TABLE,
            [
                [make_category_change(1, "a"), make_category_change(3, "a")],
                [make_category_change(2, "b")],
            ],
        )
    ]
    assert histories == [["a"], ["a", "b", "a"]]


def test_out_of_order_reviews_reclassify_stored_reviews_as_late(spark, tmp_path):
    rng, messages = random.Random(0), []
    for hour in range(0, 1500, 5):
        created_at = START_TIME + timedelta(
            hours=hour, days=rng.choice([-33, -29, -27, -1, 0, 0, 0, 2, 5])
        )
        messages.append(
            make_message(
                "order_reviews",
                hour,
                review_creation_date=f"{created_at:%Y-%m-%d %H:%M:%S}",
            )
        )
    rng.shuffle(messages)
    log = SourceFolder(spark, str(tmp_path)).messages()
    table = LateReviews(spark, f"{tmp_path}/live")
    for _ in write_batches_incrementally(
        tmp_path,
        MESSAGES_TABLE,
        [messages[:60], messages[60:66], messages[66:90], messages[90:]],
    ):
        assert_matches_sql(
            table.catch_up(log.subscribe()), sql.LATE_REVIEWS, str(tmp_path)
        )


def test_deduplication_keeps_one_source_message_per_payload(spark, data_dir):
    deduplicated_df = queries.stream_replay_dedup(spark, data_dir)
    assert_matches_sql(
        deduplicated_df.select("topic", "payload"), sql.DISTINCT_PAYLOADS, data_dir
    )
    assert deduplicated_df.exceptAll(
        SourceFolder(spark, data_dir).messages().read().select(*deduplicated_df.columns)
    ).isEmpty()


def test_deduplication_state_and_dead_letters_persist_across_restarts(
    spark, awkward_dir, tmp_path
):
    log = SourceFolder(spark, str(tmp_path)).messages()
    deduplicated = FreshMessages(spark, f"{tmp_path}/fresh")
    dead_letters = DeadLetters(spark, f"{tmp_path}/dead")
    for _ in write_batches_incrementally(tmp_path, MESSAGES_TABLE):
        await_streams(
            *[
                table.start(log.subscribe(*table.topics), TRIGGER_AVAILABLE_NOW)
                for table in (deduplicated, dead_letters)
            ]
        )
    assert_matches_sql(
        deduplicated.read().select("topic", "payload"),
        sql.DISTINCT_PAYLOADS,
        awkward_dir,
    )
    assert_matches_sql(
        summarize_dead_letters(dead_letters.read()), sql.DEAD_LETTER_TRIAGE, awkward_dir
    )
    source_df = log.read(*dead_letters.topics)
    assert source_df.exceptAll(dead_letters.read().select(*source_df.columns)).isEmpty()


def test_unbounded_state_uses_rocksdb_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    stream_df = SourceFolder(spark, awkward_dir).messages().subscribe()
    query = CurrentOrders(spark, str(tmp_path)).start(stream_df, TRIGGER_AVAILABLE_NOW)
    await_streams(query)
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
