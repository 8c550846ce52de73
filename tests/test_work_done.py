"""Tests for the number of rows each job scans, measured from the Spark event log."""

from __future__ import annotations

from datetime import timedelta

import pytest

from cartlake.contracts import SOURCE_NAMES
from cartlake.lake import load
from cartlake.lake.layout import Lake
from cartlake.quality import queries as quality
from cartlake.sources.tables import SourceFolder
from cartlake.sources.topics import FileTopics
from cartlake.streaming.orders import OrderCustomers, UnpaidOrders
from cartlake.streaming.products import ProductHistory
from cartlake.streaming.reviews import LateReviews
from cartlake.streaming.runner import TRIGGER_AVAILABLE_NOW, await_streams
from tests.awkward_tables import (
    MESSAGES_TABLE,
    START_TIME,
    write_batches_incrementally,
    make_message,
)
from tests.support import fetch_rows, scanned_rows


def make_review_message(hour: int, days_ahead: float = 0) -> tuple:
    created_at = START_TIME + timedelta(days=days_ahead, hours=hour)
    return make_message(
        "order_reviews",
        hour,
        review_id="r",
        review_creation_date=f"{created_at:%Y-%m-%d %H:%M:%S}",
    )


def make_message_history(hours: int) -> list[tuple]:
    return [
        message
        for hour in range(hours)
        for message in (
            make_message(
                "shop_orders",
                hour,
                order_id=f"o{hour}",
                customer_id=f"c{hour}",
                order_status="created",
            ),
            make_message("shop_customers", hour, customer_id=f"c{hour}"),
            make_message("shop_products", hour, product_id=f"p{hour}"),
            make_review_message(hour),
        )
    ]


# One late-arriving message per live table, each affecting a row from early in the history.
LATE_MESSAGES = {
    OrderCustomers: make_message(
        "shop_customers", 9, customer_id="c7", customer_state="RJ"
    ),
    UnpaidOrders: make_message("order_payments", 9, order_id="o7"),
    ProductHistory: make_message(
        "shop_products", 9, product_id="p7", product_category_name="casa"
    ),
    LateReviews: make_review_message(9, days_ahead=0.5),
}


@pytest.mark.parametrize("kind", LATE_MESSAGES)
def test_single_message_batch_scan_does_not_scale_with_history_size(
    spark, tmp_path, kind
):
    scan_totals = []
    for hours in (600, 6000):
        folder = tmp_path / str(hours)
        log = SourceFolder(spark, str(folder)).messages()
        table = kind(spark, f"{folder}/live")
        for _ in write_batches_incrementally(
            folder, MESSAGES_TABLE, [make_message_history(hours), [LATE_MESSAGES[kind]]]
        ):
            with scanned_rows(spark, tmp_path) as scanned:
                await_streams(
                    table.start(log.subscribe(*kind.topics), TRIGGER_AVAILABLE_NOW)
                )
        scan_totals.append(scanned.total())
    assert 0 < scan_totals[1] <= 1.5 * scan_totals[0] + 600


def compute_read_amplification(scanned, data_dir: str) -> float:
    """Return the ratio of rows scanned from the source tables to their total row count."""
    source_row_count = sum(
        fetch_rows(data_dir, f"SELECT count(*) FROM {name}")[0][0]
        for name in SOURCE_NAMES
    )
    return (
        sum(
            row_count for location, row_count in scanned.items() if data_dir in location
        )
        / source_row_count
    )


def test_publish_scans_sources_once(spark, sample_dir, tmp_path):
    with scanned_rows(spark, tmp_path) as scanned:
        load.publish(
            SourceFolder(spark, sample_dir), FileTopics(spark, str(tmp_path / "topics"))
        )
    assert compute_read_amplification(scanned, sample_dir) == 1


@pytest.mark.parametrize(
    "query", [quality.validate_source_tables, quality.quality_report]
)
def test_quality_jobs_scan_sources_at_most_twice(spark, sample_dir, tmp_path, query):
    with scanned_rows(spark, tmp_path) as scanned:
        query(spark, sample_dir).collect()
    assert 1 <= compute_read_amplification(scanned, sample_dir) <= 2


def test_bronze_ingestion_scans_message_log_once(spark, sample_dir, tmp_path):
    log = SourceFolder(spark, sample_dir).messages()
    with scanned_rows(spark, tmp_path) as scanned:
        await_streams(
            *load.start_bronze(
                Lake(spark, str(tmp_path / "lake")), log, TRIGGER_AVAILABLE_NOW
            )
        )
    message_count = log.read().count()
    assert (
        sum(
            row_count
            for location, row_count in scanned.items()
            if sample_dir in location
        )
        == message_count
    )
    assert scanned.total() <= 2 * message_count
