"""Tests comparing queries on a small synthetic shop dataset with hand-computed results."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from cartlake.quality import queries as quality
from cartlake.streaming import queries as streaming
from tests import awkward_tables
from tests.awkward_tables import MESSAGES_TABLE, make_message


def make_log_line(table_name: str, **failure_counts: int) -> str:
    violations = [
        {"check": check, "affected_rows": row_count}
        for check, row_count in failure_counts.items()
    ]
    return json.dumps({"table_name": table_name, "violations": violations})


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2018, 7, 1, hour)


SHOP_TABLES = {
    # Order o1 is delivered in 10 days (late), o2 is delivered in 4 days, and o3 is canceled.
    "shop_orders": [
        ("o1", "c1", "delivered", "2018-01-10", None, None, "2018-01-20", "2018-01-15"),
        ("o2", "c2", "delivered", "2018-02-01", None, None, "2018-02-05", "2018-02-20"),
        ("o3", "c3", "canceled", "2018-01-31", None, None, "2018-01-30", "2018-02-20"),
    ],
    "shop_customers": [
        ("c1", "ana", None, None, "SP"),
        ("c2", "ana", None, None, "SP"),
        ("c3", "bia", None, None, "RJ"),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", None, 100.0, 10.0),
        ("o1", 2, "p2", "s2", None, 35.0, 5.0),
        ("o2", 1, "p1", "s1", None, 60.0, 20.0),
        ("o2", 1, "p1", "s1", None, 60.0, 20.0),
        ("o3", 1, "p1", "s1", None, 50.0, 0.0),
        ("o9", 2, None, "s2", None, 0.0, None),
    ],
    "order_payments": [
        ("o1", 1, "voucher", 1, 50.0),
        ("o1", 2, "boleto", 1, 101.0),
        ("o2", 1, "boleto", 1, 78.99),
        ("o9", 1, "boleto", 1, 1.01),
        ("o8", 1, "boleto", 1, 0.0),
    ],
    "order_reviews": [
        ("r1", "o1", 4, None, None, "2018-01-16", None),
        ("r2", "o1", 2, None, None, "2018-01-21", None),
        ("r3", "o2", 5, None, None, "2018-02-06", None),
    ],
    "shop_products": [
        ("p1", "casa", 500.0),
        ("p2", "jogos", 0.0),
        ("p3", "outra", None),
    ],
    "shop_sellers": [
        ("s1", None, None, "MG"),
        ("s2", None, None, "SP"),
        ("s2", None, None, "PR"),
    ],
    "category_translation": [("casa", "home"), ("jogos", "games"), ("livros", "books")],
    "validation_log": [
        (1, make_log_line("shop_orders", key=3)),
        (2, make_log_line("order_items", price=1)),
        (3, make_log_line("shop_orders", key=4, status=2)),
        (5, make_log_line("shop_orders", key=9)[:-2]),
        (6, make_log_line("shop_orders")),
        (8, make_log_line("shop_orders", key=1)),
    ],
    MESSAGES_TABLE: [
        make_message("shop_customers", 0, customer_id="c1", customer_state="SP"),
        make_message("shop_orders", 1, order_id="o1", customer_id="c1"),
        make_message("shop_orders", 2, order_id="o2", customer_id="c1"),
        make_message("shop_orders", 3, order_id="o2", customer_id="c2"),
        make_message("shop_orders", 4, order_id="o3", customer_id="c9"),
        make_message("shop_customers", 5, customer_id="c2", customer_state="RJ"),
        make_message("shop_customers", 6, customer_id="c1", customer_city="santos"),
        make_message(
            "order_reviews", 1, review_id="newest", review_creation_date="2018-06-30"
        ),
        make_message(
            "order_reviews",
            2,
            review_id="just in time",
            review_creation_date="2018-05-31",
        ),
        make_message(
            "order_reviews", 3, review_id="late", review_creation_date="2018-05-30"
        ),
        make_message(
            "order_reviews",
            0,
            review_id="sent first",
            review_creation_date="2018-01-01",
        ),
        make_message(
            "shop_products",
            2,
            product_id="p1",
            product_category_name="casa",
            product_weight_g=5,
        ),
        make_message(
            "shop_products", 4, product_id="p1", product_category_name="jogos"
        ),
        make_message(
            "order_items", 1, order_id="o1", order_item_id=1, product_id="p1", price=1
        ),
        make_message(
            "order_items", 2, order_id="o1", order_item_id=2, product_id="p1", price=2
        ),
        make_message(
            "order_items", 4, order_id="o1", order_item_id=3, product_id="p1", price=3
        ),
        make_message(
            "order_items", 5, order_id="o1", order_item_id=2, product_id="p1", price=9
        ),
        make_message(
            "order_items", 6, order_id="o2", order_item_id=5.0, price="9", gift=True
        ),
        make_message(
            "order_items", 7, order_id="o2", order_item_id=2**31, price=None, gift=None
        ),
    ],
}

JANUARY = date(2018, 1, 1)
FEBRUARY = date(2018, 2, 1)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("shop")
    awkward_tables.write(folder, SHOP_TABLES)
    return str(folder)


def test_schema_drift_counts_each_message_once_per_field(spark, shop_dir, tmp_path):
    drift = {
        row[:2]: row[2:]
        for row in streaming.stream_schema_drift(
            spark, shop_dir, str(tmp_path)
        ).collect()
    }
    assert drift["order_items", "order_item_id"] == (
        "int",
        0,
        0,
        4,
        2,
        timestamp_at_hour(6),
        timestamp_at_hour(7),
    )
    assert drift["order_items", "price"] == (
        "double",
        0,
        1,
        4,
        1,
        timestamp_at_hour(6),
        timestamp_at_hour(6),
    )
    assert drift["order_items", "gift"] == (
        None,
        4,
        1,
        0,
        1,
        timestamp_at_hour(6),
        timestamp_at_hour(6),
    )
    assert drift["shop_sellers", "seller_id"] == ("string", 0, 0, 0, 0, None, None)
    assert len(json.loads((tmp_path / "declarations.json").read_text())) == 7
