"""Test the analytics queries on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from cartlake.analytics import queries
from cartlake.contracts import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS
from tests import awkward_tables


def order(
    order_id: str,
    purchased_at: str,
    delivered_at: str | None = None,
    estimated_delivery: str | None = None,
) -> tuple:
    return (
        order_id,
        "c",
        "delivered",
        purchased_at,
        None,
        None,
        delivered_at,
        estimated_delivery,
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, tables: dict) -> list:
        awkward_tables.write(
            tmp_path, {contract.name: rows for contract, rows in tables.items()}
        )
        return sorted(query(spark, str(tmp_path)).collect())

    return run_query


def test_duplicate_rows_do_not_inflate_order_amounts(run):
    tables = {
        ORDERS: [order("a", "2018-01-01", "2018-01-03", "2018-01-02")] * 2,
        CUSTOMERS: [("c", "u2", None, None, "RJ"), ("c", "u1", None, None, "SP")],
        ITEMS: [("a", item_id, "p", "s", None, 10.0, 1.0) for item_id in (1, 1, 2)],
        PAYMENTS: [("a", 1, "boleto", 1, 22.0)] * 2 + [("a", 2, "voucher", 1, -5.0)],
        REVIEWS: [("r", "a", 2, None, "demorou", None, None)] * 2,
    }
    (facts,) = run(queries.order_facts, tables)
    assert facts[2:] == ("u1", "RJ", 2.0, True, 2, 22.0, 22.0, 1, 2, True)


def test_backlog_includes_inactive_days_and_ends_on_last_purchase_date(run):
    orders = [
        order("late", "2018-01-01", "2018-01-04", "2018-01-02"),
        order("instant", "2018-01-01", "2018-01-01"),
        order("lost", "2018-01-05", None, "2017-12-01"),
    ]
    counts = [(2, 1, 0), (0, 1, 0), (0, 1, 1), (0, 0, 0), (1, 1, 1)]
    expected = [(date(2018, 1, day), *row) for day, row in enumerate(counts, 1)]
    assert run(queries.open_order_backlog, {ORDERS: orders}) == expected


def test_rolling_window_spans_exactly_thirty_days(run):
    days = ["2018-01-01", "2018-01-30", "2018-01-31"]
    orders = [
        order(day, day, "2018-03-01", "2018-02-01" if day == days[0] else None)
        for day in days
    ]
    items = [(day, 1, "p", "s", None, 1.0, 1.0) for day in days]
    result = run(queries.seller_rolling_late_rate, {ORDERS: orders, ITEMS: items})
    assert [(row.orders_30d, row.late_30d) for row in result] == [
        (1, 1),
        (2, 1),
        (2, 0),
    ]
