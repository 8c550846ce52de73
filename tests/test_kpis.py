"""Tests for KPI parameters and edge cases that full datasets rarely exercise."""

from __future__ import annotations

from datetime import date, datetime

from cartlake.kpis import categories, delivery, payments
from cartlake.kpis.periods import Period


def deliveries(spark, *rows: tuple[str, int, float]):
    """Build a gold delivery DataFrame from (state, day in January 2018, delay in days) tuples."""
    schema = """
        order_id string, customer_state string, order_purchase_timestamp timestamp,
        delivery_days double, delay_days double, is_late boolean"""
    gold_rows = [
        ("o", state, datetime(2018, 1, day), 5.0, delay, delay > 0)
        for state, day, delay in rows
    ]
    return spark.createDataFrame(gold_rows, schema)


def test_state_performance_filters_by_period_and_state(spark):
    df = deliveries(
        spark, ("SP", 1, 1.0), ("SP", 2, -1.0), ("SP", 3, 1.0), ("RJ", 2, 1.0)
    )
    result_df = delivery.state_performance(
        df, Period(date(2018, 1, 2), date(2018, 1, 3)), "SP"
    )
    assert result_df.collect() == [("SP", 2, 1, 50.0, 5.0)]


def test_period_filter_parses_strings_and_ignores_missing_column(spark):
    df = spark.createDataFrame(
        [("2018-12-31",), ("2018-12-31 00:00:01",), ("hoje",)], ["time"]
    )
    assert Period().select(df, "time").collect() == [("2018-12-31",)]
    assert Period().select(df, "absent").count() == 3


def test_trend_assigns_midpoint_to_second_half(spark):
    df = deliveries(spark, ("SP", 1, 1.0), ("SP", 2, 1.0), ("SP", 3, -1.0))
    assert delivery.late_rate_trend(df).collect() == [
        (1, 2, 100.0, 50.0, -50.0, "down")
    ]


def test_trend_is_null_for_single_row_and_flat_for_identical_timestamps(spark):
    row = ("SP", 1, 1.0)
    assert delivery.late_rate_trend(deliveries(spark, row)).first() == (
        0,
        1,
        0,
        100,
        None,
        None,
    )
    assert delivery.late_rate_trend(deliveries(spark, row, row)).first()[4:] == (
        0,
        "no_change",
    )


def test_histogram_bin_edges(spark):
    df = deliveries(
        spark, ("SP", 1, 0.0), ("SP", 1, 0.3), ("SP", 1, 4.0), ("RJ", 1, 2.0)
    )
    bins_df = delivery.delay_histogram(df).dropna().select("customer_state", "bin")
    assert sorted(bins_df.collect()) == [("RJ", 1), ("SP", 1), ("SP", 4), ("SP", 40)]


def test_top_payment_method_uses_rounded_mean_with_name_tiebreaker(spark):
    rows = [("o", "voucher", 10.4), ("o", "boleto", 9.5), ("o", "a", None)]
    df = spark.createDataFrame(
        rows, "order_id string, payment_type string, payment_value double"
    )
    assert [
        row[0] for row in payments.summarize_by_method(df).filter("is_top").collect()
    ] == ["boleto"]


def test_overview_handles_all_null_categories(spark):
    schema = f"{categories.CATEGORY} string, price double, freight_value double, item_total_value double"
    items_df = spark.createDataFrame([(None, 1.0, 1.0, 2.0)], schema)
    assert categories.compute_overview(items_df).collect() == [
        (0, 0.0, None, None, 0.0, "green")
    ]
