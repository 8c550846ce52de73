"""Edge-case tests for column expressions. The malformed JSON inputs are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cartlake.contracts import ORDERS, PAYMENTS
from cartlake.functions import bands, numbers, payloads, text, times
from cartlake.plans import bronze, silver
from cartlake.sources.topics import MESSAGE_SCHEMA
from tests.support import settings


def evaluate(spark, expression, inputs, input_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"x {input_type}")
    return dict(
        zip(inputs, (row[0] for row in df.select(expression(F.col("x"))).collect()))
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_timestamps_are_parsed_as_strict_iso_in_utc(spark, zone):
    cases = {
        "2018-11-04": datetime(2018, 11, 4),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
        "2016-02-29T23:59:59.25": datetime(2016, 2, 29, 23, 59, 59, 250000),
        **dict.fromkeys(
            ["2018-02-29", "2018", "10:30:00", "2018-1-5", " 2018-01-05", "now", None]
        ),
        **dict.fromkeys(["2018-01-05\n", "0000-00-00 00:00:00", "2018-01-05 25:00:00"]),
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, times.parse_time, cases) == cases
        months = evaluate(
            spark, lambda x: times.utc_month(times.parse_time(x)), ["2018-03-01"]
        )
    assert months == {"2018-03-01": date(2018, 3, 1)}


def test_whole_cents_rounds_decimal_value_half_away_from_zero(spark):
    cases = {
        1.005: 101,
        -1.005: -101,
        2.675: 268,
        0.004: 0,
        19.99: 1999,
        math.inf: None,
        None: None,
    }
    assert evaluate(spark, numbers.whole_cents, cases, "double") == cases


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_mean_rounds_half_to_even_regardless_of_partitioning(spark, partitions):
    amount = F.when(F.col("id") % 2 == 0, 0.1).otherwise(0.4)
    df = spark.range(0, 100_000, 1, partitions)
    mean, total = df.agg(
        F.bround(numbers.exact_mean(amount), 1), numbers.exact_sum(amount)
    ).first()
    assert (mean, total) == (0.2, 25_000.0)


def test_exact_sum_preserves_cents_beyond_double_precision(spark):
    amount = (
        F.when(F.col("id") == 0, 1e15).when(F.col("id") == 1001, -1e15).otherwise(0.01)
    )
    assert spark.range(0, 1002, 1, 1).agg(numbers.exact_sum(amount)).first()[0] == 10


def test_exact_sum_propagates_infinity(spark):
    df = spark.createDataFrame([(1.5,), (math.inf,)], "x double")
    assert df.agg(F.bround(numbers.exact_sum(F.col("x")))).first()[0] == math.inf


def test_normalization_preserves_inner_whitespace_and_is_idempotent(spark):
    cases = {
        None: "",
        "PÉSSIMO, não!": "pessimo  nao",
        "\N{NO-BREAK SPACE} a\N{EM SPACE}b\r\nc\x1f": "a\N{EM SPACE}b\r\nc",
        "o\N{COMBINING ACUTE ACCENT}timo ñ 👍🏽 1º": "o timo      1",
    }
    assert evaluate(spark, text.normalize, cases) == cases
    assert evaluate(spark, lambda x: text.normalize(text.normalize(x)), cases) == cases


def test_display_labels_are_title_cased(spark):
    cases = {"credit_card": "Credit Card", "PIX_2x-já": "Pix 2X-Já", " a": " A", "": ""}
    assert evaluate(spark, text.display_label, cases) == cases


@pytest.mark.parametrize(
    ("scale", "cases"),
    [
        (
            bands.LATE_RATE,
            {20.0: "success", 20.1: "warning", 40.0: "warning", 40.1: "danger"},
        ),
        (bands.COMPLAINT_SHARE, {39.9: "info", 40.0: "warning", 60.0: "danger"}),
        (bands.MEAN_SCORE, {None: "red", 2.99: "red", 3.0: "orange", 4.0: "green"}),
        (bands.INSTALLMENT_SHARE, {44.9: "warning", 45.0: "success"}),
        (
            bands.INSTALLMENT_TARGET,
            {39.9: "orange", 40.0: "green", 60.0: "green", 60.1: "orange"},
        ),
        (bands.OVERALL_FREIGHT, {20.0: "green", 30.0: "orange", 30.1: "red"}),
        (
            bands.CATEGORY_FREIGHT,
            {19.9: "green", 20.0: "orange", 30.0: "red", None: "red"},
        ),
        (bands.QUALITY_SCORE, {69.99: "red", 70.0: "orange", 90.0: "green"}),
    ],
)
def test_band_boundaries(spark, scale, cases):
    assert evaluate(spark, lambda _: scale.band("x"), cases, "double") == cases


def test_is_object_accepts_only_a_single_valid_json_object(spark):
    cases = {
        **dict.fromkeys(["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}'], True),
        **dict.fromkeys(
            [None, "", "null", "5", '"x"', "[]", "[{}]", "{}{}", "{},{}", "{}]"], False
        ),
        **dict.fromkeys(
            ["{} x", '{"a": 1', '{"a": 1,}', "{'a': 1}", '{"a": NaN}'], False
        ),
    }
    assert evaluate(spark, payloads.is_object, cases) == cases


def test_is_object_matches_python_json_on_all_substrings(spark):
    def is_object(fragment: str) -> bool:
        try:
            return isinstance(json.loads(fragment), dict)
        except ValueError:
            return False

    documents = [
        '[{"order_id":"a"},{"order_id":"b"}]',
        '[{"order_id":"a"},null] junk',
        '{"a": [{}, {"b": "},{"}], "c": {"_end_of_text": 1}} ',
        '[{},{"_end_of_text":0}]',
    ]
    fragments = sorted(
        {
            doc[start:end]
            for doc in documents
            for end in range(len(doc) + 1)
            for start in range(end)
        }
    )
    assert evaluate(spark, payloads.is_object, fragments) == {
        f: is_object(f) for f in fragments
    }


def test_type_mismatch_nulls_only_the_affected_column(spark):
    cases = {
        '{"order_id": 12, "payment_sequential": 5.0, "payment_value": 3}': (
            "12",
            None,
            3.0,
        ),
        '{"order_id": "1.5", "payment_sequential": "5", "payment_value": "NaN"}': (
            "1.5",
            None,
            None,
        ),
        '{"order_id": 1.5, "payment_sequential": 3000000000, "payment_value": 1}': (
            None,
            None,
            1.0,
        ),
        '{"order_id": 1e2, "payment_sequential": {"order_id": "x"}}': (
            None,
            None,
            None,
        ),
        '{"order_id":1e999}': (None, None, None),
        '{"order_id": "-Infinity", "payment_value": -1e999}': (
            "-Infinity",
            None,
            -math.inf,
        ),
        '{"order_id":"a"},{"order_id":"b"}]': (None, None, None),
        '{"order_id":"a"},null] junk': (None, None, None),
        '{"order_id": true, "payment_sequential": 1}': (None, 1, None),
        '{"order_id": "true", "Payment_Value": 2}': ("true", None, None),
        '{"order_id": "a", "payment_sequential": 1, "payment_va': (None, None, None),
    }
    rows = [(PAYMENTS.name, 0, 0, datetime(2018, 1, 1), payload) for payload in cases]
    columns = ["order_id", "payment_sequential", "payment_value"]
    decoded_df = bronze.decode(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), PAYMENTS
    ).select(*columns)
    assert decoded_df.collect() == list(cases.values())


def test_lateness_uses_rounded_durations_before_clamping(spark):
    cases = {
        ("2018-01-06 12:00:00", "2018-01-11"): (5.5, -4.5, False),
        ("2018-01-11 00:07:11.9", "2018-01-11"): (10.0, 0.0, False),
        ("2018-01-11 00:07:12", "2018-01-11"): (10.01, 0.01, True),
        ("2017-12-30 23:52:48", "2018-01-11"): (0.0, -11.01, False),
        ("2018-01-06", None): (5.0, None, None),
    }
    rows = [
        ("o", "c", "delivered", "2018-01-01", None, None, *delivery_dates)
        for delivery_dates in cases
    ]
    deliveries_df = silver.deliveries(spark.createDataFrame(rows, ORDERS.schema))
    assert deliveries_df.select(
        "delivery_days", "delay_days", "is_late"
    ).collect() == list(cases.values())
