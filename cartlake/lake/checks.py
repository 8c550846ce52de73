"""Post-load data quality checks. Failures are reported but never abort or roll back a load."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.concurrency import run_concurrently
from cartlake.contracts import ITEMS, ORDERS, PAYMENTS, REVIEWS
from cartlake.functions.numbers import or_zero, percentage
from cartlake.functions.sentiment import SENTIMENTS
from cartlake.lake.layout import Lake, LakeTable
from cartlake.operators.frames import explode_records, union_by_name
from cartlake.plans import silver

log = logging.getLogger(__name__)

EXPECT_ZERO = (0, 0)
EXPECT_AT_LEAST_ONE = (1, math.inf)


@dataclass(frozen=True)
class Check:
    """An aggregate metric over a table's columns, and the inclusive range in which it passes.

    If ``per`` is set, the table is first grouped by that column, giving one row per value with its ``count``.
    """

    name: str
    table: LakeTable
    columns: tuple[str, ...]
    observed: Column
    expected: tuple[float, float]
    per: str | None = None


def _build_checks(lake: Lake) -> list[Check]:
    def build_row_check(
        name: str, table: LakeTable, column: str, predicate: Callable[[Column], Column]
    ) -> Check:
        violation_count = F.count_if(~predicate(F.col(column)).eqNullSafe(True))
        return Check(name, table, (column,), violation_count, EXPECT_ZERO)

    def build_percentage_check(
        name: str, table: LakeTable, flag: str, expected: tuple[float, float]
    ) -> Check:
        return Check(
            name, table, (flag,), percentage(F.count_if(flag), F.count("*")), expected
        )

    raw_orders = lake.bronze[ORDERS]
    orders = lake.silver[ORDERS]
    reviews = lake.gold[REVIEWS]
    payments = lake.gold[PAYMENTS]
    complaint = "delivery_complaint_in_bad_review"
    category = "product_category_name_english"
    duplicate_id_count = F.count("*") - F.count_distinct(F.struct("order_id"))
    complaint_pct = percentage(F.count_if(complaint), F.count_if("is_bad_review"))
    credit_card_count = F.count_if(F.col("payment_type") == "credit_card")
    top_category_count = or_zero(
        F.max(F.when(F.col(category).isNotNull(), F.col("count")))
    )
    return [
        Check("bronze_order_rows", raw_orders, (), F.count("*"), EXPECT_AT_LEAST_ONE),
        Check(
            "bronze_order_id_unique",
            raw_orders,
            ("order_id",),
            duplicate_id_count,
            EXPECT_ZERO,
        ),
        build_row_check(
            "bronze_price_not_negative", lake.bronze[ITEMS], "price", lambda c: c >= 0
        ),
        build_row_check(
            "bronze_score_1_to_5",
            lake.bronze[REVIEWS],
            "review_score",
            lambda c: c.between(1, 5),
        ),
        build_row_check(
            "silver_only_delivered",
            orders,
            "order_status",
            lambda c: c == silver.DELIVERED_STATUS,
        ),
        build_row_check(
            "silver_delivery_time_present", orders, silver.DELIVERED, F.isnotnull
        ),
        build_row_check(
            "silver_delivery_days_not_negative",
            orders,
            "delivery_days",
            lambda c: c >= 0,
        ),
        build_row_check(
            "silver_sentiment_known",
            lake.silver[REVIEWS],
            "sentiment",
            lambda c: c.isin(*SENTIMENTS),
        ),
        build_row_check(
            "silver_payment_not_negative",
            lake.silver[PAYMENTS],
            "payment_value",
            lambda c: c >= 0,
        ),
        build_percentage_check(
            "gold_late_pct", lake.gold[ORDERS], "is_late", (0, math.inf)
        ),
        Check(
            "gold_complaint_pct",
            reviews,
            (complaint, "is_bad_review"),
            complaint_pct,
            (47, 87),
        ),
        Check(
            "gold_avg_score", reviews, ("review_score",), F.avg("review_score"), (1, 5)
        ),
        Check(
            "gold_credit_card_rows",
            payments,
            ("payment_type",),
            credit_card_count,
            EXPECT_AT_LEAST_ONE,
        ),
        build_percentage_check(
            "gold_installment_pct", payments, "used_installments", (20, 80)
        ),
        Check(
            "gold_top_category_rows",
            lake.gold[ITEMS],
            (category,),
            top_category_count,
            EXPECT_AT_LEAST_ONE,
            category,
        ),
    ]


def find_missing_columns(lake: Lake) -> dict[str, list[str] | None]:
    """Map each incomplete table to its missing columns, or to ``None`` if the table does not exist."""

    def find_missing_in_table(table: LakeTable) -> list[str] | None:
        if not table.exists():
            return None
        if not table.read().inputFiles():
            return []
        stored_columns = table.stored_columns()
        return [name for name in table.schema.names if name not in stored_columns]

    results = zip(
        lake.tables, run_concurrently(lake.spark, find_missing_in_table, lake.tables)
    )
    return {table.name: columns for table, columns in results if columns != []}


def check_layers(lake: Lake) -> DataFrame:
    """Return one result row per check, scanning each table once.

    A missing table or column is logged, and the checks that depend on it fail with a null ``observed`` value.
    """
    missing_by_table = find_missing_columns(lake)
    for name, columns in missing_by_table.items():
        log.warning(
            "%s %s", name, f"lacks {', '.join(columns)}" if columns else "is missing"
        )

    def build_result(check: Check) -> dict[str, Column | str]:
        missing_columns = missing_by_table.get(check.table.name, [])
        can_evaluate = missing_columns is not None and not set(missing_columns) & set(
            check.columns
        )
        observed = (F.col(check.name) if can_evaluate else F.lit(None)).cast("double")
        passed = observed.between(*check.expected).eqNullSafe(True)
        return {"check_name": check.name, "observed": observed, "passed": passed}

    results = []
    for (table, group_column), check_group in groupby(
        _build_checks(lake), lambda check: (check.table, check.per)
    ):
        checks = list(check_group)
        rows = (
            table.read().groupBy(group_column).count() if group_column else table.read()
        )
        metrics = rows.agg(*[check.observed.alias(check.name) for check in checks])
        results.append(metrics.select(explode_records(map(build_result, checks))))
    return union_by_name(results)


def log_failed_checks(lake: Lake) -> None:
    """Run the checks and log those that fail."""
    for name, observed, _ in check_layers(lake).filter("NOT passed").collect():
        log.warning("Check %s failed; observed %s", name, observed)
