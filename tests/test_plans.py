"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from cartlake.analytics import queries as analytics
from cartlake.contracts import ORDERS
from cartlake.exports import queries as exports
from cartlake.kpis import delivery
from cartlake.kpis import queries as kpis
from cartlake.kpis.periods import Period
from cartlake.lake import queries as lake
from cartlake.lake.layout import Lake
from cartlake.operators import joins
from cartlake.operators.dimensions import Dimension
from cartlake.plans.flows import ORDER_FLOW
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.tables import SourceFolder
from tests.support import get_executed_plan, scanned_rows, settings


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows share one key, with Spark configured to treat it as large."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    with settings(spark, conf):
        yield spark.range(0, 600_000, 1, 8).withColumn("key", key)


def test_lookup_allows_aqe_skew_join_optimization(skewed):
    joined_df = joins.lookup(skewed, skewed.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(joined_df.agg(F.max("id"), F.max("count")))


@pytest.fixture
def few(spark):
    return spark.createDataFrame(
        [(0, 1), (0, 2), (1, 3), (-1, 4), (None, 5)], "key bigint, label int"
    )


def aggregate_totals(joined_df):
    return joined_df.agg(F.count("*"), F.count("key"), F.sum("id"), F.sum("label"))


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize("hot_side", ["facts", "dimension"])
def test_dimension_join_salts_hot_key_without_aqe(
    spark, skewed, few, hot_side, hot_key
):
    sides = [(skewed.replace(0, hot_key, "key"), "id"), (few, "label")]
    (fact_df, fact_col), (dim_df, dim_col) = (
        sides if hot_side == "facts" else reversed(sides)
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = Dimension.prepare(dim_df, "key", fact_df).attach(
            fact_df, [dim_col], [fact_col]
        )
        assert (
            aggregate_totals(joined_df).collect()
            == aggregate_totals(fact_df.join(dim_df, "key", "left")).collect()
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 100_000


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_lookup_distributes_hot_key_without_aqe(spark, skewed, hot_key):
    df = skewed.replace(0, hot_key, "key")
    lookup_df = skewed.groupBy("key").agg(F.count("*").alias("label"))
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = joins.salted_lookup(df, lookup_df, "key", spread_by="id")
        assert (
            aggregate_totals(joined_df).collect()
            == aggregate_totals(df.join(lookup_df, "key", "left")).collect()
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("label"))
            .collect()
        )
    assert max(count for _, count, _ in partition_stats) < 100_000


def test_prepartitioned_dimension_is_not_reshuffled(spark, skewed, few):
    dimension = Dimension.prepare(few, "key", skewed).kept_partitioned()
    batch_df = spark.range(3).withColumn("key", F.col("id"))
    plan = get_executed_plan(dimension.attach(batch_df, ["label"], ["id"]))
    dimension.rows.unpersist()
    assert plan.partition("InMemoryRelation")[0].count("Exchange") == 1


def test_small_key_lookup_does_not_shuffle_keyed_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, v bigint", ["id"], F.xxhash64("id")
    )
    for batch_id in range(2):
        table.upsert(
            spark.range(50_000).withColumn("v", F.col("id") + batch_id), batch_id
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert "SortMergeJoin" not in get_executed_plan(table.matching(spark.range(7)))


def test_date_and_state_filters_are_pushed_down_to_gold_scan(
    spark, awkward_dir, tmp_path
):
    table = Lake(spark, str(tmp_path)).gold[ORDERS]
    table.create(ORDER_FLOW.gold(SourceFolder(spark, awkward_dir)))
    plan = get_executed_plan(delivery.state_performance(table.read(), state="SP"))
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan
    assert "EqualTo(customer_state,SP)" in plan


def test_single_month_kpi_prunes_other_partitions(spark, sample_dir, tmp_path):
    deliveries = lake.gold_delivery(spark, sample_dir, str(tmp_path))
    march = Period(date(2018, 3, 1), date(2018, 3, 31))
    with settings(spark, {"spark.sql.parquet.filterPushdown": "false"}), scanned_rows(
        spark, tmp_path
    ) as scan_counts:
        plan = get_executed_plan(
            delivery.overview(Lake(spark, str(tmp_path)).gold[ORDERS].scan(), march)
        )
    assert (
        "order_purchase_timestamp_month"
        in plan.partition("PartitionFilters: [")[2].partition("]")[0]
    )
    assert (
        scan_counts.total()
        == deliveries.filter(
            "trunc(order_purchase_timestamp, 'month') = '2018-03-01'"
        ).count()
        > 0
    )


def test_date_filter_is_pushed_down_to_raw_orders_scan(spark, awkward_dir):
    plan = get_executed_plan(kpis.top_states(spark, awkward_dir))
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01)" in plan


def test_unused_columns_are_pruned(spark, awkward_dir):
    plan = get_executed_plan(kpis.top_states(spark, awkward_dir))
    assert "EqualTo(order_status,delivered)" in plan
    assert "order_approved_at" not in plan
    assert "customer_city" not in plan
    assert "struct<review_score:int>" in get_executed_plan(
        kpis.score_distribution(spark, awkward_dir)
    )


def test_top_n_per_category_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert "5, Partial" in get_executed_plan(
        analytics.top_products_per_category(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "query", [kpis.delay_histogram, analytics.frequent_bad_review_words]
)
def test_shared_aggregations_reuse_exchange(spark, awkward_dir, query):
    assert "ReusedExchange" in get_executed_plan(query(spark, awkward_dir))


@pytest.mark.parametrize(
    "query",
    [
        kpis.late_rate_trend,
        exports.csv_export_load,
        analytics.classifier_agreement,
        analytics.open_order_backlog,
        analytics.products_bought_together,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, awkward_dir, query):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert not any(
        node in plan for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )
