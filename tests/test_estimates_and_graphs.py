"""Check analyses with no exact SQL equivalent against brute-force references and error bounds."""

from __future__ import annotations

from collections import Counter

from cartlake.analytics import queries, sampling, sql
from cartlake.contracts import FACTS, ORDERS
from cartlake.lake.sql import GOLD_DELIVERY
from cartlake.quality.queries import approx_numeric_profile
from cartlake.quality.sql import NUMERIC_VALUES
from cartlake.sources.tables import SourceFolder
from tests.brute_force import (
    find_connected_components,
    is_within_rank_error,
    solve_ridge_effects,
)
from tests.support import assert_same_rows, fetch_rows


def test_numeric_quantile_estimates(spark, data_dir):
    query = f"SELECT table_name, column_name, list(number) FROM ({NUMERIC_VALUES}) GROUP BY ALL"
    values = {
        (table, column): column_values
        for table, column, column_values in fetch_rows(data_dir, query)
    }
    result = approx_numeric_profile(spark, data_dir).collect()
    assert_same_rows(
        [r[:5] for r in result],
        [(*k, len(v), min(v), max(v)) for k, v in values.items()],
    )
    for row in result:
        for estimate, quantile in zip(
            row[5:], (0.01, 0.25, 0.5, 0.75, 0.99), strict=True
        ):
            assert is_within_rank_error(values[row[:2]], estimate, quantile, 0.001)


def test_delivery_percentile_estimates(spark, data_dir):
    query = f"""
        SELECT customer_state, date_trunc('month', order_purchase_timestamp)::DATE, list(delivery_days)
        FROM ({GOLD_DELIVERY}) GROUP BY ALL"""
    days_by_group = {
        (state, month): days for state, month, days in fetch_rows(data_dir, query)
    }
    result = queries.approx_delivery_percentiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result], [(*k, len(v)) for k, v in days_by_group.items()]
    )
    for row in result:
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert is_within_rank_error(
                days_by_group[row[:2]], estimate, quantile, 0.005
            )


def test_affinity_groups(spark, data_dir):
    groups = find_connected_components(
        pair[:2] for pair in fetch_rows(data_dir, sql.PRODUCTS_BOUGHT_TOGETHER)
    )
    group_by_product = {
        product: (min(group), len(group)) for group in groups for product in group
    }
    sold_products = fetch_rows(
        data_dir, "SELECT DISTINCT product_id FROM order_items WHERE product_id NOTNULL"
    )
    expected = [
        (product, *group_by_product.get(product, (product, 1)))
        for (product,) in sold_products
    ]
    assert_same_rows(
        queries.product_affinity_groups(spark, data_dir).collect(), expected
    )


def test_delay_attribution(spark, data_dir):
    expected = solve_ridge_effects(
        fetch_rows(data_dir, sql.SHIPMENT_DELIVERY_DAYS), penalty=10
    )
    assert_same_rows(queries.delay_attribution(spark, data_dir).collect(), expected)


def test_sampled_orders_retain_all_fact_rows(spark, data_dir):
    fact_counts = [
        Counter(fetch_rows(data_dir, f"SELECT order_id FROM {table.name}"))
        for table in FACTS
    ]
    result = queries.consistent_order_sample(spark, data_dir).collect()
    assert len(result) == min(1000, len(fact_counts[0].keys() - {(None,)}))
    assert all(
        list(row[1:]) == [counts[row[:1]] for counts in fact_counts] for row in result
    )


def test_sample_contains_exactly_the_referenced_dimension_rows(
    spark, awkward_dir, tmp_path
):
    sources = SourceFolder(spark, awkward_dir)
    sample = sampling.write_sample(spark, sources, str(tmp_path), size=8, seed=3)
    for dimension, fact_table in sampling.FACT_BY_DIMENSION.items():
        referenced_keys = {
            row[dimension.key[0]] for row in sample.read(fact_table).collect()
        } - {None}
        expected = [
            row
            for row in sources.read(dimension).collect()
            if row[0] in referenced_keys
        ]
        assert_same_rows(sample.read(dimension).collect(), expected)


def test_sampling_depends_on_seed_not_duplicates_or_partitioning(spark, sample_dir):
    def sample_ids(df, seed):
        return set(sampling.sample_order_ids(df, 100, seed).collect())

    orders_df = SourceFolder(spark, sample_dir).read(ORDERS)
    assert (
        sample_ids(orders_df, 1)
        == sample_ids(orders_df.union(orders_df).repartition(5), 1)
        != sample_ids(orders_df, 2)
    )
