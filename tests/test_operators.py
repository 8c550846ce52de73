"""Tests comparing the distributed operators with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.operators.components import connected_components
from cartlake.operators.cooccurrence import find_repeated_pairs, find_spanning_edges
from cartlake.operators.effects import fit_crossed_effects
from cartlake.operators.ordered import with_preceding_aggregates
from cartlake.operators.quantiles import distribution, quantile, value_counts
from cartlake.operators.repeats import count_rows_where, deduplicate_with_counts
from tests.brute_force import find_connected_components, solve_ridge_effects
from tests.support import assert_same_rows, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep small test data in multiple shuffle partitions to mimic a large dataset."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with settings(spark, conf):
        yield


def test_running_aggregates_span_partition_boundaries(spark):
    rng = random.Random(0)
    groups = ["hot"] * 6 + [None, None, "a", "b"]
    rows = [
        (rng.choice(groups), position, rng.choice([None, *range(-9, 99)]))
        for position in range(400)
    ]
    preceding, expected = defaultdict(list), []
    for group, position, value in reversed(rows):
        expected.append(
            (
                group,
                position,
                value,
                sum(preceding[group]),
                max(preceding[group], default=None),
            )
        )
        preceding[group] += [] if value is None else [value]

    df = spark.createDataFrame(rows, "g string, place int, v int")
    value = F.col("v")
    result = with_preceding_aggregates(
        df, ["g"], [F.desc("place")], sums={"s": value}, maxima={"m": value}
    )
    assert_same_rows(result.collect(), expected)


def test_quantiles_are_exact(spark):
    rng = random.Random(1)
    values_by_group = {
        None: [3.0],
        "pair": [1.0, 2.0],
        "hot": [rng.randrange(60) / 4 for _ in range(501)],
    }
    rows = [
        (group, value)
        for group, values in values_by_group.items()
        for value in [*values, None]
    ]
    probabilities = (0, 0.5, 0.9, 1)
    distribution_df = distribution(
        value_counts(spark.createDataFrame(rows, "g string, v double"), ["g"], "v"),
        ["g"],
        "v",
    )
    result = distribution_df.groupBy("g").agg(
        *[quantile("v", probability) for probability in probabilities]
    )
    assert_same_rows(
        result.collect(),
        [(g, *np.quantile(v, probabilities)) for g, v in values_by_group.items()],
    )


def test_deduplication_preserves_row_counts(spark):
    rows = [
        (1, 0.0),
        (1, -0.0),
        (2, float("nan")),
        (2, None),
        (None, 1.0),
        (None, 2.0),
        (3, 1.0),
    ]
    deduped_df = deduplicate_with_counts(
        spark.createDataFrame(rows, "id int, v double")
    )
    assert_same_rows(
        deduped_df.collect(),
        [(1, 0.0, 2), (2, None, 2), (3, 1.0, 1), (None, 1.0, 1), (None, 2.0, 1)],
    )
    assert deduped_df.agg(
        count_rows_where(), count_rows_where(F.col("v") < 2)
    ).first() == (7, 4)


def generate_baskets(seed: int) -> dict[str, set[str]]:
    """Generate many small baskets and a few large ones, with one hot item and overlapping basket and item IDs."""
    rng = random.Random(seed)
    items = [str(i) for i in range(400)]
    sizes = [120, 40, 40, 15] + [rng.randint(1, 4) for _ in range(150)]
    return {
        str(i): {*rng.sample(items, size), *items[: i % 3 == 0]}
        for i, size in enumerate(sizes)
    }


def create_basket_items_df(spark, baskets: dict[str, set[str]]):
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    return spark.createDataFrame(rows, "basket string, item string")


def count_frequent_pairs(baskets: dict[str, set[str]]) -> dict[tuple[str, str], int]:
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    return {pair: count for pair, count in counts.items() if count > 1}


@pytest.mark.parametrize(("seed", "tile_items"), [(0, 512), (1, 4)])
def test_repeated_pairs_match_brute_force(spark, seed, tile_items):
    baskets = generate_baskets(seed)
    item_counts = Counter(item for items in baskets.values() for item in items)
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in count_frequent_pairs(baskets).items()
    ]
    assert_same_rows(
        find_repeated_pairs(
            create_basket_items_df(spark, baskets), tile_items
        ).collect(),
        expected,
    )


def test_large_basket_does_not_cause_pair_explosion(spark):
    large_basket = spark.range(200_000).select(
        F.lit("huge"), F.col("id").cast("string")
    )
    basket_items = create_basket_items_df(spark, {"small": {"1", "2"}}).union(
        large_basket
    )
    assert find_repeated_pairs(basket_items).collect() == [("1", "2", 2, 2, 2)]


@pytest.mark.parametrize(("seed", "tile_items"), [(2, 512), (3, 4)])
def test_spanning_edges_preserve_connected_components(spark, seed, tile_items):
    baskets = generate_baskets(seed)
    edges = find_spanning_edges(
        create_basket_items_df(spark, baskets), tile_items
    ).collect()
    assert {tuple(sorted(edge)) for edge in edges} <= count_frequent_pairs(
        baskets
    ).keys()
    assert find_connected_components(edges) == find_connected_components(
        count_frequent_pairs(baskets)
    )


def test_spanning_edge_count_is_linear_for_identical_large_baskets(spark):
    basket_items = spark.range(50_000).select(
        F.explode(F.lit(["x", "y"])), F.col("id").cast("string")
    )
    assert find_spanning_edges(basket_items.toDF("basket", "item")).count() == 49_999


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(3000), 3000)))
    edges += [(5000, leaf) for leaf in range(5001, 5500)]
    edges += [tuple(rng.sample(range(6000, 7000), 2)) for _ in range(400)] * 2
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        components_df = connected_components(
            spark.createDataFrame(edges, "source int, target int")
        )
    nodes_by_component = defaultdict(set)
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)


@pytest.mark.parametrize("max_direct_levels", [256, 0], ids=["direct", "iterative"])
def test_crossed_effects_minimise_ridge_loss(spark, max_direct_levels):
    rng = random.Random(5)
    rows = [
        (f"s{rng.randrange(15)}", rng.choice("AAAB"), rng.uniform(0, 30))
        for _ in range(300)
    ]
    rows += [("remote seller", "C", 90.0)] * 200
    df = spark.createDataFrame(rows, "seller string, state string, days double")
    effects = fit_crossed_effects(df, "seller", "state", "days", 10, max_direct_levels)
    assert_same_rows(effects.collect(), solve_ridge_effects(rows, 10))
