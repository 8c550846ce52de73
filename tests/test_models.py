"""Tests for model holdout accuracy, data leakage and robustness."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.analytics import sql
from cartlake.contracts import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, REVIEWS, SELLERS
from cartlake.models import (
    delivery,
    demand,
    freight,
    queries,
    recommendations,
    review_text,
    segments,
    themes,
)
from cartlake.models.store import ModelStore
from cartlake.plans.sql import parse_timestamp, nan_to_null
from cartlake.sources.tables import read_tables
from tests import awkward_tables
from tests.brute_force import area_under_roc
from tests.support import (
    assert_same_rows,
    fetch_rows,
    logged_events,
    sum_shuffle_writes,
)

CUTOFF = datetime(2018, 9, 1)

CHARGED_ITEMS = f"""
    SELECT order_id, order_item_id, product_id, seller_id, freight_value, purchased_at
    FROM (SELECT DISTINCT * FROM {nan_to_null(ITEMS)} WHERE freight_value >= 0)
    JOIN (
        SELECT order_id, min({parse_timestamp("order_purchase_timestamp")}) AS purchased_at
        FROM shop_orders GROUP BY order_id) USING (order_id)"""

WRITTEN_REVIEWS = f"""
    SELECT review_id, order_id, review_score <= 3, {parse_timestamp("review_creation_date")}
    FROM (SELECT DISTINCT * FROM order_reviews)
    WHERE concat(review_comment_title, review_comment_message) <> ''"""

# Map each model to the SQL for its examples (IDs, label, timestamp) and its accuracy threshold.
CLASSIFIERS = {
    queries.late_delivery_model: (
        f"SELECT order_id, is_late, purchased_at FROM ({sql.DELIVERED_ORDERS})",
        0.65,
    ),
    queries.bad_review_text_model: (WRITTEN_REVIEWS, 0.85),
}
REGRESSIONS = {
    queries.delivery_days_model: (
        f"SELECT order_id, delivery_days, purchased_at FROM ({sql.DELIVERED_ORDERS})",
        0.85,
    ),
    queries.freight_cost_model: (CHARGED_ITEMS, 0.6),
}


def check_and_collect_predictions(spark, data_dir, query, examples_sql):
    """Assert that exactly the holdout set is scored; return training labels, holdout labels and predictions."""
    examples = [
        row for row in fetch_rows(data_dir, examples_sql) if None not in row[-2:]
    ]
    result = query(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in result], [e[:-1] for e in examples if e[-1] >= CUTOFF]
    )
    train_labels = [example[-2] for example in examples if example[-1] < CUTOFF]
    return (
        train_labels,
        np.array([row[-2] for row in result]),
        np.array([row[-1] for row in result]),
    )


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_classifiers_meet_auc_threshold(spark, data_dir, sample_dir, query):
    examples_sql, min_auc = CLASSIFIERS[query]
    _, labels, probabilities = check_and_collect_predictions(
        spark, data_dir, query, examples_sql
    )
    assert all(0 <= probability <= 1 for probability in probabilities)
    if data_dir == sample_dir:
        assert area_under_roc(labels, probabilities) >= min_auc


@pytest.mark.parametrize("query", REGRESSIONS)
def test_regressors_beat_median_baseline(spark, data_dir, sample_dir, query):
    examples_sql, max_mae_ratio = REGRESSIONS[query]
    train_labels, actual, predicted = check_and_collect_predictions(
        spark, data_dir, query, examples_sql
    )
    assert all(0 <= prediction < np.inf for prediction in predicted)
    if data_dir == sample_dir:
        assert (
            abs(actual - predicted).mean()
            <= max_mae_ratio * abs(actual - np.median(train_labels)).mean()
        )


@pytest.mark.parametrize("query", [*CLASSIFIERS, *REGRESSIONS])
def test_models_train_on_single_row_with_missing_features(spark, tmp_path, query):
    order_dates = {"early": "2018-01-01", "late": "2018-10-01"}
    tables = {
        ORDERS.name: [
            (o, "c", "delivered", d, None, None, "2018-12-01", d)
            for o, d in order_dates.items()
        ],
        ITEMS.name: [
            (order_id, 1, None, None, None, float("inf"), 5.0)
            for order_id in order_dates
        ],
        REVIEWS.name: [
            ("r", order_id, 5, " ", None, day, None)
            for order_id, day in order_dates.items()
        ],
        CUSTOMERS.name: [("c", "u", None, None, None)],
    }
    awkward_tables.write(tmp_path, tables)
    (row,) = query(spark, str(tmp_path)).collect()
    assert 0 <= row[-1] < np.inf


def test_delivery_model_does_not_leak_post_purchase_timestamps(
    spark, data_root, tmp_path
):
    orders, *other_tables = read_tables(
        spark, str(data_root / "sf0.001"), ORDERS, CUSTOMERS, ITEMS, SELLERS
    )
    store = ModelStore(spark, str(tmp_path))

    def train_and_predict(df) -> dict:
        result = delivery.train_delivery_days_model(
            delivery.prepare(df, *other_tables), store
        )
        assert store.measures() == result.measures
        return dict(result.rows.drop("delivery_days").collect())

    before = train_and_predict(orders)
    is_holdout = F.col("order_id").isin(*before)
    overrides = {
        name: F.when(is_holdout, "2020-01-01").otherwise(F.col(name))
        for name in ORDERS.time_columns[1:4]
    }
    after = train_and_predict(orders.withColumns(overrides))
    assert {order_id: after[order_id] for order_id in before} == pytest.approx(before)


def test_freight_model_has_no_target_leakage(spark, awkward_dir, tmp_path):
    tables = read_tables(
        spark, awkward_dir, ITEMS, ORDERS, PRODUCTS, SELLERS, CUSTOMERS
    )
    items = freight.enrich_items(*tables)
    store = ModelStore(spark, str(tmp_path))
    factor = F.when(F.col("purchased_at") >= CUTOFF, 3).otherwise(1)
    before, after = (
        freight.train_freight_model(df, store).rows.drop("freight_value").collect()
        for df in (
            items,
            items.withColumn("freight_value", F.col("freight_value") * factor),
        )
    )
    assert_same_rows(before, after)


def test_saved_text_model_scores_new_text_case_insensitively(
    spark, sample_dir, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    review_text.train_review_classifier(*read_tables(spark, sample_dir, REVIEWS), store)
    # Synthetic review text.
    texts = [
        (None, "não recebi, péssimo"),
        (None, "NÃO RECEBI, PÉSSIMO"),
        ("ótimo", "recomendo"),
    ]
    reviews = spark.createDataFrame(
        texts, ["review_comment_title", "review_comment_message"]
    )
    bad_prob, uppercase_prob, good_prob = (
        row.bad_probability for row in review_text.predict(reviews, store).collect()
    )
    assert bad_prob == uppercase_prob > good_prob


def test_segment_centroids_and_sizes_are_saved(spark, tmp_path):
    rows = [
        (str(i), 1, CUTOFF, spend) for i, spend in enumerate([1.0, 1.0, 1.0, 900.0])
    ]
    history = spark.createDataFrame(
        rows, ["customer_unique_id", "orders", "last_purchase", "spend"]
    )
    store = ModelStore(spark, str(tmp_path))
    segments.segment(history, store, segments=2)
    centroids = {row.buyers: row.centre for row in store.table("segments").collect()}
    assert centroids == {3: pytest.approx([0, 0, -0.5]), 1: pytest.approx([0, 0, 1.5])}


def test_recommendations_exclude_purchases_and_beat_popularity_baseline(
    spark, data_dir, sample_dir
):
    purchased = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for buyer, product, purchased_at in fetch_rows(data_dir, sql.BUYER_PRODUCTS):
        (purchased if purchased_at < CUTOFF else holdout)[buyer].add(product)
    for buyer, rank, product in queries.product_recommendations(
        spark, data_dir
    ).collect():
        recommended[buyer][product] = rank
    popularity = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    assert recommended.keys() <= purchased.keys()
    hits = best_seller_hits = 0
    for buyer, products in purchased.items():
        eligible = [product for product in best_sellers if product not in products]
        assert recommended[buyer].keys() <= set(eligible)
        assert (
            sorted(recommended[buyer].values()) == list(range(1, 11))[: len(eligible)]
        )
        hits += not holdout[buyer].isdisjoint(recommended[buyer])
        best_seller_hits += not holdout[buyer].isdisjoint(eligible[:10])
    assert hits > best_seller_hits or data_dir != sample_dir


def test_bulk_buyers_get_only_unpurchased_products_without_pair_explosion(spark):
    buyers = F.when(F.col("id") < 30_000, F.lit(["x", "y"])).otherwise(F.lit(["z"]))
    purchases = spark.range(30_003).select(
        F.explode(buyers), F.col("id").cast("string")
    )
    recommended = recommendations.recommend(
        purchases.toDF("customer_unique_id", "product_id")
    )
    assert dict(recommended.groupBy("customer_unique_id").count().collect()) == {
        "x": 3,
        "y": 3,
        "z": 10,
    }


def test_long_purchase_histories_are_not_truncated(spark):
    histories = [(buyer, f"p{i}") for buyer in "xyz" for i in range(60)]
    unrelated = [(f"b{i}", f"q{i % 70}") for i in range(280)]
    purchases = spark.createDataFrame(
        [*histories, *unrelated, ("new", "p0")], ["customer_unique_id", "product_id"]
    )
    recommended = recommendations.recommend(purchases, count=59).filter(
        "customer_unique_id = 'new'"
    )
    assert {row.product_id for row in recommended.collect()} == {
        f"p{i}" for i in range(1, 60)
    }


def test_copurchased_products_are_linked_when_neither_is_the_best_seller(spark):
    histories = [
        (buyer, product) for buyer in "xyz" for product in ("hit", "lamp", "shade")
    ]
    unrelated = [(f"b{i}", f"q{i % 70}" if i > 5 else "hit") for i in range(280)]
    purchases = spark.createDataFrame(
        [*histories, *unrelated, ("new", "lamp")], ["customer_unique_id", "product_id"]
    )
    recommended = recommendations.recommend(purchases, count=2).filter(
        "customer_unique_id = 'new'"
    )
    assert {row.product_id for row in recommended.collect()} == {"hit", "shade"}


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(1)
    catalogue = [f"p{i}" for i in range(150)]
    purchased = {
        f"b{i}": set(rng.sample(catalogue, size))
        for i, size in enumerate([90, 60, 60, *[1, 2, 3] * 50])
    }
    for buyer in ("b0", "b1", "b5"):
        purchased[buyer] |= {"left", "right"}
    purchased |= {f"fan{i}": {"p0"} for i in range(2000)}
    pair_counts = Counter(
        (a, b) for products in purchased.values() for a in products for b in products
    )
    popularity = Counter(
        product for products in purchased.values() for product in products
    )

    def score(products: set[str], candidate: str) -> float:
        affinities = [
            (pair_counts[product, candidate] - 0.9) / (popularity[product] + 100)
            for product in products
        ]
        return max(0, *affinities) + popularity[candidate] / len(purchased)

    expected = [
        (buyer, rank, product)
        for buyer, history in purchased.items()
        for rank, (_, product) in enumerate(
            sorted((-score(history, p), p) for p in popularity.keys() - history)[:3], 1
        )
    ]
    rows = [
        (buyer, product)
        for buyer, products in purchased.items()
        for product in products
    ]
    recommended = recommendations.recommend(
        spark.createDataFrame(rows, ["customer_unique_id", "product_id"]), count=3
    )
    assert_same_rows(recommended.collect(), expected)


def test_pairs_that_cannot_outrank_best_sellers_are_pruned_before_shuffle(
    spark, tmp_path
):
    # Products form a grid with one buyer per row and one per column, so no pair is bought twice.
    cells = [(row, column) for row in range(20) for column in range(20)]
    grid_rows = [
        (buyer, f"p{row}-{column}")
        for row, column in cells
        for buyer in (f"row{row}", f"column{column}")
    ]
    best_seller_rows = [(f"fan{i}", f"hit{i % 11:02}") for i in range(110)]
    purchases = spark.createDataFrame(
        [*grid_rows, *best_seller_rows], ["customer_unique_id", "product_id"]
    )
    with logged_events(spark, tmp_path) as events:
        recommended = recommendations.recommend(purchases).collect()
    assert len(recommended) == 1500
    assert sorted(row[1:] for row in recommended if row[0] == "row0") == [
        (i + 1, f"hit{i:02}") for i in range(10)
    ]
    assert sum_shuffle_writes(events, "Records") < 50 * purchases.count()


def test_freight_model_does_not_clip_large_values(spark, tmp_path):
    rows = [
        (
            "o",
            1,
            "p",
            "s",
            kg * 1000,
            1.0,
            kg,
            None,
            "SP",
            "SP",
            CUTOFF + timedelta(days=day),
        )
        for kg in (500.0, 5000.0)
        for day in (-2, -1, 0)
    ]
    schema = """order_id string, order_item_id int, product_id string, seller_id string, freight_value double,
        price double, kg double, volume_kg double, seller_state string, customer_state string, purchased_at timestamp"""
    scored = freight.train_freight_model(
        spark.createDataFrame(rows, schema), ModelStore(spark, str(tmp_path))
    ).rows.collect()
    assert sorted(row.predicted_freight for row in scored) == pytest.approx(
        [5e5, 5e6], rel=0.01
    )


def test_demand_forecast_covers_horizon_and_beats_mean_baseline(
    spark, data_dir, sample_dir
):
    start = datetime(2018, 9, 3)
    sales = fetch_rows(data_dir, sql.DATED_SALES)
    weekly_units = Counter(
        (category, (sold_at - start).days // 7) for category, sold_at, _ in sales
    )
    train_units = Counter(category for category, sold_at, _ in sales if sold_at < start)
    result = queries.category_demand_forecast(spark, data_dir).collect()
    expected = [
        (c, start.date() + timedelta(weeks=w), weekly_units[c, w])
        for c in train_units
        for w in range(8)
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row.forecast_units < np.inf for row in result)
    if data_dir == sample_dir:
        weeks = -min(week for _, week in weekly_units)
        baseline_error = sum(
            abs(row.actual_units - train_units[row.category] / weeks) for row in result
        )
        assert (
            sum(abs(row.actual_units - row.forecast_units) for row in result)
            < baseline_error
        )


def test_demand_forecast_beats_mean_baseline_by_20_percent_on_large_tables(
    spark, data_root, caplog
):
    start = datetime(2018, 9, 3)
    data_dir = str(data_root / "sf0.1")
    sales = [
        (category, sold_at)
        for category, sold_at, _ in fetch_rows(data_dir, sql.DATED_SALES)
        if sold_at < start
    ]
    train_units = Counter(category for category, _ in sales)
    weeks = -((min(ts for _, ts in sales) - start).days // 7)
    with caplog.at_level("INFO", "cartlake"):
        result = queries.category_demand_forecast(spark, data_dir).collect()
    baseline_error = sum(
        abs(row.actual_units - train_units[row.category] / weeks) for row in result
    )
    assert (
        sum(abs(row.actual_units - row.forecast_units) for row in result)
        <= 0.8 * baseline_error
    )
    assert {r.args[1]: r.args[2] for r in caplog.records}[
        "baseline_error"
    ] == pytest.approx(baseline_error)


def test_demand_forecast_does_not_leak_future_sales(spark):
    sales = [
        ("toys", datetime(2018, 9, 3) + timedelta(weeks=w))
        for w in [*range(-9, 0), *[1] * 50]
    ]
    result = demand.forecast(spark.createDataFrame(sales, ["category", "purchased_at"]))
    assert [row.forecast_units for row in result.rows.collect()] == pytest.approx(
        [1] * 8
    )


def test_topic_model_covers_all_bad_reviews_and_weights_sum_to_one(
    spark, data_dir, empty_dir
):
    result = queries.complaint_topics(spark, data_dir).collect()
    expected = fetch_rows(
        data_dir,
        "SELECT review_id, order_id, review_score FROM order_reviews WHERE review_score <= 3",
    )
    assert_same_rows([row[:3] for row in result], expected)
    rows_with_topics = [row for row in result if row.topic_mix]
    assert rows_with_topics or data_dir == empty_dir
    for row in rows_with_topics:
        assert sum(row.topic_mix) == pytest.approx(1)
        assert row.topic_mix[row.topic] == row.topic_weight == max(row.topic_mix)


def test_topic_model_recovers_ground_truth_topics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(themes, "TERMS_PER_THEME", 6)
    # Synthetic reviews; order_id holds the ground-truth topic each review was sampled from.
    true_terms = {
        "delay": "atraso demora prazo correios transportadora nao_chegou".split(),
        "damage": "quebrado defeito amassado riscado trincado rasgado".split(),
    }
    rng = random.Random(0)
    rows = [
        ("r", t, 1, None, " de ".join(rng.sample(true_terms[t], 4)), None, None)
        for t in [*true_terms] * 80
    ]
    message_col = F.translate("review_comment_message", "_", " ")
    reviews = spark.createDataFrame(rows, REVIEWS.schema).withColumn(
        "review_comment_message", message_col
    )
    store = ModelStore(spark, str(tmp_path))
    topics_df = (
        themes.train_topic_model(reviews, store, themes=2)
        .rows.select("order_id", "topic_terms")
        .distinct()
    )
    assert topics_df.count() == 2
    # Each term occurs in about a third of the reviews; two terms from the same topic co-occur in about a fifth.
    assert store.measures()["coherence"] == pytest.approx(
        np.log(1.8) / np.log(5), abs=0.03
    )
    assert all(
        set(terms.split()[:6]) == set(true_terms[topic])
        for topic, terms in topics_df.collect()
    )
