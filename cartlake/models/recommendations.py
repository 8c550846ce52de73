"""Recommend unpurchased products using item-based collaborative filtering on co-purchases.

A product's score for a buyer is its popularity (the share of all buyers who bought it) plus its highest affinity to
any product they purchased. Any two products in one purchase history have an affinity, which grows with the number
of buyers they share.

Each product thus has a ranked neighbour list. For a buyer with ``n`` products, the top ten are among the first
``n + 10`` entries of those lists and the top ten best-sellers they have not purchased. The last of these ten sets
their ``floor``, the minimum score a candidate needs. The results are therefore exact without scoring every product
for every buyer. Products with identical buyer sets share one neighbour list.

In intermediate steps, ``buyer`` and ``product`` are numeric surrogate keys, which are cheaper to shuffle than ids.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.analytics.buyers import BUYER
from cartlake.functions.numbers import or_zero
from cartlake.models import holdout
from cartlake.models.store import ModelResult
from cartlake.operators.cooccurrence import find_repeated_pairs
from cartlake.operators.frames import explode_records, union_by_name
from cartlake.operators.joins import lookup, salted_lookup
from cartlake.operators.ordered import with_preceding_aggregates
from cartlake.operators.paged import PagedLists
from cartlake.plans import per_order
from cartlake.scratch import materialize

# Smoothing term added to a product's buyer count to down-weight the neighbours of rare products.
PRIOR_BUYERS = 100
# Subtracted from every co-occurrence count, since a pair seen only once is mostly noise.
DISCOUNT = 0.9
# Candidates for a history of up to this many products are merged in one row. Such a history must fit in one page.
SHORT_HISTORY_THRESHOLD = 32


def get_first_purchases(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the earliest purchase time for each buyer and product."""
    order_products = items.select("order_id", "product_id").dropna()
    return (
        lookup(
            order_products,
            per_order.get_buyer_purchases(orders, customers),
            "order_id",
            "inner",
        )
        .groupBy(BUYER, "product_id")
        .agg(F.min("purchased_at").alias("purchased_at"))
    )


def _rank_products(buyer_products: DataFrame) -> DataFrame:
    """Count each product's ``buyers``, and pick one representative ``source`` for products with identical buyer sets.

    ``product`` is the zero-based popularity rank. Buyer sets are compared by their size and a
    128-bit digest, so a best-seller's buyers are never collected into one row.
    """
    digest = F.struct(*[F.bit_xor(F.xxhash64(F.lit(seed), BUYER)) for seed in range(2)])
    buyer_counts = materialize(
        buyer_products.groupBy("product_id").agg(
            F.count("*").alias("buyers"), digest.alias("digest")
        )
    )
    products = with_preceding_aggregates(
        buyer_counts, [], [F.desc("buyers"), "product_id"], {"product": F.lit(1)}
    )
    sources = products.groupBy("buyers", "digest").agg(F.min("product").alias("source"))
    return lookup(products, sources, ["buyers", "digest"]).drop("digest")


def _build_purchase_histories(
    buyer_products: DataFrame, products: DataFrame
) -> PagedLists:
    """Build each buyer's list of purchased products, sorted by descending popularity."""
    entry = F.struct(
        "product", "buyers", (F.col("product") == F.col("source")).alias("is_source")
    )
    entries = products.select("product_id", entry.alias("entry"))
    return PagedLists(
        salted_lookup(buyer_products, entries, "product_id", spread_by=BUYER), BUYER
    )


def _candidate_struct(score: Column) -> Column:
    """Build a candidate struct, negating the score so that an ascending sort puts the highest score first."""
    return F.struct((-score).alias("minus_score"), "product_id", "product")


def _find_unpurchased_ranks(purchased: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` unpurchased popularity ranks as ``lacks``, for buyers of any top-ranked product."""
    unpurchased_before = F.col("product") - F.col("place")
    ranks = F.array(
        *[
            F.count_if(unpurchased_before <= position) + position
            for position in range(count)
        ]
    )
    return (
        purchased.filter(unpurchased_before < count)
        .groupBy("buyer")
        .agg(ranks.alias("lacks"))
    )


def _best_seller_candidates(
    buyers: DataFrame, products: DataFrame, popularity: Column, count: int
) -> DataFrame:
    """Return the candidates per ``lacks`` array and their minimum score as ``floor`` (0 if fewer than ``count``)."""
    ranks = buyers.select("lacks").distinct().withColumn("product", F.explode("lacks"))
    min_score = or_zero(F.when(F.count("*") == count, F.min(popularity)))
    return (
        lookup(ranks, products, "product", "inner")
        .groupBy("lacks")
        .agg(
            F.collect_list(_candidate_struct(popularity)).alias("best_sellers"),
            min_score.alias("floor"),
        )
    )


def _score(pair_count: Column, popularity: Column) -> Column:
    return (
        (pair_count - DISCOUNT) / (F.col("source_buyers") + PRIOR_BUYERS) + popularity
    ).alias("score")


def _score_repeated_pairs(
    buyer_sources: DataFrame, products: DataFrame, popularity: Column
) -> DataFrame:
    """Score every (``source``, ``product``) pair co-purchased by at least two buyers."""
    pairs = find_repeated_pairs(
        buyer_sources.select("buyer", "source").toDF("basket", "item")
    )
    both_directions = explode_records(
        {
            "source": F.col(f"item_{src}"),
            "source_buyers": F.col(f"baskets_{src}"),
            "target": F.col(f"item_{dst}"),
        }
        for src, dst in ("ab", "ba")
    )
    directed_pairs = lookup(
        pairs.select(both_directions, "together"),
        products.withColumnRenamed("source", "target"),
        "target",
    )
    return directed_pairs.select(
        "source", "product", _score(F.col("together"), popularity)
    )


def _score_single_buyer_pairs(
    histories: PagedLists, buyer_sources: DataFrame, popularity: Column
) -> DataFrame:
    """Score the pairs from a single buyer's history that could enter another buyer's recommendations.

    For a given source, these pairs all have the same affinity, so they rank by popularity. A history is therefore
    read only up to the maximum ``depth`` among the source's other buyers, as its own buyer has purchased all of it.
    Pairs that score below the lowest ``floor`` among the source's buyers are also pruned.
    """
    source_bounds = buyer_sources.groupBy("source").agg(
        F.max(F.struct("depth", "buyer", "most_buyers")).alias("deepest"),
        F.min("floor").alias("lowest"),
    )
    # The buyer with the longest history needs the other histories in full; the others need only a prefix of that one.
    both_directions = explode_records(
        {
            "list_id": F.col(buyer_col),
            "buyers": F.col(max_buyers_col),
            "floor": F.col(min_score_col),
        }
        for buyer_col, max_buyers_col, min_score_col in (
            ("buyer", "most_buyers", "lowest"),
            ("deepest.buyer", "deepest.most_buyers", "floor"),
        )
    )
    score = _score(F.lit(1), popularity)
    prefix_requests = materialize(
        lookup(buyer_sources, source_bounds, "source")
        .filter("buyer != deepest.buyer")
        .select("source", "source_buyers", "depth", both_directions)
        .filter(score >= F.col("floor"))
        .groupBy("list_id", "source", "source_buyers")
        .agg(F.max("depth").alias("depth"), F.min("floor").alias("floor"))
    )
    pairs = histories.heads(prefix_requests, "list_id", spread_by="source").select(
        "*", F.inline("entries")
    )
    return pairs.filter(score >= F.col("floor")).select("source", "product", score)


def _build_neighbour_lists(scored_pairs: DataFrame, products: DataFrame) -> PagedLists:
    """Build each source's neighbour list, sorted by descending score."""
    max_scores = scored_pairs.groupBy("source", "product").agg(
        F.max("score").alias("score")
    )
    neighbours = lookup(max_scores, products.drop("source"), "product")
    return PagedLists(
        neighbours.withColumn("entry", _candidate_struct(F.col("score"))), "source"
    )


def _neighbour_candidates(
    buyer_sources: DataFrame,
    neighbour_lists: PagedLists,
    purchased: DataFrame,
    count: int,
) -> DataFrame:
    """Return each buyer's candidates from the neighbour lists of their purchased products.

    Candidates for a long history are first reduced, across many tasks, to the top ``count`` unpurchased products.
    """
    top_neighbours = neighbour_lists.heads(
        buyer_sources.select("buyer", "source", "depth", "floor"),
        "source",
        spread_by="buyer",
    )
    top_neighbours = top_neighbours.withColumn(
        "entries",
        F.filter(
            "entries", lambda candidate: -candidate["minus_score"] >= F.col("floor")
        ),
    )
    is_short_history = F.col("depth") <= SHORT_HISTORY_THRESHOLD + count
    long_history_candidates = (
        top_neighbours.filter(~is_short_history)
        .select("buyer", F.inline("entries"))
        .groupBy("buyer", "product", "product_id")
        .agg((-F.min("minus_score")).alias("score"))
        .join(purchased.filter(~is_short_history), ["buyer", "product"], "anti")
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("buyer").orderBy(F.desc("score"), "product_id")
            ),
        )
        .filter(F.col("rank") <= count)
        .select("buyer", F.array(_candidate_struct(F.col("score"))).alias("entries"))
    )
    candidates = union_by_name(
        [
            top_neighbours.filter(is_short_history).select("buyer", "entries"),
            long_history_candidates,
        ]
    )
    return (
        candidates.repartition("buyer")
        .groupBy("buyer")
        .agg(F.flatten(F.collect_list("entries")).alias("neighbours"))
    )


def recommend(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` unpurchased products per buyer in ``get_first_purchases``; fewer only if none remain.

    ``purchases`` is read three times, so it should be materialized.
    """
    buyer_products = purchases.select(BUYER, "product_id")
    products = materialize(_rank_products(buyer_products))
    histories = _build_purchase_histories(buyer_products, products)
    pages = histories.pages.withColumnRenamed("list_id", "buyer").withColumn(
        "depth", F.col("length") + count
    )
    popularity = F.col("buyers") / max(pages.filter("page = 0").count(), 1)
    purchased = pages.select(
        "*", F.posexplode("entries.product").alias("index", "product")
    ).select(
        "buyer", "depth", "product", (F.col("start") + F.col("index")).alias("place")
    )

    top_ranks = F.lit(list(range(count))).cast("array<bigint>")
    pages = lookup(
        pages, materialize(_find_unpurchased_ranks(purchased, count)), "buyer"
    )
    pages = pages.withColumn("lacks", F.coalesce("lacks", top_ranks))
    best_sellers = materialize(
        _best_seller_candidates(pages, products, popularity, count)
    )
    buyer_sources = materialize(
        lookup(pages, best_sellers, "lacks", "inner")
        .select(
            "buyer",
            "depth",
            "floor",
            F.col("first.buyers").alias("most_buyers"),
            F.inline("entries"),
        )
        .filter("is_source")
        .withColumnsRenamed({"product": "source", "buyers": "source_buyers"})
    )

    scored_pairs = union_by_name(
        [
            _score_repeated_pairs(buyer_sources, products, popularity),
            _score_single_buyer_pairs(histories, buyer_sources, popularity),
        ]
    )
    neighbours = _neighbour_candidates(
        buyer_sources, _build_neighbour_lists(scored_pairs, products), purchased, count
    )
    buyers = pages.filter("page = 0").join(neighbours, "buyer", "left")
    unpurchased = F.filter(
        "neighbours",
        lambda candidate: ~F.array_contains(
            F.col("entries.product"), candidate["product"]
        ),
    )
    candidates = F.sort_array(
        F.concat("best_sellers", F.coalesce(unpurchased, F.array()))
    )
    return (
        lookup(buyers, best_sellers, "lacks", "inner")
        .select(
            BUYER,
            F.posexplode(F.slice(F.array_distinct(candidates["product_id"]), 1, count)),
        )
        .select(
            BUYER,
            (F.col("pos") + 1).alias("recommendation_rank"),
            F.col("col").alias("product_id"),
        )
    )


def train_recommender(
    purchases: DataFrame, cutoff: date = holdout.CUTOFF, count: int = 10
) -> ModelResult:
    """Build recommendations from purchases before the cutoff, and evaluate them on the held-out purchases.

    The hit rate is the fraction of returning buyers with a new product purchase who bought a
    recommended product.
    """
    split = holdout.split_by_time(purchases, "purchased_at", cutoff)
    recommendations = materialize(recommend(split.training, count))
    buyer_hits = (
        split.held_out.join(recommendations, [BUYER, "product_id"], "left")
        .groupBy(BUYER)
        .agg((F.count("recommendation_rank") > 0).cast("int").alias("hit"))
        .join(recommendations.filter("recommendation_rank = 1"), BUYER, "semi")
    )
    return ModelResult(
        recommendations, buyer_hits.agg(F.avg("hit").alias("hit_rate")).first().asDict()
    )
