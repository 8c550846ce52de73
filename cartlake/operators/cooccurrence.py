"""Exact search for items that co-occur in at least two baskets, without a full self-join.

Both public functions expect distinct (``basket``, ``item``) rows and scan their input several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import lookup, shuffle_partitions
from cartlake.scratch import materialize

TILE_ITEMS = 512


def _count_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(count_col))


def _self_join_in_tiles(df: DataFrame, tile_size: int) -> DataFrame:
    """Return the item pairs (``a``, ``b``) in each basket, splitting large baskets into tiles across tasks."""
    item_struct = F.struct(*[name for name in df.columns if name != "basket"])
    sized_df = lookup(
        df, _count_by_key(df, "basket", "size").filter("size > 1"), "basket", "inner"
    )
    num_blocks = F.ceil(F.col("size") / tile_size)
    item_block = F.pmod(F.xxhash64("item"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    tile_keys = ["basket", "block_a", "block_b"]
    left_df = sized_df.select("basket", item_block, all_blocks, item_struct).toDF(
        *tile_keys, "a"
    )
    right_df = sized_df.select("basket", all_blocks, item_block, item_struct).toDF(
        *tile_keys, "b"
    )
    # An explicit partition count stops AQE from coalescing tiles, which have small inputs but large outputs.
    num_partitions = shuffle_partitions(df.sparkSession)
    return (
        left_df.repartition(num_partitions, *tile_keys)
        .join(right_df, tile_keys)
        .filter("a.item < b.item")
    )


def find_repeated_pairs(
    basket_items_df: DataFrame, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with co-occurrence count ``together`` >= 2, and each item's basket count.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). The smaller of two shared baskets
    cannot be either item's largest, so each item's largest basket is excluded from candidate generation.
    This misses at most one shared basket, which is looked up afterwards. The largest basket overall
    produces no candidates, and the second largest produces no false positives.
    """
    item_stats_df = (
        lookup(
            basket_items_df, _count_by_key(basket_items_df, "basket", "size"), "basket"
        )
        .groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket")).alias("largest"),
        )
        .filter("baskets > 1")
    )
    prefixes_df = materialize(
        lookup(basket_items_df, item_stats_df, "item", "inner").filter(
            "basket != largest.basket"
        )
    )

    # Of the two items' largest baskets, only the smaller can contain both items.
    a, b = F.col("a"), F.col("b")
    candidates = _self_join_in_tiles(prefixes_df, tile_size).groupBy(
        a["item"].alias("item_a"),
        b["item"].alias("item_b"),
        a["baskets"].alias("baskets_a"),
        b["baskets"].alias("baskets_b"),
        F.least(a["largest"], b["largest"])["basket"].alias("basket"),
        F.when(a["largest"] < b["largest"], b["item"])
        .otherwise(a["item"])
        .alias("item"),
    )
    cooccurrence_count = F.col("count") + F.col("hidden").isNotNull().cast("int")
    return (
        lookup(
            candidates.count(),
            basket_items_df.withColumn("hidden", F.lit(True)),
            ["basket", "item"],
        )
        .select(
            "item_a",
            "item_b",
            cooccurrence_count.alias("together"),
            "baskets_a",
            "baskets_b",
        )
        .filter("together > 1")
    )


def _find_two_hop_paths(
    edges_df: DataFrame,
    end_col: str,
    middle_col: str,
    is_source: Column,
    tile_size: int,
) -> DataFrame:
    """Return two-hop paths from a ``source`` through a ``middle`` node to a ``target`` with a lower (degree, id).

    The targets of a high-degree middle node are split into blocks across tasks.
    """
    endpoint = F.struct(
        F.col(f"{end_col}_degree").alias("degree"), F.col(end_col).alias("id")
    )
    num_blocks = F.ceil(F.col(f"{middle_col}_degree") / tile_size)
    tile_keys = [middle_col, "block"]
    sources_df = edges_df.filter(is_source).select(
        middle_col, F.explode(F.sequence(F.lit(0), num_blocks - 1)), endpoint
    )
    targets_df = edges_df.select(
        middle_col, F.pmod(F.xxhash64(end_col), num_blocks), endpoint
    )
    return (
        sources_df.toDF(*tile_keys, "source")
        .repartition(shuffle_partitions(edges_df.sparkSession), *tile_keys)
        .join(targets_df.toDF(*tile_keys, "target"), tile_keys)
        .filter("target < source")
        .select("source.id", "target.id", middle_col)
        .toDF("source", "target", "middle")
    )


def find_spanning_edges(
    basket_items_df: DataFrame, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return a subset of the repeated pairs, as ``source`` and ``target``, that preserves connectivity.

    Two items sharing two baskets form a 4-cycle. Each cycle is found from its highest-degree node
    by following two-hop paths to lower-degree nodes (Chiba and Nishizeki, 1985), so a very large
    basket or popular item is never the middle of a path between its low-degree neighbors. When two
    baskets overlap, their common items are connected as a star rather than pairwise.
    """
    edges_df = basket_items_df
    for node_col in ("basket", "item"):
        degrees_df = _count_by_key(
            basket_items_df, node_col, f"{node_col}_degree"
        ).filter(f"{node_col}_degree > 1")
        edges_df = lookup(edges_df, degrees_df, node_col, "inner")
    edges_df = materialize(edges_df)

    endpoints = ["source", "target"]
    is_item_source = F.col("item_degree") >= F.col("basket_degree")
    pairs_df = (
        _find_two_hop_paths(edges_df, "item", "basket", is_item_source, tile_size)
        .groupBy(*endpoints)
        .count()
        .filter("count > 1")
    )
    overlaps_df = materialize(
        _find_two_hop_paths(edges_df, "basket", "item", ~is_item_source, tile_size)
    )
    hubs_df = overlaps_df.groupBy(*endpoints).agg(
        F.min("middle").alias("hub"), F.count("*").alias("common")
    )
    star_edges_df = lookup(
        overlaps_df, hubs_df.filter("common > 1"), endpoints, "inner"
    ).filter("hub != middle")
    return pairs_df.select(*endpoints).union(star_edges_df.select("hub", "middle"))
