"""Test shard balance and data movement when the hash tree changes."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartlake.llm import queries, sharding
from cartlake.llm.sharding import Shard
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    table,
    add_colliding_columns,
)

NUM_KEYS = 64_000
TREE = sharding.build_uniform_tree(16)


def count_shard_moves(spark, before: list[Shard], after: list[Shard]) -> Counter:
    """Count the reassigned keys for each (old shard, new shard) pair."""
    grouped = spark.range(NUM_KEYS).groupBy(
        *[sharding.assign_shard(F.col("id"), tree) for tree in (before, after)]
    )
    return Counter(
        {
            (old, new): count
            for old, new, count in grouped.count().collect()
            if old != new
        }
    )


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_row_counts_are_proportional_to_shard_weights(spark):
    tree = [Shard(0, "a", "x", 1), Shard(1, "a", "x", 3), Shard(2, "a", "y", 2)]
    tree += [Shard(7, "b", "x", 2), Shard(9, "c", "x", 0)]
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(sharding.assign_shard(F.col("id"), tree))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 8000, 1: 24_000, 2: 16_000, 7: 16_000}, rel=0.04)


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    reweighted_tree = [
        replace(shard, weight=3) if shard.number == 0 else shard
        for shard in reversed(TREE)
    ]
    moves = count_shard_moves(spark, TREE, reweighted_tree)
    assert moves
    assert all(new < (8 if old >= 8 else 4 if old >= 4 else 1) for old, new in moves)


@pytest.mark.parametrize("count", [5, 16])
def test_adding_a_shard_moves_only_its_share_of_keys(spark, count):
    *tree, new_shard = sharding.build_uniform_tree(count + 1)
    moves = count_shard_moves(spark, tree, sharding.add_shards(tree, [new_shard]))
    assert {new for _, new in moves} == {count}
    assert moves.total() == pytest.approx(NUM_KEYS / (count + 1), rel=0.05)


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(
    spark, tmp_path
):
    rows = [(None, "a"), (None, None), (1, ""), (2, "x" * 10**6), *[(3, "same")] * 200]
    rows += [(doc_id, "b") for doc_id in range(4, 99)]
    documents = add_colliding_columns(table(spark, rows))
    assigned_df = sharding.assign(documents, TREE)
    assert_colliding_columns_preserved(assigned_df, "shard", "slot")

    sharding.write_shards(documents.repartition(7), TREE, str(tmp_path / "shards"))
    assigned_rows, written_rows = (
        sorted(df.select("shard", "slot", "doc_id").collect())
        for df in (assigned_df, spark.read.parquet(str(tmp_path / "shards")))
    )
    assert assigned_rows == written_rows and len(assigned_rows) == len(rows)
    assert_contiguous_slots(assigned_rows)


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "x", -1)], [Shard(0, "a", "x"), Shard(0, "a", "y")]]
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        sharding.assign_shard(F.lit(1), tree)


def test_distributes_sample_across_sixteen_shards(spark, sample_dir):
    result = queries.shard_placement(spark, sample_dir).collect()
    assert {row.shard for row in result} == set(range(16))
    assert {row.grown_shard for row in result if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(result)
