"""Test bit-sliced top-k search against brute-force integer dot products."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cartlake.llm import top_k
from cartlake.llm.bit_slices import BitSlicedBlock, pack_bitmaps
from tests.llm.corpus import table, add_colliding_columns
from tests.support import assert_same_rows, get_executed_plan

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("magnitude", [0, 1, 40, 2**28])
@pytest.mark.parametrize(("rows", "attributes"), [(1, 1), (64, 2), (333, 64)])
def test_block_search_returns_top_k_and_breaks_ties_by_row_order(
    magnitude, rows, attributes
):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-magnitude, magnitude + 1, (rows, attributes))
    block = BitSlicedBlock.of(vectors)
    for query in rng.integers(-magnitude, magnitude + 1, (10, attributes)):
        eligible = rng.random(rows) < 0.9
        expected = sorted(
            (-score, row) for row, score in enumerate(vectors @ query) if eligible[row]
        )[:7]
        indices, scores = block.search(query, pack_bitmaps(eligible), 7)
        assert sorted(zip(-scores, indices)) == expected


def test_returns_exact_top_k_across_query_and_index_blocks(spark):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.uniform(-0.03, 0.03) for _ in range(4)])
        for vec_id in range(-100, 200)
    ]
    quantised = {vec_id: np.floor(64 * np.array(vector)) for vec_id, vector in rows}
    expected = []
    for query_id in range(-100, 200, 10):
        ranked = sorted(
            (-int(quantised[query_id] @ quantised[vec_id]), vec_id)
            for vec_id in quantised
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:9], 1)
        ]

    vectors = table(spark, rows, VECTORS_SCHEMA)
    result = top_k.search(
        top_k.build_index(vectors, block_rows=70),
        vectors.filter("vec_id % 10 = 0"),
        9,
        block_rows=8,
    )
    assert_same_rows(result.collect(), expected)
    plan = get_executed_plan(result)
    assert "9, Partial" in plan and "Cartesian" not in plan and "NestedLoop" not in plan
    assert "Join" not in plan and "hashpartitioning(task" not in plan


@pytest.mark.parametrize(
    ("queries", "index_blocks", "copies"),
    [(0, 1, 1), (300, 1, 3), (8000, 50, 4), (8000, 5000, 1), (81_920, 5000, 10)],
)
def test_replicates_index_only_to_limit_tile_size_or_fill_partitions(
    queries, index_blocks, copies
):
    assert (
        top_k._query_block_count(queries, index_blocks, 200, top_k.QUERY_BLOCK_ROWS)
        == copies
    )


def test_skips_blocks_without_valid_vectors(spark):
    vectors = table(
        spark,
        [(0, [1.0]), (1, [0.5]), *((vec_id, None) for vec_id in range(2, 9))],
        VECTORS_SCHEMA,
    )
    result = top_k.search(
        top_k.build_index(vectors, block_rows=1), vectors, 3, block_rows=1
    )
    assert sorted(result.collect()) == [(0, 1, 1, 2048), (1, 1, 0, 2048)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    rows = [(0, [1.0, -0.001]), (1, [0.5])] * 2 + [
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [5.0]),
    ]
    vectors = add_colliding_columns(
        table(spark, rows + list(enumerate(invalid_vectors, 10)), VECTORS_SCHEMA)
    )
    result = top_k.search(
        top_k.build_index(vectors), vectors.filter("vec_id NOT IN (1, 3)"), 4
    )
    assert sorted(result.collect()) == [
        *[(0, 1, 1, 2048), (0, 2, 1, 2048), (0, 3, 2, 0), (0, 4, 3, -64)],
        *[(2, 1, 0, 0), (2, 2, 0, 0), (2, 3, 1, 0), (2, 4, 1, 0)],
    ]
