"""Test sketch estimates against exact Jaccard similarity, and duplicate groups against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.llm import hyperminhash, near_duplicates
from cartlake.llm.texts import splitmix64
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    apply_random_edits,
    generate_words,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_same_rows, get_executed_plan


def group_by_brute_force(rows: list[tuple[int, str]]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b]):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    ]


def build_sketches(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    hash_sets = [
        np.sort(splitmix64(np.arange(start, start + size))) for start in starts
    ]
    return hyperminhash.compute_sketches(hash_sets), np.full(len(hash_sets), size)


@pytest.mark.parametrize("size", [9, 180, 9000])
def test_pairs_at_threshold_share_lsh_band_and_exceed_estimate_lower_bound(size):
    starts = np.arange(1, 201) * 10**6
    left = build_sketches(starts, size)
    right = build_sketches(starts + size // 9, size)
    estimates = hyperminhash.estimate_jaccard(*left, *right).diagonal()
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.min() > hyperminhash.jaccard_estimate_lower_bound(0.8, size)

    width = hyperminhash.band_width(0.8)
    band_matches = (
        (left[0] == right[0])[:, : 256 // width * width]
        .reshape(200, -1, width)
        .all(axis=2)
    )
    assert band_matches.any(axis=1).all()


def test_jaccard_estimate_corrects_for_random_collisions():
    starts = np.arange(1, 101) * 10**6
    left = build_sketches(starts, 5000)
    right = build_sketches(starts + 500_000, 20_000)
    collision_rate = (left[0][:, None] == right[0]).mean()
    assert abs(hyperminhash.estimate_jaccard(*left, *right).mean()) < collision_rate / 5


@pytest.mark.parametrize("tile_documents", [8, 1024])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, tile_documents):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", tile_documents)
    rng, documents = random.Random(0), []
    for seed, size in enumerate([3, 8, 9, 14, 40, 70, 70, 150]):
        variants = [generate_words(seed, size)]
        for _ in range(30):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(4))
                or ["gone"]
            )
        documents += variants
    rows = list(
        zip(rng.sample(range(-500, 500), len(documents)), map(" ".join, documents))
    )
    assert_same_rows(
        near_duplicates.find_duplicate_groups(table(spark, rows)).collect(),
        group_by_brute_force(rows),
    )


def test_finds_duplicate_pair_when_neither_is_a_bucket_representative(
    spark, monkeypatch
):
    monkeypatch.setattr(hyperminhash, "band_width", lambda threshold: 1)
    shared_prefix = generate_text(0, 100)
    rows = [
        (doc_id, f"{shared_prefix} {generate_text(doc_id, 40 if doc_id < 30 else 5)}")
        for doc_id in range(1, 32)
    ]
    result = near_duplicates.find_duplicate_groups(table(spark, rows))
    assert result.filter("NOT kept").select("doc_id", "component_id").collect() == [
        (31, 30)
    ]


def test_large_exact_and_near_duplicate_groups_avoid_all_pairs_comparison(spark):
    near_duplicate_text = F.concat(F.lit(generate_text(1, 60) + " "), "id")
    text = F.when(F.col("id") % 2 == 0, generate_text(0, 60)).otherwise(
        near_duplicate_text
    )
    groups = near_duplicates.find_duplicate_groups(
        spark.range(20_000).withColumn("text", text), key="id"
    )
    assert dict(groups.groupBy("component_id").count().collect()) == {
        0: 10_000,
        1: 10_000,
    }


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 64)
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda df: tile_row_counts.append(original_tiles(df).count())
        or original_tiles(df),
    )
    # Typical pairs have Jaccard similarity 0.77. Only the last two pages, which have less unique text, reach 0.8.
    rows = [
        (
            doc_id,
            f"{generate_text(0, 104)} {generate_text(doc_id, 15 if doc_id < 1999 else 12)}",
        )
        for doc_id in range(1, 2001)
    ]
    result = near_duplicates.find_duplicate_groups(table(spark, rows))
    assert result.filter("NOT kept").select("doc_id", "component_id").collect() == [
        (2000, 1999)
    ]
    assert max(tile_row_counts) < 42 * len(rows)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    cases = [
        (1, None, 0, 1),
        (2, None, 0, 2),
        (3, " \n", 0, 3),
        (4, "Two  words", 1, 4),
        (4, "Two  words", 1, 4),
        (5, "two\tWORDS", 1, 4),
        (5, "É", 1, 5),
        (6, "é", 1, 6),
        (None, "two words", 1, None),
        (7, "a b c d e f g h", 4, 7),
        (8, "a b c d e f g h i", 5, 7),
        (9, long_text, 199_996, 9),
        (10, f"new {long_text}", 199_997, 9),
    ]
    documents = add_colliding_columns(table(spark, cases))
    expected = [
        (doc_id, size, component_id, doc_id == component_id)
        for doc_id, _, size, component_id in cases
    ]
    assert_same_rows(
        near_duplicates.find_duplicate_groups(documents).collect(), expected
    )

    deduplicated_df = near_duplicates.deduplicate(documents)
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [(n,) for n in (1, 2, 3, 4, 5, 6, None, 7, 9)],
    )
    assert_colliding_columns_preserved(deduplicated_df)


def test_deduplicate_aggregates_only_when_keys_are_duplicated(spark):
    distinct_keys_df = near_duplicates.deduplicate(
        table(spark, [(1, "a"), (2, "a"), (3, "b")])
    )
    assert "Aggregate" not in get_executed_plan(distinct_keys_df)
    assert_same_rows(distinct_keys_df.collect(), [(1, "a"), (3, "b")])

    duplicate_keys_df = table(
        spark,
        [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (3, None), (3, "c"), (None, "a")],
    )
    assert_same_rows(
        near_duplicates.deduplicate(duplicate_keys_df).collect(),
        [(1, "a"), (3, "c"), (None, "a")],
    )
