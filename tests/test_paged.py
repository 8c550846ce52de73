"""Tests for storing and reading paginated sorted lists."""

from __future__ import annotations

from cartlake.operators.paged import PagedLists


def test_lists_are_paginated_and_read_to_requested_depth(spark):
    rows = [("long", entry) for entry in (5, 1, 7, 3, 2, 6, 4)] + [
        ("full", entry) for entry in (9, 0, 8)
    ]
    paged_lists = PagedLists(
        spark.createDataFrame(rows, ["name", "entry"]), "name", page_entries=3
    )
    assert sorted(
        paged_lists.pages.select(
            "name", "start", "length", "first", "entries"
        ).collect()
    ) == [
        ("full", 0, 3, 0, [0, 8, 9]),
        ("long", 0, 7, 1, [1, 2, 3]),
        ("long", 3, 7, 1, [4, 5, 6]),
        ("long", 6, 7, 1, [7]),
    ]
    id_name_pairs = set(paged_lists.pages.select("list_id", "name").collect())
    assert len(id_name_pairs) == len(dict(id_name_pairs)) == 2

    requests_df = spark.createDataFrame(
        [("long", 4), ("long", 99), ("full", 2), ("missing", 5)], ["name", "depth"]
    )
    assert sorted(
        paged_lists.heads(requests_df, "name", spread_by="depth").collect()
    ) == [
        ("full", 2, [0, 8]),
        ("long", 4, [1, 2, 3]),
        ("long", 4, [4]),
        ("long", 99, [1, 2, 3]),
        ("long", 99, [4, 5, 6]),
        ("long", 99, [7]),
    ]
