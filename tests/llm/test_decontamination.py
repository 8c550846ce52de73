"""Test candidate filtering and bit-parallel verification against dynamic programming edit distance."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import decontamination, queries
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    apply_random_edits,
    generate_words,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_same_rows, fetch_rows

ITEMS_SCHEMA = "item_id long, text string"


def find_closest_match_dp(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = column[-1], 0
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_edit_distance_matches_dp(pattern, text):
    assert decontamination.closest_passage(pattern, text) == find_closest_match_dp(
        pattern, text
    )


@settings(max_examples=500, deadline=None)
@given(
    items=st.lists(st.text("abcdef", min_size=1, max_size=12), min_size=1, max_size=4),
    texts=st.lists(st.text("abcdefg", max_size=30), min_size=1, max_size=4),
    error_rate=st.sampled_from([0, 0.25, 0.5, 0.75]),
    at_once=st.sampled_from([3, decontamination.SCREENED_AT_ONCE]),
)
def test_candidate_filtering_has_no_false_negatives(items, texts, error_rate, at_once):
    closest = [
        [
            (item_id, *find_closest_match_dp(pattern, text))
            for item_id, pattern in enumerate(items)
        ]
        for text in texts
    ]
    expected = [
        [match for match in row if match[1] <= error_rate * len(items[match[0]])]
        for row in closest
    ]
    index = decontamination.PieceIndex(
        list(range(len(items))), pa.array(map(" ".join, items)), error_rate
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontamination, "SCREENED_AT_ONCE", at_once)
        assert (
            list(map(sorted, index.matches(pa.array(map(" ".join, texts))))) == expected
        )


def test_phrase_shared_by_all_items_does_not_trigger_verification(monkeypatch):
    verified_patterns = []
    closest_passage = decontamination.closest_passage

    def closest_passage_spy(pattern, text):
        verified_patterns.append(pattern)
        return closest_passage(pattern, text)

    monkeypatch.setattr(decontamination, "closest_passage", closest_passage_spy)
    items = [f"which of the following {generate_text(seed, 36)}" for seed in range(500)]
    texts = [
        f"{generate_text(seed, 50)} which of the following {generate_text(1000 + seed, 50)}"
        for seed in range(600, 620)
    ]
    item_with_insertions = items[7].replace(" ", " inserted ", 10)
    index = decontamination.PieceIndex(list(range(len(items))), pa.array(items), 0.25)
    assert index.matches(pa.array([*texts, item_with_insertions])) == [[]] * len(
        texts
    ) + [[(7, 10, 50)]]
    assert len(verified_patterns) == 1


@pytest.mark.parametrize("index_bytes", [300, decontamination.INDEX_BYTES])
def test_finds_all_matches_within_max_edit_distance(spark, index_bytes):
    rng = random.Random(0)
    items = [generate_words(item_id, 3 + 3 * item_id, 9) for item_id in range(12)]
    texts = [
        generate_words(n, rng.randrange(9), 9)
        + apply_random_edits(rng, items[n % 12], rng.randrange(9))
        + ["w1"] * (n % 3)
        for n in range(100, 220)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        closest = [
            (item_id, *find_closest_match_dp(pattern, words))
            for item_id, pattern in enumerate(items)
        ]
        expected.append(
            (
                doc_id,
                [match for match in closest if match[1] <= len(items[match[0]]) // 4],
            )
        )
    assert 30 < sum(bool(matches) for _, matches in expected) < 110

    documents = table(spark, list(enumerate(map(" ".join, texts))))
    benchmark = table(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    result = decontamination.find_contamination(
        documents, benchmark, index_bytes=index_bytes
    )
    assert sorted(result.select("doc_id", "matches").collect()) == expected


def test_handles_edge_case_rows(spark):
    # This question is synthetic test data.
    question = "Which river flows through the old town of Zürich?"
    benchmark = table(
        spark,
        [(1, question), (1, question), (2, None), (3, "?!"), (None, "no id at all")],
        ITEMS_SCHEMA,
    )
    cases = [
        (1, None, []),
        (2, "", []),
        (None, "Q: WHICH river\nflows past the “old town” of ZÜRICH", [(1, 1, 10)]),
        (3, "no id at all, no id at all", [(None, 0, 4)]),
        (3, "no id at all, no id at all", [(None, 0, 4)]),
        (4, "Which river flows through", []),
        (5, "the old town of Zürich?", []),
        (6, f"{generate_text(0, 300_000)} {question}", [(1, 0, 300_009)]),
    ]
    documents = add_colliding_columns(table(spark, cases)).coalesce(1)
    result = decontamination.find_contamination(
        documents, add_colliding_columns(benchmark)
    )
    actual = [
        (row.doc_id, list(map(tuple, row.matches)), row.contaminated)
        for row in result.collect()
    ]
    assert_same_rows(
        actual, [(doc_id, matches, bool(matches)) for doc_id, _, matches in cases]
    )

    decontaminated = decontamination.decontaminate(documents, benchmark)
    assert sorted(row.doc_id for row in decontaminated.collect()) == [1, 2, 4, 5]
    assert_colliding_columns_preserved(decontaminated)
    assert decontamination.decontaminate(documents, benchmark.limit(0)).count() == len(
        cases
    )


def test_flags_all_exact_matches_and_few_others_on_sample_data(spark, sample_dir):
    exact_matches = set(
        fetch_rows(
            sample_dir,
            "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
        )
    )
    flagged = (
        queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .select("doc_id")
        .collect()
    )
    assert exact_matches and exact_matches <= set(flagged)
    assert len(flagged) <= 1.1 * len(exact_matches)
