"""Test repeated passage removal against a brute-force sliding-window scan."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlake.llm import repeated_passages
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    apply_random_edits,
    generate_words,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_same_rows, settings


def deduplicate_by_brute_force(
    rows: list[tuple[int, str]], window: int
) -> dict[int, list[str]]:
    seen, kept_words = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - window + 1):
            if tuple(words[start : start + window]) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(tuple(words[start : start + window]))
        kept_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return kept_words


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3000), (7, 3), (20, 10**9)])
def test_passage_removal_matches_brute_force(spark, monkeypatch, window, vocabulary):
    # A small planning sample leaves most words without a dictionary code, and buckets span the small Arrow batches.
    monkeypatch.setattr(repeated_passages, "PLANNING_DOCUMENTS", 30)
    rng = random.Random(0)
    texts = [generate_words(0, 90, vocabulary)]
    for seed in range(1, 150):
        excerpt = apply_random_edits(
            rng, rng.choice(texts)[rng.randrange(30) :][:70], rng.randrange(3)
        )
        texts.append(
            generate_words(seed, rng.randrange(40), vocabulary)
            + excerpt * rng.choice([0, 1, 1, 2])
        )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = repeated_passages.remove_repeated_passages(
            table(spark, rows), window
        ).collect()
    assert {
        row.doc_id: row.kept_text.split() for row in result
    } == deduplicate_by_brute_force(rows, window)
    assert all(
        row.n_words - row.n_removed == len(row.kept_text.split()) for row in result
    )


def test_phrase_in_every_document_does_not_skew_buckets(spark):
    unique_words = [F.concat(F.lit(f"u{pos}-"), "id") for pos in range(24)]
    text = F.concat_ws(
        " ", *unique_words[:12], F.lit(generate_text(0, 12)), *unique_words[12:]
    )
    documents = (
        spark.range(3000)
        .select("id", F.lit(0).cast("long"), text)
        .toDF("document", "place", "text")
    )
    packer = repeated_passages._build_packer(documents, 20, partitions=50)
    bucket_sizes = Counter(
        b
        for batch in packer.pack(documents.toArrow().to_batches())
        for b in batch["bucket"].to_pylist()
    )
    assert len(packer.crowded_minimisers) > 0
    assert max(bucket_sizes.values()) < bucket_sizes.total() / 50


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 300_000)
    cases = [
        (1, None, "", 0, 0),
        (2, " \n", " \n", 0, 0),
        (3, " a b\tc\n", " a b\tc\n", 3, 0),
        (3, " a b\tc\n", " a b\tc\n", 3, 0),
        (4, "é\n\na  b c d\nA b c", "é\n\nd\nA b c", 8, 3),
        (4, "p q r s t u v w", "p q r s t u v w", 8, 0),
        (5, "a b", "a b", 2, 0),
        (None, "z z z y", "y", 4, 3),
        (6, "z " * 100_000, "z ", 100_000, 99_999),
        (7, long_text, long_text, 300_000, 0),
        (8, f"{long_text} end", "end", 300_001, 300_000),
    ]
    result = repeated_passages.remove_repeated_passages(
        add_colliding_columns(table(spark, cases)), window=3
    )
    assert_same_rows(
        result.select("doc_id", "text", "kept_text", "n_words", "n_removed").collect(),
        cases,
    )
    assert_colliding_columns_preserved(result, "n_words")
