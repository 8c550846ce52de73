"""Test the factorisation machine against its pairwise definition and check its held-out accuracy."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.llm import quality, queries
from cartlake.llm.quality_features import SparseRows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_same_rows, fetch_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.3, (4, 6))
    values = rng.random(6)
    pairwise_sum = sum(
        parameters[1:, i] @ parameters[1:, j] * values[i] * values[j]
        for i, j in combinations(range(6), 2)
    )
    logits = np.array([0.5, 0.5 + parameters[0] @ values + pairwise_sum])
    rows = SparseRows(np.arange(6), values, np.array([0, 0, 6]))
    assert quality.FactorisationMachine(0.5, parameters).scores(rows) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_learns_interaction_between_words_and_metadata(spark):
    # The label is the XOR of word and site, which no linear model can express.
    rows = [
        (n, ("cheap", "price")[n % 2], ("shop", "blog")[n // 2 % 2], n % 2 ^ n // 2 % 2)
        for n in range(400)
    ]
    documents = table(spark, rows, "doc_id long, text string, site string, quality int")
    scored_df = quality.score(
        documents,
        quality.fit(documents, documents, metadata=["site"], max_documents=200),
    )
    assert all(
        abs(row.quality_score - row.quality) < 0.2 for row in scored_df.collect()
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = dict(fetch_rows(sample_dir, "SELECT doc_id, quality FROM labels"))
    result = queries.document_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    assert all(row.predicted == (row.score >= 0.7) for row in result)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in result
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    flipped_labels = [
        (row.doc_id, true_labels[row.doc_id] ^ row.held_out)
        for row in result
        if row.doc_id in true_labels
    ]
    table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents = queries.read_table(spark, sample_dir, "documents")
    masked_df = documents.withColumns({"lang": F.lit("xx"), "source": F.lit("other")})
    masked_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.document_quality(spark, str(tmp_path)).collect(), result)


def test_handles_edge_case_rows(spark):
    # The low-quality text is synthetic.
    labelled = [
        (n, generate_text(n, 30 + n, 500) if n % 2 else "BUY!!! " * (30 + n))
        for n in range(60)
    ]
    edge_cases = [
        (70, None),
        (71, ""),
        (None, generate_text(1, 300_000, 500)),
        (72, "BUY!!! " * 300_000),
        labelled[1],
    ]
    labels = [
        *((n, n % 2) for n in range(60)),
        (70, 0),
        (70, 1),
        (71, None),
        (72, 5),
        (None, 1),
        (999, 0),
    ]
    documents = add_colliding_columns(table(spark, labelled + edge_cases))
    result = quality.score(
        documents,
        quality.fit(
            documents, add_colliding_columns(table(spark, labels, LABELS_SCHEMA))
        ),
    )
    scores = result.select("doc_id", "quality_score").collect()
    scores_by_id = dict(scores)
    assert len(scores) == 65 and len(set(scores)) == 64
    assert 0 <= scores_by_id[70] == scores_by_id[71] <= 1
    assert (
        scores_by_id[72] < 0.3
        and scores_by_id[1] > 0.7
        and 0 <= scores_by_id[None] <= 1
    )
    assert_colliding_columns_preserved(result, "quality_score")


def test_defaults_to_high_quality_without_training_labels(spark):
    documents = table(spark, [(1, "anything")])
    assert (
        quality.score(
            documents, quality.fit(documents, table(spark, [], LABELS_SCHEMA))
        )
        .first()
        .quality_score
        > 0.9
    )
