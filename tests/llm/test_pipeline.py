"""Test the five pipeline stages on a synthetic corpus with one injected case per stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cartlake.llm import bpe, queries
from cartlake.scratch import materialize
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    table,
    add_colliding_columns,
)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 100 + doc_id, 5000) for doc_id in range(30)}
LOW_QUALITY_DOCS = {doc_id: "BUY!!! " * doc_id for doc_id in range(30, 50)}
QUESTION = generate_text(90, 24, 5000)
OPENING = generate_text(91, 90, 5000)
INJECTED_DOCS = {
    50: CLEAN_DOCS[0],
    51: f"{CLEAN_DOCS[1]} more",
    52: f"{OPENING}\n{' '.join(CLEAN_DOCS[2].split()[:55])}",
    53: " ".join(CLEAN_DOCS[29].split()[:80]),
    54: f"{generate_text(92, 90, 5000)} {QUESTION.replace(' ', ' changed ', 2)}",
}


def documents(spark, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    return table(spark, rows, queries.SCHEMAS["documents"])


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in range(5, 45)]
    documents(
        spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ).write.parquet(str(data_dir / "documents.parquet"))
    for name, rows in {"labels": labels, "benchmark": [(0, QUESTION)]}.items():
        table(spark, rows, queries.SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_removes_injected_cases_and_round_trips_clean_documents(spark, corpus_dir):
    decoded = bpe.decode(
        corpus_pipeline.run(spark, corpus_dir), queries.load_tokenizer()
    ).collect()
    assert {row.doc_id: row.decoded_text for row in decoded} == CLEAN_DOCS | {
        52: f"{OPENING}\n"
    }
    assert all(
        (row.source, row.n_chars) == ("web", len(row.decoded_text)) for row in decoded
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, corpus_dir, name, stage
):
    edge_cases = [
        (None, generate_text(93, 99, 5000)),
        (60, None),
        (61, ""),
        (5, CLEAN_DOCS[5]),
        (62, generate_text(94, 100_000)),
    ]
    input_df = add_colliding_columns(
        documents(spark, [*(CLEAN_DOCS | LOW_QUALITY_DOCS).items(), *edge_cases])
    )
    output_df = materialize(stage(spark, input_df, corpus_dir))
    assert {row.doc_id for row in output_df.select("doc_id").collect()} >= {
        None,
        *CLEAN_DOCS,
    }
    assert output_df.dtypes == input_df.dtypes or stage is corpus_pipeline.tokenize
    assert_colliding_columns_preserved(output_df, "token_ids", "n_tokens")
