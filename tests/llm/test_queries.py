"""Test the corpus queries against their reference SQL and on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cartlake.llm import queries, sql
from cartlake.llm.__main__ import main
from tests.llm.corpus import table
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passage_removal: sql.REPEATED_PASSAGE_REMOVAL,
    queries.nearest_vectors: sql.NEAREST_VECTORS,
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in queries.SCHEMAS.items():
        table(spark, [], schema).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), REFERENCE_SQL[query], sample_dir)


@pytest.mark.parametrize("query", [*queries.ALL, corpus_pipeline.run])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_saves_query_result(spark, sample_dir, tmp_path):
    main(
        [
            "page_main_text",
            "--sources",
            sample_dir,
            "--save",
            str(tmp_path / "articles"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "articles"))
    assert saved_df.count() == queries.read_table(spark, sample_dir, "pages").count()
