"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve the input columns. Every stage accepts empty input, nulls in any column,
duplicate rows and extra columns; see the underlying operator for how each case is handled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import bpe, decontamination, near_duplicates, repeated_passages
from cartlake.llm.queries import load_tokenizer, read_table, with_quality
from cartlake.scratch import materialize_with_cleanup, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labeled subset of ``docs``."""
    return (
        with_quality(docs, read_table(spark, sf_dir, "labels"))
        .filter("is_good")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return near_duplicates.deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that also occur earlier, and drop documents that lose all their words.

    ``n_chars`` is recomputed for shortened documents. All others, including those without text, are unchanged.
    """
    deduplicated = repeated_passages.remove_repeated_passages(
        docs.select(F.struct("*").alias("document"), "doc_id", "text")
    )
    document = F.col("document")
    text = F.col("kept_text")
    is_unchanged = F.col("n_removed") == 0
    shortened = document.withField("text", text).withField(
        "n_chars", F.length(text).cast("long")
    )
    remaining = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return remaining.select(
        F.when(is_unchanged, document).otherwise(shortened).alias("kept")
    ).select("kept.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Use ``bpe.decode`` to recover the text."""
    return bpe.encode(docs, load_tokenizer()).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and tokenize ``documents``, materializing each stage's output in the shared directory."""
    docs = source = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        if previous_docs is not source:
            release(previous_docs)
    return docs
