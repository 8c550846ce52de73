"""Queries that run the corpus operators on a directory of tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    main_text,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
    top_k,
)
from cartlake.sources.files import Location

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>",
}

VOCABULARY_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 16
MIN_QUALITY_SCORE = 0.7
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema. Extra columns are dropped and missing ones are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        (Location(spark, data_dir) / f"{name}.parquet").path
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def with_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on ``labels`` and return each ``document`` struct with its ``score`` and ``is_good``.

    The only metadata feature is the log-scale text size, to avoid favouring any language or source.
    """
    size_class = F.floor(
        F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1.0)
    ).alias("size_class")
    features = documents.select(
        F.struct("*").alias("document"), "doc_id", "text", size_class
    )
    scored = quality.score(
        features, quality.fit(features, labels, metadata=["size_class"])
    )
    score = F.col("quality_score")
    return scored.select(
        "document", score.alias("score"), (score >= MIN_QUALITY_SCORE).alias("is_good")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of its exact phrase matches."""
    return licenses.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        _format_labels(F.col("phrases.label")).alias("base_labels"),
        _format_labels(F.col("labels")).alias("labels"),
        "score",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    articles = main_text.extract_main_text(pages, main_text.fit(pages))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_tokenizer()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles and flag the one to keep in each group."""
    similarity = near_duplicates.Similarity(shingle_words=4, threshold=0.8)
    return near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after adding a 17th."""
    *shards, new_shard = sharding.build_uniform_tree(NUM_SHARDS + 1)
    content = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_expansion = sharding.assign_shard(
        F.col("doc_id"), sharding.add_shards(shards, [new_shard])
    )
    return sharding.assign(manifest, shards).withColumn(
        "grown_shard", shard_after_expansion
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and minimum match distance."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        F.array_join("matches.item_id", ",").alias("items"),
        F.array_min("matches.distance").alias("min_distance"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and return each document's word counts and remaining-text digest."""
    deduplicated = repeated_passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    normalised_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(5) == 0
    )
    return language.detect_language(
        documents, language.fit(documents.filter("NOT held_out"))
    ).select(
        "doc_id",
        "held_out",
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        F.col("language_accepted").alias("accepted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding the labels of one of four folds out of training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold_id(4) == 2
    scored = with_quality(documents, labels.filter(~held_out)).select(
        "document.doc_id", "score", "is_good"
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("is_good").cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th vector, ranked by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_k.search(
        top_k.build_index(vectors), queries, NUM_NEIGHBOURS
    ).withColumnRenamed("id", "vec_id")


ALL = (
    license_scan,
    page_main_text,
    token_digests,
    near_duplicate_groups,
    shard_placement,
    benchmark_contamination,
    repeated_passage_removal,
    language_predictions,
    document_quality,
    nearest_vectors,
)
