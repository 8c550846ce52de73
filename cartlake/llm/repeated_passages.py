"""Remove passages that occur earlier in the corpus, using super-k-mer partitioning.

Windows are shuffled once, as packed runs, and compared word for word within each bucket. Duplicates are
combined before the shuffle, and hot minimisers are spread across all partitions to avoid skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm import super_kmers
from cartlake.llm.columns import sanitize_text
from cartlake.llm.texts import (
    WordBatch,
    with_arrow_columns,
    broadcast,
    strings_to_bytes,
    lengths_to_offsets,
    segment_sums,
    bytes_to_strings,
)
from cartlake.operators.frames import named
from cartlake.operators.joins import lookup, shuffle_partitions
from cartlake.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    shuffles_freed,
)

# Approximate sample size for choosing word codes and hot minimisers; at least four per partition.
PLANNING_DOCUMENTS = 10_000
# A minimiser is hot if it would fill more than a quarter of an average partition.
HOT_MINIMISERS_PER_PARTITION = 4
MIN_HOT_MINIMISER_RUNS = 8

WORD_BITS = 32
MAX_DOCUMENT_ID = 2**63 - 1


def _location_columns(key: str, text: str) -> list[Column]:
    """Return the ``document`` ID and ``place``, a hashed base position that distinguishes texts sharing a key."""
    return [
        F.coalesce(named(key).cast("long"), F.lit(MAX_DOCUMENT_ID)).alias("document"),
        F.shiftleft(F.xxhash64(named(text)), WORD_BITS).alias("place"),
    ]


def _build_packer(
    keyed_texts: DataFrame, width: int, partitions: int
) -> super_kmers.Packer:
    sample_fraction = max(PLANNING_DOCUMENTS, 4 * partitions) / max(
        keyed_texts.count(), 1
    )
    counts, totals = materialize_with_metrics(
        keyed_texts.sample(min(sample_fraction, 1.0), seed=0)
        .mapInArrow(
            lambda batches: super_kmers.count_words_and_minimisers(batches, width),
            "word binary, minimiser int, count long",
        )
        .groupBy("word", "minimiser")
        .agg(F.sum("count").alias("count")),
        **{
            name: F.sum(F.when(F.col(name).isNotNull(), F.col("count")))
            for name in ("word", "minimiser")
        },
    )

    def find_heavy_hitters(name: str, k: int) -> DataFrame:
        """Return the values that exceed ``1 / k`` of the total count. There are always fewer than ``k``."""
        return counts.filter(
            F.col(name).isNotNull() & (F.col("count") > (totals[name] or 0) / k)
        )

    top_words = (
        find_heavy_hitters("word", 32 * super_kmers.CODES)
        .orderBy(F.desc("count"), "word")
        .limit(super_kmers.CODES)
    )
    common_words = top_words.toArrow()["word"].combine_chunks().cast(pa.large_binary())
    hot_candidates = find_heavy_hitters(
        "minimiser", HOT_MINIMISERS_PER_PARTITION * partitions
    )
    hot_minimisers = (
        hot_candidates.filter(F.col("count") >= MIN_HOT_MINIMISER_RUNS)
        .toArrow()["minimiser"]
        .to_numpy()
    )
    release(counts)
    return super_kmers.Packer(
        width,
        common_words,
        super_kmers.generate_shortest_codes(len(common_words)),
        hot_minimisers,
    )


def _find_repeats_by_text(keyed_texts: DataFrame, width: int) -> DataFrame:
    """Return the repeated ``passages`` of each text that has any. Passages may overlap."""
    spark = keyed_texts.sparkSession
    partitions = shuffle_partitions(spark)
    packer = broadcast(spark, _build_packer(keyed_texts, width, partitions))
    passages = (
        keyed_texts.mapInArrow(
            lambda batches: packer.value.pack(batches), super_kmers.SCHEMA
        )
        .repartition(partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: super_kmers.find_repeated_passages(batches, width),
            super_kmers.SCHEMA,
        )
    )
    start = F.col("place").bitwiseAND(2**WORD_BITS - 1)
    return (
        passages.select(
            "document",
            (F.col("place") - start).alias("place"),
            F.struct(
                start.alias("start"), (start + F.col("length")).alias("end")
            ).alias("passage"),
        )
        .groupBy("document", "place")
        .agg(F.collect_set("passage").alias("passages"))
    )


def _remove_passages(texts: pa.Array, passages: pa.Array) -> tuple:
    """Remove passages and their trailing whitespace. Return the texts with total and removed word counts."""
    words, (data, offsets) = WordBatch.of(texts), strings_to_bytes(texts)
    word_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(passages).fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(word_offsets + boundary.to_numpy(), minlength=len(words.starts) + 1)
        for boundary in passages.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    ends = np.minimum(
        np.append(words.starts, len(data))[1:], np.repeat(offsets[1:], words.counts)
    )
    coverage_deltas = np.zeros(len(data) + 1, np.int8)
    coverage_deltas[words.starts[is_removed]] += 1
    coverage_deltas[ends[is_removed]] -= 1
    kept_bytes = data[np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0]
    bytes_removed = lengths_to_offsets((ends - words.starts) * is_removed)[words.bounds]
    return (
        bytes_to_strings(kept_bytes, offsets - bytes_removed),
        words.counts,
        segment_sums(is_removed, words.bounds).astype(np.int64),
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate passages, adding or replacing the ``kept_text``, ``n_words`` and ``n_removed`` columns.

    Words are split on ASCII whitespace. A word is removed if it is part of ``window`` consecutive words
    that also occur under a smaller integer ``key``, or earlier in the same text. Windows are compared
    on the original input, and the remaining text preserves its whitespace.

    Null text is treated as empty, and text shorter than the window is unchanged. Null keys sort last.
    Duplicate rows count as one document and get the same result, while different texts that share a
    key are ordered by their hash. Other columns are passed through.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    keyed_texts = documents.select(
        *_location_columns(key, text), sanitize_text(text).alias("text")
    )
    with shuffles_freed(documents.sparkSession):
        passages = materialize(_find_repeats_by_text(keyed_texts, window))
    joined = lookup(
        documents.select(*_location_columns(key, text), F.struct("*").alias("row")),
        passages,
        ["document", "place"],
    )
    joined = joined.withColumn("text", F.col("row")[text])
    deduplicated = with_arrow_columns(
        joined,
        "kept_text string, n_words long, n_removed long",
        _remove_passages,
        sanitize_text("text"),
        F.col("passages"),
    )
    new_columns = ["kept_text", "n_words", "n_removed"]
    return deduplicated.select(
        *[
            F.col("row")[name].alias(name)
            for name in documents.drop(*new_columns).columns
        ],
        *new_columns,
    )
