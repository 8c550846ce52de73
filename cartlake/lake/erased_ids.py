"""Suppression list of erased customer and order ids that the lake must no longer store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.frames import union_by_name
from cartlake.sources.snapshots import SnapshotTable

ID_COLUMNS = ("customer_id", "order_id")

# Maximum number of ids to broadcast. Above this, a fixed-size Bloom filter is broadcast instead.
BROADCAST_IDS = 500_000
FILTER_WORDS = 1 << 19


def _bloom_filter_position(name: str) -> tuple[Column, Column]:
    """Return the index of an id's 64-bit Bloom filter word and a mask of the three bits it sets."""
    digest = F.xxhash64(name)
    a, b, c = (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(digest, F.lit(seed)))
        for seed in range(3)
    )
    return F.pmod(digest, F.lit(FILTER_WORDS)), a.bitwiseOR(b).bitwiseOR(c)


def _flag_possibly_erased(rows: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """Add ``is_erased`` using a Bloom filter of ``ids``, without shuffling ``rows``.

    False positives are possible; false negatives are not.
    """
    joined, is_erased, (word_index, mask) = (
        rows,
        F.lit(False),
        _bloom_filter_position("id"),
    )
    for name, erased_ids in ids.items():
        bloom_filter = erased_ids.groupBy(word_index.alias(f"_word_{name}")).agg(
            F.bit_or(mask).alias(f"_bits_{name}")
        )
        probe_index, probe_mask = _bloom_filter_position(name)
        joined = joined.join(
            F.broadcast(bloom_filter), probe_index == F.col(f"_word_{name}"), "left"
        )
        is_erased |= (
            F.col(f"_bits_{name}").bitwiseAND(probe_mask).eqNullSafe(probe_mask)
        )
    return joined.select(*rows.columns, is_erased.alias("is_erased"))


def _matched(rows: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """Add ``is_erased`` by exact match against ``ids``, which maps column names to erased ids."""
    joined, is_erased = rows, F.lit(False)
    for name, erased_ids in ids.items():
        join_key = f"_erased_{name}"
        joined = joined.join(
            erased_ids.select(F.col("id").alias(join_key)),
            F.col(name) == F.col(join_key),
            "left",
        )
        is_erased |= F.col(join_key).isNotNull()
    return joined.select(*rows.columns, is_erased.alias("is_erased"))


class ErasedIds:
    """A table of distinct erased (``id``, ``id_column``) pairs. No other buyer data is stored."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def exists(self) -> bool:
        return bool(self.table.latest().version)

    def add(self, *lists: DataFrame) -> None:
        """Record ids atomically. Each DataFrame has a single column, whose name is stored as ``id_column``."""
        ids = [
            rows.dropna().toDF("id").withColumn("id_column", F.lit(rows.columns[0]))
            for rows in lists
        ]
        existing_ids = [self.table.read()] if self.exists() else []
        self.table.replace(union_by_name([*existing_ids, *ids]).distinct())

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add ``is_erased``, which is true for rows containing an erased id. Nulls never match.

        For batch input, only candidate matches are shuffled, regardless of the number of ids.
        """
        erased_ids = self.table.read()
        ids = {
            name: erased_ids.filter(F.col("id_column") == name)
            for name in ID_COLUMNS
            if name in rows.columns
        }
        if rows.isStreaming:
            return _matched(rows, ids)
        if erased_ids.count() <= BROADCAST_IDS:
            return _matched(
                rows,
                {name: F.broadcast(column_ids) for name, column_ids in ids.items()},
            )
        flagged = _flag_possibly_erased(rows, ids)
        candidates = flagged.filter("is_erased").drop("is_erased")
        return union_by_name(
            [flagged.filter("NOT is_erased"), _matched(candidates, ids)]
        )

    def without(self, rows: DataFrame) -> DataFrame:
        """Filter out batch or streaming rows that contain an id recorded as of this call."""
        return (
            self.marked(rows).filter("NOT is_erased").drop("is_erased")
            if self.exists()
            else rows
        )
