"""Left joins of batch or streaming facts to a raw dimension, handling key skew on either side."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import shuffle_partitions
from cartlake.scratch import materialize
from cartlake.sources.files import Location

# A table up to this size fits in one task regardless of skew, and Spark broadcasts it by default.
SMALL_TABLE_BYTES = 8 * 1024 * 1024
SMALL_TABLE_MAX_FILES = 32

# Any key outside the top 100 has under 1% of the rows and is left to adaptive query execution (AQE).
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 100
SALTS_PER_PARTITION = 4
SAMPLE_SHARE = 0.001


def _is_small(table: DataFrame) -> bool:
    files = table.inputFiles()
    if not 0 < len(files) <= SMALL_TABLE_MAX_FILES:
        return False
    # A stream's metadata log still lists files that have been superseded and deleted.
    locations = (Location(table.sparkSession, unquote(uri)) for uri in files)
    return sum(file.size() for file in locations if file.exists()) <= SMALL_TABLE_BYTES


def find_hot_keys(table: DataFrame, key: str) -> frozenset:
    """Estimate a table's hot keys, which may include null, from a sample of the key column."""
    if _is_small(table):
        return frozenset()
    counts_df = table.select(key).sample(SAMPLE_SHARE, seed=0).groupBy(key).count()
    hot_keys_df = counts_df.filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_SHARE)
    return frozenset(
        row[key] for row in hot_keys_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    )


def _is_in(key: str, keys: frozenset) -> Column:
    value = F.col(key)
    return F.when(value.isNull(), None in keys).otherwise(
        value.isin(*keys).eqNullSafe(True)
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension table, including duplicates, and the hot keys that would skew a join.

    ``busy`` holds the hot keys of the facts and ``crowded`` those of the dimension. For each hot key, the
    skewed side is salted and the other side is replicated for every salt. Neither set affects the
    result. No join hint is used, so Spark only broadcasts the dimension if it is small enough.
    """

    rows: DataFrame
    key: str
    busy: frozenset = frozenset()
    crowded: frozenset = frozenset()
    salts: int = 0

    @classmethod
    def prepare(cls, rows: DataFrame, key: str, facts: DataFrame) -> Dimension:
        """Detect hot keys and salt the dimension if needed. For a stream, ``facts`` holds the rows received so far."""
        if _is_small(rows):
            return cls(rows, key)
        dim_hot_keys = find_hot_keys(rows, key) - {None}
        fact_hot_keys = find_hot_keys(facts, key) - dim_hot_keys
        if not fact_hot_keys | dim_hot_keys:
            return cls(rows, key)
        dim = cls(
            rows,
            key,
            fact_hot_keys,
            dim_hot_keys,
            SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession),
        )
        # Identical rows can only be spread by a random salt. Materialize them to keep salts stable on task retry.
        salt_hash = F.hash(F.rand(0)) if dim_hot_keys else F.lit(0)
        salted_df = dim._salted(
            rows, salt_hash, scattered=dim_hot_keys, copied=fact_hot_keys
        )
        return replace(dim, rows=materialize(salted_df) if dim_hot_keys else salted_df)

    def kept_partitioned(self) -> Dimension:
        """Cache the dimension partitioned and sorted by join key, so each micro-batch only shuffles the facts.

        Lineage is preserved, so cached blocks are recomputed if an executor is lost.
        """
        partitioned_df = self.rows.repartition(
            shuffle_partitions(self.rows.sparkSession), *self._join_key
        )
        # Unpersist first: an earlier run in this session may have cached the same plan over older files.
        cached_df = (
            partitioned_df.sortWithinPartitions(*self._join_key).unpersist().persist()
        )
        cached_df.count()
        return replace(self, rows=cached_df)

    def attach(
        self, facts: DataFrame, columns: Sequence[str], salt_by: Sequence[str]
    ) -> DataFrame:
        """Left-join dimension columns to the facts, hashing the ``salt_by`` columns to salt hot fact keys."""
        output_cols = [*facts.columns, *columns]
        dim_df = self.rows.select(*self._join_key, *columns)
        if not self.salts:
            return facts.join(dim_df, self.key, "left").select(*output_cols)
        # A hot dimension key always matches on some salt, so its unmatched fact replicas can be dropped.
        return (
            self._salted(
                facts, F.hash(*salt_by), scattered=self.busy, copied=self.crowded
            )
            .join(dim_df.withColumn("_matched", F.lit(True)), self._join_key, "left")
            .filter(F.col("_matched") | ~_is_in(self.key, self.crowded))
            .select(*output_cols)
        )

    @property
    def _join_key(self) -> list[str]:
        return [self.key, "_salt"] if self.salts else [self.key]

    def _salted(
        self, df: DataFrame, salt_hash: Column, scattered: frozenset, copied: frozenset
    ) -> DataFrame:
        first_salt = F.when(
            _is_in(self.key, scattered), F.pmod(salt_hash, F.lit(self.salts))
        ).otherwise(0)
        last_salt = F.when(_is_in(self.key, copied), self.salts - 1).otherwise(
            F.col("_salt")
        )
        return df.withColumn("_salt", first_salt).withColumn(
            "_salt", F.explode(F.sequence("_salt", last_salt))
        )
