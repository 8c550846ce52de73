"""Streaming upsert sink that maintains one current row per key in plain Parquet."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.operators.frames import empty_frame
from cartlake.sources.snapshots import VersionedFolder

MERGE_FAN_IN = 8

# Lookups read whole Parquet pages and push down at most MAX_PUSHDOWN_RANGES sort key values or ranges.
PAGE_ROWS = 256
MAX_PUSHDOWN_RANGES = 512
# For longer IN lists, Parquet prunes pages using only the list's minimum and maximum.
MAX_PUSHDOWN_IN_VALUES = 8


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a Parquet pushdown predicate for sorted, disjoint ranges, structured as a binary search."""
    if len(ranges) <= 1:
        return next(
            (f"_place >= {low}L AND _place <= {high}L" for low, high in ranges), "false"
        )
    if len(ranges) <= MAX_PUSHDOWN_IN_VALUES and all(
        low == high for low, high in ranges
    ):
        return f"_place IN ({', '.join(f'{low}L' for low, _ in ranges)})"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return f"(_place < {upper[0][0]}L AND ({_build_range_predicate(lower)})) OR (_place > {lower[-1][1]}L AND ({_build_range_predicate(upper)}))"


class KeyedTable(VersionedFolder):
    """A merge-on-read table: each batch writes only changed rows, and readers take the latest row per key.

    Every eight folders of similar age are compacted into one, so each row is rewritten a logarithmic
    number of times and readers scan only a few versions of any key.

    Tables that support lookups specify ``place``, a numeric sort key derived from the primary key. Each
    folder is sorted by it, so Parquet statistics prune a lookup to a single page per sort key value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        place: Column | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self.place = place
        self._stored_schema = (
            f"{schema}, _batch bigint, _deleted boolean, _place bigint"
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return self.latest().notes.get("batch_id", -1) >= batch_id

    def upsert(
        self,
        changes_df: DataFrame,
        batch_id: int,
        delete: Column | None = None,
        **metadata: Any,
    ) -> None:
        """Upsert rows with unique keys, deleting the keys of rows where ``delete`` is true.

        Batches that are already committed are skipped, so retries after a stream failure are idempotent.
        """
        if self.has_batch(batch_id):
            return
        snapshot = self.latest()
        versioned_df = changes_df.select(
            *self.columns,
            F.lit(batch_id).cast("long").alias("_batch"),
            (F.lit(False) if delete is None else delete.eqNullSafe(True)).alias(
                "_deleted"
            ),
        )
        parts = [*snapshot.parts.values(), self._write(versioned_df)]
        compaction_counter = snapshot.version + 1
        while compaction_counter % MERGE_FAN_IN == 0:
            older_parts = parts[:-MERGE_FAN_IN]
            recent_parts = parts[-MERGE_FAN_IN:]
            compacted_df = self._newest(self._versions_in(recent_parts))
            parts = [
                *older_parts,
                self._write(
                    compacted_df if older_parts else compacted_df.filter("NOT _deleted")
                ),
            ]
            compaction_counter //= MERGE_FAN_IN
        self.commit(
            snapshot, {part: part for part in parts}, batch_id=batch_id, **metadata
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        parts = self.latest().parts.values()
        versions_df = self._versions_in(parts)
        return self._live(self._newest(versions_df) if len(parts) > 1 else versions_df)

    def between(self, ranges_df: DataFrame, before_batch: int) -> DataFrame:
        """Return the latest rows written before ``before_batch`` whose sort key falls in ``ranges_df``.

        Ranges must be disjoint, inclusive (low, high) pairs. If there are more than ``MAX_PUSHDOWN_RANGES``,
        rows in the gaps between them are also returned.
        """
        versions_df = self._versions_near(ranges_df).filter(
            F.col("_batch") < before_batch
        )
        return self._live(self._newest(versions_df))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose first key column matches a value in ``keys_df``.

        The sort key (``place``) must be derived from that column alone.
        """
        keys_df = keys_df.select(self.key[0]).dropna()
        versions_df = self._versions_near(
            keys_df.select(self.place, self.place).distinct()
        )
        return self._live(self._newest(versions_df.join(keys_df, self.key[0], "semi")))

    def _versions_near(self, ranges_df: DataFrame) -> DataFrame:
        """Read all row versions in the ranges, or in their bounding range if there are too many to push down."""
        parts = self.latest().parts.values()
        if not parts:
            return self._versions_in(parts)
        ranges_df = ranges_df.toDF("low", "high")
        pushdown_ranges = ranges_df.take(MAX_PUSHDOWN_RANGES + 1)
        if len(pushdown_ranges) > MAX_PUSHDOWN_RANGES:
            pushdown_ranges = ranges_df.agg(F.min("low"), F.max("high")).collect()
        return self._versions_in(parts).filter(
            _build_range_predicate(sorted(pushdown_ranges))
        )

    def _write(self, df: DataFrame) -> str:
        part, writer = self.new_part(), df.write
        if self.place is not None:
            partitioned_df = df.withColumn("_place", self.place).repartitionByRange(
                "_place", *self.key
            )
            writer = partitioned_df.sortWithinPartitions("_place").write.option(
                "parquet.page.row.count.limit", PAGE_ROWS
            )
        writer.parquet(self.path_of(part))
        return part

    def _versions_in(self, parts: Iterable[str]) -> DataFrame:
        paths = [self.path_of(part) for part in parts]
        if not paths:
            return empty_frame(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_batch"))
        )
        return (
            versions_df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        )

    def _live(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.filter("NOT _deleted").select(*self.columns)
