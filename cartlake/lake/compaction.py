"""Compact the small files produced by frequent appends into fewer, larger files.

Compacted files are written alongside the table and verified. A manifest then directs batch readers to them
in place of all appends up to a high-water mark, so the manifest does not grow with the number of files.
The small files are retained for downstream streams and listed by ``LakeTable.superseded``. Appends
can therefore run concurrently, and an interrupted compaction leaves the table unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartlake.lake.layout import APPEND_COLUMN, LAST_APPEND, LakeTable
from cartlake.operators.frames import union_by_name
from cartlake.sources.files import COMPACT_PARQUET_OPTIONS

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Manifest label of the single compacted part whose files are still undersized. All other parts are sealed.
OPEN_PART = "open"


@dataclass(frozen=True)
class CompactionResult:
    """Number of data files visible to batch readers before and after compaction."""

    files_before: int
    files_after: int


def fingerprint(rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum sensitive to duplicates and null positions."""
    row_hash = F.xxhash64(*rows.columns, *[F.isnull(name) for name in rows.columns])
    return rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first()


def _list_scanned_files(table: LakeTable, scan: DataFrame) -> DataFrame:
    """Return one row per file that contributes rows to ``scan``, without reading any data columns."""
    return scan.select(
        "_metadata.file_path",
        "_metadata.file_size",
        APPEND_COLUMN,
        *table.month_columns,
    ).distinct()


class _CompactionPlan:
    """The input files of one rewrite: new appends, the open part, and any sealed parts in ``reopened_parts``."""

    def __init__(
        self, table: LakeTable, target_bytes: int, reopened_parts: Collection[str] = ()
    ):
        self.table = table
        self.target_bytes = target_bytes
        self.base = table.compactions.latest()
        parts = self.base.parts
        self.sealed = {
            label: part
            for label, part in parts.items()
            if label != OPEN_PART and part not in reopened_parts
        }
        self.sealed_files = self.base.notes.get("sealed_files", 0)
        if unsealed_parts := [
            parts[label] for label in parts.keys() - self.sealed.keys() - {OPEN_PART}
        ]:
            self.sealed_files -= _list_scanned_files(
                table, table.compacted(unsealed_parts)
            ).count()

        scans = [table.appended_after(self.base)]
        if parts_to_merge := [
            part for label, part in parts.items() if label not in self.sealed
        ]:
            scans.append(table.compacted(parts_to_merge))
        self.rows = union_by_name(
            scan.select(*table.schema.names, *table.month_columns) for scan in scans
        )
        input_files = union_by_name(_list_scanned_files(table, scan) for scan in scans)
        self.files, self.size, self.last_append, self.months = input_files.agg(
            F.count("*"),
            F.sum("file_size"),
            F.max(APPEND_COLUMN),
            F.count_distinct(F.struct(F.lit(0), *table.month_columns)),
        ).first()
        self.tasks = math.ceil((self.size or 0) / target_bytes)

    def commit(self, rows: DataFrame) -> int:
        """Write and verify ``rows``, commit them in place of the input files, and return the output file count."""
        table = self.table
        time_column = self.table.by_month_of
        part = f"run={table.compactions.new_part()}"
        repartitioned = (
            rows.repartitionByRange(self.tasks, time_column)
            if time_column
            else rows.coalesce(self.tasks)
        )
        writer = repartitioned.write.options(**COMPACT_PARQUET_OPTIONS)
        writer.partitionBy(*table.month_columns).parquet(
            table.compactions.path_of(part)
        )
        rewritten = table.compacted([part])
        if fingerprint(rewritten.select(*rows.columns)) != fingerprint(rows):
            raise RuntimeError(
                f"The compacted rows of {table.name} differ; the table is unchanged."
            )

        files_written = _list_scanned_files(table, rewritten).count()
        should_seal = 0 < files_written * self.target_bytes <= 2 * self.size
        metadata = {
            LAST_APPEND: self.last_append or self.base.notes.get(LAST_APPEND, 0),
            "sealed_files": self.sealed_files + files_written * should_seal,
        }
        table.compactions.commit(
            self.base,
            {**self.sealed, part if should_seal else OPEN_PART: part},
            **metadata,
        )
        return files_written


def compact(
    table: LakeTable, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact the files appended since the last compaction, if doing so reduces the file count.

    The previous compaction's output is included as long as its files average less than half the target size.
    """
    if not table.exists():
        return CompactionResult(0, 0)
    plan = _CompactionPlan(table, target_bytes)
    should_compact = (
        plan.last_append is not None and plan.tasks + plan.months - 1 < plan.files
    )
    file_count = plan.commit(plan.rows) if should_compact else plan.files
    return CompactionResult(
        plan.sealed_files + plan.files, plan.sealed_files + file_count
    )


def rewrite_table(
    table: LakeTable,
    parts: Collection[str],
    filter_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Compact the table, including the given compacted ``parts``, and write only what ``filter_rows`` returns."""
    plan = _CompactionPlan(table, TARGET_FILE_BYTES, parts)
    plan.commit(filter_rows(plan.rows))
