"""Read source tables from CSV files with per-file headers and mixed LF and CRLF line endings.

Spark's CSV reader assumes one header and one line ending for all files, and merges records where they
differ. This module reads the files as text instead, and each task parses its lines using their file's
header. Malformed quoting raises an error.

Large files are split across tasks unless they contain a multiline field. Such a file is shuffled to a
single task, since record boundaries cannot be found from the middle of it. An initial scan collects the
headers and lets tables without multiline fields skip the shuffle. Streaming reads inspect each new file
as it is read.
"""

from __future__ import annotations

import csv
import io
import sys
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, groupby

import pandas as pd
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cartlake.contracts import Contract
from cartlake.functions import delimited
from cartlake.operators.joins import shuffle_partitions
from cartlake.sources.files import Location

BYTE_ORDER_MARK = "﻿"
RECORDS_PER_BATCH = 10_000
# Approximate block size used to distribute a file across tasks in streaming reads.
BLOCK_BYTES = 4 << 20


def _read_lines(
    reader: DataFrameReader | DataStreamReader, table: Location
) -> DataFrame:
    """Read text lines with their ``file`` path, file size, and the byte offset of their input ``split``."""
    file = F.col("_metadata.file_path")
    split = F.col("_metadata.file_block_start")
    lines = reader.text(table.path_for(reader), lineSep="\n")
    return lines.select(
        file.alias("file"), split.alias("split"), "_metadata.file_size", "value"
    )


def _inspect_headers_and_quotes(lines: DataFrame) -> tuple[dict[str, list[str]], bool]:
    """Return the header of each non-empty file, and whether any line has unbalanced quotes."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    first_line = F.min_by(line, F.struct("split", "number"))
    file_stats = (
        lines.withColumn("number", F.monotonically_increasing_id())
        .where(~line.isin("", "\r", BYTE_ORDER_MARK, f"{BYTE_ORDER_MARK}\r"))
        .groupBy("file")
        .agg(
            delimited.fields(delimited.records(F.concat(first_line, F.lit("\n")))[0]),
            F.max(quote_count % 2),
        )
        .collect()
    )
    return {file: header for file, header, _ in sorted(file_stats)}, any(
        unbalanced for *_, unbalanced in file_stats
    )


def _split_lines_with_headers(lines: DataFrame) -> DataFrame:
    """Group lines into chunks for ``_parse_csv_chunks``, starting every split with its file's header.

    A stream cannot inspect a file before reading it, so the reading tasks emit control rows to every block
    of the file: the first task emits the header, and any task that finds unbalanced quotes emits a null.
    Blocks that receive only the header are parsed independently. Blocks that receive a null are shuffled
    to a single task.
    """
    block_bytes, num_partitions = BLOCK_BYTES, shuffle_partitions(lines.sparkSession)
    control_origin = -1

    def chunk_split(
        file: str, split: int, file_size: int, split_lines: Iterator[str]
    ) -> Iterator[list[tuple]]:
        offset, header, has_unbalanced_quotes, num_blocks = (
            split,
            None,
            False,
            file_size // block_bytes + 1,
        )

        def assign_chunk(line: str) -> int:
            nonlocal offset
            start, offset = offset, offset + len(line) + 1
            return start // block_bytes

        for chunk_index, group in groupby(split_lines, key=assign_chunk):
            chunk_lines = list(group)
            has_unbalanced_quotes = has_unbalanced_quotes or any(
                line.count('"') % 2 for line in chunk_lines
            )
            if split == chunk_index == 0:
                lines_without_bom = [
                    chunk_lines[0].removeprefix(BYTE_ORDER_MARK),
                    *chunk_lines[1:],
                ]
                header = next(
                    (line for line in lines_without_bom if line.strip("\r")), None
                )
            # Wrap the index, since a compressed file expands to more chunks than it has blocks.
            yield [
                (
                    file,
                    chunk_index % num_blocks,
                    split,
                    chunk_index,
                    "\n".join(chunk_lines),
                )
            ]
        if has_unbalanced_quotes or split == 0:
            yield [
                (
                    file,
                    block,
                    control_origin,
                    0,
                    None if has_unbalanced_quotes else header,
                )
                for block in range(num_blocks)
            ]

    def chunk_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row
            for b in batches
            for row in zip(b["file"], b["split"], b["file_size"], b["value"])
        )
        for split_key, group in groupby(rows, key=lambda row: row[:3]):
            for output_rows in chunk_split(*split_key, (line for *_, line in group)):
                yield pd.DataFrame(output_rows, dtype=object)

    def assign_split(key: tuple[str, int], block_pdf: pd.DataFrame) -> pd.DataFrame:
        is_control = block_pdf["origin"] == control_origin
        split = key[1] if block_pdf["value"][is_control].notna().all() else 0
        return (
            (block_pdf if split else block_pdf[~is_control])
            .rename(columns={"block": "split"})
            .assign(split=split)
        )

    # Streaming DataFrames cannot be sorted, so spill all chunks to disk and read them back in order.
    def sort_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with tempfile.TemporaryFile() as spill_file:
            spill_index = [
                (
                    file,
                    split,
                    sort_key,
                    spill_file.tell(),
                    spill_file.write(text.encode()),
                )
                for batch in batches
                for file, split, *sort_key, text in batch.itertuples(index=False)
            ]
            for file, split, _, start, length in sorted(spill_index):
                spill_file.seek(start)
                yield pd.DataFrame([(file, split, spill_file.read(length).decode())])

    return (
        lines.mapInPandas(
            chunk_partition,
            "file string, block long, origin long, run long, value string",
        )
        .repartition(num_partitions, "file", "block")
        .groupBy("file", "block")
        .applyInPandas(
            assign_split, "file string, split long, origin long, run long, value string"
        )
        .repartition(num_partitions, "file", "split")
        .mapInPandas(sort_chunks, "file string, split long, value string")
    )


def _parse_csv_chunks(
    chunks_df: DataFrame, headers: Mapping[str, list[str]], columns: Sequence[str]
) -> DataFrame:
    """Parse ``columns`` from each record as strings. A split's chunks must be contiguous and in order."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def parse_records(
        file: str, split: int, chunks: Iterator[str]
    ) -> Iterator[list[str | None]]:
        def iter_lines() -> Iterator[str]:
            for chunk_index, text in enumerate(chunks):
                text = (
                    text if chunk_index or split else text.removeprefix(BYTE_ORDER_MARK)
                )
                yield from io.StringIO(f"{text}\n", newline="\n")

        try:
            records = filter(None, csv.reader(iter_lines(), strict=True))
            header = headers[file] if split and file in headers else next(records, [])
            column_indices = [
                header.index(name) if name in header else sys.maxsize
                for name in columns
            ]
            for record in records:
                yield [record[i] if i < len(record) else None for i in column_indices]
        except csv.Error as error:
            raise ValueError(f"{file} is not valid CSV: {error}") from error

    def parse_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"], batch["split"], batch["value"])
        )
        for (file, split), group in groupby(rows, key=lambda row: row[:2]):
            for batch in batched(
                parse_records(file, split, (text for *_, text in group)),
                RECORDS_PER_BATCH,
            ):
                yield pd.DataFrame(batch, dtype=object)

    schema = ", ".join(f"field_{i} string" for i in range(len(columns)))
    return chunks_df.select("file", "split", "value").mapInPandas(parse_splits, schema)


def read_csv(
    reader: DataFrameReader | DataStreamReader,
    table: Location,
    contract: Contract,
    also: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV table with the columns in ``also`` plus the union of all file headers.

    A column missing from a file is null in that file's rows. Fields are read as strings, and those in the
    contract are cast to their declared types. Schema inference would drop leading zeros from zip codes.
    """
    headers, has_multiline_fields = _inspect_headers_and_quotes(
        _read_lines(table.spark.read, table)
    )
    names = [*also, *(name for header in headers.values() for name in header if name)]
    chunks_df = _read_lines(reader, table)
    if has_multiline_fields or chunks_df.isStreaming:
        chunks_df, headers = _split_lines_with_headers(chunks_df), {}
    columns = list(dict.fromkeys(names or contract.columns))
    data_types = {field.name: field.kind for field in contract.fields}
    parsed_df = _parse_csv_chunks(chunks_df, headers, columns)
    typed_columns = [
        delimited.cast_field(parsed_df[i], data_types.get(name, "text"))
        for i, name in enumerate(columns)
    ]
    return parsed_df.select(*typed_columns).toDF(*columns)
