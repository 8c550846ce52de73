"""Exact top-k search by inner product over quantised vectors, with a bit-sliced index.

Vectors are hash-partitioned into blocks of bounded size, and each block is bit-sliced once. A search is split
into tiles, each pairing one index block with one query block and emitting at most ``k`` rows per query.
Neither side is broadcast, collected or shuffled into a single group, so both may be of any size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cartlake.llm.bit_slices import WORD_DTYPE, BitSlicedBlock, pack_bitmaps
from cartlake.operators.frames import named
from cartlake.operators.joins import shuffle_partitions
from cartlake.scratch import materialize

BLOCK_ROWS = 1 << 15
# The index is shuffled once per query block, so query blocks are large unless that would leave partitions idle.
QUERY_BLOCK_ROWS = 1 << 13
SMALL_QUERY_BLOCK_ROWS = 128

# Two vectors below this squared norm have an inner product that fits in 64 bits.
MAX_SQUARED_NORM = 2.0**62

RESULT_COLUMNS = ["query_id", "variant", "id", "copies", "score"]


@dataclass(frozen=True)
class SlicedIndex:
    """An index with one row per non-empty ``block`` below ``block_count``: sorted ``ids``, ``minima``, ``slices``."""

    blocks: DataFrame
    block_count: int
    scale: float


def _quantise(
    vectors: DataFrame, scale: float, key_col: str, vector_col: str
) -> DataFrame:
    """Quantise and deduplicate valid rows, returning ``id``, integer ``values`` and the row count as ``copies``."""
    scaled = F.transform(named(vector_col), lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = vectors.filter(
        named(key_col).isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    values = F.transform(scaled, lambda x: F.floor(x)).alias("values")
    return valid_vectors.groupBy(named(key_col).cast("long").alias("id"), values).agg(
        F.count("*").alias("copies")
    )


def _assign_blocks(quantised: DataFrame, block_count: int) -> DataFrame:
    return quantised.withColumn(
        "block", F.pmod(F.xxhash64("id", "values"), F.lit(block_count))
    )


def _query_block_count(
    num_queries: int, num_index_blocks: int, num_partitions: int, block_rows: int
) -> int:
    """Return the fewest query blocks of up to about ``block_rows`` that give each partition a non-trivial tile."""
    parallel_blocks = min(
        math.ceil(num_partitions / num_index_blocks),
        math.ceil(num_queries / SMALL_QUERY_BLOCK_ROWS),
    )
    return max(math.ceil(num_queries / block_rows), parallel_blocks, 1)


def _group_by_tile(
    rows: DataFrame, tile_ids: Column, num_partitions: int
) -> GroupedData:
    """Replicate each row to its ``tile_ids`` and group by tile. Tiles cost the same, so partitioning is round-robin."""
    tiled = rows.withColumn("tile", F.explode(tile_ids)).withColumn(
        "task", (F.col("tile") % num_partitions).cast("int")
    )
    return tiled.repartitionById(num_partitions, "task").groupBy("task", "tile")


def _to_matrix(vectors: pa.Array, num_dims: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``num_dims``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), num_dims or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :num_dims]


def _slice_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    block = BitSlicedBlock.of(_to_matrix(rows["values"].combine_chunks()))
    columns = {
        name: [rows[source].to_numpy()]
        for name, source in (("ids", "id"), ("copies", "copies"))
    }
    slice_columns = {"minima": [block.minima], "slices": [block.slices.tobytes()]}
    return pa.table({"block": rows["block"][:1], **columns, **slice_columns})


def _search_tile(index_block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows of one index block for each query."""
    if not len(index_block) or not len(queries):
        return pa.table(dict.fromkeys(RESULT_COLUMNS, pa.array([], pa.int64())))
    ids, copies, minima = (
        index_block[name][0].values.to_numpy() for name in ("ids", "copies", "minima")
    )
    slices = np.frombuffer(index_block["slices"][0].as_py(), WORD_DTYPE).reshape(
        len(minima), -1, math.ceil(len(ids) / 64)
    )
    block = BitSlicedBlock(minima, slices)
    query_matrix = _to_matrix(queries["values"].combine_chunks(), len(minima))
    query_ids = queries["id"].to_numpy()
    variants = queries["variant"].to_numpy()
    rows, scores = zip(
        *(
            block.search(query, pack_bitmaps(ids != query_id), k)
            for query_id, query in zip(query_ids, query_matrix)
        )
    )
    query_indices = np.repeat(np.arange(len(rows)), list(map(len, rows)))
    rows = np.concatenate(rows)
    columns = [
        query_ids[query_indices],
        variants[query_indices],
        ids[rows],
        copies[rows],
        np.concatenate(scores),
    ]
    return pa.table(columns, RESULT_COLUMNS)


def build_index(
    vectors: DataFrame,
    scale: float = 64,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> SlicedIndex:
    """Build a bit-sliced index, quantising each component ``x`` to the integer ``floor(scale * x)``.

    A row is skipped if its integer key or its vector is null, if a component is null or not finite,
    or if its norm is so large that a score could overflow 64 bits. Vectors with fewer dimensions are zero-padded.
    """
    block_count = max(math.ceil(vectors.count() / block_rows), 1)
    blocks = _assign_blocks(
        _quantise(vectors, scale, key_col, vector_col), block_count
    ).groupBy("block")
    schema = "block long, ids array<long>, copies array<long>, minima array<long>, slices binary"
    return SlicedIndex(
        materialize(blocks.applyInArrow(_slice_block, schema)), block_count, scale
    )


def search(
    index: SlicedIndex,
    queries: DataFrame,
    k: int,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` matches per query, highest inner product first: ``query_id``, ``rank``, ``id``, ``score``.

    Queries are validated and quantised like indexed rows, and rows with the query's own key are excluded.
    Ties go to the smaller id. Duplicate indexed rows each take a rank, duplicate queries are deduplicated,
    and distinct queries that share a key are each ranked from 1. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    num_partitions = shuffle_partitions(queries.sparkSession)
    num_index_blocks = index.block_count
    num_query_blocks = _query_block_count(
        queries.count(), num_index_blocks, num_partitions, block_rows
    )
    quantised_queries = _assign_blocks(
        _quantise(queries, index.scale, key_col, vector_col), num_query_blocks
    ).withColumn("variant", F.xxhash64("values"))

    # Tiles are numbered in row-major order, with one row per query block.
    block = F.col("block")
    index_tiles = _group_by_tile(
        index.blocks,
        F.sequence(
            block,
            F.lit(num_query_blocks * num_index_blocks - 1),
            F.lit(num_index_blocks),
        ),
        num_partitions,
    )
    query_tiles = _group_by_tile(
        quantised_queries,
        F.sequence(block * num_index_blocks, (block + 1) * num_index_blocks - 1),
        num_partitions,
    )
    schema = ", ".join(f"{name} long" for name in RESULT_COLUMNS)
    candidates = index_tiles.cogroup(query_tiles).applyInArrow(
        lambda index_block, query_block: _search_tile(index_block, query_block, k),
        schema,
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "id"
    )
    return (
        candidates.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
        )
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )
