"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMNS = (
    "id row record words blocks digest order score labels key turn shard slot document place passages matches "
    "earlier n_words n_tokens token_ids kept component language quality_score values copies block _slice a.b"
).split()


def table(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def add_colliding_columns(df: DataFrame) -> DataFrame:
    """Add any ``COLLIDING_COLUMNS`` missing from ``df``, filled with the sentinel value ``mine``."""
    return df.withColumns(
        {name: F.lit("mine") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def assert_colliding_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    row = result.first().asDict()
    assert len(row) == len(result.columns)
    assert all(
        row[name] == "mine"
        for name in COLLIDING_COLUMNS
        if name not in overwritten_columns
    )


def generate_words(seed: int, count: int, vocab_size: int = 10**9) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(seed: int, count: int, vocab_size: int = 10**9) -> str:
    return " ".join(generate_words(seed, count, vocab_size))


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + num_removed] = [
            f"x{rng.randrange(10**9)}"
        ] * num_added
    return words
