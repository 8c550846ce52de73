"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.frames import named

# Bytes of text per unit of weight in a training sample.
TYPICAL_TEXT_BYTES = 1 << 15


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(col_name).cast("string"), F.lit("")))


def typed_literal(value: object, data_type: str) -> Column:
    """Build a single literal of the given type from nested lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def uniform(*cols: Column) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2**52


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten an expensive struct, evaluating it once per row and replacing columns with the same names."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def sample_weight(text: Column) -> Column:
    """Return a text's size-based weight. Sampling is inversely proportional to it, bounding the sampled bytes."""
    return F.greatest(F.octet_length(text) / TYPICAL_TEXT_BYTES, F.lit(1.0))


def bounded_sample(
    df: DataFrame, limit: int, random_key: Column, fraction: Column | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows for model fitting, taking those with the smallest uniform ``random_key``.

    ``fraction`` is the sampling fraction of each row's stratum; by default all rows form one stratum. Rows
    are prefiltered map-side, so the final sort sees only slightly more than ``limit`` rows.
    """
    fraction = F.lit(limit / max(df.count(), 1)) if fraction is None else fraction
    return (
        df.filter(random_key < 1.25 * fraction)
        .orderBy(random_key / fraction)
        .limit(limit)
    )
