"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.scratch import materialize

# A key is hot if its row count exceeds the average partition size divided by this value.
SALTS_PER_PARTITION = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    rows: DataFrame,
    summary: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that was aggregated by the join key.

    Adaptive query execution (AQE) broadcasts the summary if it is small enough at runtime, and otherwise
    splits hot keys in ``rows`` across tasks. Skew splitting requires both sides to come directly from a
    shuffle, but an aggregate on the join key is already partitioned. Joining on a computed copy of the
    key forces that shuffle, at the cost of shuffling the summary a second time.
    """
    key_aliases = {key: f"_{key}_copy" for key in ([on] if isinstance(on, str) else on)}
    rekeyed_df = summary.withColumns(
        {alias: F.greatest(key, key) for key, alias in key_aliases.items()}
    )
    join_conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return rows.join(rekeyed_df.drop(*key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    summary: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join like ``lookup``, but handle known skew by salting instead of relying on AQE.

    Keys are counted first, so ``rows`` should be cheap to scan twice. Each hot key gets salts in proportion to
    its row count. Its rows are salted by a hash of ``spread_by``, and its summary is replicated for every salt.
    """
    keys = [on] if isinstance(on, str) else list(on)
    num_buckets = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    counts_df = rows.groupBy(*keys).count()
    num_salts = F.ceil(
        F.col("count") / counts_df.agg(F.sum("count")).scalar() * num_buckets
    )
    # Safe to broadcast: fewer than num_buckets keys can need more than one salt.
    hot_keys_df = F.broadcast(
        materialize(
            counts_df.select(*keys, num_salts.alias("_salts")).filter("_salts > 1")
        )
    )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = lookup(rows, hot_keys_df, keys, match_nulls=True).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated_df = lookup(summary, hot_keys_df, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
