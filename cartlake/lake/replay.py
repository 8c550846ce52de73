"""Replay a stored message log in batches, for rebuilds and recovery tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    messages_df: DataFrame, num_batches: int, first: Sequence[str] = ()
) -> list[DataFrame]:
    """Split a message log into equal ``sent_at`` intervals. Each message belongs to exactly one batch.

    All messages from the topics in ``first`` are assigned to the first batch.
    """
    sent_micros = F.unix_micros("sent_at")
    start, end = messages_df.agg(F.min(sent_micros), F.max(sent_micros)).first()
    if start is None:
        return [messages_df] * num_batches
    time_bucket = F.least(
        F.floor((sent_micros - start) / (end - start + 1) * num_batches),
        F.lit(num_batches - 1),
    )
    batch_id = F.when(F.col("topic").isin(*first), 0).otherwise(time_bucket)
    return [messages_df.filter(batch_id == index) for index in range(num_batches)]
