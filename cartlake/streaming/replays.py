"""Deduplicate replayed messages so that republishing does not duplicate data in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.contracts import SOURCE_NAMES
from cartlake.streaming.live import AppendOnlyTable

NUM_SALT_BUCKETS = 256


class FreshMessages(AppendOnlyTable):
    """Deduplicate messages by topic and non-null payload, regardless of how late a duplicate arrives.

    The state stores each payload's SHA-256 digest instead of its text. Streaming deduplication has no
    map-side combine, so a salted first stage spreads the duplicates of a hot payload across tasks and
    emits at most ``NUM_SALT_BUCKETS`` of them to the second stage.
    """

    topics = SOURCE_NAMES
    schema = "topic string, payload string, partition_no int, msg_offset bigint, sent_at timestamp"
    state_grows_with_data = True

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(F.col("payload").isNotNull())
            .withColumn("digest", F.unhex(F.sha2("payload", 256)))
            .withColumn(
                "salt",
                F.pmod(F.hash("partition_no", "msg_offset"), F.lit(NUM_SALT_BUCKETS)),
            )
            .dropDuplicates(["topic", "digest", "salt"])
            .dropDuplicates(["topic", "digest"])
            .drop("digest", "salt")
        )
