"""Detect late reviews that an enforced watermark would drop."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable
from datetime import timedelta
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.contracts import REVIEWS
from cartlake.functions.times import DAY_SECONDS, parse_time, utc_day
from cartlake.operators.frames import union_by_name
from cartlake.operators.joins import lookup
from cartlake.operators.ordered import with_preceding_aggregates
from cartlake.plans import bronze
from cartlake.scratch import materialize, materialize_with_metrics
from cartlake.sources.keyed import KeyedTable
from cartlake.streaming.live import UpsertTable

# Timestamps are compared as epoch microseconds.
DAY_MICROS = DAY_SECONDS * 1_000_000
NEVER, FOREVER = -(2**62), 2**62


def _get_daily_high_watermarks(
    daily_maxima: Iterable[Iterable[int]],
) -> list[tuple[int, int]]:
    """Return (day, end-of-day high watermark) for each day on which the maximum creation time advanced."""
    watermarks = {}
    running_max = NEVER
    for day, max_created in sorted(map(tuple, daily_maxima)):
        if max_created > running_max:
            running_max = watermarks[day] = max_created
    return list(watermarks.items())


def _get_bounding_high_watermarks(
    watermarks: list[tuple[int, int]], daily_maxima: Iterable[Iterable[int]]
) -> list[tuple[int, int]]:
    """For each batch day, return the preceding high watermark and the first one at or above the day's maximum."""
    indices = set()
    for day, max_created in daily_maxima:
        indices |= {
            bisect_left(watermarks, day, key=itemgetter(0)) - 1,
            bisect_left(watermarks, max_created, key=itemgetter(1)),
        }
    return [watermark for index, watermark in enumerate(watermarks) if index in indices]


def _compute_max_event_times(reviews: DataFrame, known_steps: DataFrame) -> DataFrame:
    """Compute the maximum creation time at and before each send time, separately for reviews and known steps."""
    max_by_send_time = (
        union_by_name(
            [
                reviews.select("instant", "created"),
                known_steps.withColumnRenamed("created", "known"),
            ]
        )
        .groupBy("instant")
        .agg(F.max("created").alias("created"), F.max("known").alias("known"))
    )
    preceding_maxima = {
        f"{name}_before": F.col(name) for name in max_by_send_time.columns
    }
    return with_preceding_aggregates(
        max_by_send_time, [], ["instant"], maxima=preceding_maxima
    ).fillna(NEVER)


class LateReviews(UpsertTable):
    """Store every review message in ``reviews`` and record the late ones in a side table.

    A review is late if it was created more than ``lateness`` before the high watermark, the maximum creation
    time of all reviews sent earlier. The watermark is stored as change points in ``steps``, plus one value for
    each day on which it advanced, so a batch reads only the steps for its own days. Stored reviews are
    re-evaluated only where an out-of-order message has advanced the watermark.
    """

    topics = (REVIEWS.name,)
    schema = """
        partition_no int, msg_offset bigint, review_id string, sent_at timestamp,
        created_at timestamp, newest_before timestamp"""
    key = ("partition_no", "msg_offset")

    _REVIEW_SCHEMA = """
        review_id string, order_id string, review_score int, review_comment_title string,
        review_comment_message string, review_creation_date string, review_answer_timestamp string,
        sent_at timestamp, partition_no int, msg_offset bigint, created_at timestamp"""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        lateness: timedelta = timedelta(days=30),
    ):
        super().__init__(spark, base_dir)
        self.lateness = lateness
        self.reviews = KeyedTable(
            spark,
            f"{base_dir}/reviews",
            self._REVIEW_SCHEMA,
            ["sent_at", *self.key],
            F.unix_micros("sent_at"),
        )
        self.steps = KeyedTable(
            spark,
            f"{base_dir}/steps",
            "instant bigint, created bigint",
            ["instant"],
            F.col("instant"),
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return bronze.decode(stream, REVIEWS).withColumn(
            "created_at", parse_time(F.col("review_creation_date"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_reviews = materialize(batch, self.spark)
        self.reviews.upsert(new_reviews, batch_id)
        candidates = self._dated(new_reviews)
        day = F.unix_date(utc_day("sent_at")).cast("long")
        daily_maxima = candidates.groupBy(day).agg(F.max("created")).collect()
        if not daily_maxima:
            return

        watermarks = self.table.latest().notes.get("record_days", [])
        day_ranges = candidates.select(
            day * DAY_MICROS, (day + 1) * DAY_MICROS - 1
        ).distinct()
        day_end_steps = self._day_ends(
            _get_bounding_high_watermarks(watermarks, daily_maxima)
        )
        known_steps = materialize(
            self.steps.between(day_ranges, before_batch=batch_id).union(day_end_steps)
        )
        max_event_times = materialize(_compute_max_event_times(candidates, known_steps))
        self.steps.upsert(
            max_event_times.filter(
                "created > greatest(created_before, known_before, known)"
            ),
            batch_id,
        )

        watermark_advances = max_event_times.filter(
            "created_before > known_before"
        ).groupBy("known_before")
        affected_ranges = watermark_advances.agg(
            F.min("instant_before") + 1, F.max("instant")
        ).drop("known_before")
        affected_reviews, metrics = materialize_with_metrics(
            self._dated(self.reviews.between(affected_ranges, before_batch=batch_id)),
            reviews=F.count("*"),
        )
        if metrics["reviews"]:
            candidates = candidates.unionByName(affected_reviews)
            max_event_times = _compute_max_event_times(candidates, known_steps)

        high_watermark = F.greatest("created_before", "known_before")
        late_reviews = (
            lookup(
                candidates,
                max_event_times.select("instant", "created_before", "known_before"),
                "instant",
            )
            .filter(
                high_watermark
                > F.col("created") + self.lateness // timedelta(microseconds=1)
            )
            .withColumn("newest_before", F.timestamp_micros(high_watermark))
        )
        self.table.upsert(
            late_reviews,
            batch_id,
            record_days=_get_daily_high_watermarks([*watermarks, *daily_maxima]),
        )

    def _day_ends(self, watermarks: list[tuple[int, int]]) -> DataFrame:
        """Build an end-of-day step for each high watermark, plus a sentinel that closes the last range."""
        steps = [
            {"instant": (day + 1) * DAY_MICROS - 1, "created": max_created}
            for day, max_created in watermarks
        ]
        steps_json = F.lit(json.dumps([*steps, {"instant": FOREVER}]))
        steps = F.from_json(
            steps_json, "array<struct<instant: bigint, created: bigint>>"
        )
        return self.spark.range(0, 1, 1, 1).select(F.inline(steps))

    def _dated(self, reviews: DataFrame) -> DataFrame:
        epoch_columns = {
            "instant": F.unix_micros("sent_at"),
            "created": F.unix_micros("created_at"),
        }
        dated_reviews = reviews.dropna(subset="created_at").select(
            *self.key, "review_id", "sent_at", "created_at"
        )
        return dated_reviews.withColumns(epoch_columns)
