"""Running time-based aggregates. Their size grows with the time range covered, not with data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions import bands
from cartlake.functions.numbers import exact_sum, or_zero, percentage
from cartlake.functions.payloads import is_object
from cartlake.functions.times import utc_day
from cartlake.plans import silver
from cartlake.streaming.live import UpsertTable


class TopicHealth(UpsertTable):
    """Hourly volume per topic, with counts of the null or malformed payloads that become empty bronze rows.

    Expects messages from all topics as input.
    """

    schema = """
        topic string, hour_start timestamp, messages bigint, null_payloads bigint,
        malformed_payloads bigint, payload_bytes bigint"""
    key = ("topic", "hour_start")

    def changes(self, stream: DataFrame) -> DataFrame:
        payload = F.col("payload")
        return (
            stream.groupBy("topic", F.window("sent_at", "1 hour"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(payload.isNull()).alias("null_payloads"),
                F.count_if(payload.isNotNull() & ~is_object(payload)).alias(
                    "malformed_payloads"
                ),
                or_zero(F.sum(F.octet_length(payload))).alias("payload_bytes"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )


class ReviewWindows(UpsertTable):
    """The share of delivery complaints among bad reviews, in seven-day windows that slide daily.

    Expects bronze reviews as input. Reviews without a parseable creation time are skipped.
    """

    schema = """
        window_start timestamp, reviews bigint, bad_reviews bigint, complaints_in_bad bigint,
        complaint_pct double, complaint_band string"""
    key = ("window_start",)

    def changes(self, stream: DataFrame) -> DataFrame:
        complaint_pct = percentage(F.col("complaints_in_bad"), F.col("bad_reviews"))
        return (
            silver.refine_reviews(stream)
            .groupBy(F.window("review_creation_date", "7 days", "1 day"))
            .agg(
                F.count("*").alias("reviews"),
                F.count_if("is_bad_review").alias("bad_reviews"),
                F.count_if("delivery_complaint_in_bad_review").alias(
                    "complaints_in_bad"
                ),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "complaint_pct": or_zero(complaint_pct),
                }
            )
            .withColumn("complaint_band", bands.COMPLAINT_SHARE.band("complaint_pct"))
        )


class DailyDeliveryKpis(UpsertTable):
    """Delivery KPIs per purchase day and customer state. Expects silver or gold orders as input.

    Each micro-batch's totals are added to the stored totals. This keeps the query stateless, which
    adaptive query execution requires in order to handle skew in the upstream customer join.
    """

    schema = "purchase_day date, customer_state string, orders bigint, late bigint, days double"
    key = ("purchase_day", "customer_state")

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            utc_day(silver.PURCHASED).alias("purchase_day"),
            "customer_state",
            F.lit(1).alias("orders"),
            F.when(F.col("is_late"), 1).otherwise(0).alias("late"),
            F.col("delivery_days").alias("days"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = (
            self.table.read()
            .withColumn("touched", F.lit(False))
            .unionByName(batch.withColumn("touched", F.lit(True)))
            .groupBy(*self.key)
            .agg(
                F.sum("orders").alias("orders"),
                F.sum("late").alias("late"),
                exact_sum(F.col("days")).alias("days"),
                F.max("touched").alias("touched"),
            )
        )
        self.table.upsert(totals.filter("touched"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *self.key,
            "orders",
            "late",
            percentage(F.col("late"), F.col("orders")).alias("late_pct"),
            (F.col("days") / F.col("orders")).alias("avg_delivery_days"),
        )
