"""Review KPIs: scores, sentiment and the share of bad reviews with delivery complaints.

Gold reviews have no date column. To report on a date range, filter silver reviews with
``Period.select(reviews, "review_creation_date")`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions import bands
from cartlake.functions.numbers import or_zero, percentage
from cartlake.functions.sentiment import SENTIMENTS
from cartlake.functions.text import display_label
from cartlake.operators.frames import explode_records
from cartlake.operators.ordered import top_ranked


def overview(reviews: DataFrame) -> DataFrame:
    """Compute summary metrics; empty if there are no reviews. ``complaint_pct`` is a share of bad reviews."""
    total_count = F.count("*")
    bad_count = F.count_if("is_bad_review")
    complaint_count = F.count_if("delivery_complaint_in_bad_review")
    return (
        reviews.agg(
            total_count.alias("total_reviews"),
            bad_count.alias("bad_reviews"),
            complaint_count.alias("complaints_in_bad"),
            F.bround(F.avg("review_score"), 2).alias("avg_score"),
            F.bround(percentage(bad_count, total_count), 1).alias("bad_pct"),
            F.bround(or_zero(percentage(complaint_count, bad_count)), 1).alias(
                "complaint_pct"
            ),
        )
        .filter("total_reviews > 0")
        .withColumn("complaint_band", bands.COMPLAINT_SHARE.band("complaint_pct"))
        .withColumn("score_band", bands.MEAN_SCORE.band("avg_score"))
    )


def score_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews by score, in ascending score order."""
    return (
        reviews.filter(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(F.count("*").alias("reviews"))
        .orderBy("review_score")
    )


def sentiment_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews by sentiment, most frequent first."""
    counts = reviews.groupBy("sentiment").agg(
        display_label(F.col("sentiment")).alias("label"), F.count("*").alias("reviews")
    )
    return top_ranked(
        counts, len(SENTIMENTS), [F.desc("reviews"), "sentiment"], "reviews_rank"
    )


def complaint_signals(reviews: DataFrame) -> DataFrame:
    """Count five complaint signals, least frequent first. Requires silver reviews for the message column."""
    score = F.col("review_score")
    signals = {
        "delivery_complaint": F.count_if("is_delivery_complaint"),
        "bad_review": F.count_if("is_bad_review"),
        "low_score": F.count_if(score <= 2),
        "score_3": F.count_if(score == 3),
        "no_comment": F.count(score) - F.count("review_comment_message"),
    }
    counts = reviews.agg(*[count.alias(name) for name, count in signals.items()])
    unpivot_expr = explode_records(
        {"signal": name, "reviews": F.col(name)} for name in signals
    )
    return counts.select(unpivot_expr).orderBy("reviews", "signal")
