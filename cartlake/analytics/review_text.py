"""Review text analytics: lexicon-based classification of titles and messages, and frequent terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions import text
from cartlake.functions.sentiment import (
    LEXICON,
    Vocabulary,
    is_bad_score,
    majority_sentiment,
    count_lexicon_matches,
)
from cartlake.operators.frames import with_columns_once
from cartlake.plans import silver

TITLE = "review_comment_title"
MESSAGE = "review_comment_message"


def review_text() -> Column:
    """Concatenate and normalize the review title and message."""
    return text.normalize(F.concat_ws(" ", TITLE, MESSAGE))


def _is_bad_review() -> Column:
    return is_bad_score(F.col("review_score"))


def normalize_reviews(reviews: DataFrame) -> DataFrame:
    """Normalize each review's title and message for keyword matching."""
    return reviews.select(
        "review_id",
        "order_id",
        text.normalize(F.col(TITLE)).alias("title_norm"),
        text.normalize(F.col(MESSAGE)).alias("message_norm"),
    )


def enrich(reviews: DataFrame, vocabulary: Vocabulary = LEXICON) -> DataFrame:
    """Add the lexicon classifier's labels. ``is_bad_review`` is false when the score is null."""
    return (
        reviews.withColumn("_text", review_text())
        .withColumn("_words", text.words(F.col("_text")))
        .withColumn(
            "positive_words",
            count_lexicon_matches(F.col("_words"), vocabulary.positive),
        )
        .withColumn(
            "negative_words",
            count_lexicon_matches(F.col("_words"), vocabulary.negative),
        )
        .withColumn(
            "sentiment",
            majority_sentiment(F.col("positive_words"), F.col("negative_words")),
        )
        .withColumn(
            "is_delivery_complaint",
            text.contains_any(F.col("_text"), vocabulary.delivery),
        )
        .withColumn("is_bad_review", _is_bad_review().eqNullSafe(True))
        .withColumn(
            "delivery_complaint_in_bad_review",
            F.col("is_bad_review") & F.col("is_delivery_complaint"),
        )
        .drop("_text", "_words")
    )


def compute_classifier_agreement(reviews: DataFrame) -> DataFrame:
    """Aggregate review counts and scores for each combination of pattern and lexicon classifier labels."""

    def rename_label_columns(df: DataFrame, classifier: str) -> DataFrame:
        return df.withColumnsRenamed(
            {
                "sentiment": f"{classifier}_sentiment",
                "is_delivery_complaint": f"{classifier}_complaint",
            }
        )

    return (
        rename_label_columns(
            enrich(rename_label_columns(silver.refine_reviews(reviews), "pattern")),
            "lexicon",
        )
        .groupBy(
            "pattern_sentiment",
            "lexicon_sentiment",
            "pattern_complaint",
            "lexicon_complaint",
        )
        .agg(
            F.count("*").alias("reviews"),
            F.count_if("is_bad_review").alias("bad_reviews"),
            F.avg("review_score").alias("avg_score"),
        )
    )


def count_complaint_terms(
    reviews: DataFrame, vocabulary: Vocabulary = LEXICON
) -> DataFrame:
    """Count matching reviews per delivery term: total, bad, and those that match no other term."""
    terms = list(vocabulary.delivery)
    matched_terms = F.filter(F.lit(terms), lambda term: F.col("text").contains(term))
    matches = (
        with_columns_once(reviews, {"text": review_text()})
        .transform(with_columns_once, {"found": matched_terms})
        .select(
            F.explode("found").alias("term"),
            _is_bad_review().alias("is_bad"),
            F.size("found").alias("terms"),
        )
    )
    # Union with the full term list so that unmatched terms appear with zero counts.
    all_terms = reviews.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(terms)).alias("term")
    )
    return (
        matches.unionByName(all_terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.count("terms").alias("reviews"),
            F.count_if("is_bad").alias("bad_reviews"),
            F.count_if(F.col("terms") == 1).alias("sole_reviews"),
        )
    )


def find_frequent_bad_review_terms(reviews: DataFrame, min_pct: float = 1) -> DataFrame:
    """Find unigrams and bigrams in at least ``min_pct`` percent of the bad reviews that contain words.

    Counts are exact. Partial aggregation reduces a frequent term to one row per task before the shuffle.
    """
    words = F.col("words")
    # Add an empty-string sentinel to every review so that the maximum count equals the number of reviews.
    terms = F.array_distinct(F.concat(F.array(F.lit("")), words, text.bigrams(words)))
    term_counts = (
        with_columns_once(
            reviews.filter(_is_bad_review()), {"words": text.words(review_text())}
        )
        .filter(F.size(words) > 0)
        .select(F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("reviews"))
    )
    threshold = term_counts.agg(F.max("reviews") * min_pct).scalar()
    return term_counts.filter(
        F.when(F.col("term") != "", F.col("reviews") * 100) >= threshold
    )
