"""Detect bad reviews with a text classifier trained on review scores instead of a fixed lexicon."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.analytics.review_text import MESSAGE, TITLE, review_text
from cartlake.functions import text
from cartlake.functions.sentiment import is_bad_score
from cartlake.functions.times import parse_time
from cartlake.models import holdout
from cartlake.models.store import ModelStore, ModelResult
from cartlake.plans.per_order import deduplicate_rows

REVIEW_COLUMNS = ("review_id", "order_id", "is_bad_review")

# Terms are hashed, so the model's size is fixed however large the vocabulary grows.
TERM_BUCKETS = 2**16


def _with_features(reviews: DataFrame, num_features: int) -> DataFrame:
    """Add hashed binary unigram and bigram features. Bigrams capture negation, as in "nao chegou"."""
    with_terms = reviews.withColumn("words", text.words(review_text())).withColumn(
        "terms", F.concat("words", text.bigrams(F.col("words")))
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(with_terms)


def predict(reviews: DataFrame, store: ModelStore) -> DataFrame:
    """Add ``bad_probability`` from the saved model, using only the review title and message."""
    model = store.model("model", LogisticRegressionModel)
    scored = model.transform(_with_features(reviews, model.numFeatures))
    return scored.select(
        *reviews.columns, vector_to_array("probability")[1].alias("bad_probability")
    )


def train_review_classifier(
    reviews: DataFrame, store: ModelStore, cutoff: date = holdout.CUTOFF
) -> ModelResult:
    """Fit and save a logistic regression, then score the held-out reviews with the saved model."""
    examples = deduplicate_rows(
        reviews.filter(F.concat_ws("", TITLE, MESSAGE) != ""), "review_score"
    ).select(
        "review_id",
        "order_id",
        TITLE,
        MESSAGE,
        is_bad_score(F.col("review_score")).alias("is_bad_review"),
        parse_time(F.col("review_creation_date")).alias("created_at"),
    )
    split = holdout.split_by_time(examples, "created_at", cutoff)
    if not split.training_rows:
        return split.untrained(*REVIEW_COLUMNS, prediction="bad_probability")
    train_df = split.training.withColumn("label", F.col("is_bad_review").cast("double"))
    estimator = LogisticRegression(family="binomial", regParam=0.1, tol=1e-4)
    store.save(model=estimator.fit(_with_features(train_df, TERM_BUCKETS)))
    predictions = predict(split.held_out, store).select(
        *REVIEW_COLUMNS, "bad_probability"
    )
    return store.record(
        holdout.evaluate_auc(predictions, "is_bad_review", "bad_probability")
    )
