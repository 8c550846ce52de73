"""Topic modeling of negative reviews with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from statistics import fmean

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.analytics.review_text import review_text
from cartlake.functions import text
from cartlake.functions.sentiment import is_bad_score
from cartlake.models.store import ModelStore, ModelResult
from cartlake.operators.frames import empty_frame, union_by_name
from cartlake.scratch import materialize_with_metrics

SCHEMA = """
    review_id string, order_id string, review_score int, topic int, topic_weight double,
    topic_terms string, topic_mix array<double>"""

# Feature hashing keeps the model size fixed without dropping any terms.
TERM_BUCKETS = 2**15
# The prior summed over all buckets must stay small, or every review would be assigned to the largest topic.
TERM_PRIOR = 1e-4
TERMS_PER_THEME = 8
TRAINING_ITERATIONS = 15

# Portuguese words that negate the following word.
NEGATIONS = ("nao", "nem", "nunca", "sem")


def _terms() -> Column:
    """Tokenize a review, dropping numbers, short words and stop words. Negations are joined to the next word."""
    stop_words_text = F.lit(
        " ".join(StopWordsRemover.loadDefaultStopWords("portuguese"))
    )
    stop_words = text.words(text.normalize(stop_words_text))
    pattern = rf"\b(?:(?:{'|'.join(NEGATIONS)})(?: [a-z]{{1,2}})? )?[a-z]{{3,}}"
    tokens = F.regexp_extract_all(review_text(), F.lit(pattern), 0)
    filtered_tokens = F.filter(tokens, lambda term: ~F.array_contains(stop_words, term))
    return F.transform(
        filtered_tokens, lambda term: F.replace(term, F.lit(" "), F.lit("_"))
    )


def _get_top_terms(scored_df: DataFrame) -> DataFrame:
    """Return each topic's most frequent terms, weighting each review by its topic probability."""
    weights_df = (
        scored_df.select(F.explode("terms").alias("term"), "topic_mix")
        .select("term", F.posexplode("topic_mix").alias("topic", "share"))
        .groupBy("topic", "term")
        .agg(F.sum("share").alias("weight"))
    )
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    )
    return weights_df.withColumn("place", rank).filter(
        F.col("place") <= TERMS_PER_THEME
    )


def describe_topics(store: ModelStore) -> list[str]:
    """Return the top terms of each stored topic as a space-separated string."""
    ranked_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    themes = store.table("terms").groupBy("topic").agg(F.array_join(ranked_terms, " "))
    return [terms for _, terms in sorted(themes.collect())]


def _compute_coherence(
    scored_df: DataFrame, reviews: int, descriptions: list[str]
) -> float | None:
    """Return the mean normalized pointwise mutual information (NPMI, -1 to 1) of top-term pairs within topics."""
    topics = [description.split() for description in descriptions]
    matched_terms = F.array_intersect("terms", F.lit(sum(topics, [])))
    pairs_df = scored_df.select(
        F.explode(matched_terms).alias("first"), "terms"
    ).select("first", F.explode(matched_terms).alias("second"))
    probs = Counter(
        {
            (a, b): count / reviews
            for a, b, count in pairs_df.groupBy("first", "second").count().collect()
        }
    )

    def compute_npmi(a: str, b: str) -> float:
        joint = probs[a, b]
        return (
            math.log(probs[a, a] * probs[b, b]) / math.log(joint) - 1
            if 0 < joint < 1
            else 2 * joint - 1
        )

    scores = [
        compute_npmi(*pair) for topic in topics for pair in combinations(topic, 2)
    ]
    return fmean(scores) if scores else None


def train_topic_model(
    reviews: DataFrame, store: ModelStore, themes: int = 6, seed: int = 0
) -> ModelResult:
    """Fit and save an LDA model, and add each negative review's topic distribution (null if it has no terms).

    The ``coherence`` metric is positive if a topic's top terms co-occur more often than expected by chance.
    """
    negative_df = reviews.filter(is_bad_score(F.col("review_score")))
    has_terms = F.size("terms") > 0
    docs_df, corpus_metrics = materialize_with_metrics(
        negative_df.select(
            "review_id", "order_id", "review_score", _terms().alias("terms")
        ),
        size=F.count_if(has_terms),
    )
    unassigned_df = union_by_name(
        [
            empty_frame(reviews.sparkSession, SCHEMA),
            docs_df.filter(~has_terms).drop("terms"),
        ]
    )
    if not corpus_metrics["size"]:
        return ModelResult(unassigned_df, {})

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS
    )
    features_df = hashing_tf.transform(docs_df.filter(has_terms))
    # Each iteration uses the full corpus and replaces the previous estimate, making this batch variational Bayes.
    batch_params = {
        "subsamplingRate": 1.0,
        "learningOffset": 1e-9,
        "learningDecay": 1e-9,
    }
    priors = {"topicConcentration": TERM_PRIOR, "optimizeDocConcentration": False}
    model = LDA(
        k=themes, seed=seed, maxIter=TRAINING_ITERATIONS, **priors, **batch_params
    ).fit(features_df)

    topic_mix = F.col("topic_mix")
    scored_df, metrics = materialize_with_metrics(
        model.transform(features_df).select(
            *docs_df.columns, vector_to_array("topicDistribution").alias("topic_mix")
        ),
        mean_topic_weight=F.avg(F.array_max(topic_mix)),
    )
    store.save(themes=model, terms=_get_top_terms(scored_df))
    descriptions = describe_topics(store)
    topic = (F.array_position(topic_mix, F.array_max(topic_mix)) - 1).cast("int")
    assigned_df = scored_df.drop("terms").withColumns(
        {
            "topic": topic,
            "topic_weight": F.array_max(topic_mix),
            "topic_terms": F.lit(descriptions)[topic],
        }
    )
    metrics = {
        "coherence": _compute_coherence(
            scored_df, corpus_metrics["size"], descriptions
        ),
        **metrics,
    }
    return store.record(
        ModelResult(union_by_name([unassigned_df, assigned_df]), metrics)
    )
