"""Segment buyers by recency, frequency and monetary value (RFM) to target loyalty and premium offers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.analytics.buyers import BUYER
from cartlake.concurrency import run_concurrently
from cartlake.functions.times import utc_day
from cartlake.models import features
from cartlake.models.store import ModelStore, ModelResult
from cartlake.scratch import materialize_with_metrics


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, seeds: range
) -> KMeansModel:
    """Fit one model per seed and return the lowest-cost one, since k-means can converge to a poor local optimum."""

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
        )
        return kmeans.fit(features_df)

    candidates = run_concurrently(features_df.sparkSession, fit_kmeans, seeds)
    return min(candidates, key=lambda model: model.summary.trainingCost)


def segment(
    history: DataFrame,
    store: ModelStore,
    segments: int = 5,
    num_runs: int = 3,
    seed: int = 0,
) -> ModelResult:
    """Cluster the rows of ``buyers.history`` with k-means on standardised RFM features.

    Order count and spend are log-transformed. Saves the ``scaling`` model, the k-means ``model`` and a
    ``segments`` table of cluster centres and sizes. Fitting is skipped if all buyers have identical features.
    """
    last_purchase_day = F.unix_date(utc_day("last_purchase"))
    materialized, stats = materialize_with_metrics(
        history,
        buyers=F.count("*"),
        today=F.max(last_purchase_day),
        kinds=F.approx_count_distinct(F.xxhash64(last_purchase_day, "orders", "spend")),
    )
    recency = (F.lit(stats["today"]) - last_purchase_day).alias("recency_days")
    buyers = materialized.select(BUYER, recency, "orders", "spend")
    if stats["kinds"] < 2:
        return ModelResult(buyers.withColumn("segment", F.lit(0)), {})

    rfm_vector = features.assemble_vector(
        [F.col("recency_days"), F.log("orders"), features.log_scale("spend")]
    )
    features_df = buyers.withColumn("point", rfm_vector)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        features_df
    )
    scaled_df = scaler.transform(features_df)
    model = _fit_best_kmeans(
        scaled_df, min(segments, stats["kinds"]), range(seed, seed + num_runs)
    )

    assignments = model.transform(scaled_df).select(*buyers.columns, "segment")
    centres = F.lit([centre.tolist() for centre in model.clusterCenters()])
    segment_summary = assignments.groupBy("segment").agg(
        centres[F.col("segment")].alias("centre"), F.count("*").alias("buyers")
    )
    store.save(scaling=scaler, model=model, segments=segment_summary)
    total_sum_of_squares = (stats["buyers"] - 1) * int(scaler.std.numNonzeros())
    metrics = {"unexplained_share": model.summary.trainingCost / total_sum_of_squares}
    return store.record(ModelResult(assignments, metrics))
