"""Time-based train/test splitting and holdout evaluation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.times import utc_timestamp_literal
from cartlake.models.store import ModelResult
from cartlake.scratch import materialize_with_metrics

CUTOFF = date(2018, 9, 1)


@dataclass(frozen=True)
class TrainTestSplit:
    """Training examples before a cutoff, and held-out examples on or after it."""

    training: DataFrame
    held_out: DataFrame
    training_rows: int

    def untrained(self, *columns: str, prediction: str) -> ModelResult:
        """Return an empty result with the expected schema, for when there is no training data."""
        null_prediction = F.lit(None).cast("double").alias(prediction)
        return ModelResult(
            self.held_out.select(*columns, null_prediction).filter(F.lit(False)), {}
        )


def split_by_time(
    examples: DataFrame, timestamp_col: str, cutoff: date
) -> TrainTestSplit:
    """Split the examples at ``cutoff``, materializing them first because fitting reads them many times."""
    is_training = F.col(timestamp_col) < utc_timestamp_literal(cutoff)
    materialized, counts = materialize_with_metrics(
        examples, training=F.count_if(is_training)
    )
    return TrainTestSplit(
        materialized.filter(is_training),
        materialized.filter(~is_training),
        counts["training"],
    )


def evaluate_auc(
    predictions: DataFrame, label_col: str, probability_col: str
) -> ModelResult:
    """Compute the area under the ROC curve, which is None unless both classes are present."""
    materialized, label_stats = materialize_with_metrics(
        predictions, both=F.min(label_col) != F.max(label_col)
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    labelled = materialized.withColumn("label", F.col(label_col).cast("double"))
    return ModelResult(
        materialized,
        {
            "area_under_roc": (
                evaluator.evaluate(labelled) if label_stats["both"] else None
            )
        },
    )


def evaluate_mae(
    predictions: DataFrame, label_col: str, prediction_col: str, train_df: DataFrame
) -> ModelResult:
    """Compute the mean absolute error of the model and of a baseline that always predicts the training median."""

    def mean_absolute_error(prediction: Column) -> Column:
        return F.avg(F.abs(F.col(label_col) - prediction))

    median = train_df.agg(F.percentile_approx(label_col, 0.5)).first()[0]
    metrics = {
        "mean_absolute_error": mean_absolute_error(F.col(prediction_col)),
        "baseline_error": mean_absolute_error(F.lit(median)),
    }
    return ModelResult(*materialize_with_metrics(predictions, **metrics))
