"""Score document quality with a factorisation machine (Rendle, ICDM 2010).

Each feature has a weight and a short vector of latent factors, and each pairwise interaction is the inner
product of two such vectors. The sum over all pairs is half the difference between the squared sum and the
sum of squares, so scoring a text is linear in its number of features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import bounded_sample, sample_weight, sanitize_text, uniform
from cartlake.llm.quality_features import (
    NUM_FEATURES,
    WORD_BUCKETS,
    SparseRows,
    extract_features,
)
from cartlake.llm.texts import (
    with_arrow_columns,
    broadcast,
    to_list_array,
    segment_sums,
)
from cartlake.operators.frames import named
from cartlake.scratch import materialize_with_metrics, scope

RANK = 8
FACTOR_INIT_SCALE = 0.01

BATCH_SIZE = 32
EPOCHS = 3
MIN_STEPS = 400
LEARNING_RATE = 0.1
WORD_LEARNING_RATE = 0.03
WEIGHT_DECAY = 1e-4

# Without labels, every text is assumed to be good and gets this score.
UNLABELLED_SCORE = 0.99


@dataclass(frozen=True)
class FactorisationMachine:
    """Quality model. Row 0 of ``parameters`` holds the linear weights, and the other rows the latent factors."""

    bias: float
    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def _terms(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each entry's parameters scaled by its value, their per-row sums, and each row's logit."""
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = np.array([segment_sums(term, rows.offsets) for term in terms])
        sum_squares = segment_sums(
            np.einsum("ij,ij->j", terms[1:], terms[1:]), rows.offsets
        )
        return (
            terms,
            sums,
            self.bias + sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_squares) / 2,
        )

    def scores(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self._terms(rows)[-1])

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features in ``rows`` and the gradient of the mean log loss for their parameters."""
        terms, sums, logits = self._terms(rows)
        sizes = np.diff(rows.offsets)
        entry_grads = np.repeat(sums, sizes, axis=1) - terms
        entry_grads[0] = 1
        entry_grads *= (
            np.repeat((_sigmoid(logits) - labels) / len(labels), sizes) * rows.values
        )
        features, inverse = np.unique(rows.features, return_inverse=True)
        return features, np.array(
            [np.bincount(inverse, grad) for grad in entry_grads], np.float32
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logit(prob: float) -> float:
    return math.log(prob / (1 - prob))


def _fit_adagrad(
    rows: SparseRows, labels: np.ndarray, metadata: tuple[str, ...]
) -> FactorisationMachine:
    """Train with mini-batch AdaGrad. Words use a lower learning rate, as most are too rare to be reliable."""
    rng = np.random.default_rng(0)
    parameters = np.zeros((1 + RANK, NUM_FEATURES), np.float32)
    active_features = np.flatnonzero(np.bincount(rows.features))
    parameters[1:, active_features] = rng.normal(
        0, FACTOR_INIT_SCALE, (RANK, len(active_features))
    )
    model = FactorisationMachine(
        _logit((labels.sum() + 1) / (len(labels) + 2)), parameters, metadata
    )
    rates = np.where(
        np.arange(NUM_FEATURES) < WORD_BUCKETS, WORD_LEARNING_RATE, LEARNING_RATE
    ).astype(np.float32)
    accumulator = np.full_like(parameters, 1e-4)

    steps = max(EPOCHS * len(labels) // BATCH_SIZE, MIN_STEPS)
    for batch in rng.permutation(steps * BATCH_SIZE).reshape(steps, -1) % len(labels):
        batch = np.unique(batch)
        features, gradient = model.gradient(rows.take(batch), labels[batch])
        batch_params = parameters.take(features, axis=1)
        gradient += WEIGHT_DECAY * batch_params
        accumulator[:, features] = sum_squares = (
            accumulator.take(features, axis=1) + gradient**2
        )
        parameters[:, features] = batch_params - rates[features] * gradient / np.sqrt(
            sum_squares
        )
    return model


def _input_columns(text: str, metadata: Sequence[str]) -> list[Column]:
    hashes = [F.xxhash64(F.lit(name), named(name).cast("string")) for name in metadata]
    return [
        sanitize_text(text).alias("text"),
        F.array(*hashes).cast("array<long>").alias("metadata"),
    ]


def _vectorize(texts: pa.Array, metadata: pa.Array) -> tuple[pa.Array, pa.Array]:
    rows = extract_features(texts, metadata)
    return to_list_array(rows.features, rows.offsets), to_list_array(
        rows.values, rows.offsets
    )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_documents: int = 8000,
) -> FactorisationMachine:
    """Fit the model on a sample of at most ``max_documents`` documents labelled 0 or 1 in ``labels``.

    ``metadata`` lists categorical columns of the documents; null is its own category. Labels that are null,
    have any other value or match no document are ignored, and conflicting labels are averaged. Without
    valid labels, the model scores every text as good.
    """
    spark = documents.sparkSession
    id_col = named(key).alias("id")
    valid_labels = labels.select(
        id_col, named(label).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    with scope(spark):
        labelled = (
            valid_labels.groupBy("id")
            .agg(F.avg("label").alias("label"))
            .join(documents.select(id_col).distinct(), "id")
        )
        labelled, metrics = materialize_with_metrics(labelled, documents=F.count("*"))
        sample = bounded_sample(labelled, max_documents, uniform(F.col("id")))
        sample_key = uniform(F.col("id"), F.col("label")) * sample_weight(
            F.col("inputs.text")
        )
        examples = (
            documents.select(
                id_col, F.struct(*_input_columns(text, metadata)).alias("inputs")
            )
            .join(F.broadcast(sample), "id")
            .filter(
                sample_key * min(metrics["documents"], max_documents) < max_documents
            )
            .groupBy("id", "label")
            .agg(F.max("inputs").alias("inputs"))
        )
        schema = "features array<int>, values array<float>"
        vectors = with_arrow_columns(
            examples, schema, _vectorize, F.col("inputs.text"), F.col("inputs.metadata")
        )
        table = vectors.drop("inputs").toArrow().sort_by("id")
    if not len(table):
        zero_params = np.zeros((1 + RANK, NUM_FEATURES), np.float32)
        return FactorisationMachine(
            _logit(UNLABELLED_SCORE), zero_params, tuple(metadata)
        )
    features, values = (table[name].combine_chunks() for name in ("features", "values"))
    rows = SparseRows(
        features.values.to_numpy(),
        values.values.to_numpy(),
        features.offsets.to_numpy(),
    )
    return _fit_adagrad(rows, table["label"].to_numpy(), tuple(metadata))


def score(
    documents: DataFrame, model: FactorisationMachine, text: str = "text"
) -> DataFrame:
    """Add or replace the ``quality_score`` column with a score from 0 to 1 for each full text.

    Null text is scored as an empty string. The score depends only on the text and the model's metadata
    columns, so rows with the same values get the same score. No shuffle is required.
    """
    broadcast_model = broadcast(documents.sparkSession, model)

    def score_batch(texts: pa.Array, metadata: pa.Array) -> list[np.ndarray]:
        return [broadcast_model.value.scores(extract_features(texts, metadata))]

    return with_arrow_columns(
        documents,
        "quality_score double",
        score_batch,
        *_input_columns(text, model.metadata),
    )
