"""Language identification using averaged subword embeddings and a linear softmax classifier.

Each character n-gram of each word is hashed to a row of an embedding table. A text is represented by the
mean of its rows, and a linear layer scores the languages (Joulin, Grave, Bojanowski and Mikolov, EACL 2017).

Averaging discards how much evidence a text provides, so a held-out calibration set is used to fit a
length-dependent temperature and the minimum score at which predictions reach the target precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import (
    bounded_sample,
    typed_literal,
    sample_weight,
    sanitize_text,
    uniform,
)
from cartlake.llm.texts import (
    WordBatch,
    with_arrow_columns,
    broadcast,
    strings_to_bytes,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
)
from cartlake.operators.frames import named

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

BUCKET_BITS = 18
MAX_SUBWORD_LENGTH = 5
EMBEDDING_DIM = 16

EPOCHS = 2
MIN_TRAINING_STEPS = 10_000
EMBEDDING_LEARNING_RATE = 0.3
OUTPUT_LEARNING_RATE = 0.003

# Each full training text is augmented with one passage of each of these lengths, in words.
PASSAGE_WORD_COUNTS = (1, 2, 3, 6, 16)
CALIBRATION_FRACTION = 0.15
LOGIT_SCALES = np.geomspace(0.05, 5, 21)
LENGTH_EXPONENTS = (0, 0.125, 0.25, 0.375, 0.5)


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word's n-grams, including boundary markers, and per-word offsets."""
    prefix, suffix, separator = (
        pa.scalar(marker, pa.large_binary()) for marker in (b"<", b">", b"")
    )
    data, _ = strings_to_bytes(
        pc.binary_join_element_wise(prefix, vocabulary, suffix, separator)
    )
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(characters == ord(">")) + 1
    remaining = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(characters))

    buckets = np.zeros((len(characters), MAX_SUBWORD_LENGTH), np.int32)
    hashes = np.zeros(len(characters) + 1, np.uint64)
    for length in range(MAX_SUBWORD_LENGTH):
        hashes = splitmix64(hashes[:-1] + characters[length:])
        buckets[: len(hashes), length] = hashes >> (64 - BUCKET_BITS)
    offsets = lengths_to_offsets(np.minimum(remaining, MAX_SUBWORD_LENGTH))[
        np.append(0, ends)
    ]
    return buckets[remaining[:, None] > np.arange(MAX_SUBWORD_LENGTH)], offsets


def _count_subwords(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return each text's distinct subword buckets and their counts."""
    words = WordBatch.normalised(texts)
    word_ids, vocabulary = words.numbered()
    buckets, offsets = _hash_subwords(vocabulary)
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    text_word_keys, word_counts = np.unique(
        text_ids << 32 | word_ids, return_counts=True
    )
    word_ids = text_word_keys.astype(np.int32)
    sizes = np.diff(offsets)[word_ids]
    keys = (
        np.repeat(text_word_keys >> 32, sizes) << BUCKET_BITS
        | buckets[concat_ranges(offsets[word_ids], sizes)]
    )
    keys, inverse = np.unique(keys, return_inverse=True)
    bounds = np.searchsorted(keys >> BUCKET_BITS, np.arange(len(texts) + 1))
    counts = np.bincount(inverse, np.repeat(word_counts, sizes)).astype(np.float32)
    return to_list_array(keys % (1 << BUCKET_BITS), bounds), to_list_array(
        counts, bounds
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model whose size is fixed by the number of buckets. ``embeddings`` has one column per bucket."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    lowest_accepted: float = np.inf

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * subword_counts**self.length_power)[:, None]
        )

    def predict(self, texts: pa.Array) -> tuple:
        """Return each text's predicted language, its probability and whether the prediction is accepted."""
        words = WordBatch.normalised(texts)
        word_ids, vocabulary = words.numbered()
        buckets, offsets = _hash_subwords(vocabulary)

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return segment_sums(word_values.take(word_ids), words.bounds)

        sums = np.column_stack(
            [
                sum_by_text(segment_sums(row.take(buckets), offsets))
                for row in self.embeddings
            ]
        )
        subword_counts = np.maximum(sum_by_text(np.diff(offsets)), 1)
        probs = self.probabilities(
            sums @ self.output / subword_counts[:, None], subword_counts
        )

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        can_predict = has_letter & bool(self.languages)
        scores = np.where(can_predict, probs.max(axis=1), 0.0)
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            np.where(can_predict, probs.argmax(axis=1) + 1, 0)
        )
        return labels, scores, can_predict & (scores >= self.lowest_accepted)


@dataclass(frozen=True)
class Example:
    buckets: np.ndarray
    counts: np.ndarray
    language: int


def _fit_sgd(
    examples: list[Example], num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD, using one example per step and a linearly decaying learning rate."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output = rng.normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, num_languages)
    ).astype(np.float32)
    num_steps = max(EPOCHS * len(examples), MIN_TRAINING_STEPS) if examples else 0
    for step, index in enumerate(rng.permutation(num_steps)):
        example = examples[index % len(examples)]
        decay = 1 - step / num_steps
        weights = example.counts / example.counts.sum()
        rows = embeddings[example.buckets]
        mean = weights @ rows
        error = _softmax(mean @ output)
        error[example.language] -= 1
        # Divide by the squared norm so the mean embedding moves equally far for long and short texts.
        step_sizes = weights * (decay * EMBEDDING_LEARNING_RATE / (weights @ weights))
        embeddings[example.buckets] = rows - np.outer(step_sizes, output @ error)
        output -= decay * OUTPUT_LEARNING_RATE * np.outer(mean, error)
    # Only the span of the output layer affects the logits; projecting onto it saves dimensions with few languages.
    basis, output = np.linalg.qr(output)
    return np.ascontiguousarray((embeddings @ basis).T), output


def _calibrate(
    model: LanguageModel, examples: list[Example], precision: float
) -> LanguageModel:
    subword_counts = np.array(
        [example.counts.sum() for example in examples], np.float64
    )
    sums = np.array(
        [model.embeddings[:, example.buckets] @ example.counts for example in examples]
    )
    logits = sums @ model.output / subword_counts[:, None]
    labels = np.array([example.language for example in examples])

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-9
        ).mean()

    grid = product(LOGIT_SCALES, LENGTH_EXPONENTS)
    model = min(
        (replace(model, sharpness=s, length_power=p) for s, p in grid), key=log_loss
    )
    scores = model.probabilities(logits, subword_counts).max(axis=1)
    desc_order = np.argsort(-scores, kind="stable")
    precisions = np.cumsum((logits.argmax(axis=1) == labels)[desc_order]) / np.arange(
        1, len(labels) + 1
    )
    return replace(
        model,
        lowest_accepted=scores[desc_order][precisions >= precision].min(initial=np.inf),
    )


def _sample_training_passages(
    labelled_df: DataFrame, language_counts: dict[str, int], max_documents: int
) -> DataFrame:
    """Draw a language-balanced sample and extract features from the full texts and from short passages."""
    fractions = {
        language: max_documents / len(language_counts) / count
        for language, count in language_counts.items()
    }
    fraction = typed_literal(fractions, "map<string, double>")[F.col("language")]
    sample_df = bounded_sample(
        labelled_df,
        max_documents,
        F.col("draw") * sample_weight(F.col("text")),
        fraction,
    )
    words = F.col("words")
    starts = [
        (uniform(F.col("draw"), F.lit(n)) * F.size(words)).cast("int") + 1
        for n in PASSAGE_WORD_COUNTS
    ]
    passages = [
        F.array_join(F.slice(words, start, n), " ")
        for start, n in zip(starts, PASSAGE_WORD_COUNTS)
    ]
    passages_df = (
        sample_df.repartition(labelled_df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("words", F.split("text", r"\s+"))
        .select(
            "language",
            "draw",
            F.posexplode(F.array("text", *passages)).alias("passage", "text"),
        )
    )
    schema = "buckets array<int>, counts array<float>"
    return with_arrow_columns(
        passages_df, schema, _count_subwords, F.col("text"), chunk_bytes=1 << 18
    ).drop("text")


def _iter_examples(table: pa.Table, languages: tuple[str, ...]) -> Iterator[Example]:
    """Yield examples in a deterministic order, independent of how the sample was partitioned."""
    language_ids = {language: index for index, language in enumerate(languages)}
    order = pc.sort_indices(
        table, [(name, "ascending") for name in ("draw", "passage", "language")]
    )
    buckets, counts, labels = (
        table[name].to_numpy() for name in ("buckets", "counts", "language")
    )
    for row in order.to_numpy():
        if len(buckets[row]):
            yield Example(buckets[row], counts[row], language_ids[labels[row]])


def fit(
    documents: DataFrame,
    language: str = "lang",
    text: str = "text",
    max_documents: int = 4000,
    precision: float = 0.99,
) -> LanguageModel:
    """Fit a model on a language-balanced sample of at most ``max_documents`` labelled texts.

    The acceptance threshold is the lowest score at which predictions on the calibration set, including
    short passages, reach ``precision``. If there are no labelled texts, the model has no languages.
    """
    labelled_df = documents.filter(named(language).isNotNull()).select(
        named(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
        uniform(named(text)).alias("draw"),
    )
    language_counts = dict(
        labelled_df.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column {language} has more than {MAX_LANGUAGES} values.")
    if not language_counts:
        return LanguageModel((), *_fit_sgd([], 1))

    languages = tuple(sorted(language_counts))
    passages_df = _sample_training_passages(labelled_df, language_counts, max_documents)
    table = passages_df.withColumn(
        "calibrates", uniform(F.col("draw")) < CALIBRATION_FRACTION
    ).toArrow()
    training, calibration = (
        list(
            _iter_examples(table.filter(pc.field("calibrates") == held_out), languages)
        )
        for held_out in (False, True)
    )
    # Keep a rare language in training even if all of its texts fell into the calibration split.
    training_languages = {example.language for example in training}
    training += [
        example for example in calibration if example.language not in training_languages
    ]
    model = LanguageModel(languages, *_fit_sgd(training, len(languages)))
    return _calibrate(model, calibration, precision) if calibration else model


def detect_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Classify each full text, adding ``language``, ``language_score`` and ``language_accepted`` columns.

    The score is a calibrated probability. The most likely language is returned even if it is below the
    acceptance threshold, with ties broken by sort order. Null texts, texts without letters, and all texts
    if the model has no languages, get ``und`` with score 0. Existing columns with the three output names
    are overwritten, and other columns have no effect. No shuffle is required.
    """
    model_bc = broadcast(documents.sparkSession, model)
    schema = "language string, language_score double, language_accepted boolean"
    return with_arrow_columns(
        documents,
        schema,
        lambda texts: model_bc.value.predict(texts),
        sanitize_text(text),
    )
