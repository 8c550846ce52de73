"""Tests for the pattern and lexicon classifiers, using synthetic reviews that expose their differences."""

from __future__ import annotations

from cartlake.analytics import review_text
from cartlake.contracts import REVIEWS
from cartlake.functions.sentiment import Vocabulary
from cartlake.plans import silver

# Each case is (title, message, pattern result, lexicon result); results are (sentiment, is_delivery_complaint).
CASES = [
    (None, None, ("neutral", False), ("neutral", False)),
    (None, "Péssimo!", ("neutral", False), ("negative", False)),
    (None, "entrega muito rapida", ("neutral", True), ("positive", True)),
    (None, "Não chegou", ("neutral", False), ("positive", True)),
    (None, "nao funcionou", ("neutral", False), ("neutral", False)),
    (None, "otimo, perfeito, sem problema", ("negative", False), ("positive", False)),
    (None, "ruim ruim bom", ("negative", False), ("neutral", False)),
    ("Atrasado", None, ("neutral", False), ("neutral", True)),
    (None, "nao, recebi", ("neutral", False), ("neutral", False)),
    ("nao", "recebi", ("neutral", False), ("neutral", True)),
    (None, "EXCELENTE", ("positive", False), ("positive", False)),
    (
        None,
        "x " * 50_000 + "demorou e veio quebrado",
        ("negative", True),
        ("negative", True),
    ),
]


def collect_classifications(spark, classify) -> list:
    rows = [("r", "o", 3, title, message, None, None) for title, message, _, _ in CASES]
    classified_df = classify(spark.createDataFrame(rows, REVIEWS.schema))
    return classified_df.select("sentiment", "is_delivery_complaint").collect()


def test_pattern_classifier(spark):
    assert collect_classifications(spark, silver.refine_reviews) == [
        case[2] for case in CASES
    ]


def test_lexicon_classifier(spark):
    assert collect_classifications(spark, review_text.enrich) == [
        case[3] for case in CASES
    ]


def test_lexicon_classifier_accepts_custom_vocabulary(spark):
    vocabulary = Vocabulary(positive=(), negative=("funcionou",), delivery=())
    actual = collect_classifications(
        spark, lambda reviews: review_text.enrich(reviews, vocabulary)
    )
    assert actual == [
        ("negative" if case[1] == "nao funcionou" else "neutral", False)
        for case in CASES
    ]
