"""Two keyword-based sentiment classifiers for Portuguese reviews.

The pattern classifier matches substrings of the lowercased message, with negative terms taking
precedence. The lexicon classifier takes a majority vote over the distinct words in the normalized
title and message. Neither handles negation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions.text import contains_any

MAX_BAD_SCORE = 3
SENTIMENTS = ("positive", "negative", "neutral")


@dataclass(frozen=True)
class Vocabulary:
    """Terms that indicate positive sentiment, negative sentiment and delivery issues."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]
    delivery: tuple[str, ...]


def _terms(comma_separated: str) -> tuple[str, ...]:
    return tuple(comma_separated.split(", "))


# Substrings matched by the pattern classifier.
PATTERNS = Vocabulary(
    positive=_terms("excelente, otimo, perfeito, rapido, recomendo, amei, qualidade"),
    negative=_terms("pessimo, horrivel, problema, defeito, quebrado, ruim, cancelado"),
    delivery=_terms(
        "atraso, atrasou, nao recebi, nao chegou, demora, demorou, prazo, entrega, extraviado, "
        "perdido"
    ),
)

# Lexicon classifier terms. Sentiment terms match whole words; delivery terms match substrings.
LEXICON = Vocabulary(
    positive=_terms(
        "excelente, otimo, perfeito, rapido, recomendo, amei, adorei, satisfeito, parabens, "
        "pontual, lindo, funciona, qualidade, gostei, maravilhoso, chegou, bom, rapida, entregou, "
        "certo, correto, recomendado, feliz, contente"
    ),
    negative=_terms(
        "pessimo, horrivel, problema, defeito, quebrado, errado, cancelado, fraude, estragado, "
        "decepcionante, ruim, lento, lenta, triste, insatisfeito, parou, falhou"
    ),
    delivery=_terms(
        "atraso, atrasou, nao recebi, nao chegou, demora, demorou, prazo, entrega, "
        "transportadora, correios, extraviado, perdido, sumiu, nao apareceu, atrasada, atrasado"
    ),
)


def is_bad_score(score: Column) -> Column:
    """Check whether a score counts as a bad review; null if the score is null."""
    return score <= MAX_BAD_SCORE


def pattern_sentiment(
    lowercase_text: Column, vocabulary: Vocabulary = PATTERNS
) -> Column:
    """Classify text by substring match, checking negative terms first and defaulting to neutral."""
    return (
        F.when(contains_any(lowercase_text, vocabulary.negative), "negative")
        .when(contains_any(lowercase_text, vocabulary.positive), "positive")
        .otherwise("neutral")
    )


def count_lexicon_matches(tokens: Column, terms: tuple[str, ...]) -> Column:
    """Count the distinct lexicon terms that occur in ``tokens``."""
    return F.size(F.array_intersect(tokens, F.lit(list(terms)).cast("array<string>")))


def majority_sentiment(positive_count: Column, negative_count: Column) -> Column:
    """Return the sentiment with more matches, or neutral on a tie."""
    return (
        F.when(positive_count > negative_count, "positive")
        .when(positive_count < negative_count, "negative")
        .otherwise("neutral")
    )
