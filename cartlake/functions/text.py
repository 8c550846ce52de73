"""Normalization, tokenization and label formatting for Portuguese text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions.logic import any_of

# Accented variants of each base letter, used for accent-insensitive matching.
ACCENTS = {"a": "áàãâä", "e": "éèêë", "i": "íìîï", "o": "óòõôö", "u": "úùûü", "c": "ç"}

# Unicode's White_Space characters, which end at U+3000, and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def normalize(text: Column) -> Column:
    """Lowercase the text, strip accents, replace remaining symbols with spaces, and trim.

    Null becomes an empty string. Internal whitespace is not collapsed, so phrases do not match
    across punctuation.
    """
    accented = "".join(ACCENTS.values())
    unaccented = "".join(letter * len(variants) for letter, variants in ACCENTS.items())
    unaccented_text = F.translate(F.lower(text), accented, unaccented)
    cleaned_text = F.regexp_replace(
        unaccented_text, r"[^a-z0-9 \x1c-\x1f\p{IsWhite_Space}]", " "
    )
    return F.coalesce(F.btrim(cleaned_text, F.lit(WHITE_SPACE)), F.lit(""))


def words(normalized_text: Column) -> Column:
    """Tokenize normalized text into words, preserving their order."""
    return F.regexp_extract_all(normalized_text, F.lit("[a-z0-9]+"), 0)


def bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    bigram_count = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, bigram_count),
        F.slice(tokens, 2, bigram_count),
        lambda first, second: F.concat_ws(" ", first, second),
    )


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the terms as a substring."""
    return any_of(text.contains(term) for term in terms)


def display_label(name: Column) -> Column:
    """Title-case each sequence of letters in a name, e.g. ``credit_card`` becomes ``Credit Card``."""
    segments = F.regexp_extract_all(
        F.translate(name, "_", " "), F.lit(r"\p{L}+|\P{L}+"), 0
    )
    return F.array_join(F.transform(segments, lambda segment: F.initcap(segment)), "")
