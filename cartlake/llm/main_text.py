"""Extract the main article from a web page as its maximum-scoring subsequence.

Words score positive and tags negative, and one linear scan finds the contiguous span with the
highest sum (Pasternack and Roth, WWW 2009). Weights are learned from labelled pages, whose article is
marked by ``<article>``, ``<main>`` or a role. This markup is excluded from the features. During extraction
it only adjusts the weights, so the span may extend beyond the marked element or cover just part of it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import bounded_sample, sample_weight, sanitize_text, uniform
from cartlake.llm.html_pages import Feature, Page
from cartlake.llm.texts import with_arrow_columns
from cartlake.operators.joins import shuffle_partitions

# The prior probability that a token in each zone is content, and the strength of that prior as a
# pseudo-count of tokens.
CONTENT_PRIORS = {"in densest": 0.9, "beside densest": 0.05, "link list": 0.0}
PRIOR_TOKENS = 200

# The fraction by which a token's non-content probability is reduced if it belongs to the marked article.
MARKUP_CONFIDENCE = 0.9
# Content probability multipliers for tokens at the start of a continuation and in an unrelated article.
SEAM_FACTOR, FOREIGN_FACTOR = 0.05, 0.002
# A marked element with this many words has even odds of being only the lead; the odds fall steeply with length.
LEAD_WORDS, LEAD_STEEPNESS = 40, 6


def find_max_score_span(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and end of the first maximum-sum subarray, or an empty span if no score is positive."""
    best_sum = 0.0
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum, best_span = running_sum, (start, end)
    return best_span


@dataclass(frozen=True)
class Extractor:
    """Article extraction model. ``counts`` maps each feature to its (content, total) labelled token counts."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def content_share(self, feature: Feature) -> float:
        content_count, total_count = self.counts.get(feature, (0, 0))
        return (content_count + PRIOR_TOKENS * CONTENT_PRIORS[feature[0]]) / (
            total_count + PRIOR_TOKENS
        )

    def _shares(self, page: Page) -> list[float]:
        """Estimate each token's content probability from its feature and any article markup."""
        features = page.features()
        feature_probs = {
            feature: self.content_share(feature) for feature in set(features)
        }
        if not (marked_article := page.marked_article()):
            return [feature_probs[feature] for feature in features]
        lead_prob = 1 / (1 + (marked_article.words / LEAD_WORDS) ** LEAD_STEEPNESS)
        factors = {
            "own": 1,
            "seam": SEAM_FACTOR,
            "foreign": FOREIGN_FACTOR,
            "unmarked": lead_prob,
        }

        def adjust_for_markup(feature: Feature, part: str) -> float:
            prob = feature_probs[feature] * factors[part]
            return (
                prob + MARKUP_CONFIDENCE * (1 - prob)
                if part == "own" and feature[0] != "link list"
                else prob
            )

        return list(map(adjust_for_markup, features, page.parts(marked_article)))

    def article(self, source: str) -> str:
        """Extract the article text, scoring words by their content probability and tags by its logarithm."""
        page = Page(source)
        start, end = find_max_score_span(
            math.log(prob) if text is None else word_count * prob
            for (_, text, word_count), prob in zip(page.tokens, self._shares(page))
        )
        return page.text(start, end) if end else ""


def _count_labelled_features(source: str) -> list[tuple[str, str, int, int]]:
    page = Page(source)
    if not (marked_article := page.marked_article()):
        return []
    content_counts = Counter()
    total_counts = Counter()
    for (_, text, word_count), feature, is_content in zip(
        page.tokens, page.features(), page.within(marked_article)
    ):
        token_count = 1 if text is None else word_count
        total_counts[feature] += token_count
        content_counts[feature] += token_count * is_content
    return [
        (*feature, content_counts[feature], total_counts[feature])
        for feature in total_counts
    ]


def fit(pages: DataFrame, html: str = "html", max_pages: int = 2000) -> Extractor:
    """Learn weights from the marked articles in a sample of at most ``max_pages`` pages.

    To label a page manually, wrap its content in ``<article>``. Without labelled pages, the priors are used.
    There are only a few hundred features, so their counts are safe to collect to the driver.
    """
    sources = pages.select(sanitize_text(html).alias("source"))
    sample = bounded_sample(
        sources, max_pages, uniform(F.col("source")) * sample_weight(F.col("source"))
    )

    def count_features(batch: pa.Array) -> list:
        return [[_count_labelled_features(source) for source in batch.to_pylist()]]

    schema = (
        "features array<struct<zone: string, kind: string, content: long, seen: long>>"
    )
    counts = with_arrow_columns(
        sample.repartition(shuffle_partitions(pages.sparkSession)),
        schema,
        count_features,
        F.col("source"),
    )
    totals = (
        counts.select(F.inline("features"))
        .groupBy("zone", "kind")
        .sum("content", "seen")
    )
    return Extractor(
        {
            (zone, kind): (content, total)
            for zone, kind, content, total in totals.collect()
        }
    )


def extract_main_text(
    pages: DataFrame, extractor: Extractor, html: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from each full page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    removed, even inside an article. Character references are decoded, and whitespace and block boundaries
    collapse to single spaces. If two spans tie, the first is used. Null, empty and boilerplate-only pages
    yield an empty string. Rows are processed independently, without a shuffle.
    """

    def extract_articles(batch: pa.Array) -> list:
        return [[extractor.article(source) for source in batch.to_pylist()]]

    return with_arrow_columns(
        pages, "text string", extract_articles, sanitize_text(html)
    )
