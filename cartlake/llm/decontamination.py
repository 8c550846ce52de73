"""Detect benchmark contamination in a corpus using approximate string matching.

Texts are compared word by word, ignoring case and punctuation. An item of ``n`` words matches a passage
within ``k = floor(error_rate * n)`` word insertions, deletions or substitutions. If the item is split
into ``k + 1`` pieces, at least one must match exactly (pigeonhole principle), so only the windows around
exact piece hits need checking. These are verified with bit-parallel edit distance (Myers, JACM 1999).
There are no false negatives, and the corpus is never shuffled.

A common phrase can be a piece of thousands of items, so hits are first filtered in batches by how many
of the surrounding words occur in the item.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import sanitize_text, unique_column_name
from cartlake.llm.texts import (
    WordBatch,
    with_arrow_columns,
    broadcast,
    lengths_to_offsets,
    segment_sums,
    split_by_size,
    concat_ranges,
    rolling_hashes,
)
from cartlake.operators.frames import named
from cartlake.operators.ordered import with_preceding_aggregates
from cartlake.scratch import materialize, materialize_with_metrics, release

# Size limit for the benchmark text that is indexed and broadcast at once.
INDEX_BYTES = 16 << 20
PREFILTER_BITS = 22
# Approximate batch size for filtering, in hits or in words around hits.
SCREENED_AT_ONCE = 1 << 17


def closest_passage(pattern: Sequence, text: Iterable) -> tuple[int, int]:
    """Return the edit distance and end offset of the first passage of ``text`` closest to ``pattern``.

    Bit ``i`` of ``vert_pos`` or ``vert_neg`` is set if the distance increases or decreases from row ``i``
    to the next in the current column of the dynamic programming matrix.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class PieceIndex:
    """Index of benchmark item pieces, sorted by hash, with a prefilter that skips most binary searches."""

    def __init__(self, item_ids: list, texts: pa.Array, error_rate: float):
        self.item_ids = item_ids
        self.words = WordBatch.normalised(texts)
        self.sizes = self.words.counts.tolist()
        rate = Fraction(str(error_rate))
        self.budgets = [math.floor(rate * size) for size in self.sizes]
        pieces = [
            (item, start, end - start)
            for item, (size, max_edits) in enumerate(zip(self.sizes, self.budgets))
            if size
            for start, end in pairwise(
                size * i // (max_edits + 1) for i in range(max_edits + 2)
            )
        ]
        items, offsets, widths = np.array(pieces, np.int64).reshape(-1, 3).T
        self.widths = sorted(set(widths.tolist()))
        word_hashes = self.words.hashes()
        starts = self.words.bounds[items] + offsets
        hashes = np.zeros(len(pieces), np.uint64)
        for width in self.widths:
            hashes[widths == width] = rolling_hashes(word_hashes, width)[
                starts[widths == width]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.pieces = np.column_stack([items, offsets])[order]
        self.sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self.sieve[hashes >> (64 - PREFILTER_BITS)] = True
        self.pair_bits = max(4 * len(word_hashes), 1).bit_length()
        self.may_have_word = np.zeros(1 << self.pair_bits, bool)
        self.may_have_word[
            self._pairs(
                np.repeat(np.arange(len(texts)), self.words.counts), word_hashes
            )
        ] = True

    def _pairs(self, items: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
        """Map each (item, word) pair to a slot in ``may_have_word`` using Fibonacci hashing."""
        return (word_hashes + items.astype(np.uint64)) * 0x9E3779B97F4A7C15 >> (
            64 - self.pair_bits
        )

    def _hits(self, words: WordBatch, word_hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of exact piece hits as three rows: text index, item index and the item's implied start."""
        for width in self.widths:
            hashes = rolling_hashes(word_hashes, width)
            positions = np.flatnonzero(self.sieve[hashes >> (64 - PREFILTER_BITS)])
            lows, highs = (
                np.searchsorted(self.hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            counts = highs - lows
            for batch in split_by_size(counts, SCREENED_AT_ONCE):
                hit_starts = np.repeat(positions[batch], counts[batch])
                items, offsets = self.pieces[
                    concat_ranges(lows[batch], counts[batch])
                ].T
                hits = np.stack(
                    [
                        np.searchsorted(words.bounds, hit_starts, "right") - 1,
                        items,
                        hit_starts - offsets,
                    ]
                )
                hits = hits[:, np.lexsort(hits)]
                yield hits[:, np.diff(hits, prepend=-1).any(axis=0)]

    def _promising_hits(self, words: WordBatch) -> Iterator[list[int]]:
        """Yield hits where at least ``n - k`` of the ``n`` words from the implied start may occur in the item.

        This never drops a true match: only an insertion, which costs one edit, shifts a word out of the window.
        """
        word_hashes = words.hashes()
        sizes = self.words.counts
        min_overlap = sizes - self.budgets
        for hits in self._hits(words, word_hashes):
            for batch in split_by_size(sizes[hits[1]], SCREENED_AT_ONCE):
                texts, items, starts = hits[:, batch]
                window_starts = np.maximum(starts, words.bounds[texts])
                lengths = (
                    np.minimum(starts + sizes[items], words.bounds[texts + 1])
                    - window_starts
                )
                slots = self._pairs(
                    np.repeat(items, lengths),
                    word_hashes[concat_ranges(window_starts, lengths)],
                )
                overlap = segment_sums(
                    self.may_have_word[slots], lengths_to_offsets(lengths)
                )
                yield from hits[:, batch].T[overlap >= min_overlap[items]].tolist()

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return the id, edit distance and end offset of every matching item's closest passage."""
        words = WordBatch.normalised(texts)
        bounds = words.bounds.tolist()
        candidate_spans = defaultdict(set)
        for text, item, start in self._promising_hits(words):
            span_start = start - self.budgets[item]
            span_end = start + self.sizes[item] + self.budgets[item]
            candidate_spans[text, item].add(
                (max(span_start, bounds[text]), min(span_end, bounds[text + 1]))
            )

        matches_by_text = [[] for _ in range(len(texts))]
        for (text, item), spans in candidate_spans.items():
            pattern = self.words.spelled(*self.words.bounds[item : item + 2])
            passages = []
            for span_start, span_end in _merge_spans(spans):
                distance, end = closest_passage(
                    pattern, words.spelled(span_start, span_end)
                )
                passages.append((distance, span_start + end - bounds[text]))
            if min(passages)[0] <= self.budgets[item]:
                matches_by_text[text].append((self.item_ids[item], *min(passages)))
        return matches_by_text


def _split_item_blocks(items: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into blocks that exceed ``index_bytes`` by less than one item."""
    item_bytes = F.octet_length("text").cast("long") + 1
    items, metrics = materialize_with_metrics(
        items.distinct(), size=F.coalesce(F.sum(item_bytes), F.lit(0))
    )
    if metrics["size"] <= index_bytes:
        return [items]
    offsets_df = materialize(
        with_preceding_aggregates(
            items, [], ["item_id", "text"], sums={"before": item_bytes}
        )
    )
    starts = range(0, metrics["size"], index_bytes)
    return [
        offsets_df.filter(F.col("before").between(start, start + index_bytes - 1))
        for start in starts
    ]


def _with_matches(
    documents: DataFrame, items: DataFrame, error_rate: float, text: str
) -> DataFrame:
    table = items.toArrow()
    index = PieceIndex(
        table["item_id"].to_pylist(), table["text"].combine_chunks(), error_rate
    )
    index_bc = broadcast(documents.sparkSession, index)
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"matches array<struct<item_id: {id_type}, distance: int, end_word: long>>"
    return with_arrow_columns(
        documents,
        schema,
        lambda texts: [index_bc.value.matches(texts)],
        sanitize_text(text),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.25,
    text: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Match each text against ``benchmark`` (``item_id``, ``text``), adding ``matches`` and ``contaminated``.

    Each match has the ``item_id``, the minimum edit ``distance`` in words, and the exclusive ``end_word``
    of the first passage at that distance. Existing columns with the two output names are overwritten;
    all others pass through, including nulls and duplicates. Null or empty texts and items never match,
    and duplicate items count once. A benchmark larger than ``index_bytes`` is processed in blocks, with
    one pass over the documents per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    first, *rest = _split_item_blocks(
        benchmark.select("item_id", sanitize_text("text").alias("text")), index_bytes
    )
    result_df = _with_matches(documents, first, error_rate, text)
    prev_matches_col = unique_column_name(documents, "earlier")
    materialized_df = None
    for block in rest:
        prev_df = materialized_df
        materialized_df = materialize(
            result_df.withColumnRenamed("matches", prev_matches_col)
        )
        if prev_df is not None:
            release(prev_df)
        result_df = _with_matches(materialized_df, block, error_rate, text)
        result_df = result_df.withColumn(
            "matches", F.concat(prev_matches_col, "matches")
        ).drop(prev_matches_col)
    return result_df.withColumns(
        {"matches": F.sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", **kwargs
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving all columns unchanged."""
    wrapped_df = documents.select(F.struct("*").alias("row"), named(text).alias("text"))
    return (
        find_contamination(wrapped_df, benchmark, **kwargs)
        .filter("NOT contaminated")
        .select("row.*")
    )
