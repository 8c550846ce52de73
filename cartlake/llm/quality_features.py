"""Encode a text's hashed words, structural statistics and metadata as one sparse feature vector."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm import texts
from cartlake.llm.texts import WordBatch

WORD_BUCKETS = 1 << 17
METADATA_BUCKETS = 1 << 12
STRUCTURE_SLOTS = 1 << 8
NUM_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + STRUCTURE_SLOTS

# Each statistic is in [0, 1] and is interpolated between the two nearest of this many evenly spaced knots.
NUM_KNOTS = 9
ROW_INDEX_SHIFT = 40

# Each class yields one statistic, based on the fraction of a text's bytes that belong to it.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = texts.concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            self.features[entries],
            self.values[entries],
            texts.lengths_to_offsets(sizes),
        )


def _count_values_per_row(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> SparseRows:
    """Count the occurrences of each value per row, using only its low ``ROW_INDEX_SHIFT`` bits."""
    value_mask = (1 << ROW_INDEX_SHIFT) - 1
    packed_keys = np.sort(
        row_indices << ROW_INDEX_SHIFT | (values & value_mask).astype(np.int64)
    )
    run_starts = np.flatnonzero(texts.changes(packed_keys))
    offsets = np.searchsorted(
        packed_keys[run_starts], np.arange(n_rows + 1) << ROW_INDEX_SHIFT
    )
    return SparseRows(
        packed_keys[run_starts] & value_mask,
        np.diff(run_starts, append=len(packed_keys)),
        offsets,
    )


def _compute_text_statistics(
    batch: pa.Array, words: WordBatch, hashes: np.ndarray, term_counts: SparseRows
) -> np.ndarray:
    """Compute one row of character class, length and repetition statistics per text."""
    data, offsets = texts.strings_to_bytes(batch)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    lines = WordBatch.of(batch, b"\n")

    def compute_duplicate_ngram_ratio(
        tokens: WordBatch, token_hashes: np.ndarray, n: int
    ) -> np.ndarray:
        starts, row_indices = tokens.windows(n)
        distinct = np.diff(
            _count_values_per_row(
                row_indices, texts.rolling_hashes(token_hashes, n)[starts], len(batch)
            ).offsets
        )
        total = np.bincount(row_indices, minlength=len(batch))
        return (total - distinct) / np.maximum(total, 1)

    return np.column_stack(
        [
            *(
                np.sqrt(
                    texts.segment_sums(texts.bytes_isin(data, byte_class), offsets)
                    / n_bytes
                )
                for byte_class in BYTE_CLASSES
            ),
            np.log2(n_words) / 16,
            np.log2(n_bytes / n_words) / 5,
            texts.segment_sums(word_lengths == 1, words.bounds) / n_words,
            texts.segment_sums(word_lengths <= 3, words.bounds) / n_words,
            (words.counts - np.diff(term_counts.offsets)) / n_words,
            np.sqrt(
                texts.segment_sums(
                    term_counts.values * (term_counts.values - 1), term_counts.offsets
                )
            )
            / n_words,
            compute_duplicate_ngram_ratio(words, hashes, 3),
            compute_duplicate_ngram_ratio(lines, lines.hashes(), 1),
        ]
    )


def _fixed_width_rows(features: np.ndarray, values: np.ndarray) -> SparseRows:
    return SparseRows(
        features.ravel(),
        values.ravel(),
        np.arange(len(features) + 1) * features.shape[1],
    )


def _encode_piecewise_linear(statistics: np.ndarray) -> SparseRows:
    scaled = statistics.clip(0, 1) * (NUM_KNOTS - 1)
    lower = np.minimum(scaled.astype(np.int64), NUM_KNOTS - 2)
    features = (
        WORD_BUCKETS
        + METADATA_BUCKETS
        + NUM_KNOTS * np.arange(statistics.shape[1])
        + lower
    )
    return _fixed_width_rows(
        np.hstack([features, features + 1]),
        np.hstack([lower + 1 - scaled, scaled - lower]),
    )


def _sparse_hstack(blocks: list[SparseRows]) -> SparseRows:
    offsets = sum(block.offsets for block in blocks)
    features = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float32)
    write_offsets = offsets[:-1]
    for block in blocks:
        sizes = np.diff(block.offsets)
        entries = texts.concat_ranges(write_offsets, sizes)
        write_offsets = write_offsets + sizes
        features[entries], values[entries] = block.features, block.values
    return SparseRows(features, values, offsets)


def extract_features(batch: pa.Array, metadata_hashes: pa.Array) -> SparseRows:
    """Build one feature vector per full text. Word features have unit L2 norm regardless of text length."""
    words = WordBatch.of(pc.ascii_lower(batch))
    hashes = words.hashes()
    term_counts = _count_values_per_row(
        np.repeat(np.arange(len(batch)), words.counts),
        hashes % WORD_BUCKETS,
        len(batch),
    )
    term_frequencies = term_counts.values / np.repeat(
        words.counts, np.diff(term_counts.offsets)
    )
    metadata = WORD_BUCKETS + metadata_hashes.flatten().to_numpy() % METADATA_BUCKETS
    return _sparse_hstack(
        [
            SparseRows(
                term_counts.features, np.sqrt(term_frequencies), term_counts.offsets
            ),
            SparseRows(
                metadata,
                np.ones(len(metadata)),
                texts.lengths_to_offsets(pc.list_value_length(metadata_hashes)),
            ),
            _encode_piecewise_linear(
                _compute_text_statistics(batch, words, hashes, term_counts)
            ),
        ]
    )
