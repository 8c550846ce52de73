"""HyperMinHash sketches of shingle sets (Yu and Weber, IEEE TKDE 2020).

Each shingle is hashed to one of 256 buckets. For the minimum hash in each bucket, a 16-bit register stores
the number of leading zeros and the ten bits after the leading one. The probability that two sets agree
on a register is roughly their Jaccard similarity, plus a known rate of random collisions.

Sketches are densified so that LSH banding also works for short texts: an empty bucket copies the register
of the first non-empty bucket in its own probe order (Shrivastava, ICML 2017). Densified registers are
flagged and excluded from estimates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.texts import WordBatch, changes, splitmix64, rolling_hashes

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
VALUE_BITS = 52
MANTISSA_BITS = 10
MAX_LEADING_ZEROS = 31
DENSIFIED_FLAG = 1 << 15
REGISTER_DTYPE = np.dtype("<u2")

# Maximum probability that a pair exactly at the threshold shares no LSH band.
FALSE_NEGATIVE_RATE = 1e-5
# Number of standard errors an estimate must fall below the threshold to skip the exact comparison.
ERROR_MARGIN_FACTOR = 5
SHINGLES_PER_PRODUCT = 4096


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under ``width`` words is one shingle."""
    words = WordBatch.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingles = rolling_hashes(word_hashes, width)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            sets.append(rolling_hashes(word_hashes[start:end], end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(sorted_shingles[changes(sorted_shingles)])
    return sets


def _flatten_sets(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sets), np.repeat(
        np.arange(len(sets)), [len(shingles) for shingles in sets]
    )


def _densification_order() -> np.ndarray:
    """Return each bucket's probe order: a pseudo-random permutation of all buckets, starting with itself."""
    sort_keys = splitmix64(np.arange(1, BUCKETS**2 + 1)).reshape(BUCKETS, BUCKETS)
    np.fill_diagonal(sort_keys, 0)
    return sort_keys.argsort(axis=1)


def compute_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of sketch registers for each sorted shingle set."""
    hashes, set_ids = _flatten_sets(sets)
    register_indices = set_ids * BUCKETS + (hashes >> (64 - BUCKET_BITS)).astype(
        np.int64
    )
    is_bucket_min = changes(register_indices)
    values = (hashes[is_bucket_min] << BUCKET_BITS >> (64 - VALUE_BITS)) | 1
    fraction, exponent = np.frexp(values.astype(np.float64))
    leading_zeros = np.minimum(VALUE_BITS - exponent, MAX_LEADING_ZEROS)
    mantissa = np.ldexp(2 * fraction - 1, MANTISSA_BITS).astype(np.int32)
    registers = np.full((len(sets), BUCKETS), DENSIFIED_FLAG, REGISTER_DTYPE)
    registers.flat[register_indices[is_bucket_min]] = (
        leading_zeros << MANTISSA_BITS | mantissa
    )

    probe_order = _densification_order()
    probe_ranks = np.ascontiguousarray(probe_order.argsort(axis=1).T, np.uint8)
    for row in registers:
        is_filled = row < DENSIFIED_FLAG
        empty_buckets = np.flatnonzero(~is_filled)
        if 0 < len(empty_buckets) < BUCKETS:
            min_ranks = probe_ranks[is_filled].min(axis=0)
            row[empty_buckets] = (
                row[probe_order[empty_buckets, min_ranks[empty_buckets]]]
                | DENSIFIED_FLAG
            )
    return registers


def band_width(threshold: float) -> int:
    """Return the widest LSH band, in registers, whose miss rate for similar pairs is within ``FALSE_NEGATIVE_RATE``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (BUCKETS // w) <= FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of random register collisions between disjoint sets of the given sizes.

    Each set's bucket minimum is approximately exponentially distributed, and a register near ``x`` covers a
    range of ``x / 2 ** MANTISSA_BITS / (2 ln 2)`` on average. This integrates the two densities times that range.
    """
    load = (left_sizes + right_sizes) / BUCKETS
    balance = left_sizes * right_sizes / (left_sizes + right_sizes) ** 2
    return (
        BUCKETS
        * balance
        * (1 - np.exp(-load) * (1 + load))
        / 2**MANTISSA_BITS
        / (2 * math.log(2))
    )


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return collision-corrected Jaccard estimates for each left sketch (rows) and right sketch (columns)."""
    left_empty = left >= DENSIFIED_FLAG
    right_empty = right >= DENSIFIED_FLAG
    left, right = np.where(left_empty, DENSIFIED_FLAG, left), np.where(
        right_empty, DENSIFIED_FLAG + 1, right
    )
    match_counts = np.stack(
        [np.bitwise_count((right == row).view(np.uint64)).sum(axis=1) for row in left]
    )
    nonempty_counts = (
        BUCKETS - left_empty.astype(np.float32) @ right_empty.astype(np.float32).T
    )
    return (
        match_counts - expected_collisions(left_sizes[:, None], right_sizes)
    ) / nonempty_counts


def jaccard_estimate_lower_bound(threshold: float, sizes: np.ndarray) -> np.ndarray:
    """Return the estimate below which a set of each given size is very unlikely to reach ``threshold``.

    The margin covers the sampling error plus one lost register, which is significant for small sets.
    """
    return (
        threshold
        - ERROR_MARGIN_FACTOR * math.sqrt(threshold * (1 - threshold) / BUCKETS)
        - 1 / np.minimum(sizes, BUCKETS)
    )


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the exact intersection size of each left and right set by multiplying incidence matrices."""
    (left_hashes, left_set_ids), (right_hashes, right_set_ids) = _flatten_sets(
        left
    ), _flatten_sets(right)
    hashes = np.append(left_hashes, right_hashes)
    set_ids = np.append(left_set_ids, right_set_ids + len(left))
    order = np.argsort(hashes, kind="stable")
    set_ids = set_ids[order]
    starts = np.flatnonzero(changes(hashes[order]))
    set_counts = np.diff(starts, append=len(order))
    is_shared = (set_ids[starts] < len(left)) & (
        set_ids[starts + set_counts - 1] >= len(left)
    )
    set_ids = set_ids[np.repeat(is_shared, set_counts)]
    num_shared = int(is_shared.sum())
    columns = np.repeat(np.arange(num_shared), set_counts[is_shared])

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_shared, SHINGLES_PER_PRODUCT):
        batch = slice(*np.searchsorted(columns, [start, start + SHINGLES_PER_PRODUCT]))
        incidence = np.zeros(
            (len(left) + len(right), min(SHINGLES_PER_PRODUCT, num_shared - start)),
            np.float32,
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes
