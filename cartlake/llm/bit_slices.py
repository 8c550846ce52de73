"""Bit-sliced arithmetic over a block of integer vectors (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

Values are stored as bit slices: bitmap ``j`` holds bit ``j`` of every row's value, packed 64 rows per
word. Addition takes a few bitwise operations per slice and is vectorized across all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_DTYPE = np.dtype("<u8")


def pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    ).view(WORD_DTYPE)


def bitmap_to_row_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def carry_save_add(operands: np.ndarray) -> np.ndarray:
    """Reduce the operands to at most two with the same total, replacing each triple with a sum and a carry."""
    while len(operands) > 2:
        num_operands, num_slices, num_words = operands.shape
        third = num_operands // 3
        (a, b, c), remainder = (
            operands[: 3 * third].reshape(3, third, num_slices, num_words),
            operands[3 * third :],
        )
        operands = np.empty(
            (num_operands - third, num_slices + 1, num_words), WORD_DTYPE
        )
        operands[:third, 0] = operands[third:, -1] = 0
        carries = operands[:third, 1:]
        sums = operands[third : 2 * third, :-1]
        propagate = a ^ b
        np.bitwise_xor(propagate, c, out=sums)
        np.bitwise_and(a, b, out=carries)
        propagate &= c
        carries |= propagate
        operands[2 * third :, :-1] = remainder
    return operands


def shifted_sum(terms: list[tuple[int, np.ndarray]], num_words: int) -> np.ndarray:
    """Return the bit-sliced sum of all ``(shift, operands)`` terms, left-shifting each by its ``shift``."""
    reduced = [
        (shift, operand)
        for shift, operands in terms
        for operand in carry_save_add(operands)
    ]
    bit_width = max((shift + len(operand) for shift, operand in reduced), default=0)
    aligned = np.zeros((max(len(reduced), 2), bit_width, num_words), WORD_DTYPE)
    for row, (shift, operand) in zip(aligned, reduced):
        row[shift : shift + len(operand)] = operand
    left, right = carry_save_add(aligned)
    total = left ^ right
    generated_carries = left & right
    carry = np.zeros(num_words, WORD_DTYPE)
    for bit_slice, generated_carry in zip(total, generated_carries):
        propagated_carry = bit_slice & carry
        bit_slice ^= carry
        carry = propagated_carry | generated_carry
    total = np.vstack([total, carry])
    return total[: np.flatnonzero(total.any(axis=1)).max(initial=0) + 1]


def top_k_rows(slices: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` eligible rows with the largest values, breaking ties by lowest index."""
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in slices[::-1]:
        higher = tied & bit_slice
        num_higher = int(np.bitwise_count(higher).sum())
        if num_higher > k:
            tied = higher
        else:
            selected = selected | higher
            tied = tied ^ higher
            k = k - num_higher
    return np.append(bitmap_to_row_indices(selected), bitmap_to_row_indices(tied)[:k])


@dataclass(frozen=True)
class BitSlicedBlock:
    """Bit slices of each attribute's offset from its block minimum, with shape (attribute, bit, word)."""

    minima: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> BitSlicedBlock:
        minima = vectors.min(axis=0)
        offsets = (vectors - minima).T
        bit_positions = range(max(int(offsets.max()).bit_length(), 1))
        return cls(
            minima,
            np.stack(
                [pack_bitmaps(offsets >> bit & 1 == 1) for bit in bit_positions], axis=1
            ),
        )

    def search(
        self, query: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` eligible rows by inner product with ``query``.

        Each weight is converted to non-adjacent form, a difference of two sparse binary numbers. A negative
        digit adds the attribute's bitwise complement, which introduces the same constant bias for all rows.
        """
        half = query >> 1
        nonzero_digits = half ^ (query + half)
        plus = (query + half) & nonzero_digits
        minus = half & nonzero_digits
        terms = [
            (
                shift,
                np.concatenate(
                    [
                        self.slices[plus >> shift & 1 == 1],
                        ~self.slices[minus >> shift & 1 == 1],
                    ]
                ),
            )
            for shift in range(int(nonzero_digits.max()).bit_length())
        ]
        _, num_bits, num_words = self.slices.shape
        total = shifted_sum(terms, num_words)
        row_indices = top_k_rows(total, eligible, k)

        # The inner products fit in 64 bits, so they can be computed modulo 2 ** 64.
        score_bits = (
            total[:64, row_indices // 64] >> (row_indices % 64).astype(WORD_DTYPE) & 1
        )
        sums = (
            (score_bits << np.arange(len(score_bits), dtype=WORD_DTYPE)[:, None])
            .sum(axis=0)
            .astype(np.int64)
        )
        return (
            row_indices,
            sums + (query * self.minima - minus * (2**num_bits - 1)).sum(),
        )
