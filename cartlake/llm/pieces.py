"""Pre-tokenize texts for byte-level BPE, which merges only within each piece.

This is a vectorized equivalent of the standard pre-tokenization regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.texts import bytes_to_strings

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that form a separate piece together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# The code points with Unicode's White_Space property.
WHITE_SPACE = [
    *range(0x9, 0xE),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _classify_code_points() -> np.ndarray:
    """Map each code point to its character class, using Arrow because Python's Unicode tables lag behind."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = bytes_to_strings(data, _character_offsets(data)).cast(pa.string())
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
    ):
        char_classes[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    char_classes[WHITE_SPACE] = SPACE
    return char_classes


class PreTokenizer:
    """Splits texts into pieces. A special token is a single piece and terminates the preceding text."""

    def __init__(self, special_names: Iterable[bytes]):
        self.kinds = _classify_code_points()
        self.special_names = re.compile(
            b"|".join(map(re.escape, sorted(special_names, reverse=True))) or b"(?!)"
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pieces, given the bytes and offsets of the texts."""
        raw = data.tobytes()
        char_offsets = _character_offsets(data)
        special_spans = [
            match.span()
            for span in pairwise(offsets)
            for match in self.special_names.finditer(raw, *span)
        ]
        is_boundary = np.zeros(len(char_offsets), bool)
        is_boundary[
            np.searchsorted(
                char_offsets, np.append(offsets, np.array(special_spans, np.int64))
            )
        ] = True
        is_split = self._starts(
            np.frombuffer(raw.decode().encode("utf-32-le"), "<u4"), is_boundary
        )
        for start, end in np.searchsorted(char_offsets, special_spans):
            is_split[start + 1 : end] = False
        return char_offsets[is_split]

    def _starts(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of piece starts and the end of input. No piece crosses a boundary."""
        char_classes = self.kinds.take(code_points)
        is_split = is_boundary.copy()
        # Each run of one character class is a piece. The last whitespace character before a run is split from
        # the preceding whitespace, and is attached to the run if it is a plain space.
        is_split[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_split[:-2] |= (
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_boundary[1:-1]
        )

        apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + distance]]
                matches = matches[code_points[matches + distance] == letter]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
        return is_split
