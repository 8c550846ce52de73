"""Pack sliding word windows into super-k-mers and find exact duplicates.

A window's minimiser is the smallest hash among its short word n-grams. Equal windows have the same
minimiser, and adjacent windows usually share one, so a run of them is shuffled to the minimiser's
bucket as a single string (Deorowicz, Kokot, Grabowski and Debudaj-Grabysz, Bioinformatics 2015).

A window is identified by its ``document`` and its ``place``: the document's base position plus the
window's word offset. A row with a null ``packed`` value marks a passage of ``length`` words to remove.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from cartlake.llm import texts
from cartlake.llm.texts import WHITE_SPACE, WordBatch

SCHEMA = "bucket int, document long, place long, length int, packed binary"
MINIMISER_WORDS = 3

# Every word in a packed string is terminated by a whitespace byte. A space terminates a literal word; any
# other terminator is part of a common word's dictionary code, which has up to two preceding bytes.
CODE_ENDINGS = WHITE_SPACE.replace(b" ", b"")
CODE_BYTES = bytes(byte for byte in range(256) if byte not in WHITE_SPACE)
CODE_LENGTHS = range(3)
CODES = sum(len(CODE_BYTES) ** length * len(CODE_ENDINGS) for length in CODE_LENGTHS)


def generate_shortest_codes(count: int) -> pa.Array:
    codes = (
        code
        for length in CODE_LENGTHS
        for code in product(*[CODE_BYTES] * length, CODE_ENDINGS)
    )
    return pa.array(map(bytes, islice(codes, count)), pa.large_binary())


@dataclass(frozen=True)
class Windows:
    """All sliding windows over a batch of word sequences. ``word_numbers`` holds dictionary-encoded words."""

    width: int
    word_numbers: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    rows: np.ndarray
    documents: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, words: WordBatch, width: int, doc_ids: pa.Array, positions: pa.Array
    ) -> Windows:
        starts, row_indices = words.windows(width)
        offsets = positions.to_numpy() - words.bounds[:-1]
        return cls(
            width,
            *words.numbered(),
            starts,
            row_indices,
            doc_ids.to_numpy()[row_indices],
            starts + offsets[row_indices],
        )

    def hashes(self, width: int) -> np.ndarray:
        """Hash every sequence of ``width`` consecutive words. Hashes are deterministic across tasks."""
        data, offsets = texts.strings_to_bytes(self.vocabulary)
        return texts.rolling_hashes(
            texts.hash_slices(data, offsets[:-1], offsets[1:])[self.word_numbers], width
        )

    def minimisers(self) -> np.ndarray:
        ngram_size = min(MINIMISER_WORDS, self.width)
        return texts.rolling_reduce(
            self.hashes(ngram_size), self.width - ngram_size + 1, np.minimum
        )[self.starts].astype(np.int32)

    def earliest(self) -> np.ndarray:
        """Return the index of each window's first occurrence.

        Sorting by hash rules out unique windows. The remaining candidates are sorted by their words.
        """
        hashes = self.hashes(self.width)[self.starts]
        order = np.argsort(hashes)
        is_new_hash = texts.changes(hashes[order])
        candidates = order[~(is_new_hash & np.roll(is_new_hash, -1))]
        earliest = np.arange(len(hashes))
        if len(candidates):
            candidates = candidates[
                np.lexsort((self.places[candidates], self.documents[candidates]))
            ]
            word_ids = sliding_window_view(self.word_numbers, self.width)[
                self.starts[candidates]
            ]
            window_keys = word_ids.view(f"S{word_ids.itemsize * self.width}").ravel()
            _, first_indices, group_ids = np.unique(
                window_keys, return_index=True, return_inverse=True
            )
            earliest[candidates] = candidates[first_indices][group_ids]
        return earliest

    def runs(
        self, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window index and word count of each same-label run of windows selected by ``mask``."""
        indices = np.flatnonzero(mask)
        follows_gap = texts.changes(indices - np.arange(len(indices)))
        run_starts = np.flatnonzero(
            follows_gap
            | texts.changes(self.rows[indices])
            | texts.changes(labels[indices])
        )
        return (
            indices[run_starts],
            np.diff(run_starts, append=len(indices)) + self.width - 1,
        )

    def as_rows(
        self,
        run_starts: np.ndarray,
        buckets: np.ndarray,
        lengths: np.ndarray,
        packed: pa.Array,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "bucket": buckets.astype(np.int32),
                "document": self.documents[run_starts],
                "place": self.places[run_starts],
                "length": lengths.astype(np.int32),
                "packed": packed.cast(pa.binary()),
            }
        )

    def judged(self) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return a mask of first occurrences and the passages covered by later duplicate windows."""
        earliest = self.earliest()
        is_duplicate = (self.documents != self.documents[earliest]) | (
            self.places != self.places[earliest]
        )
        run_starts, lengths = self.runs(is_duplicate, is_duplicate)
        buckets = texts.splitmix64(self.documents[run_starts] ^ self.places[run_starts])
        passages = self.as_rows(run_starts, buckets, lengths, pa.nulls(len(run_starts)))
        return earliest == np.arange(len(earliest)), passages


@dataclass(frozen=True)
class Packer:
    """Packs texts into super-k-mers. Its lookup tables affect row size and partitioning, but not results."""

    width: int
    common_words: pa.Array
    codes: pa.Array
    crowded_minimisers: np.ndarray

    def _coded(self, vocabulary: pa.Array) -> pa.Array:
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        literals = pc.binary_join_element_wise(vocabulary, empty, space)
        # Arrow builds a hash table from the value set, so restrict it to the words in this chunk.
        in_chunk = pc.is_in(self.common_words, vocabulary)
        codes = self.codes.filter(in_chunk).take(
            pc.index_in(vocabulary, self.common_words.filter(in_chunk))
        )
        return pc.coalesce(codes, literals)

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the passages repeated within each chunk of texts, then pack and bucket the remaining windows.

        To avoid skew, windows with a hot minimiser are bucketed individually by their own hash.
        """
        for batch in batches:
            for chunk, doc_ids, positions in texts.iter_chunks(
                batch["text"], batch["document"], batch["place"]
            ):
                windows = Windows.of(
                    WordBatch.of(chunk), self.width, doc_ids, positions
                )
                is_first, passages = windows.judged()
                yield passages

                buckets = windows.minimisers()
                is_hot = pc.is_in(buckets, pa.array(self.crowded_minimisers)).to_numpy(
                    zero_copy_only=False
                )
                if is_hot.any():
                    buckets[is_hot] = windows.hashes(self.width)[
                        windows.starts[is_hot]
                    ].astype(np.int32)
                run_starts, lengths = windows.runs(is_first, buckets)
                word_ids = windows.word_numbers[
                    texts.concat_ranges(windows.starts[run_starts], lengths)
                ]
                data, offsets = texts.strings_to_bytes(
                    self._coded(windows.vocabulary).take(word_ids)
                )
                packed = texts.bytes_to_strings(
                    data, offsets[texts.lengths_to_offsets(lengths)]
                )
                yield windows.as_rows(
                    run_starts, buckets[run_starts], np.zeros_like(lengths), packed
                )


def _unpack_windows(batch: pa.RecordBatch, width: int) -> Windows:
    """Unpack super-k-mers into windows. Codes map one-to-one to words, so they need no decoding."""
    data, offsets = texts.strings_to_bytes(batch["packed"])
    boundaries = np.append(0, np.flatnonzero(texts.bytes_isin(data, WHITE_SPACE)) + 1)
    words = WordBatch(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )
    return Windows.of(words, width, batch["document"], batch["place"])


def find_repeated_passages(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the passages to remove. The input must be sorted by bucket.

    When a bucket spans batches, only the rows containing a window's first occurrence are carried over.
    """
    pending, num_carried = [], 0
    for batch in batches:
        yield batch.filter(batch["packed"].is_null())
        pending.append(batch.filter(batch["packed"].is_valid()))
        if sum(map(len, pending)) > 2 * num_carried:
            combined = pa.concat_batches(pending)
            windows = _unpack_windows(combined, width)
            is_first, passages = windows.judged()
            yield passages
            buckets = combined["bucket"].to_numpy()
            has_first = np.bincount(windows.rows[is_first], minlength=len(combined)) > 0
            pending = [combined.filter(has_first & (buckets == buckets[-1]))]
            num_carried = len(pending[0])
    if sum(map(len, pending)) > num_carried:
        yield _unpack_windows(pa.concat_batches(pending), width).judged()[1]


def count_words_and_minimisers(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``word`` frequencies and ``minimiser`` run counts for each chunk of texts."""
    for batch in batches:
        for chunk, doc_ids, positions in texts.iter_chunks(
            batch["text"], batch["document"], batch["place"]
        ):
            windows = Windows.of(WordBatch.of(chunk), width, doc_ids, positions)
            minimisers = windows.minimisers()
            minimisers, run_counts = np.unique(
                minimisers[texts.changes(minimisers)], return_counts=True
            )
            words = windows.vocabulary.cast(pa.binary())
            names = ["word", "minimiser", "count"]
            yield pa.record_batch(
                [
                    words,
                    pa.nulls(len(words), pa.int32()),
                    np.bincount(windows.word_numbers),
                ],
                names,
            )
            yield pa.record_batch(
                [pa.nulls(len(run_counts), pa.binary()), minimisers, run_counts], names
            )
