"""Vectorised text processing with NumPy, and helpers for applying batch functions to DataFrames."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartlake.llm.columns import with_struct_fields

# A task processes about this much text at a time, plus at most one longer document. The intermediate
# arrays use roughly 50 times as much off-heap memory per executor core.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

MAX_VECTORISED_WORD_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def with_arrow_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Sequence],
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow chunks of ``inputs``.

    Only the input columns leave the JVM. The first, a string or list column, determines chunk boundaries.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(
                *(batch if isinstance(batch, tuple) else [batch]), size=chunk_bytes
            ):
                values = [
                    (
                        value.cast(field.type)
                        if isinstance(value, pa.Array)
                        else pa.array(value, field.type)
                    )
                    for value, field in zip(compute(*chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(values, fields=fields)

    return with_struct_fields(df, F.arrow_udf(compute_chunks, return_type)(*inputs))


def _release_freed_memory() -> None:
    """Release freed Arrow and NumPy memory to the OS, since neither allocator can reuse the other's."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_chunks(
    primary: pa.Array, *others: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield aligned slices of the arrays, splitting after every ``size`` bytes or list items of ``primary``.

    Spark reuses Python workers across jobs, so unused memory is released before each chunk.
    """
    is_list = pa.types.is_list(primary.type)
    sizes = pc.list_value_length(primary) if is_list else pc.binary_length(primary)
    for chunk_slice in split_by_size(sizes.fill_null(0).to_numpy(), size):
        _release_freed_memory()
        yield [values[chunk_slice] for values in (primary, *others)]


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose ``sizes`` sum to less than ``limit``, excluding each slice's last item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    return [
        slice(*bounds)
        for bounds in pairwise([0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(sizes)])
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``strings_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per consecutive segment of ``values``."""
    return pa.LargeListArray.from_arrays(offsets, values)


def bytes_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that occur in ``members``."""
    lookup_table = bytearray(256)
    for member in members:
        lookup_table[member] = True
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit permutation in which each input bit affects all output bits."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each slice of ``data``. Short slices are vectorised, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(
        splitmix64(lengths)
        ^ (uint64_view[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, MAX_VECTORISED_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        block = uint64_view[starts[pending] + offset] & LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = splitmix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. The result depends on their order and on ``width``."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ (left >> 32)) * 0x9E3779B97F4A7C15 + right

    return splitmix64(rolling_reduce(hashes, width, combine_hashes) + np.uint64(width))


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, stored in flat arrays. Text ``i`` starts at word index ``bounds[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordBatch:
        """Split texts into words on the ``separators`` bytes, without normalisation."""
        data, offsets = strings_to_bytes(texts)
        in_word = np.concatenate([[False], ~bytes_isin(data, separators), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @classmethod
    def normalised(cls, texts: pa.Array) -> WordBatch:
        """Split texts into lowercase alphanumeric words, or single characters for scripts without spaces."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), OTHER_PUNCTUATION, " "
        )
        return cls.of(
            pc.replace_substring_regex(cleaned, UNSPACED_SCRIPTS, r" \0 "),
            NOT_ALPHANUMERIC,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def spelled(self, start_index: int, end_index: int) -> list[bytes]:
        """Return the bytes of each word from ``start_index`` to ``end_index`` (exclusive)."""
        spans = zip(
            self.starts[start_index:end_index].tolist(),
            self.ends[start_index:end_index].tolist(),
        )
        return [self.data[start:end].tobytes() for start, end in spans]

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = bytes_to_strings(self.data, offsets)
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``width``-word window. Windows never span texts."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )
