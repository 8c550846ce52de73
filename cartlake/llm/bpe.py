"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes alone yields the same two tokens. The encoder therefore takes the
longest match at each position, falls back to shorter ones until one is compatible with the previous
token, and backtracks if none is. Dead-end positions are never revisited, so encoding runs in time
linear in the text length (van Antwerpen and Neubeck, 2024).
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, batched, chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartlake.llm.columns import sanitize_text
from cartlake.llm.pieces import PreTokenizer
from cartlake.llm.texts import (
    with_arrow_columns,
    broadcast,
    strings_to_bytes,
    changes,
    to_list_array,
    lengths_to_offsets,
    bytes_to_strings,
)
from cartlake.operators.frames import named

# Bytes that map to their own code points in a vocabulary file. The rest are remapped starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

NO_TOKEN = -1
PIECES_PER_PASS = 4096
MEMO_ENTRIES = 1 << 18
MAX_CACHED_PIECE_LENGTH = 32
# Use a prime so that token pairs hash across all cache slots.
PAIR_SLOTS = (1 << 19) - 1


def _build_token_cache(pieces: pa.Array, tokens: Iterable[bytes]) -> pa.RecordBatch:
    """Build a record batch mapping ``piece`` to ``tokens``, which uses far less memory than a dict."""
    return pa.record_batch(
        {"piece": pieces, "tokens": pa.array(tokens, pa.large_binary())}
    )


class Tokenizer:
    """Byte-level BPE tokenizer. Its table sizes depend only on the vocabulary, so it can be broadcast."""

    def __init__(
        self,
        tokens: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        vocab_size = 1 + max([*tokens.values(), *special_tokens.values()])
        id_to_bytes = [b""] * (vocab_size + 1)
        for token_bytes, token_id in [
            *tokens.items(),
            *((name.encode(), i) for name, i in special_tokens.items()),
        ]:
            id_to_bytes[token_id] = token_bytes
        self.lengths = [len(token_bytes) for token_bytes in id_to_bytes]
        self.offsets = lengths_to_offsets(self.lengths)
        self.spellings = np.frombuffer(b"".join(id_to_bytes), np.uint8)

        # Single-byte tokens have rank 0; other tokens take the rank of the merge that produces them.
        self.ranks = [0] * vocab_size
        self.halves = [None] * vocab_size
        self.merge_ranks = {}
        reachable = {bytes([byte]): tokens[bytes([byte])] for byte in range(256)}
        for rank, (left, right) in enumerate(merges, 1):
            if (
                left in reachable
                and right in reachable
                and self._is_compatible(reachable[left], reachable[right])
            ):
                token_id = reachable[left + right] = tokens[left + right]
                self.halves[token_id] = reachable[left], reachable[right]
                self.ranks[token_id] = self.merge_ranks[self.halves[token_id]] = rank

        # On reversed input, the longest match ending at a position is the longest token starting there.
        # The automaton scans a node's edges in insertion order, so common bytes should come first.
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.shorter = [NO_TOKEN] * vocab_size
        for token_bytes, token_id in sorted(
            reachable.items(), key=lambda item: len(item[0]) == 1
        ):
            self.automaton.add_word(token_bytes[::-1].decode("latin-1"), token_id)
            prefixes = (
                token_bytes[:length] for length in range(len(token_bytes) - 1, 0, -1)
            )
            self.shorter[token_id] = next(
                (reachable[p] for p in prefixes if p in reachable), NO_TOKEN
            )
        self.automaton.make_automaton()

        special_bytes = [name.encode() for name in special_tokens]
        self.splitter = PreTokenizer(special_bytes)
        self.special = _build_token_cache(
            pa.array(special_bytes, pa.large_binary()),
            (array("i", [i]).tobytes() for i in special_tokens.values()),
        )
        # Piece-to-tokens cache, populated lazily and reset when full.
        self.known = self.special
        # Direct-mapped cache: each slot holds the last token pair hashed to it and whether it is compatible.
        self.pairs = array("q", [NO_TOKEN]) * PAIR_SLOTS
        self.compatible = bytearray(PAIR_SLOTS)

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Read a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"),
            config["normalizer"]
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added_tokens),
        ]
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
        )

        def token_to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            {
                token_to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in merges],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def _is_compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing merges in reverse rank order."""
        ranks = self.ranks
        merge_pairs = self.halves
        merge_ranks = self.merge_ranks
        rank_limit = float("inf")
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = merge_pairs[left][1]
            elif ranks[right]:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie here.
                rank_limit = ranks[right] + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def _longest_tokens(self, data: bytes) -> list[int]:
        """Find the longest token starting at each position in a single Aho-Corasick pass."""
        matches = np.fromiter(
            chain.from_iterable(self.automaton.iter(data[::-1].decode("latin-1"))),
            np.int32,
        )
        end_positions, token_ids = matches.reshape(-1, 2).T
        return [*token_ids[changes(end_positions)][::-1].tolist(), NO_TOKEN]

    def _encode_pieces(self, pieces: Sequence[bytes]) -> Iterator[bytes]:
        """Yield the token ids of each piece as packed 32-bit integers."""
        lengths = self.lengths
        prefix_tokens = self.shorter
        stride = len(self.lengths)
        cached_pairs = self.pairs
        compatible = self.compatible
        num_slots = len(self.pairs)
        longest_tokens = self._longest_tokens(b"".join(pieces))
        dead_end = bytearray(len(longest_tokens))
        for pos, end in pairwise(accumulate(map(len, pieces), initial=0)):
            token_ids, token_id = [], longest_tokens[pos]
            while pos < end:
                if token_id == NO_TOKEN:
                    dead_end[pos] = True
                    pos -= lengths[token_ids[-1]]
                    token_id = prefix_tokens[token_ids.pop()]
                    continue
                next_pos = pos + lengths[token_id]
                is_valid = next_pos <= end and not dead_end[next_pos]
                if is_valid and token_ids:
                    pair_key = token_ids[-1] * stride + token_id
                    slot = pair_key % num_slots
                    if cached_pairs[slot] != pair_key:
                        cached_pairs[slot], compatible[slot] = (
                            pair_key,
                            self._is_compatible(token_ids[-1], token_id),
                        )
                    is_valid = compatible[slot]
                if is_valid:
                    token_ids.append(token_id)
                    pos, token_id = next_pos, longest_tokens[next_pos]
                else:
                    token_id = prefix_tokens[token_id]
            yield array("i", token_ids).tobytes()

    def _tokens_of(self, pieces: pa.Array) -> pa.Array:
        """Return the tokens for an array of distinct pieces, encoding only the cache misses."""
        if len(self.known) > MEMO_ENTRIES:
            self.known = self.special
        cache_hits = self.known.filter(pc.is_in(self.known["piece"], pieces))
        cache_misses = pieces.filter(pc.invert(pc.is_in(pieces, cache_hits["piece"])))
        batches = batched(cache_misses.to_numpy(zero_copy_only=False), PIECES_PER_PASS)
        encoded = _build_token_cache(
            cache_misses, chain.from_iterable(map(self._encode_pieces, batches))
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(cache_misses), MAX_CACHED_PIECE_LENGTH
        )
        self.known = pa.concat_batches([self.known, encoded.filter(is_cacheable)])
        lookup = pa.concat_batches([cache_hits, encoded])
        return lookup["tokens"].take(pc.index_in(pieces, lookup["piece"]))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = strings_to_bytes(texts)
        piece_offsets = self.splitter.cuts(data, offsets)
        pieces = bytes_to_strings(data, piece_offsets).dictionary_encode()
        tokens, token_offsets = strings_to_bytes(
            self._tokens_of(pieces.dictionary).take(pieces.indices)
        )
        return to_list_array(
            tokens.view(np.int32),
            token_offsets[np.searchsorted(piece_offsets, offsets)] // 4,
        )

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each list of token ids to a string."""
        empty_token_id = len(self.lengths) - 1
        flat_ids = token_ids.flatten().fill_null(empty_token_id).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids > empty_token_id), empty_token_id, flat_ids
        )
        data, offsets = strings_to_bytes(
            bytes_to_strings(self.spellings, self.offsets).take(flat_ids)
        )
        token_counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        texts = bytes_to_strings(
            data, offsets[lengths_to_offsets(token_counts)]
        ).to_pylist()
        return [text.decode(errors="replace") for text in texts]


def encode(documents: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each untruncated text, replacing columns with the same names.

    Rows are encoded independently, without a shuffle and regardless of their other columns. Null or empty
    text yields no tokens. Special tokens in the text map to their ids; none are added automatically.
    """
    tokenizer_bc = broadcast(documents.sparkSession, tokenizer)

    def encode_batch(texts: pa.Array) -> tuple:
        token_ids = tokenizer_bc.value.encode(texts)
        return token_ids, pc.list_value_length(token_ids)

    return with_arrow_columns(
        documents,
        "token_ids array<int>, n_tokens long",
        encode_batch,
        sanitize_text(text),
    )


def decode(
    rows: DataFrame, tokenizer: Tokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into ``decoded_text``, replacing any column with that name.

    A null list decodes to an empty string. Null and unknown ids are skipped, special tokens are kept in
    the output, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer_bc = broadcast(rows.sparkSession, tokenizer)
    token_ids = named(token_ids_col).cast("array<long>")
    return with_arrow_columns(
        rows,
        "decoded_text string",
        lambda ids: [tokenizer_bc.value.decode(ids)],
        token_ids,
    )


def round_trip(
    documents: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass to validate the tokens used for training.

    Adds ``n_tokens``, ``token_bytes`` (the ids as little-endian 32-bit integers) and ``decoded_text``.
    """
    tokenizer_bc = broadcast(documents.sparkSession, tokenizer)

    def round_trip_batch(texts: pa.Array) -> tuple:
        token_ids = tokenizer_bc.value.encode(texts)
        packed = bytes_to_strings(
            token_ids.values.to_numpy().astype("<u4"), 4 * token_ids.offsets.to_numpy()
        )
        return (
            pc.list_value_length(token_ids),
            packed,
            tokenizer_bc.value.decode(token_ids),
        )

    schema = "n_tokens long, token_bytes binary, decoded_text string"
    return with_arrow_columns(documents, schema, round_trip_batch, sanitize_text(text))
