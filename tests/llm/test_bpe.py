"""Test the backtracking BPE encoder against the tokenizers library and a naive BPE implementation."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import sys
from itertools import pairwise, product

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import bpe, queries
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    table,
    add_colliding_columns,
)
from tests.support import assert_same_rows, fetch_rows

FRAGMENTS = [
    *" \n\t\xa0\x1c\x85 　'sSà1½.=-😀中\0",
    "  ",
    "'ll",
    "re",
    "<|endoftext|>",
    "<|",
    "the",
    "ing",
]


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def assert_same_tokens(tokenizer, library, batch: list[str]) -> None:
    encoded = tokenizer.encode(pa.array(batch))
    assert encoded.to_pylist() == [
        encoding.ids
        for encoding in library.encode_batch(batch, add_special_tokens=False)
    ]
    assert tokenizer.decode(encoded) == batch


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_library_for_arbitrary_text(tokenizer, library, batch):
    assert_same_tokens(tokenizer, library, batch)


def test_pretokenization_matches_library_across_unicode(tokenizer, library):
    code_points = [
        code for code in range(0, sys.maxunicode, 37) if not 0xD800 <= code < 0xE000
    ]
    assert_same_tokens(tokenizer, library, [f"{chr(code)}'s" for code in code_points])


def test_encodes_long_pretokens_in_linear_time(tokenizer, library):
    rng = random.Random(0)
    letters = "".join(rng.choices("aeinrst", k=100_000))
    assert_same_tokens(
        tokenizer, library, ["a" * 100_001, "=" * 30_001, " " * 50_000, letters]
    )


def test_pretoken_cache_does_not_retain_python_objects():
    tokenizer = queries.load_tokenizer()
    words = pa.array([" ".join(map("".join, product("aeinrstq", repeat=5)))])
    tokenizer.encode(pa.array(["warm up"]))
    blocks_before = sys.getallocatedblocks()
    tokenizer.encode(words)
    assert sys.getallocatedblocks() - blocks_before < 1000
    assert len(tokenizer.known) > 8**5


def test_encoding_is_correct_when_caches_overflow(monkeypatch, library):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 100)
    monkeypatch.setattr(bpe, "PAIR_SLOTS", 7)
    tokenizer = queries.load_tokenizer()
    rng = random.Random(0)
    for _ in range(20):
        words = [
            "".join(rng.choices("aeinrst", k=rng.choice([2, 5, 40]))) for _ in range(60)
        ]
        assert_same_tokens(tokenizer, library, [f"{' '.join(words)}<|endoftext|>"])
        assert len(tokenizer.known) <= 100 + len(words)


@pytest.mark.parametrize("seed", range(10))
def test_encoding_matches_naive_bpe_for_random_merge_tables(seed):
    rng = random.Random(seed)
    vocab = {bytes([byte]): byte for byte in range(256)}
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choices([b"a", b"b", *list(vocab)[256:262]], k=2))
        if b"".join(pair) not in vocab:
            vocab[b"".join(pair)] = len(vocab)
            merges.append(pair)

    def encode_naive(text: str) -> list[int]:
        parts = [letter.encode() for letter in text]
        while candidates := [
            (merges.index(p), pos)
            for pos, p in enumerate(pairwise(parts))
            if p in merges
        ]:
            _, pos = min(candidates)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [vocab[part] for part in parts]

    batch = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(200)]
    assert bpe.Tokenizer(vocab, merges, {}).encode(pa.array(batch)).to_pylist() == list(
        map(encode_naive, batch)
    )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trips_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "a <|endoftext|>é"),
        (3, "same"),
        (3, "same"),
        (4, "long text " * 500_000),
    ]
    result = bpe.decode(
        bpe.encode(add_colliding_columns(table(spark, rows)), tokenizer), tokenizer
    )
    expected = [
        (doc_id, count, text or "")
        for (doc_id, text), count in zip(rows, [0, 0, 4, 1, 1, 1_000_001])
    ]
    assert_same_rows(
        result.select("doc_id", "n_tokens", "decoded_text").collect(), expected
    )
    assert_colliding_columns_preserved(result, "token_ids", "n_tokens")


def test_decoding_matches_library_for_edge_case_ids(spark, tokenizer, library):
    truncated_ids = library.encode("a😀").ids[:-1]
    rows = [
        (None, ""),
        ([], ""),
        ([64, None, -1, 10**12, 65], "ab"),
        (truncated_ids, library.decode(truncated_ids)),
    ]
    result = bpe.decode(
        table(spark, rows, "token_ids array<long>, expected string"), tokenizer
    ).collect()
    assert [row.decoded_text for row in result] == [row.expected for row in result]


def test_token_digests_match_library_on_sample_data(spark, sample_dir, library):
    expected = []
    for doc_id, text in fetch_rows(sample_dir, "SELECT doc_id, text FROM documents"):
        ids = library.encode(text, add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(content).hexdigest() for content in contents],
            )
        )
    assert_same_rows(queries.token_digests(spark, sample_dir).collect(), expected)
