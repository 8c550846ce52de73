"""Test the vectorised text helpers against plain Python equivalents."""

from __future__ import annotations

import tracemalloc
from itertools import pairwise, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import super_kmers, texts
from cartlake.llm.texts import WordBatch
from tests.llm.corpus import generate_text


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "é", "\0", " ", "\n", "\xa0", "b" * 15])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_splitting_encoding_and_hashing_match_python(batch):
    words = WordBatch.of(pa.array(["skipped", *batch])[1:])
    assert [words.spelled(*span) for span in pairwise(words.bounds)] == [
        text.encode().split() for text in batch
    ]

    tokens, (token_ids, vocabulary) = (
        words.spelled(0, len(words.starts)),
        words.numbered(),
    )
    assert vocabulary.take(token_ids).to_pylist() == tokens
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(words.hashes()))
        == len(vocabulary)
    )


def test_normalised_words_ignore_case_and_punctuation():
    words = WordBatch.normalised(pa.array(["«Ça» VA—bien, 中文\xa0ok?"]))
    assert [word.decode() for word in words.spelled(0, 9)] == [
        "ça",
        "va",
        "bien",
        "中",
        "文",
        "ok",
    ]


def test_rolling_hashes_are_sensitive_to_order_and_length():
    sequences = [
        sequence
        for width in range(1, 8)
        for sequence in product((1, 2, 3), repeat=width)
    ]
    hashes = {
        texts.rolling_hashes(texts.splitmix64(np.array(s)), len(s)).item()
        for s in sequences
    }
    assert len(hashes) == len(sequences)


def test_chunks_cover_all_rows_and_split_after_oversized_text():
    batch = pa.array(["aa", "b" * 30, "", "cc", "dd"])
    assert [len(chunk) for (chunk,) in texts.iter_chunks(batch, size=10)] == [2, 3]


def test_both_memory_pools_release_unused_memory_before_each_chunk(monkeypatch):
    pools = {"default_memory_pool": Mock(), "system_memory_pool": Mock()}
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, Mock(return_value=pool))
    chunks = texts.iter_chunks(pa.array(["aa", "bb"]), size=2)
    assert [
        [pool.release_unused.call_count for pool in pools.values()] for _ in chunks
    ] == [[1, 1], [2, 2]]


def test_packs_all_windows_of_large_batch_with_bounded_memory():
    ids = np.arange(2000)
    batch = pa.record_batch(
        {
            "text": [generate_text(n, 500, 5000) for n in range(2000)],
            "document": ids,
            "place": ids,
        }
    )
    packer = super_kmers.Packer(
        20,
        pa.array([], pa.large_binary()),
        super_kmers.generate_shortest_codes(0),
        np.int32([]),
    )
    tracemalloc.start()
    try:
        runs = (
            run
            for packed_batch in packer.pack([batch])
            for run in packed_batch["packed"].to_pylist()
        )
        window_count = sum(run.count(b" ") - 19 for run in runs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert window_count == 2000 * 481
    assert peak_bytes < 40 << 20
