"""Test the license scan's filtered join against a brute-force comparison of all blocks and templates."""

from __future__ import annotations

import random
import re

import pytest

from cartlake.llm import licenses, queries
from cartlake.llm.license_templates import Template
from tests.llm.corpus import generate_text, table, add_colliding_columns
from tests.support import assert_same_rows, get_executed_plan, fetch_rows

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(words: list[str], phrase: str) -> list[int]:
    phrase_words = phrase.split()
    return [
        pos
        for pos in range(len(words))
        if words[pos : pos + len(phrase_words)] == phrase_words
    ]


@pytest.mark.parametrize("threshold", [0.6, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    templates = [
        Template(f"t{n}", f"t{n}", generate_text(n, 2 + n % 6, 12), phrase=True)
        for n in range(12)
    ]
    rows = [
        (doc_id, generate_text(100 + doc_id, rng.randrange(60), 16))
        for doc_id in range(60)
    ]
    actual = {
        row.doc_id: row
        for row in licenses.scan(table(spark, rows), templates, threshold).collect()
    }

    for doc_id, text in rows:
        words, blocks, phrases = text.split(), [], []
        for template in templates:
            template_words = set(template.text.split())
            phrases += [
                (pos, template.label)
                for pos in find_phrase_positions(words, template.text)
            ]
            for start in range(0, len(words), 7):
                overlap = len(template_words & set(words[start : start + 14]))
                blocks += [
                    (overlap / len(template_words), overlap, template.label, start)
                ] * (overlap / len(template_words) >= threshold)
        assert actual[doc_id].blocks == sorted(blocks, reverse=True)
        assert actual[doc_id].phrases == sorted(phrases)
    assert sum(len(row.phrases) for row in actual.values()) > 10


def test_handles_edge_case_rows(spark):
    reworded = """permission is granted free of charge to any person obtaining a copy of this software
        and associated files"""
    cases = [
        (1, None, 0, [], []),
        (2, " ,", 0, [], []),
        (None, "UNDER_the\nMIT-license", 4, [(0, "mit")], ["mit"]),
        (3, "é cc by nc CC BY NC", 7, [(1, "cc-by-nc"), (4, "cc-by-nc")], ["cc-by-nc"]),
        (3, "é cc by nc CC BY NC", 7, [(1, "cc-by-nc"), (4, "cc-by-nc")], ["cc-by-nc"]),
        (3, "écc by nc, apache license version 20", 7, [], []),
        (4, "version 2 of the Apache License", 6, [], ["apache-2"]),
        (5, "GNU Lesser General Public License, version 3", 7, [], ["lgpl-3"]),
        (6, reworded, 18, [], ["mit"]),
        (7, "Creative Commons Attribution ShareAli\N{KELVIN SIGN}e", 4, [], ["cc-by"]),
        (
            8,
            "the " * 300_000 + "under the MIT license",
            300_004,
            [(300_000, "mit")],
            ["mit"],
        ),
    ]
    result = licenses.scan(add_colliding_columns(table(spark, cases)))
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.phrases)), row.labels)
        for row in result.collect()
    ]
    assert_same_rows(actual, [(doc_id, *expected) for doc_id, _, *expected in cases])
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result)
    )


def test_license_scan_finds_all_phrases_in_sample(spark, sample_dir):
    expected = []
    for doc_id, text in fetch_rows(sample_dir, "SELECT doc_id, text FROM documents"):
        words = tokenize(text)
        hits = {
            pos: label
            for phrase, label in LICENSE_PHRASES.items()
            for pos in find_phrase_positions(words, phrase)
        }
        labels = ",".join(sorted(set(hits.values())))
        expected.append(
            (
                doc_id,
                len(words),
                len(hits),
                min(hits, default=None),
                max(hits, default=None),
                labels,
            )
        )
    result = queries.license_scan(spark, sample_dir).collect()
    assert_same_rows([row[:6] for row in result], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in result
    )
    assert {"gpl-3", "all-rights-reserved"} <= {
        row.labels for row in result if row.score == 1
    }
