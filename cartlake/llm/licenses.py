"""Finding licence notices by an exact set-similarity join, with built-in expressions only.

Texts are cut into blocks of words that overlap by half, where a half is as long as the longest
template, so every notice lies whole in some block. A block matches a template if it holds at least
the threshold's share of the template's distinct words. With all words ordered from the rarest in the
corpus to the commonest, three filters discard pairs without losing one (Xiao, Wang, Lin and Yu, WWW 2008):

- prefix: a block must hold one of the template's first ``size - needed + 1`` words;
- length: it must hold at least ``needed`` words of any templates;
- position: from the first shared word on, both must still have ``needed`` words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import typed_literal, sanitize_text
from cartlake.llm.license_templates import TEMPLATES, Template
from cartlake.operators.frames import named, with_columns_once
from cartlake.operators.joins import lookup
from cartlake.scratch import materialize

# Words are runs of ASCII letters, digits and any characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

PREFIX_INDEX_SCHEMA = """array<struct<token: int, template_position: int, needed: int, template_tokens: array<int>,
    template_words: array<string>, label: string, family: string, phrase: boolean>>"""


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def _ascii_lower(word: Column) -> Column:
    return F.translate(word, ascii_uppercase, ascii_lowercase)


def _may_match_lowercase(word: Column, wanted: set[str]) -> Column:
    """True for every word that ``_folded`` turns into a wanted one, and far cheaper to find out."""
    return F.lower(word).isin([F.lower(F.lit(known)) for known in sorted(wanted)])


def _tokenize_template(template: Template) -> list[str]:
    words = [
        word
        for word in re.split(SEPARATORS, template.text.encode().lower().decode())
        if word
    ]
    if not words:
        raise ValueError(f"A template of {template.label} has no words.")
    return words


def _sort_words_by_frequency(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """The templates' words by their frequency in all texts. No other word can add to an overlap."""
    counted = (
        texts.select(F.explode(F.split("text", SEPARATORS)).alias("spelling"))
        .filter(_may_match_lowercase(F.col("spelling"), vocabulary))
        .groupBy("spelling")
        .count()
        .groupBy(_ascii_lower(F.col("spelling")))
        .sum("count")
    )
    frequency = Counter(dict(counted.collect()))
    return sorted(vocabulary, key=lambda word: (frequency[word], word))


def _build_prefix_index(
    templates: Sequence[Template], order: list[str], threshold: float
) -> list[dict]:
    """An entry for each prefix token of each template. A token is a word's place in ``order``, from 1."""
    token_of = {word: place for place, word in enumerate(order, 1)}
    entries = []
    for template in templates:
        words = _tokenize_template(template)
        tokens = sorted({token_of[word] for word in words})
        needed = math.ceil(Fraction(str(threshold)) * len(tokens))
        shared = {
            "needed": needed,
            "template_tokens": tokens,
            "template_words": words,
            **vars(template),
        }
        for position, token in enumerate(tokens[: len(tokens) - needed + 1]):
            entries.append({"token": token, "template_position": position, **shared})
    return entries


def _find_candidate_blocks(
    texts: DataFrame, stride: int, prefix_words: set[str]
) -> DataFrame:
    """For each text, its number of words and the blocks that hold a word of some template's prefix."""
    words = F.col("words")
    blocks = F.transform(
        F.sequence(F.lit(0), F.size(words), F.lit(stride)),
        lambda start: F.struct(
            start.alias("start"), F.slice(words, start + 1, 2 * stride).alias("words")
        ),
    )

    def has_prefix_word(block: Column) -> Column:
        return F.exists(
            block["words"], lambda word: _may_match_lowercase(word, prefix_words)
        )

    return texts.withColumn("words", _words(F.col("text"))).select(
        "id",
        F.xxhash64("text").alias("digest"),
        F.size(words).cast("long").alias("n_words"),
        F.filter(blocks, has_prefix_word).alias("blocks"),
    )


def _match_templates(scanned: DataFrame, index: DataFrame, stride: int) -> DataFrame:
    """Each pair of a block and a template that it contains, with the places of an exact phrase."""
    words = F.transform("words", _ascii_lower)
    tokens = F.transform(
        F.array_distinct(words),
        lambda word: F.array_position("order", word).cast("int"),
    )
    blocks = with_columns_once(
        scanned.select("id", "digest", "order", F.inline("blocks")),
        {"words": words, "tokens": F.sort_array(F.array_remove(tokens, 0))},
    )
    probes = blocks.select("*", F.posexplode("tokens").alias("position", "token"))
    left = F.least(
        F.size("tokens") - F.col("position"),
        F.size("template_tokens") - F.col("template_position"),
    )
    candidates = (
        probes.join(F.broadcast(index), "token")
        .filter(F.size("tokens") >= F.col("needed"))
        .filter(left >= F.col("needed"))
    )
    # A pair that meets on several prefix tokens is kept for the first one only.
    shared = F.array_intersect("tokens", "template_tokens")
    verified = candidates.filter(
        (F.size(shared) >= F.col("needed")) & (F.array_min(shared) == F.col("token"))
    )

    def phrase_starts_at(place: Column) -> Column:
        found = F.slice("words", place - F.col("start") + 1, F.size("template_words"))
        return F.col("phrase") & (found == F.col("template_words"))

    match = F.struct(
        (F.size(shared) / F.size("template_tokens")).alias("containment"),
        F.size(shared).alias("shared_words"),
        "label",
        "family",
        F.col("start").alias("block_start"),
        F.filter(
            F.sequence("start", F.col("start") + stride - 1), phrase_starts_at
        ).alias("phrase_starts"),
    )
    return verified.select("id", "digest", match.alias("match"))


def _summarize_matches(matches: DataFrame) -> DataFrame:
    """The matches of each text, its exact phrases, and the best label of each family."""
    match = F.col("match")
    phrases = F.transform(
        match["phrase_starts"],
        lambda start: F.struct(
            start.cast("long").alias("start"), match["label"].alias("label")
        ),
    )
    families = matches.groupBy("id", "digest", match["family"]).agg(
        F.max(match).alias("best"),
        F.collect_set(match.dropFields("family", "phrase_starts")).alias("blocks"),
        F.flatten(F.collect_set(phrases)).alias("phrases"),
    )
    return families.groupBy("id", "digest").agg(
        F.sort_array(F.flatten(F.collect_list("blocks")), asc=False).alias("blocks"),
        F.sort_array(F.flatten(F.collect_list("phrases"))).alias("phrases"),
        F.collect_set("best.label").alias("labels"),
        F.max("best.containment").alias("score"),
    )


def scan(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.85,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row for each input row, with its ``key`` and what its text says about licences.

    - ``n_words``: the number of words; A to Z count as a to z.
    - ``blocks``: every match, best first: ``containment``, ``shared_words``, ``label``, ``block_start``.
    - ``phrases``: the ``start`` and ``label`` of each phrase that stands word for word, from word 0.
    - ``labels``: sorted; those of the phrases and of the best match in each family. Ties go to more
      shared words, then to the later label.
    - ``score``: the highest containment, or 0 without a match.

    A null or empty text has no words and empty lists. Null and repeated keys are passed through, and
    other columns are ignored. Work is linear in a text's length. Only counts of the templates' words
    are collected, and only the templates are broadcast.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "Give at least one template, and a threshold above 0 and at most 1."
        )
    wordings = [_tokenize_template(template) for template in templates]
    stride = max(map(len, wordings))
    texts = documents.select(named(key).alias("id"), sanitize_text(text).alias("text"))

    order = _sort_words_by_frequency(
        texts, {word for words in wordings for word in words}
    )
    entries = _build_prefix_index(templates, order, threshold)
    index = documents.sparkSession.range(1).select(
        F.inline(typed_literal(entries, PREFIX_INDEX_SCHEMA))
    )
    scanned = materialize(
        _find_candidate_blocks(
            texts, stride, {order[entry["token"] - 1] for entry in entries}
        )
    )
    matches = _match_templates(
        scanned.withColumn("order", typed_literal(order, "array<string>")),
        index,
        stride,
    )

    found = lookup(
        scanned.drop("blocks"),
        _summarize_matches(matches),
        ["id", "digest"],
        match_nulls=True,
    )
    blocks, phrases, labels = (
        F.coalesce(name, F.array()) for name in ("blocks", "phrases", "labels")
    )
    return found.select(
        F.col("id").alias(key),
        "n_words",
        blocks.alias("blocks"),
        phrases.alias("phrases"),
        F.sort_array(F.array_union(labels, phrases["label"])).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
