"""Group near-duplicate documents by word shingle similarity, using LSH banding on HyperMinHash sketches.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match on a band of registers share a bucket.
3. Each is compared with the leader (smallest id) of each of its buckets. This connects a group of
   duplicates of any size in linear time.
4. If a bucket still spans several components, members outside the largest are compared with all the
   others. If there are many, as with templated pages, pairs whose unique shingles alone put them below
   the threshold are skipped. No edge that could merge two components is missed.

Comparisons run in tiles of bounded size. Each tile is pre-filtered by its sketches, so texts are shuffled
only to tiles where they have a candidate match. A tile emits a spanning forest of its edges, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm import hyperminhash
from cartlake.llm.columns import sanitize_text
from cartlake.llm.texts import with_arrow_columns, strings_to_bytes
from cartlake.operators.components import connected_components
from cartlake.operators.frames import named
from cartlake.operators.joins import lookup
from cartlake.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# One side of a tile holds about this many documents or shingles, whichever limit is reached first.
TILE_DOCUMENTS = 1024
TILE_SHINGLES = 1 << 19


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria and the methods that compare the two sides of a tile."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def reached(
        self, overlap: np.ndarray | Column, total: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether ``overlap / total`` meets the threshold, using exact arithmetic."""
        min_ratio = Fraction(self.threshold).limit_denominator(10**6)
        return overlap * min_ratio.denominator >= total * min_ratio.numerator

    def sketch(self, texts: pa.Array) -> tuple:
        """Return the size, 128-bit fingerprint and sketch registers of each text's shingle set."""
        shingle_sets = hyperminhash.compute_shingle_sets(texts, self.shingle_words)
        registers = [
            row.tobytes() for row in hyperminhash.compute_sketches(shingle_sets)
        ]
        return (
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            registers,
        )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the members with a candidate match across the tile, keyed by a hash of their ids per side."""
        is_left, ids, components, sizes = (
            tile[name].to_numpy()
            for name in ("is_left", "id", "component", "n_shingles")
        )
        data, _ = strings_to_bytes(tile["registers"].combine_chunks())
        registers = data.view(hyperminhash.REGISTER_DTYPE).reshape(len(tile), -1)
        keep = np.zeros(len(tile), bool)
        if 0 < is_left.sum() < len(tile):
            estimates = hyperminhash.estimate_jaccard(
                registers[is_left], sizes[is_left], registers[~is_left], sizes[~is_left]
            )
            pair_sizes = sizes[is_left, None], sizes[~is_left]
            is_candidate = (
                (
                    estimates
                    >= hyperminhash.jaccard_estimate_lower_bound(
                        self.threshold, sizes[~is_left]
                    )
                )
                & self.reached(np.minimum(*pair_sizes), np.maximum(*pair_sizes))
                & (components[is_left, None] != components[~is_left])
            )
            keep[is_left], keep[~is_left] = is_candidate.any(axis=1), is_candidate.any(
                axis=0
            )
        tile_key = xxhash.xxh3_128_digest(
            repr(
                [sorted(ids[keep & side].tolist()) for side in (is_left, ~is_left)]
            ).encode()
        )
        members = {
            "is_left": is_left[keep],
            "id": ids[keep],
            "component": components[keep],
        }
        return pa.table(
            {"tile": pa.array([tile_key] * keep.sum(), pa.binary()), **members}
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Compute exact similarities across the tile and return a spanning forest of the matching components."""
        is_left = tile["is_left"].to_numpy()
        components = tile["component"].to_numpy().copy()
        shingle_sets = hyperminhash.compute_shingle_sets(
            tile["text"].combine_chunks(), self.shingle_words
        )
        sizes = np.array(list(map(len, shingle_sets)))
        left_idx = np.flatnonzero(is_left)
        right_idx = np.flatnonzero(~is_left)
        overlap = hyperminhash.intersection_sizes(
            [shingle_sets[i] for i in left_idx], [shingle_sets[i] for i in right_idx]
        )
        is_match = self.reached(
            overlap, sizes[left_idx, None] + sizes[right_idx] - overlap
        )
        sources, targets = [], []
        for member_idx, match_mask in zip(left_idx, is_match):
            source = components[member_idx]
            matched_components = components[right_idx[match_mask]]
            for target in set(
                matched_components[matched_components != source].tolist()
            ):
                components[components == target] = source
                sources.append(source)
                targets.append(target)
        return pa.table(
            {
                "source": pa.array(sources, pa.int64()),
                "target": pa.array(targets, pa.int64()),
            }
        )


def _find_candidate_buckets(representatives: DataFrame, threshold: float) -> DataFrame:
    """Return the members of each LSH ``bucket`` that has at least two, with its smallest id as ``leader``.

    A member's ``weight`` is the number of slots it occupies in a tile.
    """
    band_width = hyperminhash.band_width(threshold)
    band_bytes = band_width * hyperminhash.REGISTER_DTYPE.itemsize
    bands = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(hyperminhash.BUCKETS // band_width)
    ]
    weight = F.ceil(
        F.least("n_shingles", F.lit(TILE_SHINGLES)) * TILE_DOCUMENTS / TILE_SHINGLES
    )
    members = representatives.select(
        "id", weight.alias("weight"), F.explode(F.array(*bands)).alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    return lookup(members, buckets.filter("size > 1").drop("size"), "bucket", "inner")


def _tiles(members: DataFrame) -> DataFrame:
    """Split each ``group`` into tiles that pair every ``open`` member (left) with every member (right)."""
    shapes = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("open"), F.col("weight"))) / TILE_DOCUMENTS).alias(
            "rows"
        ),
        F.ceil(F.sum("weight") / TILE_DOCUMENTS).alias("columns"),
    )

    def assign_cells(is_left: bool, partition_dim: str, replication_dim: str) -> Column:
        block = F.pmod(F.xxhash64("id"), F.col(partition_dim))

        def build_assignment(other_block: Column) -> Column:
            row, column = (block, other_block) if is_left else (other_block, block)
            return F.struct(
                F.lit(is_left).alias("is_left"),
                (row * F.col("columns") + column).alias("cell"),
            )

        return F.transform(
            F.sequence(F.lit(0), F.col(replication_dim) - 1), build_assignment
        )

    left = assign_cells(True, "rows", "columns")
    right = assign_cells(False, "columns", "rows")
    assignments = F.inline(
        F.when(F.col("open"), F.concat(left, right)).otherwise(right)
    )
    return lookup(members, shapes.filter("rows > 0"), "group", "inner").select(
        "group", "id", "component", assignments
    )


def _find_duplicate_edges(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find edges between components by comparing each ``open`` member with the rest of its ``group``."""
    screened = (
        _tiles(members)
        .join(candidates.select("id", "n_shingles", "registers"), "id")
        .groupBy("group", "cell")
        .applyInArrow(
            lambda tile: similarity.screen(tile),
            "tile binary, is_left boolean, id long, component long",
        )
    )
    # Many bands produce the same tile, so deduplicate to compare its texts only once.
    return (
        screened.distinct()
        .join(candidates.select("id", "text"), "id")
        .groupBy("tile")
        .applyInArrow(lambda tile: similarity.verify(tile), "source long, target long")
    )


def _with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Set ``component`` by looking up the ``node`` column. A node without edges is its own component."""
    joined = rows.join(components.toDF(node, "found"), node, "left")
    return joined.withColumn("component", F.coalesce("found", node)).drop("found")


def _group_by_leader(buckets: DataFrame) -> DataFrame:
    """Group bucket members by leader across all bands. Only the leader is marked ``open``."""
    members = buckets.select(F.col("leader").alias("group"), "id", "weight").distinct()
    return members.withColumns(
        {"component": F.col("id"), "open": F.col("id") == F.col("group")}
    )


def _find_unresolved_buckets(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Find buckets whose non-leaders span several components, marking those outside the largest ``open``."""
    non_leaders = buckets.filter("id != leader").select(
        F.col("bucket").alias("group"), "id", "weight"
    )
    members = _with_component(non_leaders, components, "id")
    bucket_stats = (
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outside"),
        )
    )
    return lookup(members, bucket_stats.filter("outside > 0"), "group", "inner").select(
        *members.columns,
        (F.col("component") != F.col("largest")).alias("open"),
        (F.col("outside") > TILE_DOCUMENTS).alias("crowded"),
    )


def _flag_derivative_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Flag texts with few unique shingles as ``derivative``. Every matching pair includes such a text.

    Shingles unique to one text add to the union but never the intersection. A text is derivative unless it
    has so many that its similarity to a text with equally many would fall below the threshold.
    """
    shingled = with_arrow_columns(
        texts,
        "shingles array<long>",
        lambda batch: [
            [
                hashes.view(np.int64)
                for hashes in hyperminhash.compute_shingle_sets(
                    batch, similarity.shingle_words
                )
            ]
        ],
        F.col("text"),
    )
    unique_counts = (
        shingled.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    sizes = texts.groupBy("id").agg(
        F.max("n_shingles").alias("size"), F.count("*").alias("versions")
    )
    size = F.col("size")
    n_unique = F.coalesce("own", F.lit(0))
    is_derivative = similarity.reached(size - n_unique, size + n_unique) | (
        F.col("versions") > 1
    )
    return sizes.join(unique_counts, "id", "left").select(
        "id", is_derivative.alias("derivative")
    )


def _reduce_open_members(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """In each ``crowded`` bucket, use the ``derivative`` members as the ``open`` set if there are fewer."""
    crowded = members.filter("crowded")
    texts = candidates.join(crowded.select("id").distinct(), "id")
    flagged = materialize(crowded.join(_flag_derivative_texts(texts, similarity), "id"))
    switch_flags = flagged.groupBy("group").agg(
        (F.count_if("derivative") < F.count_if("open")).alias("switch")
    )
    is_open = F.when(F.col("switch"), F.col("derivative")).otherwise(F.col("open"))
    updated = (
        lookup(flagged, switch_flags, "group")
        .withColumn("open", is_open)
        .select(*members.columns)
    )
    return materialize(members.filter("NOT crowded").union(updated))


def _find_min_connected_ids(
    representatives: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Map each representative that has an edge to the smallest id in its connected component."""
    buckets = materialize(
        _find_candidate_buckets(representatives, similarity.threshold)
    )
    in_buckets = representatives.join(buckets.select("id").distinct(), "id")
    candidates = materialize(
        texts.join(in_buckets, "id").dropDuplicates(["id", "fingerprint", "text"])
    )

    edges = materialize(
        _find_duplicate_edges(_group_by_leader(buckets), candidates, similarity)
    )
    components = materialize(connected_components(edges))
    unresolved, metrics = materialize_with_metrics(
        _find_unresolved_buckets(buckets, components), crowded=F.count_if("crowded")
    )
    if metrics["crowded"]:
        unresolved = _reduce_open_members(unresolved, candidates, similarity)
    edges, metrics = materialize_with_metrics(
        _find_duplicate_edges(unresolved, candidates, similarity), links=F.count("*")
    )
    if metrics["links"]:
        merges = connected_components(edges)
        components = materialize(
            _with_component(components, merges, "component")
            .unionByName(merges)
            .distinct()
        )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup(components, min_ids, "component", "inner").select("node", "smallest")


def find_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per input row with its integer ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. Two documents share an edge if
    the Jaccard similarity of their full shingle sets, stored as 64-bit hashes, meets the threshold.
    ``component_id`` is the smallest key in the connected component, and the document with that key is ``kept``.

    Texts that are null or have no words never match. Rows with a null key never match either; they are kept
    with a null component. Rows with a duplicate key are each returned, and a match on any of their texts
    counts as a match for that key. Other columns are ignored, and empty input gives an empty result.
    """
    texts = documents.select(
        named(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )

    def build_groups() -> DataFrame:
        schema = "n_shingles long, fingerprint binary, registers binary"
        sketches = materialize(
            with_arrow_columns(texts, schema, similarity.sketch, F.col("text")).drop(
                "text"
            )
        )
        is_eligible = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
        min_id_row = F.min(F.struct("id", "n_shingles", "registers")).alias("first")
        representatives = materialize(
            sketches.filter(is_eligible)
            .groupBy("fingerprint")
            .agg(min_id_row)
            .select("fingerprint", "first.*")
        )
        min_ids = _find_min_connected_ids(representatives, texts, similarity)
        fingerprint_components = _with_component(
            representatives.select("fingerprint", "id"), min_ids, "id"
        ).drop("id")
        component = F.when(is_eligible, F.col("component")).otherwise(F.col("id"))
        return sketches.join(fingerprint_components, "fingerprint", "left").select(
            F.col("id").alias(key),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )

    return materialize_with_cleanup(documents.sparkSession, build_groups)


def deduplicate(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each duplicate group, with all its columns unchanged.

    For duplicate keys, the row whose text sorts last is kept. All rows with a null key are kept. Full rows
    are joined only against dropped or duplicate keys, and only rows with a duplicate key are aggregated.
    """
    groups = (
        find_duplicate_groups(documents, similarity, key, text)
        .select(named(key).alias("id"), "kept")
        .dropna()
    )
    key_stats = groups.groupBy("id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    affected_keys, metrics = materialize_with_metrics(
        key_stats.filter("NOT kept OR copies > 1"), repeated=F.count_if("kept")
    )
    keyed = documents.select(
        named(key).cast("long").alias("id"), F.struct("*").alias("row")
    )
    deduped = keyed.join(affected_keys, "id", "anti")
    if metrics["repeated"]:
        max_text_row = F.max_by("row", F.coalesce(F.col("row")[text], F.lit(""))).alias(
            "row"
        )
        deduped = deduped.union(
            keyed.join(affected_keys.filter("kept"), "id", "semi")
            .groupBy("id")
            .agg(max_text_row)
        )
    return deduped.select("row.*")
