"""Assign rows to shards by hierarchical weighted rendezvous hashing, using only built-in expressions.

Each row is routed from the root to a region, a rack and a shard. At each node, every child draws an
exponential waiting time from a hash of the row's key and its own name, with its subtree's weight as the
rate, and the smallest is selected. Each child thus receives rows in proportion to its weight. Draws are
independent of siblings, so changing a weight only moves rows into or out of the subtrees containing it
(Weil, Brandt, Miller and Maltzahn, SC 2006).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import typed_literal, uniform
from cartlake.operators.frames import named
from cartlake.operators.ordered import with_preceding_aggregates

CHILDREN_BY_PARENT_SCHEMA = (
    "array<array<struct<name: string, weight: double, place: int>>>"
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A weight of 0 drains the shard. ``expansion`` is set by ``add_shards``."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    expansion: int = 0

    @property
    def path(self) -> tuple[int, str, str, int]:
        return self.expansion, self.region, self.rack, self.number


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build ``num_shards`` equally weighted shards, filling racks and regions in order."""
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard_id, rack in enumerate(racks)
    ]


def add_shards(shards: Sequence[Shard], new_shards: Sequence[Shard]) -> list[Shard]:
    """Return the tree extended with ``new_shards``, without moving rows between existing shards.

    Simply appending a shard raises the weight of its rack and region, which also sends more rows to
    their existing shards. Each expansion is a separate subtree, so existing weights are unchanged.
    """
    expansion = 1 + max(shard.expansion for shard in shards)
    return [*shards, *(replace(shard, expansion=expansion) for shard in new_shards)]


def assign_shard(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``, which is hashed as a string. Null is a valid key."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("Shard numbers must be distinct.")
    if not all(0 <= shard.weight < math.inf for shard in shards) or not any(
        s.weight for s in shards
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    leaves = sorted((shard.path, shard.weight) for shard in shards if shard.weight)

    def draw_wait_time(child: Column) -> Column:
        wait_time = -F.log(uniform(key.cast("string"), child["name"])) / child["weight"]
        return F.struct(wait_time.alias("wait"), child["place"].alias("place"))

    level_nodes, selected_index = [()], F.lit(0)
    for depth in range(1, len(shards[0].path) + 1):
        weights = Counter()
        for path, weight in leaves:
            weights[path[:depth]] += weight
        children = {parent: [] for parent in level_nodes}
        for index, (node, weight) in enumerate(weights.items()):
            children[node[:-1]].append(
                {"name": repr(node), "weight": weight, "place": index}
            )
        candidates = typed_literal(list(children.values()), CHILDREN_BY_PARENT_SCHEMA)[
            selected_index
        ]
        level_nodes, selected_index = (
            list(weights),
            F.array_min(F.transform(candidates, draw_wait_time))["place"],
        )
    return typed_literal([path[-1] for path in level_nodes], "array<int>")[
        selected_index
    ]


def assign(df: DataFrame, shards: Sequence[Shard], key: str = "doc_id") -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Slots are consecutive from 0 within each shard.

    Slots are ordered by a hash of the key, which randomises each shard for training. Rows with equal keys,
    including null, share a shard and get consecutive slots. Other columns do not affect the assignment, and
    empty input gives empty output. Numbering never forces a whole shard or duplicated key into one task.
    """
    passthrough_columns = df.drop("shard", "slot").columns
    sharded = df.select(
        F.struct(*map(named, passthrough_columns)).alias("row"),
        assign_shard(named(key), shards).alias("shard"),
        F.xxhash64(named(key).cast("string")).alias("turn"),
        named(key).alias("key"),
        F.spark_partition_id().alias("origin"),
    )
    numbered = with_preceding_aggregates(
        sharded, ["shard"], ["turn", "key", "origin"], sums={"slot": F.lit(1)}
    )
    return numbered.select("row.*", "shard", F.col("slot").cast("long"))


def write_shards(
    df: DataFrame, shards: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    assign(df, shards, key).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
