"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import lookup
from cartlake.scratch import materialize, materialize_with_metrics, release

# Number of Arrow batches a task holds in memory at once (one million edges by default).
BATCHES_IN_MEMORY = 100
# More edges per task means fewer iterations, so small files are coalesced up to this many edges.
MIN_EDGES_PER_TASK = 200_000


def _build_simple_graph(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated undirected edges, excluding self-loops, and their count."""
    endpoints = F.least("source", "target"), F.greatest("source", "target")
    distinct_edges_df = (
        edges_df.where("source != target")
        .select(*endpoints)
        .toDF("source", "target")
        .distinct()
    )
    graph_df, metrics = materialize_with_metrics(distinct_edges_df, links=F.count("*"))
    return graph_df, metrics["links"]


def _choose_leaders(graph_df: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest seeded hash reachable within any single task."""

    # Nested so that it is pickled by value and executors don't need this package installed.
    def find_local_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for edges_pdf in map(pd.concat, batched(batches, BATCHES_IN_MEMORY)):
            endpoints = pd.concat([edges_pdf.source, edges_pdf.target])
            hashes = np.concatenate([edges_pdf.source_draw, edges_pdf.target_draw])
            nodes = pd.Index(endpoints.iloc[hashes.argsort()].unique())
            pairs = nodes.get_indexer(endpoints).reshape(2, -1)
            parent = np.arange(len(nodes))
            while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
                np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                pairs = parent[pairs]
            yield pd.DataFrame({"node": nodes, "leader": nodes[parent]})

    hash_cols = {
        f"{endpoint}_draw": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in graph_df.columns
    }
    return materialize(
        graph_df.withColumns(hash_cols)
        .mapInPandas(find_local_leaders, graph_df.toDF("node", "leader").schema)
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``source``, ``target``) edge list with a representative of its ``component``.

    Uses randomized contraction (Boegeholz, Brand and Todor, ICDE 2020). Each iteration merges every node
    into a nearby leader, removing a constant fraction of the nodes in expectation. Even a long chain
    converges in a logarithmic number of iterations, each on a smaller graph. Following all edges within
    a task, rather than only direct neighbors, eliminates most of the later iterations.
    """
    graph_df, num_edges = _build_simple_graph(edges_df)
    leader_dfs = []
    while num_edges:
        leaders_df = _choose_leaders(
            graph_df.coalesce(math.ceil(num_edges / MIN_EDGES_PER_TASK)),
            seed=len(leader_dfs),
        )
        leader_dfs.append(leaders_df)
        contracted_df = previous_df = graph_df
        for endpoint in ("source", "target"):
            joined_df = lookup(
                contracted_df, leaders_df.toDF(endpoint, "leader"), endpoint
            )
            contracted_df = joined_df.drop(endpoint).withColumnRenamed(
                "leader", endpoint
            )
        graph_df, num_edges = _build_simple_graph(contracted_df)
        release(previous_df)

    components_df = graph_df.toDF("node", "component")
    for leaders_df in reversed(leader_dfs):
        components_df = lookup(
            leaders_df, components_df.toDF("leader", "component"), "leader"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components_df
