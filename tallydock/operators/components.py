"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration assigns every node a representative (`leader`): the node with the lowest random rank known to be
connected to it. Nodes that share a representative are merged, so the graph shrinks geometrically regardless of its
diameter. Tasks search whole chunks of edges rather than only direct neighbours, which eliminates most iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tallydock.sinks.scratch import materialize

# Number of edges a task holds in memory at once: about 200 MB including working arrays.
CHUNK_EDGES = 1_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges_df: DataFrame, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Return `node` and `component` for an undirected graph, given as two columns of 64-bit node IDs.

    Each component is labelled with one of its node IDs. Nodes that have only self-loops are excluded.
    """
    edges_df = _materialize_edges(edges_df.toDF("a", "b"))
    root_mappings = []
    while n_edges := edges_df.count():
        chunked_df = edges_df.coalesce(math.ceil(n_edges / chunk_edges))
        ranked_df = chunked_df.select(
            "a",
            "b",
            *[
                xxhash64(end, lit(len(root_mappings))).alias(f"rank_{end}")
                for end in "ab"
            ],
        )
        roots_df = materialize(
            ranked_df.mapInArrow(
                _make_root_finder(chunk_edges), "node long, leader long, rank long"
            )
            .groupBy("node")
            .agg(min_by("leader", "rank").alias("component"))
        )
        root_mappings.append(roots_df)
        contracted_df = edges_df.join(roots_df.toDF("a", "new_a"), "a").join(
            roots_df.toDF("b", "new_b"), "b"
        )
        edges_df = _materialize_edges(
            contracted_df.select(col("new_a").alias("a"), col("new_b").alias("b"))
        )

    labels_df = (
        root_mappings.pop() if root_mappings else edges_df.toDF("node", "component")
    )
    for roots_df in reversed(root_mappings):
        joined_df = roots_df.join(
            labels_df.toDF("component", "final"), "component", "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels_df


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    """Materialize distinct edges without self-loops, partitioned by node `a`. Spark may split skewed partitions."""
    canonical_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(
        canonical_df.filter(col("a") != col("b")).distinct().hint("rebalance", "a")
    )


def _make_root_finder(chunk_edges: int) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function. Closures are pickled by value, so executors do not need this package."""

    def find_chunk_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate([rank_a, rank_b])[first_indices]
        rank_order = np.argsort(ranks)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        left, right = np.split(np.argsort(rank_order)[endpoints], 2)
        # Union-find on nodes indexed by rank: link each edge's higher root to its lower root, then compress paths.
        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
        return pa.record_batch(
            [nodes, nodes[parent], ranks[parent]], names=["node", "leader", "rank"]
        )

    def find_roots(batches: Batches) -> Batches:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += batch.num_rows
            if n_edges >= chunk_edges:
                yield find_chunk_roots(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield find_chunk_roots(chunk)

    return find_roots
