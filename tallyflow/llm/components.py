"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.skew import join_skewed
from tallyflow.llm.tasks import Columns, map_partitions, store

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return `node` and `component` (its smallest reachable node) for every endpoint of the (`node`, `parent`) edges.

    Each iteration reduces every partition to star graphs, then redirects each edge to its parent's smallest
    neighbor (pointer jumping). Neither step adds edges, and path lengths halve until only stars remain.
    """
    edges = store(edges)
    num_partitions = edges.count() // links_per_task + 1
    while True:
        edges = store(
            map_partitions(
                edges.repartition(num_partitions, "node"),
                _compute_partition_star_edges,
                EDGE_SCHEMA,
            )
        )
        endpoints = edges.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        )
        components = store(
            endpoints.groupBy("node").agg(
                F.min("parent").alias("component"), F.max("parent").alias("highest")
            )
        )
        if components.filter(F.col("component") != F.col("highest")).count() == 0:
            return components.select("node", "component")
        labeled_edges = join_skewed(
            edges,
            components.select(F.col("node").alias("parent"), "component"),
            "parent",
            "node",
        )
        edges = labeled_edges.select("node", F.col("component").alias("parent"))


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    parents = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    is_non_root = parents != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parents[is_non_root]]


def _compute_partition_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        yield compute_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())
