"""Local and distributed connected components using union-find."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlas.operators.joins import join_dimension
from statlas.sources.workspace import materialize

EDGES_PER_TASK = 2**20


def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node in `range(num_nodes)` to the smallest node in its component, given edges `left` to `right`."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent


def _compress_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each node directly at the smallest connected node in its partition. The edge count never increases."""
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[find_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` in `edges` (two integer columns) with its `root`, the smallest node in its component.

    Root nodes are omitted. Each iteration applies pointer jumping followed by a per-partition union-find, until
    every component is a star. The edge count never increases, and edges are partitioned by their larger endpoint,
    so the centre of a large star does not cause skew. Every iteration is materialized to shared storage.
    """
    forest = materialize(edges.toDF("node", "root").filter("node != root").distinct())
    num_partitions = max(math.ceil(forest.count() / links_per_task), 1)
    while True:
        # Add a self-loop to every root, so some node has multiple candidate roots until its component is a star.
        root_ranges = (
            forest.union(forest.select("root", "root"))
            .groupBy("node")
            .agg(F.min("root"), F.max("root"))
        )
        parents = root_ranges.toDF("root", "smallest", "largest")
        if not parents.filter("smallest < largest").count():
            return forest.distinct()
        shortcut_edges = join_dimension(forest, parents, ["root"], "inner").select(
            "node", F.col("smallest").alias("root")
        )
        forest = materialize(
            shortcut_edges.repartition(num_partitions, "node").mapInArrow(
                _compress_edges, "node bigint, root bigint"
            )
        )
