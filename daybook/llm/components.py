"""Local and distributed connected components for graphs with 64-bit node IDs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm import arrays
from daybook.llm.groups import skew_safe_left_join
from daybook.session import checkpointed


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its component."""
    parent = np.arange(n_nodes, dtype=np.int32)
    while len(left):
        np.minimum.at(
            parent, np.maximum(left, right), np.minimum(left, right).astype(np.int32)
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return parent


def _to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that link each node directly to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        label_components(len(nodes), indices[: len(left)], indices[len(left) :])
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has two columns of node IDs. Each task contracts ``edges_per_task`` edges at a time
    into star graphs. Between contractions, edges are relinked to smaller nodes, which halves the
    tree depth. This repeats until each component is a single star.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(
            batches, edges_per_task, lambda batch: np.ones(len(batch), int)
        ):
            star_edges = _to_star_edges(
                chunk["node"].to_numpy(), chunk["root"].to_numpy()
            )
            yield pa.record_batch(list(star_edges), ["node", "root"])

    edges = checkpointed(edges.toDF("node", "root"))
    while True:
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        star_edges = edges.coalesce(n_partitions).mapInArrow(
            contract_edges, "node long, root long"
        )
        if n_partitions == 1:
            return checkpointed(star_edges)
        star_edges = checkpointed(star_edges.distinct())
        edges = checkpointed(_relink_to_min_root(star_edges))
        if edges.filter("has_moved").isEmpty():
            return star_edges


def _relink_to_min_root(star_edges: DataFrame) -> DataFrame:
    """Link each node to its grandparent, if any, and move its other edges to its smallest root."""
    parents = star_edges.groupBy("node").agg(F.min("root").alias("parent"))
    edges = skew_safe_left_join(
        star_edges, parents.toDF("node", "node_parent"), "node", spread_by="root"
    )
    edges = skew_safe_left_join(
        edges, parents.toDF("root", "root_parent"), "root", spread_by="node"
    )
    is_min_root = F.col("root") == F.col("node_parent")
    return edges.select(
        F.when(is_min_root, F.col("node"))
        .otherwise(F.col("node_parent"))
        .alias("node"),
        F.coalesce("root_parent", "root").alias("root"),
        (~is_min_root | F.col("root_parent").isNotNull()).alias("has_moved"),
    )
