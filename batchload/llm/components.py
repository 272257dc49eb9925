"""Connected components over the edges found by near-duplicate detection."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchload.operators.joins import lookup_table
from batchload.storage import checkpoint, attach_observation


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in edges ``(a, b)`` to ``root``, its component's smallest node.

    Edges are directed from the larger node to the smaller. In each iteration a node keeps only its
    smallest parent, reattaches its other parents to that one, and pointer-jumps to its grandparent.
    Path lengths halve each time, and the loop converges when every tree is a star. Neighbours are
    only ever aggregated to their minimum, so no component is collected into a single task.
    """
    directed_edges = checkpoint(_orient_edges(edges))
    while True:
        min_parents = lookup_table(
            directed_edges.groupBy("node").agg(F.min("root").alias("best"))
        )
        grandparents = min_parents.select(
            F.col("node").alias("root"), F.col("best").alias("above")
        )
        is_min_parent = F.col("root") == F.col("best")
        updated_edges = (
            directed_edges.join(min_parents, "node")
            .join(grandparents, "root", "left")
            .select(
                F.when(is_min_parent, F.col("node"))
                .otherwise(F.col("best"))
                .alias("a"),
                F.coalesce("above", "root").alias("b"),
                (~is_min_parent | F.col("above").isNotNull()).alias("moved"),
            )
        )
        observed_df, observation = attach_observation(
            updated_edges, moves=F.count_if("moved")
        )
        next_edges = checkpoint(_orient_edges(observed_df))
        if not observation.get["moves"]:
            return min_parents.withColumnRenamed("best", "root")
        directed_edges = next_edges


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges from ``a`` to ``b`` to at most one per node, preserving connectivity.

    Tasks apply this to the pairs they find, so output grows linearly with a dense group's size.
    """
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = endpoints[: len(a)], endpoints[len(a) :], np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := root[root], root):
            root = grandparents
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root[is_non_root]]


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
