"""Distributed connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each edge is a
``(node, parent)`` row with ``parent < node``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.llm.rows import salted_join
from lendlens.sources.scratch import checkpoint

EDGE_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its component. Roots get no row."""
    edges = checkpoint(edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))).distinct())
    return edges


def spanning_stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce node pairs within a task to one edge per non-root node, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "parent": nodes[root[leaves]]})


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, "parent", spread_by="node")
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's smallest parent."""
    joined = salted_join(edges, _smallest_parents(edges), "node", spread_by="parent")
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("smallest").alias("parent"))


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "end")
    )
    n_roles = F.sum(1 - F.col("is_parent")) + F.max("is_parent")
    return (
        endpoints.groupBy("end")
        .agg(n_roles.alias("n_roles"))
        .where("n_roles > 1")
        .count()
        == 0
    )
