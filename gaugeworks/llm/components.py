"""Local and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from gaugeworks.sources.scratch import ScratchSpace


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, for nodes 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def find_component_roots(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Reduce (node, root) edges to one edge per non-root node, to its component's minimum id.

    Input edges must satisfy ``root < node``. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), halving chain lengths on each iteration. Each step is an aggregation and
    a join, so no task has to collect the neighbours of a high-degree node.
    """
    edges = scratch.keep(edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(_large_star(edges, scratch)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node pointing to a root has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.filter("end = 0 AND edges > 1").isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = scratch.keep(_min_root_per_node(edges)).withColumnRenamed(
        "node", "root"
    )
    joined = edges.join(min_roots, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_roots = _min_root_per_node(edges)
    neighbour_edges = (
        edges.join(min_roots, "node").filter("root != least").select("root", "least")
    )
    return min_roots.union(neighbour_edges).toDF("node", "root").distinct()
