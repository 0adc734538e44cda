"""Connected components, computed locally within a task or distributed across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.operators.lookup import Lookup
from evenhand.runtime import materialize


class Forest:
    """Union-find over array indices, used so that a task emits at most one edge per row."""

    def __init__(self, size: int) -> None:
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the components of each pair of indices."""
        while True:
            left = self._roots[left]
            right = self._roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    @property
    def roots(self) -> np.ndarray:
        """The smallest index in each element's component."""
        return self._roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each ``node`` to its component's minimum, ``root``.

    Alternates small-star and large-star steps (Kiveris et al. 2014) until every component is a
    star. The edge count never grows, and a chain of n nodes takes about log n iterations. Minimum
    neighbours are aggregated map-side, and the centre of a large star is salted in the join.
    """
    edges = materialize(_canonicalize_edges(input_edges))
    while True:
        parents = Lookup.of(_min_neighbours(edges))
        # Large star: redirect each edge to the minimum neighbour of its target.
        target_parents = Lookup(
            parents.table.toDF("other", "root", "n_smaller"), parents.size
        )
        large_star = materialize(
            target_parents.join(edges, ["other"], "left").selectExpr(
                "node", "coalesce(root, other) AS other", "root IS NOT NULL AS moved"
            )
        )
        if (
            large_star.filter("moved").isEmpty()
            and parents.table.filter("n_smaller > 1").isEmpty()
        ):
            root_self_loops = edges.select("other", "other").distinct()
            return edges.union(root_self_loops).toDF("node", "root")
        # Small star: connect each node and all its targets to the minimum among them.
        with_roots = Lookup.of(_min_neighbours(large_star)).join(large_star, ["node"])
        is_root = F.col("other") == F.col("root")
        src = F.when(is_root, F.col("node")).otherwise(F.col("other"))
        edges = materialize(
            _canonicalize_edges(with_roots.select(src, "root").toDF("node", "other"))
        )


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each connected ``node`` its component's minimum ``first_id`` as ``component_id``."""
    members = materialize(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (
        Lookup.of(component_ids).join(members, ["root"]).select("node", "component_id")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate."""
    endpoints = [
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ]
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("root"), F.count("*").alias("n_smaller")
    )
