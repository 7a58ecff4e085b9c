"""Clustering of linked nodes: union-find within each task, and connected components across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wayline.operators.components import connected_components
from wayline.operators.skew import skew_aware_join
from wayline.storage.scratch import materialize, save


class UnionFind:
    """A union-find over a task's row indices, so the task can emit one edge per row instead of every link."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def find_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `leader`, the minimum `rank` in its connected component over `edges` (`a`, `b`)."""
    members = nodes.select("node", "rank").join(
        connected_components(edges), "node", "left"
    )
    with save(
        members.withColumn("component", coalesce("component", "node")), "members"
    ) as saved:
        leaders = saved.rows.groupBy("component").agg(F.min("rank").alias("leader"))
        return materialize(
            skew_aware_join(saved.rows, leaders, ["component"]).select(
                "node", "leader"
            ),
            "leaders",
        )
