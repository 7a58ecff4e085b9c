"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with component diameter, and the
edge count never increases.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from wayline.operators.skew import skew_aware_join
from wayline.storage.scratch import IterationState


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by the component's lowest node id.

    `edges` has endpoints `a` and `b`. Self-loops are ignored, so nodes with no other edges are omitted.
    """
    oriented = edges.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    state = IterationState("edges")
    current = state.advance(oriented.distinct())
    unchanged_steps = 0
    for step in cycle([_large_star, _small_star]):
        current = state.advance(step(current.rows), rewired=bool_or("rewired"))
        unchanged_steps = 0 if current.figures["rewired"] else unchanged_steps + 1
        if unchanged_steps == 2:
            break
    stars = current.rows.select("node", col("parent").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_aware_join(
        edges.select("node", "parent"), grandparents, ["parent"], "left", shuffle=True
    )
    return joined.groupBy("node", coalesce("smallest", "parent").alias("parent")).agg(
        bool_or(col("smallest").isNotNull()).alias("rewired")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that minimum."""
    is_rewired = col("parent") != col("smallest")
    new_edges = skew_aware_join(
        edges.select("parent", "node"), _find_min_parents(edges), ["node"], shuffle=True
    ).select(
        when(is_rewired, col("parent")).otherwise(col("node")).alias("node"),
        col("smallest").alias("parent"),
        is_rewired.alias("rewired"),
    )
    return new_edges.groupBy("node", "parent").agg(bool_or("rewired").alias("rewired"))
