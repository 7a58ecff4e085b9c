"""Single-source shortest paths by cost and by hop count, using Bellman-Ford relaxation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, try_add, when

from wayline.functions.expressions import any_of
from wayline.operators.skew import find_hot_keys, skew_aware_join
from wayline.storage.scratch import IterationState, materialize

_RELAXATIONS_PER_PASS = 4


def shortest_paths(edges: DataFrame, origin: DataFrame) -> DataFrame:
    """Return the shortest distances to every node reachable from `origin`.

    `origin` holds a single `node`. `edges` must have `src`, `dst` and a positive `cost`.

    Each result row has the minimum `cost`, the fewest `cost_hops` at that cost, and
    the fewest `hops` at any cost. A cost that overflows 64 bits is null. Only nodes
    improved in the previous step are expanded, and relaxation stops when none improve.
    """
    graph = edges.filter("src != dst").select(
        "dst", "src", col("cost").alias("price"), lit(1).alias("hop")
    )
    # Zero-cost self-loops carry each node's best distances forward, so each relaxation reads them only once.
    nodes = edges.select("dst").union(origin).distinct()
    graph = materialize(
        graph.union(nodes.select("dst", "dst", lit(0), lit(0))), "moves"
    )
    hot_keys = find_hot_keys(graph, ["src"])

    is_self_loop = col("hop") == 0
    path_key = _path_sort_key(
        try_add("cheapest.cost", "price"), col("cheapest.hops") + col("hop")
    )
    hops = col("hops") + col("hop")
    improved = any_of(
        ~F.min(value).eqNullSafe(F.min(when(is_self_loop, value)))
        for value in (path_key, hops)
    )

    initial_values = {
        "cheapest": _path_sort_key(lit(0).cast("bigint"), lit(0)),
        "hops": lit(0),
        "improved": lit(True),
    }
    distances = origin.withColumnRenamed("node", "src").withColumns(initial_values)
    state = IterationState("paths")
    while True:
        for _ in range(_RELAXATIONS_PER_PASS):
            distances = (
                skew_aware_join(graph, distances, ["src"], keys_from=hot_keys)
                .filter(is_self_loop | col("improved"))
                .groupBy(col("dst").alias("src"))
                .agg(
                    F.min(path_key).alias("cheapest"),
                    F.min(hops).alias("hops"),
                    improved.alias("improved"),
                )
            )
        checkpoint = state.advance(distances, improved=bool_or("improved"))
        distances = checkpoint.rows
        if not checkpoint.figures["improved"]:
            return distances.selectExpr(
                "src AS node", "cheapest.cost", "cheapest.hops AS cost_hops", "hops"
            )


def _path_sort_key(cost: Column, hops: Column) -> Column:
    """Build a sort key that orders paths by cost, then hops, with overflowed costs last."""
    return struct(
        cost.isNull().alias("overflows"), cost.alias("cost"), hops.alias("hops")
    )
