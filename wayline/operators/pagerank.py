"""Weighted PageRank.

When dangling nodes distribute their score uniformly, PageRank is proportional
to the solution of `x = 1 + damping * inflow(x)`. This form needs no global sum
per step, and only the core (nodes with both incoming and outgoing edges) has to
be iterated. Core values are joined to the edges with a shuffle, since a broadcast
would send all of them through the Spark driver at every step.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, greatest, lit, when

from wayline.operators.skew import find_hot_keys, skew_aware_join
from wayline.storage.scratch import IterationState, materialize

_STEPS_PER_PASS = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` with its PageRank `score`. The scores sum to 1.

    Iteration stops when another step would cause no relative score change greater than `tolerance`.
    `edges` must have `src`, `dst` and a positive `weight`. It is read several times and should be file-backed.
    """
    src_endpoints = edges.select(
        col("src").alias("node"),
        col("weight").alias("sent"),
        lit(False).alias("receives"),
    )
    endpoints = src_endpoints.union(edges.select("dst", lit(0), lit(True)))
    nodes = endpoints.groupBy("node").agg(
        F.sum("sent").alias("sent"), bool_or("receives").alias("receives")
    )
    nodes = materialize(nodes, "nodes")
    src_nodes = nodes.withColumnRenamed("node", "src")
    transitions = skew_aware_join(
        edges.select("dst", "src", "weight"), src_nodes, ["src"], shuffle=True
    ).select(
        "dst",
        "src",
        (col("weight") / col("sent") * damping).alias("share"),
        col("receives").alias("varies"),
    )

    core_scores = _solve_fixed_point(
        materialize(_build_core_system(transitions, nodes, edges), "system"), tolerance
    )
    contribution = col("share") * coalesce("x", lit(1.0))
    inflow = skew_aware_join(
        transitions, core_scores, ["src"], "left", keys_from=edges, shuffle=True
    ).select("dst", contribution)
    scores = (
        nodes.select("node", lit(1.0).alias("x"))
        .union(inflow)
        .groupBy("node")
        .agg(F.sum("x").alias("x"))
    )
    scores = materialize(scores, "scores")
    (total,) = scores.agg(F.sum("x")).first()
    return scores.select("node", (col("x") / (total or 1.0)).alias("score"))


def _build_core_system(
    transitions: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the transitions within the core and each core node's `constant`: 1 plus its inflow from non-core nodes.

    The constant is stored on a self-loop, which also carries the node's previous iterates through each step.
    """
    core_nodes = nodes.filter(col("receives") & (col("sent") > 0)).select(
        col("node").alias("dst")
    )
    reordered = transitions.select("src", "dst", "share", "varies")
    core_in_edges = skew_aware_join(
        reordered, core_nodes, ["dst"], "left_semi", keys_from=edges, shuffle=True
    )
    external_inflow = F.sum(when(col("varies"), 0.0).otherwise(col("share")))
    constants = core_in_edges.groupBy("dst").agg(
        (1 + external_inflow).alias("constant")
    )
    self_loops = constants.select(
        "dst", col("dst").alias("src"), lit(0.0).alias("share"), "constant"
    )
    return self_loops.unionByName(
        core_in_edges.filter("varies").drop("varies"), allowMissingColumns=True
    )


def _solve_fixed_point(system: DataFrame, tolerance: float) -> DataFrame:
    """Return each `src` node with its fixed-point value `x`.

    Each pass runs several steps as one job, then extrapolates to the combination
    of iterates with the smallest residual (reduced rank extrapolation). Only the
    residuals' inner products and the convergence metric reach the Spark driver.
    """
    hot_keys = find_hot_keys(system, ["src"])
    is_self_loop = col("constant").isNotNull()
    iterate_cols = [f"x{step}" for step in range(_STEPS_PER_PASS + 1)]
    carry_exprs = [
        F.max(when(is_self_loop, col(name))).alias(name) for name in iterate_cols
    ]
    update_exprs = [
        F.sum(coalesce("constant", col("share") * col(old))).alias(new)
        for old, new in pairwise(iterate_cols)
    ]
    relative_changes = [
        (col(new) - col(old)) / col(iterate_cols[-1])
        for old, new in pairwise(iterate_cols)
    ]
    index_pairs = list(combinations_with_replacement(range(_STEPS_PER_PASS), 2))
    metrics = {
        "products": array(
            *(F.sum(relative_changes[i] * relative_changes[j]) for i, j in index_pairs)
        ),
        "residual": F.max(F.abs(relative_changes[-1])),
    }

    scores = system.filter(is_self_loop).select("src", col("constant").alias("x0"))
    state = IterationState("pagerank")
    best_residual = np.inf
    while True:
        for step, update_expr in enumerate(update_exprs):
            joined = skew_aware_join(
                system, scores, ["src"], keys_from=hot_keys, shuffle=True
            )
            scores = joined.groupBy(col("dst").alias("src")).agg(
                *carry_exprs[: step + 1], update_expr
            )
        checkpoint = state.advance(scores, **metrics)
        residual = checkpoint.figures["residual"] or 0.0
        if residual <= tolerance:
            return checkpoint.rows.select("src", col(iterate_cols[-1]).alias("x"))
        gram_matrix = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
        for (i, j), product in zip(index_pairs, checkpoint.figures["products"]):
            gram_matrix[i, j] = gram_matrix[j, i] = product
        # Plain iteration always converges, so fall back to it when a pass fails to halve the best residual.
        next_start = (
            _extrapolate(iterate_cols[1:], gram_matrix)
            if residual < best_residual / 2
            else col(iterate_cols[-1])
        )
        scores = checkpoint.rows.select("src", next_start.alias("x0"))
        best_residual = min(residual, best_residual)


def _extrapolate(iterate_cols: list[str], gram_matrix: np.ndarray) -> Column:
    """Combine the iterates using weights that sum to 1 and minimize the residual. Clamp the result to at least 1."""
    ridge = 1e-14 * np.trace(gram_matrix) * np.eye(len(iterate_cols))
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(iterate_cols)))
    weights /= weights.sum()
    last_iterate = col(iterate_cols[-1])
    correction = sum(
        (col(name) - last_iterate) * float(weight)
        for name, weight in zip(iterate_cols, weights)
    )
    return greatest(last_iterate + correction, lit(1.0))
