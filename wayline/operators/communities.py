"""Modularity-based community detection that refines an initial assignment.

Nodes move to the neighbouring community with the highest modularity gain, as in
the Louvain method (Blondel et al., 2008). Louvain's singleton initialization
fails when nodes move in parallel, because all neighbours of a hub join it at
once. The caller therefore supplies initial labels based on domain knowledge.

Labels are joined to edges with a shuffle join. Only community volumes may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, nvl, pmod, struct, when, xxhash64

from wayline.operators.components import connected_components
from wayline.operators.skew import (
    HotKeys,
    find_hot_keys,
    skew_aware_join,
    hint_sort_merge_join,
)
from wayline.storage.scratch import IterationState, MaterializedResult, save


def find_communities(
    edges: DataFrame, initial_labels: DataFrame, min_gain: float
) -> DataFrame:
    """Return each `node` with its weighted `degree` and `community`, identified by the community's lowest node id.

    `edges` are undirected, with distinct endpoints `a` and `b` and a positive
    `weight`. `initial_labels` assigns a `label` to every `node`. Sweeps run in
    pairs, so every node can move, until a pair improves modularity by less than `min_gain`.
    Each community is then split into connected components, which never lowers modularity.
    """
    symmetric_edges = edges.select("a", "b", "weight").union(
        edges.select("b", "a", "weight")
    )
    adjacency = symmetric_edges.groupBy(col("a").alias("node"), "b").agg(
        F.sum("weight").alias("weight")
    )
    graph = save(adjacency, "graph", total=F.sum("weight"))
    hot_keys = find_hot_keys(graph.rows, ["b"])

    state = IterationState("labels")
    degrees = graph.rows.groupBy("node").agg(F.sum("weight").alias("degree"))
    nodes = state.advance(
        degrees.join(hint_sort_merge_join(initial_labels), "node")
    ).rows
    modularities, converged = [], False
    while not converged:
        # Each sweep also computes the modularity of its input labels.
        moves = state.advance(
            _move_nodes(graph, nodes, hot_keys, len(modularities)),
            modularity=F.sum("modularity"),
        )
        modularities.append(moves.figures["modularity"] or 0.0)
        converged = (
            len(modularities) > 2
            and len(modularities) % 2 == 1
            and modularities[-1] - modularities[-3] < min_gain
        )
        nodes = moves.rows.select(
            "node", "degree", col("label" if converged else "choice").alias("label")
        )

    labelled_edges = _join_neighbour_labels(
        graph.rows.filter("node < b"), nodes, hot_keys
    ).select("b", "node", "option")
    internal_edges = (
        _join_node_attributes(labelled_edges, nodes, hot_keys)
        .filter("option = label")
        .withColumnRenamed("node", "a")
    )
    components = connected_components(internal_edges)
    graph.discard()
    members = nodes.join(hint_sort_merge_join(components), "node", "left")
    return members.select("node", "degree", nvl("component", "node").alias("community"))


def _join_neighbour_labels(
    edges: DataFrame, nodes: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add the label of each edge's destination node as `option`."""
    return skew_aware_join(
        edges,
        nodes.selectExpr("node AS b", "label AS option"),
        ["b"],
        keys_from=hot_keys,
        shuffle=True,
    )


def _join_node_attributes(
    df: DataFrame, nodes: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add the source node's degree and label. Edges are symmetric, so both endpoints have the same hot keys."""
    return skew_aware_join(
        df, nodes, ["node"], keys_from=hot_keys.renamed("node"), shuffle=True
    )


def _move_nodes(
    graph: MaterializedResult, nodes: DataFrame, hot_keys: HotKeys, sweep: int
) -> DataFrame:
    """Return each node's next community (`choice`) and its `modularity` contribution before any moves.

    A third of the nodes are frozen in each sweep to stop neighbours from swapping
    labels indefinitely. No node is frozen in both sweeps of a pair.
    """
    can_move = pmod(xxhash64("node", lit(sweep // 2)), lit(3)) != sweep % 2
    candidates = (
        _join_neighbour_labels(graph.rows, nodes, hot_keys)
        .select("node", "option", "weight")
        .union(nodes.select("node", "label", lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    members = nodes.withColumnRenamed("label", "option")
    volumes = members.groupBy("option").agg(F.sum("degree").alias("volume"))
    # A community's total degree approximates how often it appears as a candidate.
    hot_communities = find_hot_keys(members, ["option"], weight="degree")
    with_volumes = skew_aware_join(
        candidates, volumes, ["option"], keys_from=hot_communities
    ).select("option", "node", "weight", "volume")

    is_current = col("option") == col("label")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    total_weight = lit(graph.figures["total"])
    gain = col("weight") - col("degree") * (volume_without_node / total_weight)
    best_community = max_by(
        "option",
        struct(can_move | is_current, gain, is_current, xxhash64("option", "node")),
    ).alias("choice")
    contribution = (
        F.sum(when(is_current, gain - col("degree") * (col("degree") / total_weight)))
        / total_weight
    )
    return (
        _join_node_attributes(with_volumes, nodes, hot_keys)
        .groupBy("node", "degree", "label")
        .agg(best_community, contribution.alias("modularity"))
    )
