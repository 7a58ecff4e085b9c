"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated into one node. Each label's nodes are hash-partitioned
into shards of bounded size, and every node queries every shard of its label. One task
searches a shard pair in both directions, so links are symmetric. It emits a link count
and a spanning edge per node instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from wayline.llm.arrays import pack, unpack
from wayline.llm.clusters import UnionFind, find_component_leaders
from wayline.llm.hnsw import HnswGraph
from wayline.llm.tasks import map_groups, materialize_and_free_shuffle
from wayline.operators.skew import skew_aware_join
from wayline.session import get_shuffle_partitions
from wayline.storage.scratch import MaterializedResult, materialize, save

MIN_COSINE = 0.93
MIN_RECALL = 0.99
SHARD_SIZE = 16384
INITIAL_BEAM_WIDTH = 16

_RECALL_SAMPLE_SIZE = 256
_QUERY_BATCH_SIZE = 256
# The graph uses single precision, so it is queried with a slightly lower similarity threshold.
_ROUNDING_MARGIN = 1e-4
_VECTOR_SPACE_KEYS = ["label", "dimensions"]


@dataclass(frozen=True)
class _SearchConfig:
    min_cosine: float
    min_recall: float
    first_beam: int


def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    min_recall: float = MIN_RECALL,
    shard_size: int = SHARD_SIZE,
    first_beam: int = INITIAL_BEAM_WIDTH,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, `kept`, `beam` and `audited_recall` for each row of `embeddings`.

    Rows with the same label are linked if the search finds them and their
    double-precision cosine similarity is at least `min_cosine`. `n_links` counts
    the other rows linked directly, `component_id` is the smallest id in the
    connected component, and the row with that id is `kept`.

    Before a shard is queried, its beam width is doubled from `first_beam` until
    recall against brute-force search reaches `min_recall`. `beam` is the maximum
    width and `audited_recall` the minimum recall over the shards the row queried.

    A row has no links if its label or id is null, or if its vector is null,
    empty, zero or has a null or non-finite component. Vectors of different
    lengths are never linked. Duplicate rows are linked to each other. Other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    is_valid = forall("embedding", lambda x: F.abs(x) < float("inf")) & exists(
        "embedding", lambda x: x != 0
    )
    can_link = coalesce(is_valid & isnotnull("label") & isnotnull("vec_id"), lit(False))
    by_vector = rows.filter(can_link).groupBy("label", "embedding")
    distinct = by_vector.agg(F.min("vec_id").alias("rank"), count("*").alias("copies"))
    with (
        materialize_and_free_shuffle(
            distinct.withColumn("node", monotonically_increasing_id()), "vectors"
        ) as nodes,
        _build_shards(nodes, shard_size) as shards,
        _query_shards(
            shards, _SearchConfig(min_cosine, min_recall, first_beam)
        ) as search_results,
    ):
        dedup_results = materialize(
            _build_dedup_results(nodes.rows, search_results.rows), "embedding-groups"
        )
    linked = skew_aware_join(
        rows.filter(can_link), dedup_results, ["label", "embedding"]
    )
    component = coalesce("leader", "vec_id")
    return linked.unionByName(rows.filter(~can_link), allowMissingColumns=True).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
        "beam",
        "audited_recall",
    )


def _build_shards(nodes: MaterializedResult, shard_size: int) -> MaterializedResult:
    vectors = nodes.rows.withColumns(
        {"dimensions": size("embedding"), "draw": xxhash64("embedding")}
    )
    with save(
        vectors.groupBy(_VECTOR_SPACE_KEYS).agg(
            ceil(count("*") / shard_size).alias("shards")
        ),
        "labels",
    ) as shard_counts:
        sharded = skew_aware_join(
            vectors.select("node", "copies", "embedding", "draw", *_VECTOR_SPACE_KEYS),
            shard_counts.rows,
            _VECTOR_SPACE_KEYS,
        )
        sharded = sharded.withColumn("shard", pmod("draw", "shards"))
        keys = [*_VECTOR_SPACE_KEYS, "shard"]
        # Building graphs is compute-heavy relative to the data size, so set the partition count explicitly.
        sharded = sharded.repartition(
            max(get_shuffle_partitions(sharded), nodes.count // shard_size), *keys
        )
        label_type = vectors.schema["label"].dataType.simpleString()
        schema = f"label {label_type}, dimensions int, shard long, shards long, packed binary"
        return materialize_and_free_shuffle(
            map_groups(sharded, keys, _build_shard, schema),
            "graphs",
            meetings=F.sum("shards"),
        )


def _query_shards(
    shards: MaterializedResult, goal: _SearchConfig
) -> MaterializedResult:
    shard_pairs = shards.rows.withColumn(
        "other", explode(sequence(lit(0), col("shards") - 1))
    )
    shard_pairs = shard_pairs.withColumns(
        {"low": least("shard", "other"), "high": greatest("shard", "other")}
    )
    keys = [*_VECTOR_SPACE_KEYS, "low", "high"]
    num_cross_shard_searches = (shards.figures["meetings"] or 0) - shards.count
    shard_pairs = shard_pairs.repartition(
        max(get_shuffle_partitions(shard_pairs), num_cross_shard_searches), *keys
    )
    schema = "node long, links long, root long, beam long, recall double"
    return materialize_and_free_shuffle(
        map_groups(shard_pairs, keys, partial(_search_shard_pair, goal), schema),
        "links",
    )


def _build_dedup_results(nodes: DataFrame, search_results: DataFrame) -> DataFrame:
    leaders = find_component_leaders(
        nodes, search_results.select(col("node").alias("a"), col("root").alias("b"))
    )
    node_stats = search_results.groupBy("node").agg(
        F.sum("links").alias("links"),
        F.max("beam").alias("beam"),
        F.min("recall").alias("audited_recall"),
    )
    n_links = (col("links") + col("copies") - 1).alias("n_links")
    enriched_nodes = nodes.join(node_stats, "node").join(leaders, "node")
    return enriched_nodes.select(
        "label", "embedding", n_links, "leader", "beam", "audited_recall"
    )


def _build_shard(members: pa.Table) -> pa.Table:
    members = members.sort_by("draw")
    vectors = members["embedding"].combine_chunks().flatten().to_numpy()
    graph = HnswGraph.build(
        _normalize_vectors(_rescale_vectors(vectors.reshape(len(members), -1)))
    )
    packed = pack(
        members["node"].to_numpy(),
        members["copies"].to_numpy(),
        vectors,
        *map(np.ravel, graph.layers),
    )
    return (
        members.select([*_VECTOR_SPACE_KEYS, "shard", "shards"])
        .slice(0, 1)
        .append_column("packed", [[packed]])
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, which preserves cosine similarity and avoids overflow in squares."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


class _Shard:
    def __init__(self, packed: bytes):
        self.nodes, self.copies, vectors, *layers = unpack(packed)
        self.vectors = _rescale_vectors(vectors.reshape(len(self.nodes), -1))
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.graph = HnswGraph(_normalize_vectors(self.vectors), layers)

    def __len__(self) -> int:
        return len(self.nodes)

    def audit(self, query_shard: _Shard, goal: _SearchConfig) -> tuple[int, float]:
        """Double the beam width until it meets the target recall or covers the shard, and return width and recall.

        Links may be too rare to appear in a sample of real queries, so synthetic
        queries just within the similarity threshold of an indexed vector must also pass.
        """
        rng = np.random.default_rng(len(self))
        sampled, targets = (
            shard.graph.units[rng.permutation(len(shard))[:_RECALL_SAMPLE_SIZE]]
            for shard in (query_shard, self)
        )
        orthogonal = rng.standard_normal(targets.shape)
        orthogonal = _normalize_vectors(
            orthogonal - targets * (orthogonal * targets).sum(axis=1, keepdims=True)
        )
        cosine = min(1.0, goal.min_cosine + _ROUNDING_MARGIN)
        synthetic = _normalize_vectors(
            cosine * targets + np.sqrt(1 - cosine**2) * orthogonal
        )
        beam_width = goal.first_beam
        while True:
            recall = min(
                self._recall(queries, goal.min_cosine, beam_width)
                for queries in (sampled, synthetic)
            )
            if recall >= goal.min_recall or beam_width >= len(self):
                return beam_width, recall
            beam_width *= 2

    def _recall(self, queries: np.ndarray, min_cosine: float, beam_width: int) -> float:
        """Return recall averaged per query, so that large clusters do not dominate the result."""
        retrieved = self.graph.within(
            queries, min_cosine - _ROUNDING_MARGIN, beam_width
        )
        ground_truth = queries @ self.graph.units.T >= min_cosine
        recalls = [
            mask[nodes].sum() / mask.sum()
            for nodes, mask in zip(retrieved, ground_truth)
            if mask.any()
        ]
        return float(np.mean(recalls)) if recalls else 1.0

    def answer(
        self, query_shard: _Shard, min_cosine: float, beam_width: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each `query_shard` row with candidates here, yield its index and those passing the exact cosine check."""
        for start in range(0, len(query_shard), _QUERY_BATCH_SIZE):
            queries = query_shard.graph.units[start : start + _QUERY_BATCH_SIZE]
            for row, candidates in enumerate(
                self.graph.within(queries, min_cosine - _ROUNDING_MARGIN, beam_width),
                start,
            ):
                if len(
                    candidates := candidates[
                        self.nodes[candidates] != query_shard.nodes[row]
                    ]
                ):
                    cosines = (
                        self.vectors[candidates]
                        @ query_shard.vectors[row]
                        / (self.norms[candidates] * query_shard.norms[row])
                    )
                    yield row, candidates[cosines >= min_cosine]


def _search_shard_pair(goal: _SearchConfig, meeting: pa.Table) -> pa.Table:
    """Search two shards against each other, or one against itself, using a bit-packed adjacency matrix for links."""
    shards = [_Shard(packed.as_py()) for packed in meeting["packed"]]
    left, right = shards[0], shards[-1]
    adjacency = np.zeros((len(left), -(-len(right) // 8)), np.uint8)
    tuning_results = []

    def add_links(rows: np.ndarray | int, columns: np.ndarray | int) -> None:
        np.bitwise_or.at(adjacency, (rows, columns // 8), np.uint8(128 >> columns % 8))

    for query_shard, index_shard in zip(shards, reversed(shards)):
        beam_width, recall = index_shard.audit(query_shard, goal)
        tuning_results.append((beam_width, recall))
        for row, neighbours in index_shard.answer(
            query_shard, goal.min_cosine, beam_width
        ):
            if query_shard is left:
                add_links(row, neighbours)
            if query_shard is right:
                add_links(neighbours, row)

    nodes = np.concatenate([shard.nodes for shard in shards])
    counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    right_start = len(nodes) - len(right)
    for row in np.flatnonzero(adjacency.any(axis=1)):
        neighbours = np.flatnonzero(np.unpackbits(adjacency[row]))
        counts[row] = right.copies[neighbours].sum()
        if left is not right:
            counts[right_start + neighbours] += left.copies[row]
        union_find.unite(np.full(len(neighbours), row), right_start + neighbours)
    beam_widths, recalls = (
        np.repeat(values, [len(shard) for shard in shards])
        for values in zip(*tuning_results)
    )
    return pa.table(
        {
            "node": nodes,
            "links": counts,
            "root": nodes[union_find.roots],
            "beam": beam_widths,
            "recall": recalls,
        }
    )
