"""Tests for embedding deduplication, using brute-force pairwise comparison as the reference."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted
from wayline.llm.corpus import SCHEMAS
from wayline.llm.embedding_dedup import embedding_duplicates
from wayline.llm.hnsw import HnswGraph
from wayline.llm.jobs import embedding_near_copies
from wayline.sources.tables import create_local_dataframe

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count: int) -> np.ndarray:
    """Generate singletons, exact duplicates, pairs above and below the threshold, and a dense cluster (1/3 of rows)."""
    rng = np.random.default_rng(6)
    vectors = units(rng.standard_normal((count, 48)))
    sixth = count // 6
    noise = units(rng.standard_normal((count, 48)))
    vectors[: 2 * sixth] = vectors[0] + 0.15 * noise[: 2 * sixth]
    vectors[2 * sixth : 3 * sixth] = (
        vectors[-sixth:] + rng.uniform(0.3, 0.5, (sixth, 1)) * noise[-sixth:]
    )
    vectors[3 * sixth : 3 * sixth + 20] = vectors[[1, -1] * 10]
    return vectors.astype(np.float32)


def brute_force_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = units(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = np.arange(len(vectors))
    while not np.array_equal(
        min_ids := np.where(adjacency, components, len(components)).min(axis=1),
        components,
    ):
        components = min_ids
    return [
        (row, adjacency[row].sum() - 1, component, row == component)
        for row, component in enumerate(components)
    ]


def create_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return create_local_dataframe(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        SCHEMAS["embeddings"],
    )


def test_hnsw_builds_layers_and_finds_neighbors_of_unseen_queries():
    rng = np.random.default_rng(1)
    indexed = units(rng.standard_normal((3000, 48)))
    graph = HnswGraph.build(indexed)
    neighbors = graph.within(
        units(indexed[::10] + 0.3 * units(rng.standard_normal((300, 48)))),
        0.93,
        beam=32,
    )
    assert [len(links) for links in graph.layers] == [3000, 187, 11]
    assert (
        np.mean(
            [nodes.tolist() == [10 * query] for query, nodes in enumerate(neighbors)]
        )
        >= 0.98
    )


@pytest.mark.parametrize("shard_size", [16384, 300])
def test_matches_brute_force_within_and_across_shards(
    spark, as_on_a_cluster, shard_size
):
    vectors = make_clustered_vectors(1500)
    labels = (np.arange(1500) % 5 == 0).astype(int)
    result = embedding_duplicates(
        create_embeddings_df(spark, vectors, labels), shard_size=shard_size
    )
    assert collect_sorted(result, *RESULT_COLUMNS) == brute_force_duplicates(
        vectors, labels
    )


def test_widens_beam_when_recall_audit_fails(spark):
    vectors = np.random.default_rng(2).standard_normal((2500, 64))
    result = embedding_duplicates(
        create_embeddings_df(spark, vectors, np.zeros(2500, int)), first_beam=1
    )
    ((beam, recall),) = set(collect_sorted(result, "beam", "audited_recall"))
    assert 1 < beam < 2500 and recall >= 0.99


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [-float("inf"), 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        (3, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (4, [1.0, 0.0], 1),
        (5, [3e38, -0.0], 1),
        (6, [1e-44, 0.0], 1),
        (7, [1.0, -0.0], 1),
        (8, [1.0, 0.0], 2),
    ]
    rows += [(9, [2.0], 1), (9, [2.0], 1), (10, [-2.0], 1)]
    result = embedding_duplicates(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, SCHEMAS["embeddings"])
        )
    )
    expected_linked = [
        (4, 3, 4, True),
        (5, 3, 4, False),
        (6, 3, 4, False),
        (7, 3, 4, False),
        (9, 1, 9, True),
        (9, 1, 9, True),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (None, 1, 2, 3, 8, 10, *range(100, 114))
    ]
    assert (
        collect_sorted(result.filter("n_links > 0"), *RESULT_COLUMNS) == expected_linked
    )
    assert (
        collect_sorted(result.filter("n_links = 0"), *RESULT_COLUMNS)
        == expected_singletons
    )


def test_job_returns_every_vector_with_high_recall(spark, sample_dir):
    assert (
        embedding_near_copies(spark, str(sample_dir))
        .filter("audited_recall >= 0.99")
        .count()
        == 500
    )


def test_handles_empty_input(spark):
    assert (
        embedding_duplicates(
            create_local_dataframe(spark, [], SCHEMAS["embeddings"])
        ).count()
        == 0
    )
