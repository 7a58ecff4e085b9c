"""Tests for SimHash deduplication, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.support import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted
from wayline.llm.jobs import document_near_copies
from wayline.llm.simhash import (
    Ring,
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicates,
)
from wayline.operators.components import connected_components
from wayline.sources.tables import create_local_dataframe


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return set(components.values())


def hamming_components(fingerprints: set[int], max_distance: int = 4) -> set[frozenset]:
    return reference_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def brute_force_duplicates(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    component_ids = {}
    for component in hamming_components({fp for _, fp in fingerprints}):
        doc_ids = [
            doc_id
            for doc_id, fp in fingerprints
            if fp in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return sort_rows((doc_id, fp, component_ids[fp]) for doc_id, fp in fingerprints)


@settings(deadline=None)
@given(st.text("aAbÄ \t\n\x0b\x1c\x85 ", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 4), st.data())
def test_close_pairs_collide_on_probe_with_full_chain_within_budget(distance, data):
    ring = Ring(distance)
    diff_bits = sum(
        1 << bit
        for bit in data.draw(
            st.sets(st.integers(0, 63), min_size=distance, max_size=distance)
        )
    )
    probes = ring.probes(data.draw(st.integers(2, ring.segments)))
    assert any(
        all(
            (diff_bits & ring.mask(start, range(n))).bit_count() <= ring.budget(n)
            for n in range(ring.segments)
        )
        for start, mask in probes
        if not diff_bits & mask
    )


def test_buckets_stay_small_as_corpus_grows():
    ring = Ring(4)
    for count in 10**5, 10**8, 10**11:
        assert all(
            count / 2 ** mask.bit_count() < 300
            for _, mask in ring.probes(ring.indexed_length(count))
        )


@pytest.mark.parametrize(
    ("assumed_count", "tile_size"), [(1, 1024), (1, 16), (10**10, 64)]
)
def test_edges_yield_same_components_as_brute_force(
    spark, as_on_a_cluster, assumed_count, tile_size
):
    rng = random.Random(4)
    fingerprints = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    for _ in range(700):
        base = fingerprints[0] if rng.random() < 0.3 else rng.choice(fingerprints)
        fingerprints.append(
            base
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5])))
        )
    signed = {fp - (fp >> 63 << 64) for fp in fingerprints}
    edges = link_fingerprints(
        create_local_dataframe(spark, zip(signed), "node long"),
        assumed_count,
        4,
        tile_size,
    )
    assert reference_components(
        signed, collect_sorted(edges.rows)
    ) == hamming_components(signed)


def test_dense_component_avoids_all_pairs_and_still_links_outliers(
    spark, as_on_a_cluster
):
    dense = set(range(2**12))
    # Each outlier is at Hamming distance 4 from one member of the dense group and further from everything else.
    outliers = {i * 300 | 0b1111 << 16 + 4 * i for i in range(11)}
    isolated_pair = {0b11111 << 40 | 7, 0b1111111 << 38 | 7}
    fingerprints = dense | outliers | isolated_pair
    edges = link_fingerprints(
        create_local_dataframe(spark, zip(fingerprints), "node long"),
        len(fingerprints),
        4,
        tile_size=32,
    )
    components_df = connected_components(edges.rows)
    assert dict(collect_sorted(components_df)) == dict.fromkeys(
        dense | outliers, 0
    ) | dict.fromkeys(isolated_pair, min(isolated_pair))
    assert edges.count < 2 * len(fingerprints)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_duplicates(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = collect_sorted(
        document_near_copies(spark, str(sample_dir)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    ]


def test_edge_case_documents_match_brute_force(odd):
    actual = collect_sorted(
        near_duplicates(odd), "doc_id", "fingerprint", "component_id"
    )
    assert sort_rows(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == brute_force_duplicates(edge_case_documents())


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    text = generate_text("original", 3000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (3, f"{text} more"),
        (8, generate_text("other", 3000)),
    ]
    assert collect_sorted(
        drop_near_duplicates(create_documents_df(spark, rows)), "doc_id"
    ) == [(3,), (8,)]


def test_drop_near_duplicates_accepts_shingle_words_and_max_distance(spark):
    words = generate_text("reversed", 200).split()
    documents_df = create_documents_df(
        spark, [(1, " ".join(words)), (2, " ".join(reversed(words)))]
    )
    assert collect_sorted(
        drop_near_duplicates(documents_df, shingle_words=1, max_distance=0), "doc_id"
    ) == [(1,)]


def test_empty_input(no_documents):
    assert near_duplicates(no_documents).count() == 0
