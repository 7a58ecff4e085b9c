"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

The pigeonring principle (Qin and Xiao, 2018): arrange the 64 bits as a ring of
m segments. If two fingerprints differ in at most d bits, there is a starting segment
from which every chain of l consecutive segments differs in at most l * d / m bits.

The shuffle enforces a prefix of the chain: fingerprints share a bucket only if
they match exactly on the segments where those thresholds allow no differences.
Longer chains then prune the candidates in each bucket before the full Hamming distance check.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wayline.llm.clusters import UnionFind, find_component_leaders
from wayline.llm.corpus import ROW_KEY, filter_kept_documents, select_keyed_texts
from wayline.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    iter_rows,
    materialize_and_free_shuffle,
)
from wayline.operators.components import connected_components
from wayline.operators.skew import skew_aware_join
from wayline.session import get_shuffle_partitions
from wayline.storage.scratch import MaterializedResult, materialize, save

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 1024

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_SIZE = 64
_ROWS_PER_LANE = 200_000
_LANES_PER_TASK = 4


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a 64-bit SimHash by majority vote over the XXH64 hashes of all word shingles, including duplicates.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. A text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = len(words) - width + 1 if words else 0
    for _ in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


@dataclass(frozen=True)
class Ring:
    """Pigeonring segments and chain distance thresholds for a given maximum Hamming distance."""

    max_distance: int

    @property
    def segments(self) -> int:
        return 2 * self.max_distance + 2

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: range | set[int]) -> int:
        """Return the bitmask of the segments at the given offsets from segment `start`."""
        return sum(
            1 << bit
            for bit in range(64)
            if (bit * self.segments // 64 - start) % self.segments in offsets
        )

    def probes(self, length: int) -> list[tuple[int, int]]:
        """Return the (start segment, bitmask) probes for chains of `length` segments.

        Any pair of fingerprints with a chain within budget matches exactly under at least one mask.
        """
        mismatch_offsets = (
            offsets
            for offsets in combinations(range(length), self.budget(length))
            if all(
                num_mismatches <= self.budget(offset + 1)
                for num_mismatches, offset in enumerate(offsets, 1)
            )
        )
        match_offsets = [
            set(range(length)) - set(offsets) for offsets in mismatch_offsets
        ]
        return [
            (start, self.mask(start, offsets))
            for start in range(self.segments)
            for offsets in match_offsets
        ]

    def indexed_length(self, num_fingerprints: int) -> int:
        """Return the shortest chain length whose exact-match segments keep the expected bucket size small."""
        for length in range(2, self.segments):
            if num_fingerprints <= _BUCKET_SIZE * 2 ** (
                64 * (length - self.budget(length)) / self.segments
            ):
                return length
        return self.segments


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate documents by SimHash fingerprint.

    Returns one row per input row with `doc_id`, `fingerprint` (a signed long),
    `component_id`, `kept` and `row_key`. Fingerprints that differ in at most
    `max_distance` bits are connected. `component_id` is the smallest id in the
    row's connected component, and the row with that id is marked `kept`.

    Null, empty and blank texts have fingerprint 0 and are matched like any other.
    Long texts are not truncated. Null ids rank last, ties on id are broken by a
    hash of the text, and duplicate rows get the same result. Other columns are
    ignored, and empty input produces an empty result.
    """

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            hashes = np.array(
                [
                    fingerprint(text, shingle_words)
                    for (text,) in iter_rows([batch], "text")
                ],
                np.uint64,
            )
            yield batch.drop_columns("text").append_column(
                "node", pa.array(hashes.view(np.int64))
            )

    texts = select_keyed_texts(documents).withColumn("text", col("text").cast("binary"))
    hashed_df = materialize(
        map_batches(texts, compute_fingerprints, f"doc_id long, {ROW_KEY}, node long"),
        "fingerprints",
    )
    hashed_df = hashed_df.withColumn(
        "rank", struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key.content")
    )
    with save(
        hashed_df.groupBy("node").agg(F.min("rank").alias("rank")), "distinct"
    ) as nodes:
        with link_fingerprints(nodes.rows, nodes.count, max_distance) as edges:
            leaders = find_component_leaders(nodes.rows, edges.rows)
    return skew_aware_join(hashed_df, leaders, ["node"]).select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        (col("leader") == col("rank")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per cluster found by `near_duplicates`, preserving all columns."""
    return filter_kept_documents(
        documents, near_duplicates(documents, shingle_words, max_distance)
    )


def link_fingerprints(
    nodes: DataFrame, num_nodes: int, max_distance: int, tile_size: int = TILE_SIZE
) -> MaterializedResult:
    """Return edges (`a`, `b`) with the same connected components as the full near-duplicate graph.

    `nodes` holds approximately `num_nodes` distinct fingerprints in its `node` column.

    Buckets larger than `tile_size` are split into sub-buckets that are searched
    independently. This connects most of a large near-duplicate cluster, and more
    edges within it would be redundant. Only fingerprints outside their bucket's
    largest component are therefore compared against the other sub-buckets.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be from 0 to 31 bits")
    ring = Ring(max_distance)
    indexed_length = ring.indexed_length(num_nodes)
    probes = [
        f"named_struct('start', {start}, 'bucket', xxhash64({probe_id}, node & {np.uint64(mask).view(np.int64)}L))"
        for probe_id, (start, mask) in enumerate(ring.probes(indexed_length))
    ]
    entries = nodes.selectExpr("node", f"inline(array({', '.join(probes)}))")
    sub_bucket_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("pieces")
    )
    with materialize_and_free_shuffle(
        sub_bucket_counts.filter("pieces > 1"), "crowded"
    ) as oversized_buckets:
        tiled_entries = skew_aware_join(
            entries, oversized_buckets.rows, ["bucket"], "left"
        ).withColumns(
            {
                "tile": xxhash64("bucket", _assign_sub_bucket("pieces")),
                "asks": lit(True),
            }
        )
        local_edges = materialize_and_free_shuffle(
            _search_tiles(tiled_entries, num_nodes * len(probes), ring, indexed_length),
            "links",
        )
        if not oversized_buckets.count:
            return local_edges
        with local_edges:
            components = connected_components(local_edges.rows)
        members = skew_aware_join(
            entries, oversized_buckets.rows, ["bucket"], "left_semi"
        ).join(components, "node", "left")
        labeled = materialize_and_free_shuffle(
            members.withColumn("component", coalesce("component", "node")), "grouped"
        )
    with labeled, _find_multi_component_buckets(
        labeled.rows, tile_size
    ) as bucket_stats:
        cross_edges = _search_tiles(
            _build_cross_component_tiles(labeled.rows, bucket_stats.rows),
            bucket_stats.figures["tiled"] or 0,
            ring,
            indexed_length,
        )
        return materialize_and_free_shuffle(
            cross_edges.union(components.select("node", "component")), "links"
        )


def _assign_sub_bucket(count_col: str) -> Column:
    """Assign a sub-bucket, salting the hash with the bucket so a fingerprint has different neighbours in each."""
    return pmod(xxhash64("bucket", "node"), count_col)


def _find_multi_component_buckets(
    members: DataFrame, tile_size: int
) -> MaterializedResult:
    """Find buckets that contain more than one component.

    Each row holds the largest component (`main`), the number of members outside
    it (`strays`), and the number of sub-buckets needed for each of the two.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        count("*").alias("size")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("size", "component")).alias("main"),
        (F.sum("size") - F.max("size")).alias("strays"),
    )
    multi_component_buckets = bucket_stats.filter("strays > 0").withColumns(
        {
            "main_pieces": ceil(col("main.size") / tile_size),
            "stray_pieces": ceil(col("strays") / tile_size),
        }
    )
    num_tile_entries = expr(
        "main.size * stray_pieces + strays * (stray_pieces + main_pieces - 1)"
    )
    return materialize_and_free_shuffle(
        multi_component_buckets, "mixed", tiled=F.sum(num_tile_entries)
    )


def _build_cross_component_tiles(
    members: DataFrame, bucket_stats: DataFrame
) -> DataFrame:
    """Build tiles that pair each sub-bucket outside the largest component with every other sub-bucket.

    Sub-buckets outside the largest component are numbered first, and the
    lower-numbered sub-bucket of each pair is the query side (`asks`).
    """
    is_main = col("component") == col("main.component")
    sub_bucket = when(
        is_main, col("stray_pieces") + _assign_sub_bucket("main_pieces")
    ).otherwise(_assign_sub_bucket("stray_pieces"))
    num_sub_buckets = col("stray_pieces") + when(is_main, 0).otherwise(
        col("main_pieces")
    )
    other_sub_buckets = array_remove(sequence(lit(0), num_sub_buckets - 1), sub_bucket)
    tile = xxhash64(
        "bucket", least(sub_bucket, "partner"), greatest(sub_bucket, "partner")
    )
    paired_df = skew_aware_join(members, bucket_stats, ["bucket"]).withColumn(
        "partner", explode(other_sub_buckets)
    )
    return paired_df.withColumns({"tile": tile, "asks": sub_bucket < col("partner")})


def _search_tiles(
    entries: DataFrame, num_entries: int, ring: Ring, indexed_length: int
) -> DataFrame:
    """Match each query entry (`asks`) against the rest of its `tile` and return a spanning forest of the matches."""
    num_groups = max(
        math.ceil(num_entries / _ROWS_PER_LANE),
        _LANES_PER_TASK * get_shuffle_partitions(entries),
    )
    keyed_entries = entries.select(
        "node", "start", "tile", "asks", pmod("tile", lit(num_groups)).alias("lane")
    )
    return map_groups(
        keyed_entries,
        ["lane"],
        partial(_link_tiles, ring, indexed_length),
        "a long, b long",
    )


def _link_tiles(ring: Ring, indexed_length: int, entries: pa.Table) -> pa.Table:
    entries = entries.sort_by([("tile", "ascending"), ("asks", "descending")])
    nodes, starts, tiles = (
        entries[name].to_numpy() for name in ("node", "start", "tile")
    )
    fingerprints = nodes.view(np.uint64)
    union_find = UnionFind(len(nodes))
    chain_filters = [
        (
            np.array(
                [ring.mask(start, range(length)) for start in range(ring.segments)],
                np.uint64,
            ),
            ring.budget(length),
        )
        for length in range(indexed_length, ring.segments)
        if 0 < ring.budget(length) < ring.budget(length + 1)
    ]
    query_indices = np.flatnonzero(entries["asks"].to_numpy())
    for offset in range(1, len(nodes)):
        query_indices = query_indices[query_indices + offset < len(nodes)]
        query_indices = query_indices[
            tiles[query_indices] == tiles[query_indices + offset]
        ]
        if not len(query_indices):
            break
        candidates = query_indices
        diff_bits = fingerprints[query_indices] ^ fingerprints[query_indices + offset]
        for masks, budget in chain_filters:
            within_budget = (
                np.bitwise_count(diff_bits & masks[starts[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
        union_find.unite(matches, matches + offset)
    is_non_root = union_find.roots != np.arange(len(nodes))
    return pa.table(
        {"a": nodes[is_non_root], "b": nodes[union_find.roots[is_non_root]]}
    )
