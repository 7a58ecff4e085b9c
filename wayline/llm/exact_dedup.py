"""Exact deduplication by Grace hashing.

Records are spilled to files in shared scratch space and hash-partitioned into
buckets. A bucket within the memory budget is deduplicated with an
open-addressing table that compares full contents, so hash collisions cannot
affect the result. The remaining records of an oversized bucket are spilled
again and repartitioned with a different hash, until every bucket fits.

Hashing cannot split a group of duplicates, so records are pre-aggregated before
every spill: duplicates within a task are represented by one leader and a count.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from wayline.llm.arrays import to_binary_array, get_bytes_and_offsets
from wayline.llm.corpus import ROW_KEY, filter_kept_documents, select_keyed_texts
from wayline.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    map_groups,
    materialize_and_free_shuffle,
)
from wayline.operators.skew import skew_aware_join
from wayline.session import get_shuffle_partitions
from wayline.storage.scratch import MaterializedResult, save

BUCKET_BYTES = 32 * 2**20

_SCAN_BLOCK_BYTES = 16 * 2**20
_RECORD_OVERHEAD_BYTES = 400
# A hash table fits this many records regardless of text length, so every level shrinks a group of duplicates.
_MIN_RECORDS_PER_TABLE = 8
_BUCKETS_PER_TASK = 8

# A record retains `content` only while it may still be compared with a duplicate.
_RECORD_SCHEMA = f"record long, doc_id long, {ROW_KEY}, text_sha256 string, weight long, content binary, group_size long"
_DEDUPLICATED_SCHEMA = f"{_RECORD_SCHEMA}, leader long, keep_id long"
_RESULT_COLUMNS = ("leader", "keep_id", "group_size")


def exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key` for each row of `documents`.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace
    to one space; `text_sha256` is the digest of that normalized text. Exactly one
    row per group is `kept`: the one with the smallest id, `keep_id`.

    Null texts are treated as empty, and texts are always compared in full. Repeated
    rows count as duplicates. Null ids sort last. Other columns are ignored, and an
    empty table gives an empty result.
    """

    def pre_aggregate(batches: Batches) -> Batches:
        for batch in split_batches(
            batches, "text", min(bucket_bytes, _SCAN_BLOCK_BYTES)
        ):
            yield from _deduplicate_records(
                _build_records(batch, bucket_bytes), is_final=False
            ).to_batches()

    numbered = select_keyed_texts(documents).withColumn(
        "record", monotonically_increasing_id()
    )
    records = _resolve_spill(
        _spill(map_batches(numbered, pre_aggregate, _DEDUPLICATED_SCHEMA)),
        bucket_bytes,
        level=0,
    ).rows
    is_leader = (col("record") == col("leader")).alias("kept")
    return records.select(
        "doc_id", "keep_id", "group_size", is_leader, "text_sha256", "row_key"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that `exact_duplicates` flags as `kept`, with all their columns."""
    return filter_kept_documents(documents, exact_duplicates(documents))


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> np.ndarray:
    """Return the index of each value's first occurrence, using a linear-probing hash table with load factor <= 0.5."""
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    slots, first_indices = [-1] * (mask + 1), []
    for index, (content, content_hash) in enumerate(zip(contents, hashes)):
        slot = content_hash & mask
        while slots[slot] >= 0 and contents[slots[slot]] != content:
            slot = (slot + 1) & mask
        if slots[slot] < 0:
            slots[slot] = index
        first_indices.append(slots[slot])
    return np.array(first_indices, np.int64)


def _spill(deduplicated: DataFrame) -> MaterializedResult:
    return materialize_and_free_shuffle(
        deduplicated, "spill", open_bytes=F.sum("weight")
    )


def _resolve_spill(
    spill: MaterializedResult, bucket_bytes: int, level: int
) -> MaterializedResult:
    """Recursively resolve each spilled record to its final duplicate group. Takes ownership of `spill`."""
    if not spill.figures["open_bytes"]:
        return spill
    with spill, _resolve_spill(
        _partition(spill, bucket_bytes, level), bucket_bytes, level + 1
    ) as leaders:
        leader_results = leaders.rows.select(
            col("record").alias("leader"), struct(*_RESULT_COLUMNS).alias("final")
        )
        joined = skew_aware_join(
            spill.rows.drop("content"), leader_results, ["leader"], "left"
        )
        final_columns = {
            name: when(isnull("final"), col(name)).otherwise(col("final")[name])
            for name in _RESULT_COLUMNS
        }
        return materialize_and_free_shuffle(
            joined.withColumns(final_columns).drop("final"), "copies"
        )


def _partition(
    spill: MaterializedResult, bucket_bytes: int, level: int
) -> MaterializedResult:
    """Deduplicate unresolved records per hash bucket. Oversized buckets are processed in slices and stay unresolved."""
    num_buckets = math.ceil(2 * spill.figures["open_bytes"] / bucket_bytes)
    num_buckets = max(
        num_buckets, _BUCKETS_PER_TASK * get_shuffle_partitions(spill.rows)
    )
    bucket = pmod(xxhash64(lit(level), "text_sha256"), lit(num_buckets))
    records = spill.rows.filter("weight > 0").withColumn("bucket", bucket)
    slice_counts = records.groupBy("bucket").agg(
        ceil(F.sum("weight") / bucket_bytes).alias("slices")
    )
    with save(slice_counts.filter("slices > 1"), "oversized") as oversized:
        sliced = skew_aware_join(records, oversized.rows, ["bucket"], "left")
        sliced = sliced.withColumn(
            "slice", pmod(xxhash64(lit(level), "record"), "slices")
        )
        return _spill(
            map_groups(
                sliced, ["bucket", "slice"], _deduplicate_bucket, _DEDUPLICATED_SCHEMA
            )
        )


def _deduplicate_bucket(bucket: pa.Table) -> pa.Table:
    return _deduplicate_records(bucket, is_final=not bucket["slice"][0].is_valid)


def _deduplicate_records(records: pa.Table, is_final: bool) -> pa.Table:
    """Assign each record to the leader of its duplicate group. Only unresolved leaders retain content and weight."""
    sort_keys = pa.table(
        {"id": records["doc_id"], "tie": pc.struct_field(records["row_key"], "content")}
    )
    records = records.take(
        pc.sort_indices(sort_keys, [("id", "ascending"), ("tie", "ascending")])
    )
    hashes = [int(digest[:15], 16) for digest in records["text_sha256"].to_pylist()]
    leaders = find_first_occurrences(records["content"].to_pylist(), hashes)
    group_sizes = np.zeros(len(records), np.int64)
    np.add.at(group_sizes, leaders, records["group_size"].to_numpy())
    is_unresolved = (leaders == np.arange(len(records))) & (not is_final)
    return pa.table(
        {name: records[name] for name in ("record", "doc_id", "row_key", "text_sha256")}
        | {
            "weight": records["weight"].to_numpy() * is_unresolved,
            "content": pc.if_else(is_unresolved, records["content"], None),
            "group_size": group_sizes[leaders],
            "leader": records["record"].take(leaders),
            "keep_id": records["doc_id"].take(leaders),
        }
    )


def _build_records(batch: pa.RecordBatch, bucket_bytes: int) -> pa.Table:
    contents = _collapse_whitespace(batch["text"])
    record_bytes = (
        pc.binary_length(contents).to_numpy().astype(np.int64) + _RECORD_OVERHEAD_BYTES
    )
    return pa.table(
        {name: batch[name] for name in ("record", "doc_id", "row_key")}
        | {
            "text_sha256": [
                hashlib.sha256(content.as_buffer()).hexdigest() for content in contents
            ],
            "weight": np.minimum(
                record_bytes, max(1, bucket_bytes // _MIN_RECORDS_PER_TABLE)
            ),
            "content": contents,
            "group_size": np.ones(len(batch), np.int64),
        }
    )


def _collapse_whitespace(texts: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    data = np.frombuffer(
        data.tobytes().translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")), np.uint8
    )
    is_space = data == ord(" ")
    extra_spaces = np.setdiff1d(
        np.flatnonzero(is_space[1:] & is_space[:-1]) + 1, offsets
    )
    return to_binary_array(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )
