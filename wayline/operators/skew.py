"""Hot key detection and salted joins for skewed data.

Spark's adaptive skew handling only splits a join that reads directly from two
shuffles and whose partitioning no downstream operator relies on. A hot key, such
as a coach company with a tenth of all trips, must be handled in every join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wayline.session import fits_broadcast, has_small_input, get_shuffle_partitions

_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS = 4
# Salt bucket size as a fraction of an average task, small enough for hash partitioning to balance the load.
_SALT_BUCKET_TASK_FRACTION = 1 / 32


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. They affect only partitioning, never results.

    `pieces` maps each hot key's hash to its number of salt buckets.
    """

    columns: tuple[str, ...]
    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def renamed(self, *columns: str) -> HotKeys:
        return HotKeys(columns, self.pieces)

    def matches(self) -> Column:
        return xxhash64(*self.columns).isin(*self.pieces)

    def pieces_of_row(self) -> Column:
        buckets_by_hash = expr(
            f"map({', '.join(f'{key_hash}L, {num_buckets}' for key_hash, num_buckets in self.pieces.items())})"
        )
        return when(self.matches(), buckets_by_hash[xxhash64(*self.columns)]).otherwise(
            1
        )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> HotKeys:
    """Sample the key columns to find keys that would fill at least half of an average task.

    If `weight` names a column of row counts, it is summed over all rows instead of sampling.
    """
    return _sample_hot_keys(df, [columns], weight)[0]


def find_hot_keys_by_column(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, HotKeys]:
    """Find the hot keys of each column using a single sample of `df`."""
    return dict(zip(columns, _sample_hot_keys(df, [[column] for column in columns])))


def _sample_hot_keys(
    df: DataFrame, keys: Sequence[Sequence[str]], weight: str | None = None
) -> list[HotKeys]:
    if not keys or has_small_input(df):
        return [HotKeys(tuple(columns), {}) for columns in keys]
    hashes = posexplode(array(*(xxhash64(*columns) for columns in keys))).alias(
        "which", "key"
    )
    sample = df if weight else df.sample(_SAMPLE_FRACTION, seed=0)
    weighted = sample.select(hashes, (col(weight) if weight else lit(1)).alias("rows"))
    key_counts = weighted.groupingSets(
        [("which", "key"), ("which",)], "which", "key"
    ).agg(F.sum("rows").alias("rows"))
    # A hot key fills at least half a task, so there are at most two per task. The totals have the highest counts.
    top_counts = (
        key_counts.orderBy(desc("rows"), "key")
        .limit(len(keys) * (2 * get_shuffle_partitions(df) + 1))
        .collect()
    )
    rows_per_task = max(
        (row.rows for row in top_counts), default=0
    ) / get_shuffle_partitions(df)
    bucket_counts: list[dict[int, int]] = [{} for _ in keys]
    for key_index, key_hash, row_count in top_counts:
        if key_hash is not None and row_count >= max(
            rows_per_task / 2, _MIN_SAMPLED_ROWS
        ):
            bucket_counts[key_index][key_hash] = math.ceil(
                row_count / (rows_per_task * _SALT_BUCKET_TASK_FRACTION)
            )
    return [
        HotKeys(tuple(columns), buckets_by_hash)
        for columns, buckets_by_hash in zip(keys, bucket_counts)
    ]


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint that the next join of `df` should be a sort-merge join, which can spill to disk on the executors.

    Spark decides what to broadcast from the compressed size of the columns read. Millions of ids
    or repeated names look small by that measure, but can exhaust driver and task memory.
    """
    return df.hint("merge")


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | HotKeys | None = None,
    shuffle: bool = False,
) -> DataFrame:
    """Join `facts`, whose join key may be skewed, to a `dimension` with few rows per key.

    If the dimension is within Spark's broadcast threshold, Spark is left to
    broadcast it. Otherwise, fact rows with hot keys are salted and only those
    keys' dimension rows are replicated. Set `shuffle` to disable broadcasting
    for dimensions that grow with the fact table.

    Hot key detection runs a small job on `facts`. If `facts` is expensive to
    compute, pass its upstream table or precomputed hot keys as `keys_from`.

    The column order of `facts` is preserved. The salt is derived from its first
    column, which should distinguish rows with the same key (an id, for example).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep unmatched dimension rows: {how}")
    hot_keys = _keys_to_salt(
        facts if keys_from is None else keys_from, dimension, on, shuffle
    )
    dimension = hint_sort_merge_join(dimension) if shuffle else dimension
    joined = (
        _salted_join(facts, dimension, list(on), how, hot_keys)
        if hot_keys
        else facts.join(dimension, list(on), how)
    )
    return joined.select(*dict.fromkeys(facts.columns + joined.columns))


def _keys_to_salt(
    keys_from: DataFrame | HotKeys,
    dimension: DataFrame,
    on: Sequence[str],
    shuffle: bool,
) -> HotKeys | None:
    if not keys_from or (not shuffle and fits_broadcast(dimension)):
        return None
    return keys_from if isinstance(keys_from, HotKeys) else find_hot_keys(keys_from, on)


def _salted_join(
    facts: DataFrame, dimension: DataFrame, on: list[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    num_buckets = hot_keys.pieces_of_row()
    # The first column spreads distinct rows across buckets, and the input partition id spreads duplicates.
    # Both are stable across task retries, unlike a random number or row position.
    salted = facts.withColumn(
        "_salt", pmod(F.hash(facts.columns[0], spark_partition_id()), num_buckets)
    )
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
