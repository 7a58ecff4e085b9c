"""Bitmap pre-filtering and deduplication that avoid shuffling unaffected wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    count,
    expr,
    first,
    lit,
    pmod,
    xxhash64,
)

# Maximum number of 64-bit words in the bitmap, which bounds its broadcast size.
_BITMAP_WORDS = 2**20


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    Keys are hashed into a bitmap, so `key` must have the same type in both
    DataFrames. The false positive rate grows with the number of keys.
    """
    word_index = pmod(xxhash64(key), lit(_BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, hash({key}))")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(broadcast(bitmap), "_word", "left")
    is_candidate = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_candidate).select(df.columns), joined.filter(
        ~is_candidate
    ).select(df.columns)


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate `df` by `key` and add each row's occurrence count as `copies`.

    Rows with the same key must be identical. Duplicates are detected from the
    key column alone, so only candidate duplicates are shuffled in full.
    """
    candidate_df, unique_df = split_by_candidate_keys(
        df, df.groupBy(key).count().filter("count > 1"), key
    )
    first_values = [first(name).alias(name) for name in df.columns if name != key]
    return unique_df.withColumn("copies", lit(1)).unionByName(
        candidate_df.groupBy(key).agg(*first_values, count("*").alias("copies"))
    )
