"""Top-k selection per group.

Spark optimizes a rank followed by a filter on it into a window group limit that
runs before the shuffle. Each task therefore shuffles at most `k` rows per group,
regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `rank_col`."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the `order_by` columns, treating null as oldest."""
    return top_per_group(
        df, keys, [desc_nulls_last(name) for name in order_by], 1, "_rank"
    ).drop("_rank")
