"""Cube aggregation with an exact distinct count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit


def cube_with_distinct(
    totals: DataFrame, dimensions: Sequence[str], member_col: str
) -> DataFrame:
    """For every subset of `dimensions`, the sums of the other columns and the number of different `members`.

    `totals` has one row per combination of dimensions and member, so a member
    has no more rows than the cube has cells. Dimensions are never null; in the
    result, null means that one is left out.

    Spark's own cube would shuffle a copy of every row per subset. Here rows are
    shuffled once, by member, and copied afterwards, where repeats can be merged in place.
    """
    sums = [
        F.sum(name).alias(name)
        for name in totals.columns
        if name not in (*dimensions, member_col)
    ]
    expanded = totals.repartition(member_col)
    for dimension in dimensions:
        expanded = expanded.withColumn(dimension, explode(array(dimension, lit(None))))
    per_member = expanded.groupBy(*dimensions, member_col).agg(*sums)
    return per_member.groupBy(*dimensions).agg(*sums, count("*").alias("members"))
