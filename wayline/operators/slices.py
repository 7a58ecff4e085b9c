"""Ordered window functions for keys with too many rows for one task.

Each key's rows are range-partitioned into slices. The window runs within each
slice, and only one summary row per slice is shared across slice boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
)

from wayline.storage.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant equivalent of `Window.partitionBy(key).orderBy(order)`. `order` must be unique within a key."""

    key: str
    order: str

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the slice id required by the other methods.

        The result is materialized because range boundaries are sampled and could change on recomputation.
        """
        partitioned = df.repartitionByRange(self.key, self.order)
        return materialize(
            partitioned.withColumn(SLICE_COLUMN, spark_partition_id()), "slices"
        )

    def with_previous(
        self, df: DataFrame, output_col: str, value_col: str
    ) -> DataFrame:
        """Add the `lag` of `value_col`, which must be non-null."""
        with_carry = self._with_carry(
            df, max_by(value_col, self.order), lag("_summary").over(self._across())
        )
        return with_carry.withColumn(
            output_col, coalesce(lag(value_col).over(self._within()), "_carry")
        ).drop("_carry")

    def with_next(self, df: DataFrame, output_col: str, value_col: str) -> DataFrame:
        """Add the `lead` of `value_col`, which must be non-null."""
        with_carry = self._with_carry(
            df, min_by(value_col, self.order), lead("_summary").over(self._across())
        )
        return with_carry.withColumn(
            output_col, coalesce(lead(value_col).over(self._within()), "_carry")
        ).drop("_carry")

    def with_sum_before(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the sum of `value` over the key's preceding rows, or 0 if there are none."""

        def sum_preceding(column: Column, window: WindowSpec) -> Column:
            return coalesce(
                F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
                lit(0),
            )

        with_carry = self._with_carry(
            df, F.sum(value), sum_preceding(col("_summary"), self._across())
        )
        return with_carry.withColumn(
            output_col, col("_carry") + sum_preceding(value, self._within())
        ).drop("_carry")

    def with_running_max(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running maximum of `value` per key, including the current row."""
        preceding_slices = self._across().rowsBetween(Window.unboundedPreceding, -1)
        with_carry = self._with_carry(
            df, F.max(value), F.max("_summary").over(preceding_slices)
        )
        return with_carry.withColumn(
            output_col, greatest("_carry", F.max(value).over(self._within()))
        ).drop("_carry")

    def _with_carry(self, df: DataFrame, summary: Column, carry: Column) -> DataFrame:
        summaries = df.groupBy(self.key, SLICE_COLUMN).agg(summary.alias("_summary"))
        return df.join(
            summaries.select(self.key, SLICE_COLUMN, carry.alias("_carry")),
            [self.key, SLICE_COLUMN],
        )

    def _within(self) -> WindowSpec:
        return Window.partitionBy(self.key, SLICE_COLUMN).orderBy(self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(SLICE_COLUMN)
