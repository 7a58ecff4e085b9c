"""MERGE for Parquet tables: update matching rows, insert new keys and leave other rows unchanged."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from wayline.errors import RefusedInput
from wayline.functions.expressions import any_null
from wayline.model.spec import Field
from wayline.operators.constraints import conform_to_spec
from wayline.operators.skew import skew_aware_join, hint_sort_merge_join
from wayline.session import has_small_input, get_shuffle_partitions
from wayline.storage.table import Day, Progress, StoredTable


def upsert(target: DataFrame, source: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the result of upserting `source` into `target`. Source keys must be unique.

    Every matching target row takes all source values, including nulls, so
    duplicate target rows are all updated. Two one-sided joins replace a full
    outer join, which could neither broadcast a small source nor split a hot key.
    The source is broadcast only if its total file size is small, and the
    target's keys are never broadcast.
    """
    key_cols = list(key_cols)
    value_cols = [name for name in target.columns if name not in key_cols]
    updates = source.select(*key_cols, struct(*value_cols).alias("_new"))
    new_values = col("_new")
    existing = skew_aware_join(
        target, updates, key_cols, "left", shuffle=not has_small_input(source)
    ).select(
        *key_cols,
        *(
            when(new_values.isNotNull(), new_values[name])
            .otherwise(col(name))
            .alias(name)
            for name in value_cols
        ),
    )
    inserts = _find_rows_to_insert(source, target, key_cols)
    return existing.unionByName(inserts.select(existing.columns)).select(target.columns)


def _find_rows_to_insert(
    source: DataFrame, target: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target.

    Keys compress so well that Spark would coalesce millions into one task, so for a
    large target the source is explicitly repartitioned to the full shuffle partition count.
    """
    if not has_small_input(target):
        source = source.repartition(get_shuffle_partitions(source), *key_cols)
    target_keys = target.select(*key_cols).distinct().withColumn("_stored", lit(True))
    # Use a left join and filter, because Spark would push an anti join below the repartition.
    return (
        source.join(hint_sort_merge_join(target_keys), key_cols, "left")
        .filter(isnull("_stored"))
        .drop("_stored")
    )


@dataclass(frozen=True)
class MergeResult:
    """Counts of source rows merged and of target rows replaced in each day partition."""

    source_rows: int
    replaced_by_day: dict[str, int]


def merge_into(table: StoredTable, source: DataFrame) -> MergeResult:
    """Merge `source` into `table` as one new version, rewriting only the affected day partitions.

    An update may move a row to another day, so both its old and new partitions
    are rewritten. The table is created if it does not exist.

    `source` is read several times and should be file-backed. Null or duplicate
    source keys raise `RefusedInput`, since the update would be ambiguous.
    """
    spec, key_cols = table.spec, list(table.spec.key)
    if spec.partitioning and spec.partitioning.source not in source.columns:
        source = _fill_constant_default(source, spec[spec.partitioning.source])
    partition_aggs = (
        [F.min(spec.partitioning.source).alias(spec.partitioning.source)]
        if spec.partitioning
        else []
    )
    stats_df = (
        source.groupBy(*key_cols)
        .agg(count("*").alias("_rows"), *partition_aggs)
        .groupBy(table.day().alias("day"), lit(True).alias("arrives"))
        .agg(
            count("*").alias("rows"),
            count_if((col("_rows") > 1) | any_null(key_cols)).alias("ambiguous"),
        )
    )
    if table.writes_by_day:
        target_keys = table.read().select(*key_cols, table.day().alias("day"))
        matched = skew_aware_join(
            target_keys,
            source.select(*key_cols),
            key_cols,
            "left_semi",
            shuffle=not has_small_input(source),
        )
        stats_df = stats_df.union(
            matched.groupBy("day").agg(lit(False), count("*"), lit(0))
        )
    partition_stats = stats_df.collect()
    if invalid_key_count := sum(row.ambiguous for row in partition_stats):
        raise RefusedInput(
            f"{invalid_key_count} keys are null or repeated in the rows to merge into {spec.name}"
        )

    rewrite_day_partitions(table, source, {row.day for row in partition_stats})
    return MergeResult(
        source_rows=sum(row.rows for row in partition_stats if row.arrives),
        replaced_by_day={
            row.day: row.rows for row in partition_stats if not row.arrives
        },
    )


def rewrite_day_partitions(
    table: StoredTable,
    source: DataFrame,
    days: Collection[Day],
    progress: Progress = None,
) -> None:
    """Upsert `source` into the given day partitions and write the result.

    The caller must ensure that source keys are unique and that `days` covers every partition that gains or loses rows.
    """
    source = conform_to_spec(source, table.spec)
    if not table.exists:
        table.overwrite(upsert(table.read(), source, table.spec.key), progress)
    elif days:
        table.replace_days(
            upsert(table.read(days), source, table.spec.key), days, progress
        )


def _fill_constant_default(df: DataFrame, field: Field) -> DataFrame:
    """Evaluate a default such as the current time once and add it as a literal, so every scan sees the same day."""
    value = (
        df.sparkSession.range(1).select(field.default_value().cast("string")).first()[0]
    )
    return df.withColumn(field.name, lit(value).cast(field.type))
