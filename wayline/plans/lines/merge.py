"""Upsert batches of flattened lines and maintain the lines table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit, struct, when

from wayline.functions.dates import date_range, start_of_day
from wayline.functions.expressions import all_matching_labels, or_zero
from wayline.model.lines import LINE_VALUE_COLUMNS, LINES, STAGED_LINES
from wayline.operators.ranking import latest_per_key
from wayline.operators.upsert import MergeResult, merge_into
from wayline.plans.lines.staging import (
    is_mergeable,
    validate_staged,
    validate_and_quarantine_staged,
)
from wayline.sources.tables import (
    get_or_create_stored_table,
    create_local_dataframe,
    open_warehouse,
    read_table,
)
from wayline.storage.scratch import save
from wayline.storage.table import StoredTable
from wayline.storage.warehouse import Warehouse

# Ordering columns for deduplication: the row with the highest values is the latest for its line.
STORED_ORDER_COLUMNS = ["load_timestamp", "uuid_line"]


@contextmanager
def last_staged(staged: DataFrame, run_dates: Sequence[date]) -> Iterator[DataFrame]:
    """Yield the latest staged row for each line. Merging these is equivalent to merging each date in order.

    Assumes at most one row per line and run date.
    """
    if len(run_dates) <= 1:
        yield staged
        return
    with save(latest_per_key(staged, LINES.key, ["ds"]), "latest") as latest:
        yield latest.rows


def merge_batches(warehouse: Warehouse, staged: DataFrame) -> MergeResult:
    """Upsert staged batches as if applied in date order, using the start of each run date as the load timestamp.

    Invalid and ambiguous rows are quarantined first. All batches are committed atomically.
    """
    with validate_and_quarantine_staged(warehouse, staged) as validated:
        mergeable = validated.rows.filter(is_mergeable()).withColumn(
            "load_timestamp", start_of_day("ds")
        )
        with last_staged(mergeable, validated.figures["run_dates"]) as latest:
            return merge_into(warehouse.table(LINES), latest)


def _read_staged_batch(
    spark: SparkSession, data_dir: str, run_date: date | None
) -> DataFrame:
    """Read the staged rows for one run date, defaulting to the earliest."""
    staged = read_table(spark, data_dir, STAGED_LINES)
    return staged.filter(
        col("ds") == lit(run_date or staged.agg(F.min("ds")).first()[0])
    )


def lines_merge_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all staged batches and return the lines table."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, LINES)
    merge_batches(warehouse, read_table(spark, data_dir, STAGED_LINES))
    return warehouse.table(LINES).read()


def lines_merge_changes(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Preview the merge of one batch, returning each line's `action` and, for updates, the columns that would change."""
    mergeable = validate_staged(_read_staged_batch(spark, data_dir, run_date)).filter(
        is_mergeable()
    )
    source = mergeable.select("pk_line_id", struct(*LINE_VALUE_COLUMNS).alias("new"))
    # A new value differs from at least one target row if and only if it differs from the key's min or max.
    # Wrapping the column in a struct stops min and max from ignoring nulls.
    target_stats = (
        read_table(spark, data_dir, LINES)
        .groupBy("pk_line_id")
        .agg(
            count("*").alias("destination_rows"),
            *(
                F.min(struct(name))[name].alias(f"least_{name}")
                for name in LINE_VALUE_COLUMNS
            ),
            *(
                F.max(struct(name))[name].alias(f"greatest_{name}")
                for name in LINE_VALUE_COLUMNS
            ),
        )
    )
    new_values = col("new")
    change_conditions = {
        name: ~(
            new_values[name].eqNullSafe(col(f"least_{name}"))
            & new_values[name].eqNullSafe(col(f"greatest_{name}"))
        )
        for name in sorted(LINE_VALUE_COLUMNS)
    }
    action = (
        when(new_values.isNull(), "retain")
        .when(col("destination_rows").isNull(), "insert")
        .otherwise("update")
    )
    return target_stats.join(source, "pk_line_id", "full").select(
        "pk_line_id",
        action.alias("action"),
        or_zero("destination_rows"),
        when(
            action == "update", array_join(all_matching_labels(change_conditions), ",")
        ).alias("changed_columns"),
    )


def _count_rows_by_day(table: StoredTable, count_column: str) -> DataFrame:
    return (
        table.read()
        .groupBy(table.day().alias("day"))
        .agg(count("*").alias(count_column))
    )


def lines_partition_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Merge one batch and report each load date partition's row counts before and after, and whether it was rewritten."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, LINES)
    before = warehouse.table(LINES).create_if_absent()
    result = merge_batches(warehouse, _read_staged_batch(spark, data_dir, run_date))
    after = warehouse.table(LINES)
    partition_changes = [
        (
            day,
            result.replaced_by_day.get(day, 0),
            before.writes_by_day.get(day) != after.writes_by_day.get(day),
        )
        for day in before.writes_by_day | after.writes_by_day
    ]
    return (
        _count_rows_by_day(before, "rows_before")
        .join(_count_rows_by_day(after, "rows_after"), "day", "full")
        .join(
            create_local_dataframe(
                spark,
                partition_changes,
                "day string, rows_replaced bigint, rewritten boolean",
            ),
            "day",
        )
        .withColumn("load_date", col("day").try_cast("date"))
        .select(
            "load_date",
            or_zero("rows_before"),
            "rows_replaced",
            or_zero("rows_after"),
            "rewritten",
        )
    )


def lines_latest_per_key(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the lines table, keeping the latest row per key and reporting how many rows were removed.

    Reads the warehouse table if it exists, otherwise the one in `data_dir`. Fails if a load commits concurrently.
    """
    lines_table = Warehouse.at(spark, warehouse_dir).table(LINES)
    lines = (
        lines_table.read() if lines_table.exists else read_table(spark, data_dir, LINES)
    )
    duplicate_counts = (
        lines.groupBy("pk_line_id")
        .agg((count("*") - 1).alias("rows_removed"))
        .filter("rows_removed > 0")
    )
    lines_table.overwrite(latest_per_key(lines, LINES.key, STORED_ORDER_COLUMNS))
    return (
        lines_table.read()
        .join(duplicate_counts, "pk_line_id", "left")
        .select(*LINES.columns, or_zero("rows_removed"))
    )


def lines_by_public_number(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    numbers: Sequence[str] = ("1", "7", "N7"),
    first: date = date(2022, 12, 12),
    last: date = date(2022, 12, 16),
) -> DataFrame:
    """Return the lines loaded from `first` to `last` whose public number is in `numbers`.

    Partition pruning limits the scan to those dates, and clustering lets Parquet skip data for other numbers.
    """
    lines_table = get_or_create_stored_table(spark, data_dir, warehouse_dir, LINES)
    return lines_table.read(date_range(first, last)).filter(
        col("line_public_number").isin(*numbers)
    )
