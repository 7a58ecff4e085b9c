"""Change history that the merge does not retain: daily changes to lines and deletions at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from wayline.model.lines import LINE_VALUE_COLUMNS, LINES, RESPONSES
from wayline.operators.skew import find_hot_keys
from wayline.plans.lines.extract import (
    DELIVERY_ORDER,
    flatten,
    has_good_status,
    is_accepted,
    is_entry,
    get_latest_entries,
)
from wayline.session import get_shuffle_partitions, repartition_if_small
from wayline.sources.tables import read_table
from wayline.storage.scratch import MaterializedResult, save

# Near two entries per line per day, shuffling all entries once costs as much as shuffling the latest entries twice.
_MAX_ENTRIES_PER_SNAPSHOT = 1.5


def _read_successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, RESPONSES).filter(has_good_status())
    )


def _save_accepted(flattened: DataFrame) -> MaterializedResult:
    """Materialize accepted entries with the metrics `days` (run dates) and `snapshots` (approximate line-day count)."""
    accepted = flattened.filter(is_accepted()).select(
        "pk_line_id", *DELIVERY_ORDER, *LINE_VALUE_COLUMNS
    )
    # Entries for the same line are similar, so sorting by line improves compression both here and in shuffles.
    return save(
        accepted.sortWithinPartitions("pk_line_id"),
        "entries",
        days=collect_set("ds"),
        snapshots=approx_count_distinct(xxhash64("pk_line_id", "ds")),
    )


def _repartition_by_line(accepted: MaterializedResult) -> DataFrame:
    """Repartition entries by line so that selecting and comparing snapshots share one shuffle.

    Hot keys are first deduplicated to their latest daily entries. If lines typically have several entries
    per day, repartitioning is skipped because `get_latest_entries` reduces them before its shuffle.
    """
    entries = accepted.rows.withColumn("reason", lit(None))
    if accepted.count > _MAX_ENTRIES_PER_SNAPSHOT * accepted.figures["snapshots"]:
        return entries
    if hot_keys := find_hot_keys(entries, ["pk_line_id"]):
        deduplicated = get_latest_entries(
            entries.filter(hot_keys.matches()), per_day=True
        )
        entries = entries.filter(~hot_keys.matches()).unionByName(
            deduplicated, allowMissingColumns=True
        )
    # Set the partition count explicitly: partitions coalesced by compressed size would be too large to sort in memory.
    return entries.repartition(get_shuffle_partitions(entries), "pk_line_id")


def _build_daily_snapshots(flattened: DataFrame) -> DataFrame:
    """Return one row per line and run date, with a `line` struct of the values that day's run would load."""
    entries = get_latest_entries(flattened, per_day=True, line_first=True)
    return entries.select("pk_line_id", "ds", struct(*LINE_VALUE_COLUMNS).alias("line"))


def _line_window() -> WindowSpec:
    """Return a per-line window ordered by run date. With at most one snapshot per date, it stays small despite input skew."""
    return Window.partitionBy("pk_line_id").orderBy("ds")


def line_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each line, with `valid_from` and `valid_to` dates for every version."""
    line_window = _line_window()
    has_changed = ~col("line").eqNullSafe(lag("line").over(line_window))
    snapshots = _build_daily_snapshots(
        flatten(_read_successful_responses(spark, data_dir))
    ).withColumns(
        {
            "starts_version": has_changed,
            "position": row_number().over(line_window),
            "snapshots": count("*").over(Window.partitionBy("pk_line_id")),
        }
    )
    next_start = coalesce(lead("position").over(line_window), col("snapshots") + 1)
    return snapshots.filter("starts_version").select(
        "pk_line_id",
        row_number().over(line_window).alias("version_number"),
        col("ds").alias("valid_from"),
        lead("ds").over(line_window).alias("valid_to"),
        (next_start - col("position")).alias("days_seen"),
        "line.*",
    )


def lines_daily_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines added, removed or changed between consecutive run dates, skipping dates without accepted entries."""
    accepted = _save_accepted(flatten(_read_successful_responses(spark, data_dir)))
    run_dates = lit(sorted(accepted.figures["days"])).cast("array<date>")
    position = array_position(run_dates, col("ds")).cast("int")
    snapshots = _build_daily_snapshots(_repartition_by_line(accepted)).withColumns(
        {
            "day_before": get(run_dates, position - 2),
            "day_after": get(run_dates, position),
            "earlier_line": lag("line").over(_line_window()),
            "listed_before": lag("ds").over(_line_window()),
            "listed_next": lead("ds").over(_line_window()),
        }
    )

    def build_comparison(
        date_col: str, previous_date_col: str, old: Column, new: Column
    ) -> Column:
        dates = col(date_col).alias("ds"), col(previous_date_col).alias("previous_ds")
        return struct(*dates, old.alias("old"), new.alias("new"))

    # Compare each snapshot with the previous run date, and also with the next if the line is missing from it.
    line = col("line")
    previous_line = when(col("listed_before") == col("day_before"), col("earlier_line"))
    is_removed = ~col("listed_next").eqNullSafe(col("day_after"))
    comparisons = array(
        build_comparison("ds", "day_before", previous_line, line),
        when(is_removed, build_comparison("day_after", "ds", line, lit(None))),
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        snapshots.select("pk_line_id", inline(comparisons))
        .filter(col("previous_ds").isNotNull() & ~col("old").eqNullSafe(col("new")))
        .select(
            "ds",
            "pk_line_id",
            "previous_ds",
            change_type.alias("change_type"),
            col("old.line_name").alias("old_line_name"),
            col("new.line_name").alias("new_line_name"),
        )
    )


def stale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored lines missing from the latest run date with a usable response. The merge never deletes them."""
    # An empty JSON object has no lines, but its run date still counts, so it is grouped under a null id.
    source_lines = (
        flatten(_read_successful_responses(spark, data_dir))
        .filter(is_entry() | col("reason").isNull())
        .groupBy("pk_line_id")
        .agg(F.max("ds").alias("last_listed"))
    )
    materialized = save(source_lines, "listed-lines", check_day=F.max("last_listed"))
    latest_run_date = lit(materialized.figures["check_day"]).cast("date")
    stored_lines = (
        read_table(spark, data_dir, LINES)
        .groupBy("pk_line_id")
        .agg(F.max("load_timestamp").alias("last_loaded"), count("*").alias("num_rows"))
    )
    return (
        stored_lines.join(materialized.rows, "pk_line_id", "left")
        .filter(
            latest_run_date.isNotNull()
            & ~col("last_listed").eqNullSafe(latest_run_date)
        )
        .select("pk_line_id", "last_listed", "last_loaded", "num_rows")
    )
