"""Load staged lines from each run date's files, validate them before merging, and clean up staging."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    when,
)

from wayline.errors import RefusedInput
from wayline.functions.dates import timestamp_literal, start_of_day
from wayline.functions.expressions import any_null, first_matching_label, or_zero
from wayline.model.lines import (
    STAGED_LINES,
    STAGING_QUARANTINE,
    STAGING_TABLE,
    UNLOADABLE_LINES,
)
from wayline.operators.constraints import conform_to_spec
from wayline.operators.skew import skew_aware_join
from wayline.sources.tables import create_local_dataframe, read_table
from wayline.storage.scratch import MaterializedResult, materialize, save
from wayline.storage.staging import STAGING_TAG, StagingArea
from wayline.storage.warehouse import Warehouse

# Staging tag for the Parquet files, written per run date, that the staging table is loaded from.
TRANSFORMED_TAG = "transformed"


def has_missing_required() -> Column:
    return any_null(STAGED_LINES.required)


def load_staging_table(
    staging_area: StagingArea,
    run_dates: Iterable[date],
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite each run date's staging table with the rows from its transformed files.

    The files have no `load_timestamp`, so it defaults to `run_time` if given,
    otherwise to the start of the run date. Rows missing a required value are
    returned instead of loaded.
    """
    run_dates = list(run_dates)
    transformed = staging_area.read(TRANSFORMED_TAG, STAGING_TABLE.schema, run_dates)
    default_time = timestamp_literal(run_time) if run_time else start_of_day("ds")
    valid = transformed.filter(~has_missing_required()).withColumn(
        "load_timestamp", coalesce("load_timestamp", default_time)
    )
    staging_area.replace(STAGING_TAG, conform_to_spec(valid, STAGING_TABLE), run_dates)
    return transformed.filter(has_missing_required()).select(STAGED_LINES.columns)


def stage_batches(
    warehouse: Warehouse, staging_area: StagingArea, batches: DataFrame
) -> list[date]:
    """Write each run date's rows to Parquet, load them into its staging table, and return the run dates.

    Rows missing a required value are written to a separate quarantine table.
    """
    run_dates = staging_area.replace(TRANSFORMED_TAG, batches)
    rejected = _count_duplicates(
        load_staging_table(staging_area, run_dates)
    ).withColumn("verdict", lit("missing_required"))
    warehouse.table(UNLOADABLE_LINES).replace_days(rejected, run_dates)
    return run_dates


def staged_files_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite each run date's staging table with its input rows, and return the rows of all staging tables."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    staging_area = warehouse.staging_area(STAGED_LINES.name)
    stage_batches(warehouse, staging_area, read_table(spark, data_dir, STAGED_LINES))
    return staging_area.read(STAGING_TAG, STAGING_TABLE.schema)


def purge_run(
    staging_area: StagingArea, run_date: date, tags: Iterable[str]
) -> DataFrame:
    """Drop a run date's staging table and delete its files under `tags`. Missing tables and files are ignored.

    Returns the readable row counts before and after, and a `purged` flag, for every tag and run date in the staging area.
    """
    counts_before = materialize(
        _readable_rows(staging_area, "rows_before"), "staged-rows"
    )
    removed_tags = staging_area.clean_up(run_date, tags)
    is_purged = col("tag").isin(removed_tags) & (col("ds") == run_date)
    report = counts_before.join(
        _readable_rows(staging_area, "rows_after"), ["tag", "ds"], "left"
    )
    return report.select(
        *counts_before.columns, or_zero("rows_after"), is_purged.alias("purged")
    )


def _readable_rows(staging_area: StagingArea, count_column: str) -> DataFrame:
    tagged = (
        staging_area.read(tag, STAGED_LINES.schema).select(lit(tag), "ds")
        for tag in staging_area.tags()
    )
    rows = reduce(
        DataFrame.union,
        tagged,
        create_local_dataframe(staging_area.spark, [], "tag string, ds date"),
    )
    return rows.groupBy("tag", "ds").agg(count("*").alias(count_column))


def _count_duplicates(staged: DataFrame) -> DataFrame:
    return staged.groupBy(STAGED_LINES.columns).agg(count("*").alias("copies"))


def validate_staged(staged: DataFrame) -> DataFrame:
    """Return each distinct staged row with its occurrence count (`copies`) and validation result (`verdict`).

    A key with multiple distinct valid rows in one batch is ambiguous: the merge
    cannot determine which to apply, so all of them are rejected.
    """
    rejection_reason = first_matching_label(
        {
            "missing_required": has_missing_required(),
            "bad_transport_type": STAGED_LINES["transport_type"].outside_domain(),
        }
    )
    batch_key = ["ds", "pk_line_id"]
    ambiguous_keys = (
        staged.filter(rejection_reason.isNull())
        .groupBy(*batch_key)
        .agg(count_distinct("uuid_line").alias("candidates"))
        .filter(col("candidates") > 1)
    )
    verdict = coalesce(
        rejection_reason,
        when(col("candidates").isNotNull(), "ambiguous_key"),
        lit("accepted"),
    )
    distinct_rows = skew_aware_join(
        _count_duplicates(staged), ambiguous_keys, batch_key, "left", keys_from=staged
    )
    return distinct_rows.select(
        *STAGED_LINES.columns, "copies", verdict.alias("verdict")
    )


def is_mergeable() -> Column:
    return col("verdict") == "accepted"


def validate_and_quarantine_staged(
    warehouse: Warehouse, staged: DataFrame, *, strict: bool = False
) -> MaterializedResult:
    """Validate staged rows and quarantine the rejected ones. Return all validation results, with a `run_dates` metric.

    In strict mode, any rejected row fails the job before anything is written.
    """
    validated = validate_staged(staged)
    if strict and (
        rejection_counts := validated.filter(~is_mergeable())
        .groupBy("verdict")
        .count()
        .collect()
    ):
        raise RefusedInput(
            f"staged rows were refused: {dict(sorted(rejection_counts))}"
        )
    materialized = save(validated, "judged-lines", run_dates=collect_set("ds"))
    warehouse.table(STAGING_QUARANTINE).replace_days(
        materialized.rows.filter(~is_mergeable()), materialized.figures["run_dates"]
    )
    return materialized


def staging_quality_split(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write staged rows to the accepted table or the quarantine, and return each row's validation result."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    validated = validate_and_quarantine_staged(
        warehouse, read_table(spark, data_dir, STAGED_LINES), strict=strict
    )
    warehouse.table(STAGED_LINES).replace_days(
        validated.rows.filter(is_mergeable()), validated.figures["run_dates"]
    )
    return validated.rows.select("uuid_line", "ds", "pk_line_id", "copies", "verdict")
