"""Maintenance jobs for a warehouse or shared staging directory. In these jobs, `data_dir` is that directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wayline.model import INPUT_TABLES
from wayline.model.lines import LINES
from wayline.sources.tables import create_local_dataframe
from wayline.storage.shared_staging import FILE_SET_SCHEMA, DropRequest, SharedStaging
from wayline.storage.table import StoredTable
from wayline.storage.warehouse import Warehouse


def _list_stored_tables(spark: SparkSession, data_dir: str) -> list[StoredTable]:
    return [
        table
        for table in map(Warehouse(spark, data_dir).table, INPUT_TABLES)
        if table.exists
    ]


def refresh_catalog(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register a view for every stored table in the session catalog. Subsequent writes keep the views up to date."""
    views = [
        (table.name_in(database), table.version)
        for table in _list_stored_tables(spark, data_dir)
    ]
    return create_local_dataframe(spark, views, "view string, version bigint")


def recluster_tables(
    spark: SparkSession, data_dir: str, max_appends: int = 30
) -> DataFrame:
    """Compact partitions with more than `max_appends` appends, rewriting them in the table's declared layout."""
    rewritten = []
    for table in _list_stored_tables(spark, data_dir):
        if days := [
            day
            for day, writes in table.writes_by_day.items()
            if len(writes) - 1 > max_appends
        ]:
            table.replace_days(table.read(days), days)
            rewritten.append((table.spec.name, len(days)))
    return create_local_dataframe(
        spark, rewritten, "table_name string, partitions bigint"
    )


def drop_staging(
    spark: SparkSession,
    data_dir: str,
    first: date,
    last: date,
    dataset: str = LINES.name,
) -> DataFrame:
    """Drop and list a dataset's staging partitions from `first` to `last`, regardless of which run wrote them.

    This is a logical delete: the rows become unreadable, and `superseded_folders` lists their files for the retention job.
    """
    staging_area = Warehouse(spark, data_dir).staging_area(dataset)
    dropped = [
        (tag, day)
        for tag in staging_area.tags()
        for day in staging_area.drop(tag, first, last)
    ]
    return create_local_dataframe(spark, dropped, "tag string, ds date")


def superseded_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List directories no longer referenced by tables or staging. Only delete those that predate all running jobs."""
    tables = _list_stored_tables(spark, data_dir)
    staging_areas = Warehouse(spark, data_dir).staging_areas()
    folders = [
        (table.spec.name, folder)
        for table in tables
        for folder in table.superseded_folders()
    ]
    folders += [
        ("staging", folder)
        for staging_area in staging_areas
        for folder in staging_area.superseded_folders()
    ]
    return create_local_dataframe(spark, folders, "table_name string, folder string")


def drop_shared_staging(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    table: str,
    tags: Sequence[str],
    first: date,
    last: date,
) -> DataFrame:
    """Drop a table's file sets under `tags` from a shared staging directory, and return those that were dropped.

    This is an idempotent logical delete: the rows become unreadable, and a repeated request
    finds nothing. `superseded_shared_staging` lists the files for the retention job.
    """
    dropped = SharedStaging(spark, data_dir).drop(
        DropRequest(dataset, table, tags, first, last)
    )
    return create_local_dataframe(spark, dropped, FILE_SET_SCHEMA)


def superseded_shared_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """List directories no longer referenced by shared staging. Only delete those that predate all running jobs."""
    return create_local_dataframe(
        spark, zip(SharedStaging(spark, data_dir).superseded_folders()), "folder string"
    )
