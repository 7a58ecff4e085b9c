"""A staging directory shared by load jobs across datasets and tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit
from pyspark.sql.types import DateType, StructType

from wayline.functions.expressions import or_zero
from wayline.sources.tables import create_local_dataframe
from wayline.storage.files import Folder
from wayline.storage.scratch import materialize
from wayline.storage.staging import StagingArea

FILE_SET_SCHEMA = "dataset string, table_name string, tag string, ds date"

_RUN_DATE_SCHEMA = StructType().add("ds", DateType())


class FileSet(NamedTuple):
    dataset: str
    table_name: str
    tag: str
    ds: date


class DropRequest(NamedTuple):
    """A request to drop a table's file sets by tag, for run dates `first` through `last`. Names must match exactly."""

    dataset: str
    table: str
    tags: Sequence[str]
    first: date
    last: date


class SharedStaging:
    """Manage one `StagingArea` per `<dataset>/<table>`. All state is persisted, so any process can open it."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._root = Folder(spark, location)

    def area(self, dataset: str, table: str) -> StagingArea:
        return StagingArea(self._spark, (self._root / dataset).path, table)

    def areas(self) -> dict[tuple[str, str], StagingArea]:
        table_keys = (
            (dataset, table)
            for dataset in self._root.names()
            for table in (self._root / dataset).names()
        )
        return {table_key: self.area(*table_key) for table_key in table_keys}

    def drop(self, request: DropRequest) -> list[FileSet]:
        """Logically delete the matching file sets and return them. Missing file sets are ignored.

        To prevent path traversal, requested names are matched against existing
        entries instead of being used to build paths. The files belong to other runs,
        so they stay on storage and are reported by `superseded_folders`.
        """
        area = self.areas().get((request.dataset, request.table))
        tags = sorted(set(request.tags) & set(area.tags())) if area else []
        dropped = (
            (tag, run_date)
            for tag in tags
            for run_date in area.drop(tag, request.first, request.last)
        )
        return [
            FileSet(request.dataset, request.table, tag, run_date)
            for tag, run_date in dropped
        ]

    def clean_up(self, requests: Iterable[DropRequest]) -> DataFrame:
        """Apply the drop requests and return each file set with `rows_before`, `rows_after` and a `purged` flag."""
        counts_before = materialize(self._readable_rows("rows_before"), "staged-rows")
        join_keys = list(FileSet._fields)
        dropped = create_local_dataframe(
            self._spark,
            [file_set for request in requests for file_set in self.drop(request)],
            FILE_SET_SCHEMA,
        )
        report = counts_before.join(
            self._readable_rows("rows_after"), join_keys, "left"
        )
        report = report.join(dropped.withColumn("purged", lit(True)), join_keys, "left")
        return report.select(
            *counts_before.columns,
            or_zero("rows_after"),
            isnotnull("purged").alias("purged"),
        )

    def superseded_folders(self) -> list[str]:
        """List directories that are no longer read and can be deleted by a retention job."""
        return [
            folder
            for area in self.areas().values()
            for folder in area.superseded_folders()
        ]

    def _readable_rows(self, count_col: str) -> DataFrame:
        """Count visible rows per file set. The run date comes from the path, so only Parquet footers are read."""
        tagged_dfs = (
            area.read(tag, _RUN_DATE_SCHEMA).select(*map(lit, (*table_key, tag)), "ds")
            for table_key, area in self.areas().items()
            for tag in area.tags()
        )
        staged_df = reduce(
            DataFrame.union,
            tagged_dfs,
            create_local_dataframe(self._spark, [], FILE_SET_SCHEMA),
        )
        return staged_df.groupBy(*FileSet._fields).agg(count("*").alias(count_col))
