"""A warehouse directory of stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from wayline.model.spec import TableSpec
from wayline.storage.files import Folder
from wayline.storage.scratch import create_scratch_folder
from wayline.storage.staging import StagingArea
from wayline.storage.table import StoredTable


@dataclass(frozen=True)
class Warehouse:
    """A job's output location. Its state is persisted to storage, so any process can open it."""

    spark: SparkSession
    location: str
    initial_rows: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> Warehouse:
        """Open the warehouse at `location`, or create an empty one in scratch space if no location is given."""
        return cls(spark, location or create_scratch_folder(spark, "warehouse").path)

    def starting_with(self, spec: TableSpec, initial_df: DataFrame) -> Warehouse:
        """Return a handle to the same warehouse in which the table reads as `initial_df` until it is first written.

        This adopts an existing table without an upfront copy: the first write materializes it.
        """
        return replace(self, initial_rows={**self.initial_rows, spec.name: initial_df})

    def table(self, spec: TableSpec) -> StoredTable:
        """Open the latest version of a table without writing anything."""
        return StoredTable(
            self.spark,
            f"{self.location}/{spec.name}",
            spec,
            self.initial_rows.get(spec.name),
        )

    def staging_area(self, dataset: str) -> StagingArea:
        return StagingArea(self.spark, f"{self.location}/_staging", dataset)

    def staging_areas(self) -> list[StagingArea]:
        return [
            self.staging_area(dataset)
            for dataset in Folder(self.spark, f"{self.location}/_staging").names()
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.location}/_streams/{stream_name}"
