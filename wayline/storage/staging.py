"""Files staged between the steps of a load, identified by dataset, tag and run date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wayline.storage.files import Folder, OwnedFolder

# Tag for the staging table itself, as opposed to the file sets it is loaded from.
STAGING_TAG = "staging"


class StagingArea:
    """A dataset's staged rows, stored as `<tag>/write=<number>-<id>/ds=<run date>/*.parquet`.

    Each run date resolves to the latest write containing its partition, so any process
    can read, overwrite or drop it by name. Only files written by this instance are
    physically deleted. Files from other runs may still be in use, so they are
    superseded by a newer partition directory and reported by `superseded_folders`.

    As a context manager, it deletes its own writes on exit, even after a failure.
    """

    def __init__(self, spark: SparkSession, parent: str, dataset: str):
        self.spark = spark
        self._root = Folder(spark, parent) / dataset
        self._own: dict[str, list[OwnedFolder]] = {}

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for tag, write_dirs in self._own.items():
            self._drop(
                tag,
                {
                    run_date
                    for write_dir in write_dirs
                    for run_date in _list_partition_dates(write_dir)
                },
            )

    def replace(
        self, tag: str, df: DataFrame, run_dates: Iterable[date] | None = None
    ) -> list[date]:
        """Overwrite the partitions for `run_dates` (default: the dates in `df`) and return the dates written.

        Existing data for these dates is replaced, never appended to, regardless of which run staged it.
        """
        if run_dates is not None:
            run_dates = list(run_dates)
            df = df.filter(col("ds").isin(run_dates))
        write_dir = self._new_write(tag)
        try:
            df.write.mode("append").partitionBy("ds").parquet(write_dir.path)
        except Exception:
            write_dir.remove()
            raise
        written_dates = _list_partition_dates(write_dir)
        self._delete_own(tag, written_dates)
        self._own.setdefault(tag, []).append(write_dir)
        self._drop(tag, set(run_dates or ()) - set(written_dates))
        return written_dates

    def read(
        self, tag: str, schema: StructType, run_dates: Iterable[date] | None = None
    ) -> DataFrame:
        """Read a tag's rows for `run_dates` (default: all) using `schema`. Columns missing from the files are null."""
        partitions = self._current(tag)
        paths = [
            partitions[day].path
            for day in (partitions if run_dates is None else run_dates)
            if day in partitions
        ]
        options = {"basePath": (self._root / tag).path} if paths else {}
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .select(schema.names)
        )

    def tags(self) -> list[str]:
        return self._root.names()

    def run_dates(self, tag: str) -> list[date]:
        """Return the sorted run dates that have data for `tag`."""
        return sorted(self._current(tag))

    def clean_up(self, run_date: date, tags: Iterable[str]) -> list[str]:
        """Drop `run_date` from the staging table and from each of `tags`. Return the tags that had data."""
        return [
            tag
            for tag in dict.fromkeys([STAGING_TAG, *tags])
            if self.drop(tag, run_date, run_date)
        ]

    def drop(self, tag: str, start_date: date, end_date: date) -> list[date]:
        """Drop a tag's partitions from `start_date` to `end_date` inclusive. Return the run dates that had data."""
        if matched_dates := [
            run_date
            for run_date in self.run_dates(tag)
            if start_date <= run_date <= end_date
        ]:
            self._drop(tag, set(matched_dates))
        return matched_dates

    def superseded_folders(self) -> list[str]:
        """List directories that are no longer read. An empty tombstone is listed only once no older version remains."""
        histories = (
            versions
            for tag in self.tags()
            for versions in self._histories(tag).values()
        )
        return [
            folder.path
            for *older, latest in histories
            for folder in older or ([] if latest.names() else [latest])
        ]

    def _histories(self, tag: str) -> dict[date, list[Folder]]:
        versions_by_date: dict[date, list[Folder]] = {}
        for write_dir in (
            self._root / tag / name for name in (self._root / tag).names()
        ):
            for run_date in _list_partition_dates(write_dir):
                versions_by_date.setdefault(run_date, []).append(
                    write_dir / f"ds={run_date}"
                )
        return versions_by_date

    def _current(self, tag: str) -> dict[date, Folder]:
        return {
            run_date: versions[-1]
            for run_date, versions in self._histories(tag).items()
            if versions[-1].names()
        }

    def _new_write(self, tag: str) -> OwnedFolder:
        sequence_numbers = [
            int(name.removeprefix("write=").split("-")[0])
            for name in (self._root / tag).names()
        ]
        return (self._root / tag).new_folder(
            f"write={max(sequence_numbers, default=0) + 1:09d}-"
        )

    def _drop(self, tag: str, run_dates: set[date]) -> None:
        self._delete_own(tag, run_dates)
        if remaining_dates := run_dates and run_dates & self._current(tag).keys():
            tombstone_dir = self._new_write(tag)
            for run_date in remaining_dates:
                (tombstone_dir / f"ds={run_date}").create()

    def _delete_own(self, tag: str, run_dates: Iterable[date]) -> None:
        for write_dir in self._own.get(tag, []):
            for run_date in run_dates:
                write_dir.remove_inside(f"ds={run_date}")
            if not write_dir.names():
                write_dir.remove()


def _list_partition_dates(write_dir: Folder) -> list[date]:
    return [date.fromisoformat(name.removeprefix("ds=")) for name in write_dir.names()]
