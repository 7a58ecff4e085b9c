"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and overwriting a directory while reading it
destroys the data. Writes therefore never modify existing files. Each one goes to
a new directory, then commits a small manifest listing the table's directories:

    <table>/data/write_id=<id>/<partition>=<day>/*.parquet
    <table>/versions/<number>.json

Readers see the previous version until the manifest exists. Partitions that a
write does not affect keep referencing their existing directories.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, spark_partition_id
from pyspark.sql.types import StringType

from wayline.errors import ConcurrentWrite
from wayline.model.spec import DATE, TableSpec
from wayline.operators.constraints import conform_to_spec
from wayline.session import (
    get_default_parallelism,
    session_settings,
    get_sort_partition_count,
)
from wayline.storage.catalog import NULL_PARTITION, WRITE_ID, create_or_replace_view
from wayline.storage.files import Folder

# Even a small write can produce a file in each of many partitions, so use at least this many tasks if cores allow.
_MIN_WRITE_TASKS = 16

Day = date | str | None
Progress = Mapping[str, Any] | None


def _format_partition_value(day: Day) -> str:
    return NULL_PARTITION if day is None else str(day)


class StoredTable:
    """A handle to one table version. Writing through the handle advances it to the new version.

    A write raises `ConcurrentWrite` if another writer has committed since the
    handle was opened, which prevents lost updates in a read-modify-write.

    Reading a table that does not exist yet returns its `initial` rows, or an empty
    DataFrame. The first write creates it. A job can commit `progress` metadata,
    such as a stream's last batch ID, atomically with the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, location)
        self._versions = self.folder / "versions"
        manifest_names = self._versions.names()
        self._move_to(
            json.loads(self._versions.read_text(manifest_names[-1]))
            if manifest_names
            else {}
        )
        self._initial = None if self.exists else initial
        if self.exists and _get_schema_and_partitioning(
            self.definition
        ) != _get_schema_and_partitioning(_build_table_definition(spec)):
            raise ValueError(
                f"the table at {location} has other columns or partitioning than {spec.name}"
            )

    @property
    def exists(self) -> bool:
        return self.version is not None

    @property
    def data_path(self) -> str:
        return f"{self.folder.path}/data"

    def create_if_absent(self) -> StoredTable:
        """Create the table with its definition and initial rows. Do nothing if it already exists."""
        if self._initial is not None:
            self.overwrite(self._initial)
        elif not self.exists:
            self._commit({})
        return self

    def name_in(self, database: str | None = None) -> str:
        """Register the table in the catalog, creating it if absent, and return its qualified name.

        Later writes refresh the catalog entry. Without `database`, each warehouse
        gets its own database, named after a hash of its location.
        """
        database_changed = self._choose_database(database)
        if not self.exists:
            self.create_if_absent()
        elif database_changed:
            self._commit(self.writes_by_day)
        else:
            self._update_catalog()
        return f"`{self.database}`.{self.spec.name}"

    def publish(self, df: DataFrame, database: str | None = None) -> None:
        """Overwrite the table and register it as `name_in` does, in a single commit."""
        self._choose_database(database)
        self.overwrite(df)

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the table. If `days` is given, other partitions are pruned before file listing."""
        partitions = (
            self.writes_by_day
            if days is None
            else {_format_partition_value(day) for day in days}
        )
        if self._initial is not None:
            return (
                self._initial
                if days is None
                else self._initial.filter(self.day().isin(*partitions))
            )
        paths = tuple(
            sorted(
                self._path(write_id, day)
                for day in partitions
                for write_id in self.writes_by_day.get(day, ())
            )
        )
        if paths not in self._scans:
            self._scans[paths] = self._scan(paths)
        return self._scans[paths]

    def day(self) -> Column:
        """Return each row's partition value as a string column."""
        partitioning = self.spec.partitioning
        return (
            coalesce(partitioning.day().cast("string"), lit(NULL_PARTITION))
            if partitioning
            else lit(NULL_PARTITION)
        )

    def overwrite(self, df: DataFrame, progress: Progress = None) -> None:
        """Replace all rows."""
        self._commit(self._write(df), progress)

    def replace_days(
        self, df: DataFrame, days: Iterable[Day], progress: Progress = None
    ) -> None:
        """Overwrite the `days` partitions with `df`, dropping any left empty. Other partitions keep their files."""
        self._store_initial_rows()
        target_days = {_format_partition_value(day) for day in days}
        new_writes = self._write(df)
        if unexpected_days := sorted(set(new_writes) - target_days):
            raise ValueError(
                f"rows for {unexpected_days} are outside the days being replaced in {self.spec.name}"
            )
        retained_writes = {
            day: write_ids
            for day, write_ids in self.writes_by_day.items()
            if day not in target_days
        }
        self._commit(retained_writes | new_writes, progress)

    def append(self, df: DataFrame, progress: Progress = None) -> None:
        """Append rows without rewriting existing files."""
        self._store_initial_rows()
        updated_writes = {
            day: self.writes_by_day.get(day, []) + write_ids
            for day, write_ids in self._write(df).items()
        }
        self._commit(self.writes_by_day | updated_writes, progress)

    def superseded_folders(self) -> list[str]:
        """List directories this version does not reference: those of older versions and uncommitted writes.

        The library never deletes them, since readers of an older version may
        still be running. They are listed for the storage retention job.
        """
        data_folder = self.folder / "data"
        all_paths = [
            f"{data_folder.path}/{write_dir}" for write_dir in data_folder.names()
        ]
        if self.spec.partitioning:
            all_paths = [
                f"{write_dir}/{day}"
                for write_dir in all_paths
                for day in Folder(self.spark, write_dir).names()
            ]
        active_paths = {
            self._path(write_id, day)
            for day, write_ids in self.writes_by_day.items()
            for write_id in write_ids
        }
        return [path for path in all_paths if path not in active_paths]

    def _choose_database(self, database: str | None) -> bool:
        """Set the database to record in the next commit, and return whether it changed."""
        previous_database = self.database
        warehouse_path = self.folder.path.rsplit("/", 1)[0]
        self.database = (
            database
            or previous_database
            or f"wayline_{hashlib.sha256(warehouse_path.encode()).hexdigest()[:12]}"
        )
        return self.database != previous_database

    def _store_initial_rows(self) -> None:
        if self._initial is not None:
            self.create_if_absent()

    def _path(self, write_id: str, day: str) -> str:
        path = f"{self.data_path}/{WRITE_ID}={write_id}"
        return (
            f"{path}/{self.spec.partitioning.name}={day}"
            if self.spec.partitioning
            else path
        )

    def _scan(self, paths: tuple[str, ...]) -> DataFrame:
        spec = self.spec
        if not paths:
            return (
                self.spark.range(0)
                .limit(0)
                .selectExpr([f"NULL AS {name}" for name in spec.columns])
                .to(spec.schema)
            )
        schema = spec.schema.add(WRITE_ID, StringType())
        if spec.partitioning and spec.partitioning.name not in spec.columns:
            schema = schema.add(spec.partitioning.name, DATE)
        reader = self.spark.read.schema(schema).option("basePath", self.data_path)
        # Cap listing parallelism: by default, Spark launches one task per directory.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_default_parallelism(self.spark)
            )
        }
        with session_settings(self.spark, listing_conf):
            return reader.parquet(*paths).selectExpr(spec.columns)

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        """Write `df` to a new directory and return the write ID for each partition written."""
        partitioning = self.spec.partitioning
        folder = (self.folder / "data").new_folder(f"{WRITE_ID}=")
        writer = _apply_layout(conform_to_spec(df, self.spec), self.spec).write.mode(
            "append"
        )
        try:
            (writer.partitionBy(partitioning.name) if partitioning else writer).parquet(
                folder.path
            )
        except Exception:
            folder.remove()
            raise
        days = (
            [name.split("=", 1)[1] for name in folder.names()]
            if partitioning
            else [NULL_PARTITION]
        )
        return {day: [folder.name.split("=", 1)[1]] for day in days}

    def _commit(
        self, writes_by_day: dict[str, list[str]], progress: Progress = None
    ) -> None:
        manifest = {
            "version": self.version + 1 if self.exists else 0,
            "definition": self.definition or _build_table_definition(self.spec),
            "database": self.database,
            "writes_by_day": writes_by_day,
            "progress": self.progress | dict(progress or {}),
        }
        if not self._versions.publish_text(
            f"{manifest['version']:012d}.json", json.dumps(manifest, indent=1)
        ):
            raise ConcurrentWrite(f"{self.folder.path} has changed since it was opened")
        self._initial = None
        self._move_to(manifest)
        self._update_catalog()

    def _update_catalog(self) -> None:
        if self.database:
            create_or_replace_view(
                self.spark, self.database, self.spec, self.data_path, self.writes_by_day
            )

    def _move_to(self, manifest: dict) -> None:
        self.version: int | None = manifest.get("version")
        self.definition: dict = manifest.get("definition", {})
        self.database: str | None = manifest.get("database")
        self.writes_by_day: dict[str, list[str]] = manifest.get("writes_by_day", {})
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self._scans: dict[tuple[str, ...], DataFrame] = {}


def _apply_layout(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Repartition and sort so that each file holds one day and a narrow range of the clustering columns.

    Range partitioning, unlike hashing, spreads a skewed day over many tasks. The table key
    splits a hot clustering value, and the input partition ID splits exact duplicates.
    """
    sort_columns, min_tasks = list(spec.cluster_by), 1
    if spec.partitioning:
        df = df.withColumn(spec.partitioning.name, spec.partitioning.day())
        sort_columns, min_tasks = [spec.partitioning.name, *sort_columns], min(
            get_default_parallelism(df.sparkSession), _MIN_WRITE_TASKS
        )
    if not spec.cluster_by:
        return df.hint("rebalance", *sort_columns)
    sort_columns += [name for name in spec.key if name not in sort_columns]
    salted_df = df.withColumn("_origin", spark_partition_id())
    repartitioned_df = salted_df.repartitionByRange(
        max(min_tasks, get_sort_partition_count(df)), *sort_columns, "_origin"
    )
    return repartitioned_df.drop("_origin").sortWithinPartitions(*sort_columns)


def _build_table_definition(spec: TableSpec) -> dict:
    return {
        "description": spec.description,
        "labels": dict(spec.labels),
        "columns": [
            {
                "name": column.name,
                "type": column.type.simpleString(),
                "required": column.required,
                "default": column.default,
                "description": column.description,
            }
            for column in spec.fields
        ],
        "key": list(spec.key),
        "partitioned_by_day_of": (
            spec.partitioning.source if spec.partitioning else None
        ),
        "clustered_by": list(spec.cluster_by),
    }


def _get_schema_and_partitioning(definition: dict) -> tuple:
    return [
        (column["name"], column["type"]) for column in definition["columns"]
    ], definition["partitioned_by_day_of"]
