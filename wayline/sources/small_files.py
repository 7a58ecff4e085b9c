"""Read large numbers of small files, one row per file.

Spark's file readers hold every file's status on the driver and assign about thirty
files to a task, however small they are. Neither scales to millions of files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count_if, lit, unix_seconds

from wayline.session import get_default_parallelism, session_settings
from wayline.sources.tables import create_local_dataframe
from wayline.storage.files import Folder
from wayline.storage.scratch import MaterializedResult, save

_LOCAL_FILE_SCHEME = "file:"
_FILES_PER_TASK = 16_384
_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 2**20
# Spark packs 128 MB into each task and adds this open cost to the size of every file.
_LOW_OPEN_COST_CONF = {
    "spark.sql.files.openCostInBytes": str(128 * 2**20 // _FILES_PER_TASK)
}


@contextmanager
def whole_files(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield `path`, `modified` (Unix seconds) and `content` for each file at or under `path`.

    Consume the DataFrame inside the `with` block. Hidden and empty files are skipped. Directories on a mounted
    file system are listed on the executors. Other paths fall back to Spark's reader, which supports any storage.
    """
    folder = Folder(spark, path)
    if not (folder.uri.startswith(_LOCAL_FILE_SCHEME) and folder.is_folder()):
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_default_parallelism(spark)
            )
        }
        with session_settings(spark, _LOW_OPEN_COST_CONF | listing_conf):
            files = (
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(path)
            )
            yield files.select(
                "path", unix_seconds("modificationTime").alias("modified"), "content"
            )
        return
    with ExitStack() as stack:
        levels = [
            stack.enter_context(level)
            for level in _levels(spark, folder.uri.removeprefix(_LOCAL_FILE_SCHEME))
        ]
        file_entries = reduce(DataFrame.union, (level.rows for level in levels)).filter(
            "NOT is_folder"
        )
        num_tasks = max(
            get_default_parallelism(spark),
            -(-sum(level.count for level in levels) // _FILES_PER_TASK),
        )
        # Read in inode order for locality: files with adjacent inodes tend to be close together on disk.
        files = _read_contents(
            file_entries.repartitionByRange(
                num_tasks, "inode", "path"
            ).sortWithinPartitions("inode")
        )
        yield files.withColumn("path", concat(lit(_LOCAL_FILE_SCHEME), "path"))


def _levels(spark: SparkSession, root: str) -> Iterator[MaterializedResult]:
    """Traverse `root` breadth-first, yielding a materialized listing for each level."""
    folders = create_local_dataframe(spark, [(root.encode(),)], "path binary")
    folder_count = 1
    while folder_count:
        entries = _list_entries(
            folders.repartition(min(folder_count, get_default_parallelism(spark)))
        )
        level = save(entries, "listing", folders=count_if("is_folder"))
        yield level
        folders = level.rows.filter("is_folder")
        folder_count = level.figures["folders"]


def _list_entries(folders: DataFrame) -> DataFrame:
    """List directory entries in batches to bound memory use, skipping names that Spark treats as hidden."""

    def is_visible(entry: os.DirEntry) -> bool:
        name = entry.name
        hidden = (
            name.startswith(b".")
            or name.endswith(b"._COPYING_")
            or (name.startswith(b"_") and b"=" not in name)
        )
        return not hidden and (entry.is_file() or entry.is_dir())

    def scan_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with os.scandir(path) as entries:
                rows = (
                    {
                        "path": entry.path,
                        "inode": entry.inode() % 2**63,
                        "is_folder": entry.is_dir(),
                    }
                    for entry in filter(is_visible, entries)
                )
                while chunk := list(islice(rows, _NAMES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk)

    return folders.select("path").mapInArrow(
        scan_directories, "path binary, inode bigint, is_folder boolean"
    )


def _read_contents(file_entries: DataFrame) -> DataFrame:
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open(path, "rb", buffering=0) as file:
                modified, content = (
                    os.fstat(file.fileno()).st_mtime_ns // 10**9,
                    file.readall(),
                )
            if content:
                rows.append(
                    {
                        "path": path.decode(errors="replace"),
                        "modified": modified,
                        "content": content,
                    }
                )
                buffered_bytes += len(content)
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return file_entries.select("path").mapInArrow(
        read_files, "path string, modified bigint, content binary"
    )
