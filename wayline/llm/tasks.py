"""Helpers for running NumPy and Arrow code in Spark tasks."""

from __future__ import annotations

import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import wayline
from wayline.session import session_settings
from wayline.storage.scratch import MaterializedResult, save

Batches = Iterator[pa.RecordBatch]

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of Arrow record batches."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    _ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def make_batched_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to a string or binary column in blocks of about `block_bytes`."""

    def apply_in_blocks(values: pa.Array) -> pa.Array:
        batch = pa.record_batch({"value": values})
        return pa.concat_arrays(
            [
                func(block["value"])
                for block in split_batches([batch], "value", block_bytes)
            ]
        )

    _ship_package(spark)
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each reference to its result.
    return arrow_udf(apply_in_blocks, return_type).asNondeterministic()


def materialize_and_free_shuffle(
    df: DataFrame, label: str, **metrics: Column
) -> MaterializedResult:
    """Materialize `df` to scratch storage using small Arrow batches, then immediately clean up its shuffle files."""
    with session_settings(df.sparkSession, _LOW_FOOTPRINT_CONF):
        return save(df, label, **metrics)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Batches:
    """Split batches at row boundaries into blocks holding about `block_bytes` of `column` data."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        total_bytes = end_offsets[-1] if len(end_offsets) else 0
        split_points = (
            np.flatnonzero(
                np.diff(
                    end_offsets * round(total_bytes / block_bytes) // (total_bytes + 1)
                )
            )
            + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)
                # Without this, Arrow's allocator retains hundreds of megabytes for the lifetime of the worker.
                pa.default_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield `columns` as Python tuples, converting one row at a time to avoid copying all large values at once."""
    for batch in batches:
        for row in zip(*(batch[column] for column in columns)):
            yield tuple(value.as_py() for value in row)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that it does not need to be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    root = Path(wayline.__file__).parent
    archive = Path(SparkFiles.getRootDirectory(), f"wayline-{uuid.uuid4()}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in root.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(str(archive))
    _contexts_with_package.add(spark.sparkContext)
