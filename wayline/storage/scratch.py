"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materialized data survives executor loss, truncates the lineage of iterative jobs,
and gives the optimizer accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wayline.session import is_local
from wayline.storage.files import Folder, OwnedFolder


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """A new, empty folder under `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wayline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).new_folder(f"wayline-{label}-")


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame in scratch storage and its observed metrics. A `with` block deletes the files on exit."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]
    folder: OwnedFolder

    def discard(self) -> None:
        """Delete the scratch files. This invalidates `rows` and any DataFrame lazily derived from it."""
        self.folder.remove()

    def __enter__(self) -> MaterializedResult:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()


def save(df: DataFrame, label: str, **metrics: Column) -> MaterializedResult:
    """Materialize `df`, observing each aggregate in `metrics` in the same pass.

    Spark may double-count retried tasks in observed metrics, so use counts and
    sums for control flow (such as emptiness or convergence checks), not as results.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    path = f"{folder.path}/rows"
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    df.observe(observation, F.count("*").alias("_count"), *aggregates).write.parquet(
        path
    )
    observed = dict(observation.get)
    return MaterializedResult(
        spark.read.schema(df.schema).parquet(path),
        observed.pop("_count"),
        observed,
        folder,
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` so that multiple consumers can reuse it without recomputation."""
    return save(df, label).rows


class IterationState:
    """State of an iterative job. Materializes each iteration to truncate lineage, then deletes the previous one."""

    def __init__(self, label: str):
        self._label = label
        self._last: MaterializedResult | None = None

    def advance(self, df: DataFrame, **metrics: Column) -> MaterializedResult:
        previous, self._last = self._last, save(df, self._label, **metrics)
        if previous:
            previous.discard()
        return self._last
