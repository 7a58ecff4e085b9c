"""Spark session setup, plus the configuration and size estimates that jobs use to choose a plan.

Jobs run in whichever session they are given. Use `get_session` if you don't have one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Typical Parquet row group size. Files can only be split across tasks at row group boundaries.
_ROW_GROUP_BYTES = 128 * 2**20
# Input bytes per sort task. Kept low because rows are about ten times larger in memory than in Parquet.
_SORT_BYTES = 16 * 2**20


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Options not covered by `settings` or the defaults come from `spark-submit`."""
    return (
        SparkSession.builder.appName("wayline")
        .config(map=_DEFAULT_CONF | dict(settings or {}))
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for the duration of a `with` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the broadcast threshold."""
    return _estimate_plan_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= _get_broadcast_threshold(df)


def has_small_input(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the broadcast threshold, making skew irrelevant."""
    return _estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def get_sort_partition_count(df: DataFrame) -> int:
    """Return the partition count for a low-memory sort of the input, capped at the shuffle partition count."""
    return min(-(-_estimate_input_bytes(df) // _SORT_BYTES), get_shuffle_partitions(df))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are too few input files to use them. Large inputs are unchanged.

    Only worthwhile before work that is much more expensive than a shuffle, such as parsing JSON.
    """
    num_tasks = get_default_parallelism(df.sparkSession)
    if (
        df.isStreaming
        or _estimate_input_bytes(df) >= num_tasks * _ROW_GROUP_BYTES
        or len(df.inputFiles()) >= num_tasks
    ):
        return df
    return df.repartition(num_tasks)


def _estimate_input_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_plan_bytes(scans.apply(index)) for index in range(scans.size())
    )


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
