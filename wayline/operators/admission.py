"""First-come, first-served admission control under a capacity limit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from wayline.operators.skew import skew_aware_join
from wayline.operators.slices import SLICE_COLUMN, SlicedWindow
from wayline.storage.scratch import materialize, save

_DECISION_COLUMNS = ["request", "queue", "size", "admitted", "left"]


def admit_in_order(requests: DataFrame, short_queue: int = 256) -> DataFrame:
    """Return each `request` with its `queue`, `size`, `admitted` flag and the capacity `left` after the decision.

    Requests in a queue share its `capacity` and are processed in order of
    `turn`, which must be unique. A request is admitted if its size, which must be
    positive, fits the remaining capacity. Rejected requests consume no capacity.

    Queues of up to `short_queue` requests are collected into a single row.
    Longer queues stay distributed across the cluster.
    """
    requests = materialize(
        requests.select("request", "queue", "turn", "size", "capacity"), "requests"
    )
    long_queues = save(
        requests.groupBy("queue").count().filter(col("count") > short_queue),
        "long-queues",
    )
    if not long_queues.count:
        return _admit_by_array_scan(requests)
    short_df, long_df = (
        skew_aware_join(requests, long_queues.rows, ["queue"], how)
        for how in ("left_anti", "left_semi")
    )
    return _admit_by_array_scan(short_df).union(_admit_by_halving(long_df))


def _remaining_capacity(available: Column, size: Column) -> Column:
    return when(size <= available, available - size).otherwise(available)


def _add_decision_columns(requests: DataFrame) -> DataFrame:
    """Add `admitted` and `left`, given the capacity available to each request in the `before` column."""
    available, size = col("before"), col("size")
    return requests.withColumns(
        {"admitted": size <= available, "left": _remaining_capacity(available, size)}
    )


def _admit_by_array_scan(requests: DataFrame) -> DataFrame:
    def append_remaining_capacity(acc: Column, size: Column) -> Column:
        return array_append(acc, _remaining_capacity(element_at(acc, -1), size))

    sorted_requests = sort_array(collect_list(struct("turn", "request", "size")))
    queues = requests.groupBy("queue", "capacity").agg(sorted_requests.alias("waiting"))
    available = aggregate(
        col("waiting.size"), array("capacity"), append_remaining_capacity
    ).alias("before")
    exploded = queues.select("queue", inline(arrays_zip("waiting", available))).filter(
        col("waiting").isNotNull()
    )
    return _add_decision_columns(
        exploded.select("queue", "waiting.*", "before")
    ).select(_DECISION_COLUMNS)


def _admit_by_halving(requests: DataFrame) -> DataFrame:
    """Admit requests in speculative passes that each at least halve the remaining capacity.

    Each pass predicts that a request is admitted exactly when it needs at most
    half the capacity, so the remaining capacity follows from a running sum. This
    holds until the first misprediction: a small request that no longer fits, or a
    large one that does. Either leaves less than half the capacity, and the next
    pass resumes after that request. The capacity's bit length therefore bounds
    the number of passes.
    """
    window = SlicedWindow("queue", "turn")
    is_small = col("size") <= expr("capacity div 2")
    predicted_usage = when(is_small, col("size")).cast("decimal(38,0)")
    available = greatest(col("capacity") - col("taken"), lit(0)).cast("bigint")
    is_after_miss = coalesce(col("turn") > col("surprise.turn"), lit(False))

    pending, decisions = window.cut(requests), []
    while True:
        tentative = _add_decision_columns(
            window.with_sum_before(pending, "taken", predicted_usage).withColumn(
                "before", available
            )
        )
        tentative = tentative.select(
            *_DECISION_COLUMNS,
            "turn",
            SLICE_COLUMN,
            (col("admitted") != is_small).alias("surprising"),
        )
        saved = save(tentative, "admissions", surprised=bool_or("surprising"))
        if not saved.figures["surprised"]:
            return reduce(
                DataFrame.union, decisions, saved.rows.select(_DECISION_COLUMNS)
            )
        first_misses = (
            saved.rows.filter("surprising")
            .groupBy("queue")
            .agg(F.min(struct("turn", "left")).alias("surprise"))
        )
        joined = skew_aware_join(
            saved.rows, materialize(first_misses, "surprises"), ["queue"], "left"
        )
        decisions.append(joined.filter(~is_after_miss).select(_DECISION_COLUMNS))
        pending = (
            joined.filter(is_after_miss)
            .withColumn("capacity", col("surprise.left"))
            .select(pending.columns)
        )
