"""Test that skew-aware operators match their standard equivalents and spread hot keys across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, spark_partition_id

from tests.support import collect_sorted
from wayline.operators.admission import admit_in_order
from wayline.operators.copies import split_by_candidate_keys, deduplicate_with_counts
from wayline.operators.ranking import latest_per_key
from wayline.operators.skew import (
    find_hot_keys,
    find_hot_keys_by_column,
    skew_aware_join,
)
from wayline.operators.slices import SLICE_COLUMN, SlicedWindow
from wayline.operators.upsert import upsert
from wayline.session import session_settings
from wayline.sources.tables import create_local_dataframe

NUM_ROWS = 9000


@pytest.fixture
def facts(spark, in_many_tasks):
    """Return a skewed fact table where a third of the rows have key 0 and a few have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id % 1000 END AS key",
        "TIMESTAMP_NTZ '2022-01-01' + id * INTERVAL 50 SECONDS AS time",
    )


def max_partition_size(df) -> int:
    return max(
        size
        for _, size in collect_sorted(
            df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, facts, how):
    dimension = spark.range(1200).selectExpr("id % 700 AS key", "id AS value")
    joined_df = skew_aware_join(facts, dimension, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        facts.join(dimension, "key", how), *joined_df.columns
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, facts):
    dimension = spark.range(1000).selectExpr("id AS key")
    assert max_partition_size(facts.join(dimension, "key")) > NUM_ROWS / 3
    assert max_partition_size(skew_aware_join(facts, dimension, ["key"])) < NUM_ROWS / 6


def test_find_hot_keys_flags_only_the_frequent_key(facts):
    assert collect_sorted(
        facts.filter(find_hot_keys(facts, ["key"]).matches()).select("key").distinct()
    ) == [(0,)]


def test_finds_all_hot_keys_with_many_shuffle_partitions(spark, in_many_tasks):
    df = spark.range(1500).selectExpr("id AS key", "1000 AS weight")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "800"}):
        assert len(find_hot_keys(df, ["key"], weight="weight").pieces) == 1500


def test_hot_keys_by_column_match_single_column_detection(facts):
    hot_keys = find_hot_keys_by_column(facts, ["id", "key"])
    assert (
        not hot_keys["id"]
        and hot_keys["key"].pieces.keys() == find_hot_keys(facts, ["key"]).pieces.keys()
    )


def test_duplicate_counts_are_exact_when_bitmap_is_saturated(spark, monkeypatch):
    df = (
        spark.range(3000)
        .selectExpr("if(id % 3 = 0, 0, id % 2000) AS key")
        .selectExpr("key", "string(key) AS body")
    )
    candidates_df, unmatched_df = split_by_candidate_keys(
        df, df.filter("key < 10"), "key"
    )
    assert (
        candidates_df.count()
        == df.filter("key < 10").count()
        == df.count() - unmatched_df.count()
    )
    monkeypatch.setattr("wayline.operators.copies._BITMAP_WORDS", 2)
    assert collect_sorted(deduplicate_with_counts(df, "key")) == collect_sorted(
        df.groupBy("key", "body").count()
    )


def test_sliced_window_matches_standard_window_and_splits_hot_key(facts):
    df = facts.dropna()
    window = Window.partitionBy("key").orderBy("time")
    expected_df = df.select(
        "id",
        lag("id").over(window),
        lead("id").over(window),
        F.sum("id").over(window) - df.id,
    )
    sliced_window = SlicedWindow("key", "time")
    sliced_df = sliced_window.with_next(
        sliced_window.with_previous(sliced_window.cut(df), "previous", "id"),
        "next",
        "id",
    )
    sliced_df = sliced_window.with_sum_before(sliced_df, "before", col("id"))
    assert collect_sorted(
        sliced_df, "id", "previous", "next", "before"
    ) == collect_sorted(expected_df)
    assert max(
        collect_sorted(sliced_df.groupBy("key", SLICE_COLUMN).count(), "count")
    ) < (NUM_ROWS / 6,)


def test_admission_matches_sequential_result_for_short_and_long_queues(
    spark, in_many_tasks
):
    rng, requests, expected = random.Random(6), [], []
    queues = [
        (0, 3),
        (4, 1),
        (7, 20),
        (0, 30),
        (5, 40),
        (900, 700),
        (10**9, 50),
        (2**63 - 1, 25),
    ]
    for queue, (capacity, length) in enumerate(queues):
        remaining = capacity
        for _ in range(length):
            size = rng.choice([1, 1, 2, 3, 40, 600, 2**62 - 1])
            admitted = size <= remaining
            remaining -= size * admitted
            expected.append((len(requests), queue, size, admitted, remaining))
            requests.append((len(requests), queue, len(requests), size, capacity))
    rng.shuffle(requests)
    df = create_local_dataframe(
        spark,
        requests,
        "request bigint, queue int, turn int, size bigint, capacity bigint",
    )
    assert collect_sorted(admit_in_order(df, short_queue=20)) == expected


def test_upsert_spreads_new_keys_across_partitions(spark, as_on_a_cluster):
    target_df = spark.range(NUM_ROWS).selectExpr("id", "'stored' AS value")
    merged_df = upsert(
        target_df,
        spark.range(NUM_ROWS - 10, 2 * NUM_ROWS).selectExpr("id", "'new' AS value"),
        ["id"],
    )
    counts_df = merged_df.groupBy(spark_partition_id()).agg(
        count_if(col("value") == "new").alias("rows")
    )
    partition_counts = [count for (count,) in collect_sorted(counts_df, "rows")]
    assert (
        sum(partition_counts) == NUM_ROWS + 10 and max(partition_counts) < NUM_ROWS / 6
    )


def test_latest_per_key_reduces_rows_before_shuffle(facts, capsys):
    latest_per_key(facts, ["key"], ["time"]).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]
