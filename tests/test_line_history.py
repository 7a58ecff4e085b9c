"""Tests for the daily line diff: shuffle behavior, edge cases and duplicate responses."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    make_line_entry,
    create_df,
    get_executed_plan,
    response,
    run_reference_query,
    collect_sorted,
)
from wayline.model.lines import RESPONSES
from wayline.plans.lines import history
from wayline.plans.lines.extract import flatten
from wayline.storage.scratch import save


def make_daily_responses(num_lines: int) -> list[dict]:
    """Build three days of responses, one per line per day. Each day omits some lines and renames others."""
    day_line_pairs = [
        (day, number)
        for day in (20, 21, 23)
        for number in range(num_lines)
        if (day + number) % 10
    ]
    return [
        response(
            1000 * day + n,
            {f"L{n}": make_line_entry("Ring" if n % 7 else f"Ring {day}")},
            day,
        )
        for day, n in day_line_pairs
    ]


def make_hot_key_responses(count: int) -> list[dict]:
    return [
        response(number, {"HOT": make_line_entry(f"Ring {number}")}, 20 + number % 2)
        for number in range(count)
    ]


def test_daily_diff_uses_one_shuffle_followed_by_one_sort(spark, tables, monkeypatch):
    plans = []

    def capture_plan_and_save(df, label, **metrics):
        plans.append(get_executed_plan(df))
        return save(df, label, **metrics)

    monkeypatch.setattr(history, "save", capture_plan_and_save)
    plans.append(
        get_executed_plan(
            history.lines_daily_diff(
                spark, tables.put(line_responses=make_daily_responses(30))
            )
        )
    )
    assert "".join(plans).count("Exchange hashpartitioning") == 1
    assert plans[-1].count("Sort [") == 1


@pytest.mark.parametrize("lines, repeats", [(900, 0), (900, 700), (30, 700)])
def test_daily_diff_matches_reference_with_and_without_hot_key(
    spark, tables, as_on_a_cluster, lines, repeats
):
    data_dir = tables.put(
        line_responses=make_daily_responses(lines) + make_hot_key_responses(repeats)
    )
    assert_same_rows(
        history.lines_daily_diff(spark, data_dir),
        run_reference_query("lines_daily_diff", data_dir),
    )


def test_hot_key_does_not_skew_partitions(spark, in_many_tasks):
    responses_df = create_df(
        spark, RESPONSES, make_daily_responses(900) + make_hot_key_responses(700)
    )
    repartitioned_df = history._repartition_by_line(
        history._save_accepted(flatten(responses_df))
    )
    assert repartitioned_df.filter("pk_line_id = 'HOT'").count() == 2
    assert max(
        collect_sorted(repartitioned_df.groupBy(spark_partition_id()).count(), "count")
    ) < (450,)


def test_frequent_duplicates_are_partially_deduplicated_before_shuffle(spark, tables):
    plan = get_executed_plan(
        history.lines_daily_diff(
            spark, tables.put(line_responses=make_daily_responses(30) * 3)
        )
    )
    assert "Partial" in plan.split("Exchange")[-1]


@pytest.mark.parametrize("copies", [1, 3])
def test_daily_diff_handles_nulls_duplicates_and_days_without_accepted_entries(
    spark, tables, as_on_a_cluster, copies
):
    unchanged_lines = {f"S{number}": make_line_entry(None) for number in range(5)}
    responses = [
        response(1, {"A": make_line_entry("Undated"), "U": make_line_entry()}, ds=None),
        response(
            2,
            {
                "A": make_line_entry("Old"),
                "B": make_line_entry(None),
                "": make_line_entry("Blank"),
                **unchanged_lines,
            },
        ),
        response(3, {"A": make_line_entry("Untimed")}, fetched_at=None),
        response(4, {"A": make_line_entry(DataOwnerCode=None)}, 21),
        response(5, None, 21),
        response(6, {}, 21),
        response(7, {"A": make_line_entry("No status")}, 21, http_status=None),
        response(
            8,
            {
                "A": make_line_entry("Lost the tie"),
                "B": make_line_entry(None, LineDirection=2),
                **unchanged_lines,
            },
            22,
        ),
        response(9, {"A": make_line_entry("New")}, 22),
        response(
            10,
            {
                "A": make_line_entry("New"),
                "": make_line_entry("Blank"),
                **unchanged_lines,
            },
            24,
        ),
    ]
    changes = collect_sorted(
        history.lines_daily_diff(spark, tables.put(line_responses=responses * copies))
    )
    assert [
        (run_date.day, line_id, previous_date.day, *rest)
        for run_date, line_id, previous_date, *rest in changes
    ] == [
        (22, "", 20, "removed", "Blank", None),
        (22, "A", 20, "changed", "Old", "New"),
        (22, "B", 20, "changed", None, None),
        (24, "", 22, "added", None, "Blank"),
        (24, "B", 22, "removed", None, None),
    ]
