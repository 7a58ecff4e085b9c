"""Tests for stored tables, merges, staging areas and scratch storage."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import at, create_df, line, records, collect_sorted
from wayline.errors import ConcurrentWrite, RefusedInput
from wayline.functions.dates import utc_now
from wayline.model.lines import LINES, STAGED_LINES
from wayline.operators.upsert import merge_into
from wayline.session import get_default_parallelism
from wayline.storage.files import Folder
from wayline.storage.scratch import IterationState
from wayline.storage.staging import STAGING_TAG
from wayline.storage.table import StoredTable

FIRST, SECOND, THIRD = (at(f"2022-12-0{day} 05:00") for day in (1, 2, 3))
EXISTING_ROWS = [
    line("A", load_timestamp=FIRST),
    line("A", load_timestamp=None, uuid_line="copy"),
    line("B", load_timestamp=SECOND),
]


@pytest.fixture
def lines(spark, warehouse) -> StoredTable:
    table = warehouse.table(LINES)
    table.overwrite(create_df(spark, LINES, EXISTING_ROWS))
    return table


def test_create_if_absent_is_idempotent(warehouse, lines):
    reopened = warehouse.table(LINES).create_if_absent()
    assert (reopened.version, reopened.read().count()) == (lines.version, 3)


def test_initial_rows_are_read_in_place_and_persisted_on_first_write(spark, warehouse):
    seeded_warehouse = warehouse.starting_with(
        LINES, create_df(spark, LINES, EXISTING_ROWS)
    )
    assert seeded_warehouse.table(LINES).read([SECOND.date(), None]).count() == 2
    assert not Path(warehouse.location).exists()
    seeded_warehouse.table(LINES).append(create_df(spark, LINES, [line("C")]))
    assert (
        warehouse.table(LINES).read().count()
        == seeded_warehouse.table(LINES).read().count()
        == 4
    )


def test_null_in_required_column_aborts_write(spark, warehouse, lines):
    with pytest.raises(SparkRuntimeException, match="data_owner_code is required"):
        lines.append(
            create_df(spark, LINES, [line("C"), line("D", data_owner_code=None)])
        )
    assert warehouse.table(LINES).read().count() == 3


def test_load_timestamp_defaults_to_utc_now(spark, lines):
    lines.append(create_df(spark, LINES, [line("C")]).drop("load_timestamp"))
    merge_into(lines, create_df(spark, LINES, [line("D")]).drop("load_timestamp"))
    timestamps = collect_sorted(
        lines.read().filter("pk_line_id > 'B'"), "load_timestamp"
    )
    assert [
        abs(timestamp - utc_now()) < timedelta(minutes=5) for (timestamp,) in timestamps
    ] == [True, True]


def test_stale_writer_raises_concurrent_write_error(spark, warehouse, lines):
    stale_table = warehouse.table(LINES)
    lines.append(create_df(spark, LINES, [line("C")]))
    with pytest.raises(ConcurrentWrite):
        stale_table.append(create_df(spark, LINES, [line("D")]))
    assert collect_sorted(warehouse.table(LINES).read(), "pk_line_id") == [
        ("A",),
        ("A",),
        ("B",),
        ("C",),
    ]


def test_opening_table_with_mismatched_schema_fails(spark, lines):
    with pytest.raises(ValueError, match="other columns"):
        StoredTable(spark, lines.folder.path, STAGED_LINES)


def test_replace_days_rejects_rows_outside_target_partitions(spark, lines):
    with pytest.raises(ValueError, match="outside the days"):
        lines.replace_days(
            create_df(spark, LINES, [line("C", load_timestamp=SECOND)]), [FIRST.date()]
        )


def test_merge_updates_all_duplicates_and_rewrites_only_affected_partitions(
    spark, lines
):
    snapshot_df = lines.read()
    untouched_files = lines.read([SECOND.date()]).inputFiles()
    source_df = create_df(
        spark,
        LINES,
        [
            line("A", line_name=None, load_timestamp=THIRD),
            line("a", load_timestamp=THIRD),
        ],
    )
    result = merge_into(lines, source_df)

    expected = [
        ("A", None, THIRD),
        ("A", None, THIRD),
        ("B", "Stored", SECOND),
        ("a", "Stored", THIRD),
    ]
    assert (
        collect_sorted(lines.read(), "pk_line_id", "line_name", "load_timestamp")
        == expected
    )
    assert (result.source_rows, sum(result.replaced_by_day.values())) == (2, 2)
    assert sorted(lines.writes_by_day) == ["2022-12-02", "2022-12-03"]
    assert lines.read([SECOND.date()]).inputFiles() == untouched_files
    assert snapshot_df.count() == 3 and len(lines.superseded_folders()) == 2

    merge_into(lines, source_df)
    assert (
        collect_sorted(lines.read(), "pk_line_id", "line_name", "load_timestamp")
        == expected
    )


@pytest.mark.parametrize("keys", [["C", "C"], [None]])
def test_merge_rejects_duplicate_and_null_keys(spark, warehouse, lines, keys):
    with pytest.raises(RefusedInput):
        merge_into(lines, create_df(spark, LINES, map(line, keys)))
    assert warehouse.table(LINES).version == 0


def test_large_partition_is_split_into_files_by_line_number_range(spark, warehouse):
    rows = [
        line(f"L{n}", line_public_number=str(n % 90 if n % 3 else 1))
        for n in range(3000)
    ]
    table = warehouse.table(LINES)
    table.overwrite(create_df(spark, LINES, rows))
    files = Path(table.data_path).glob("*/load_date=2022-12-01/*.parquet")
    numbers_per_file = sorted(
        pq.read_table(file)["line_public_number"].to_pylist() for file in files
    )
    assert max(map(len, numbers_per_file)) < 2 * len(rows) / min(
        get_default_parallelism(spark), 8
    )
    assert sum(numbers_per_file, []) == sorted(
        row["line_public_number"] for row in rows
    )


def test_registered_view_has_metadata_reflects_writes_and_prunes_partitions(
    spark, warehouse, lines
):
    view = lines.name_in()
    snapshot_df = spark.table(view)
    source_df = create_df(
        spark, LINES, [line("B", load_timestamp=THIRD), line("C", load_timestamp=THIRD)]
    )
    merge_into(warehouse.table(LINES), source_df)
    assert snapshot_df.count() == 3
    assert collect_sorted(spark.table(view), *LINES.columns) == collect_sorted(
        warehouse.table(LINES).read()
    )

    for file in warehouse.table(LINES).read([FIRST.date(), None]).inputFiles():
        Path(urlparse(file).path).write_text("made unreadable by the test")
    assert collect_sorted(
        spark.table(view).filter("load_date = '2022-12-03'"), "pk_line_id"
    ) == [("B",), ("C",)]

    comments = {
        row["col_name"]: row["comment"]
        for row in records(spark.sql(f"DESCRIBE {view}"))
    }
    assert comments.pop("load_date") and comments == {
        column.name: column.description for column in LINES.fields
    }
    assert LINES.labels.items() <= set(
        collect_sorted(spark.sql(f"SHOW TBLPROPERTIES {view}"))
    )


def test_staging_is_replaced_and_cleaned_up_per_run_date(spark, warehouse):
    run_dates = [date(2022, 12, 17), date(2022, 12, 18)]
    df = create_df(
        spark, STAGED_LINES, [line("A", ds=run_date) for run_date in run_dates]
    )
    with warehouse.staging_area("lines") as lines_staging, warehouse.staging_area(
        "trips"
    ) as trips_staging:
        trips_staging.replace("raw", df)
        for tag in "raw", "archive", STAGING_TAG:
            lines_staging.replace(tag, df)
        lines_staging.replace(STAGING_TAG, df, run_dates[:1])
        assert lines_staging.read(STAGING_TAG, STAGED_LINES.schema).count() == 2

        assert lines_staging.clean_up(run_dates[1], ["raw", "missing"]) == [
            STAGING_TAG,
            "raw",
        ]
        assert lines_staging.clean_up(run_dates[1], ["raw", "missing"]) == []
        assert (
            lines_staging.run_dates("raw")
            == lines_staging.run_dates(STAGING_TAG)
            == run_dates[:1]
        )
        assert (
            lines_staging.run_dates("archive")
            == trips_staging.run_dates("raw")
            == run_dates
        )
    assert not list(Path(warehouse.location).rglob("*.parquet"))


def test_staging_from_another_run_is_superseded_but_not_deleted(spark, warehouse):
    run_date = date(2022, 12, 17)
    warehouse.staging_area("lines").replace(
        "raw", create_df(spark, STAGED_LINES, [line("left over", ds=run_date)])
    )
    leftover_files = set(Path(warehouse.location).rglob("*.parquet"))
    with warehouse.staging_area("lines") as staging:
        staging.replace(
            "raw", create_df(spark, STAGED_LINES, [line("new", ds=run_date)])
        )
        assert collect_sorted(
            warehouse.staging_area("lines").read("raw", STAGED_LINES.schema),
            "pk_line_id",
        ) == [("new",)]
    assert staging.read("raw", STAGED_LINES.schema).isEmpty()
    assert set(Path(warehouse.location).rglob("*.parquet")) == leftover_files
    assert set(map(Path, staging.superseded_folders())) == {
        file.parent for file in leftover_files
    }


@pytest.mark.parametrize("name", ["..", "", "a/b"])
def test_remove_inside_rejects_paths_that_are_not_direct_children(
    spark, tmp_path, name
):
    with pytest.raises(ValueError):
        Folder(spark, str(tmp_path)).new_folder("own-").remove_inside(name)


def test_iteration_state_keeps_only_latest_checkpoint(spark):
    state = IterationState("test")
    first = state.advance(spark.range(5))
    second = state.advance(first.rows.filter("id > 1"))
    assert (first.folder.exists(), second.count, second.rows.count()) == (False, 3, 3)
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ) in second.folder.path
