"""Tests for the command-line interface."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import wayline
from tests.support import (
    at,
    make_line_entry,
    create_df,
    line,
    response,
    trip,
    collect_sorted,
)
from wayline.cli import find_jobs, main
from wayline.functions.dates import utc_now
from wayline.model.lines import RESPONSES
from wayline.sources.landing import write_to_landing, to_records


def run_cli(tmp_path, *args: str):
    assert main([*args, "--output", str(tmp_path / "out")]) == 0
    return pq.read_table(tmp_path / "out")


def test_help_lists_every_job_without_starting_spark():
    command = [sys.executable, "-m", "wayline", "--help"]
    result = subprocess.run(
        command,
        cwd=Path(wayline.__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    )
    assert find_jobs().keys() <= set(result.stdout.split())


def test_report_as_of_date_defaults_to_today(spark, tables, tmp_path):
    data_dir = tables.put(
        trips=[trip(1), trip(2, created_at_date=at(str(utc_now().date())))]
    )
    assert collect_sorted(run_cli(tmp_path, "trips_rolling_month", data_dir)) == [
        (1, 1)
    ]


def test_option_accepts_multiple_values(spark, tables, tmp_path):
    data_dir = tables.put(
        transit_lines=[
            line(number, line_public_number=number) for number in ("7", "07", "N7")
        ]
    )
    result = run_cli(
        tmp_path,
        "lines_by_public_number",
        data_dir,
        "--numbers",
        "07",
        "N7",
        "--first",
        "2022-12-01",
    )
    assert collect_sorted(result, "pk_line_id") == [("07",), ("N7",)]


def test_run_sql_resolves_tables_by_name(spark, tables, tmp_path):
    query = "SELECT count(pk_trip_id) AS n FROM Trips WHERE deleted_at_date IS NULL"
    assert collect_sorted(
        run_cli(
            tmp_path, "run_sql", tables.put(trips=[trip(1), trip(2)]), "--query", query
        )
    ) == [(2,)]


def test_load_timestamp_defaults_to_current_time(spark, tables, tmp_path):
    start = utc_now()
    loaded = run_cli(
        tmp_path,
        "lines_extract_and_load",
        tables.put(line_responses=[response(1, {"A": make_line_entry()})]),
    )
    assert [
        start <= timestamp <= utc_now()
        for (timestamp,) in collect_sorted(loaded, "load_timestamp")
    ] == [True]


def test_backfill_requires_start_date(tables, capsys):
    with pytest.raises(SystemExit):
        main(["lines_backfill", tables.dir])
    assert "required: --first" in capsys.readouterr().err


def test_load_without_usable_response_fails_and_creates_no_warehouse(
    spark, tables, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    warehouse_dir = tmp_path / "warehouse"
    write_to_landing(
        to_records(create_df(spark, RESPONSES, [response(1, {}, http_status=503)])),
        landing_dir,
    )
    options = ["--landing-dir", landing_dir, "--warehouse-dir", str(warehouse_dir)]
    assert main(["lines_extract_and_load", tables.dir, *options]) == 3
    assert not warehouse_dir.exists()
