"""Tests for the line load, from the landing zone to the target table. All malformed responses are synthetic."""

from __future__ import annotations

import json
from dataclasses import astuple
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    UUID4_PATTERN,
    at,
    make_line_entry,
    create_df,
    line,
    get_executed_plan,
    records,
    repair,
    response,
    spark_jobs,
    collect_sorted,
)
from wayline.errors import NoUsableResponseError, RefusedInput, StepFailed
from wayline.functions.dates import utc_now
from wayline.model.lines import (
    LINES,
    REPAIR_OUTCOMES,
    RESPONSE_QUARANTINE,
    RESPONSES,
    RUN_AUDIT,
    STAGED_LINES,
    STAGING_QUARANTINE,
    UNLOADABLE_LINES,
)
from wayline.plans.lines.extract import lines_extract, lines_quarantine
from wayline.plans.lines.load import (
    LineLoader,
    lines_backfill,
    lines_daily_run,
    lines_extract_and_load,
    saved_documents_load,
)
from wayline.plans.lines.merge import (
    lines_by_public_number,
    lines_latest_per_key,
    lines_merge_upsert,
)
from wayline.plans.lines.monitoring import lines_source_reconciliation
from wayline.plans.lines.profiles import payload_field_drift, transport_type_audit
from wayline.plans.lines.replay import lines_quarantine_replay
from wayline.plans.lines.staging import staged_files_load, staging_quality_split
from wayline.retries import Retries
from wayline.sources.landing import (
    CORRUPT_RECORDS,
    ingest_landing,
    write_to_landing,
    stream_landing,
    to_records,
)
from wayline.sources.small_files import whole_files
from wayline.storage.staging import StagingArea
from wayline.storage.table import StoredTable

DAY_20, DAY_21, DAY_22 = (date(2022, 12, day) for day in (20, 21, 22))
THREE_DAY_RESPONSES = [
    *[
        response(
            1,
            {
                "A": make_line_entry("first"),
                "B": make_line_entry("only"),
                "C": make_line_entry(LineDirection="x"),
            },
        )
    ]
    * 2,
    response(2, {"A": make_line_entry("second"), "D": make_line_entry("new")}, 21),
    response(3, {"A": make_line_entry("failed")}, 22, http_status=503),
]


def names(warehouse) -> list[tuple]:
    return collect_sorted(
        warehouse.table(LINES).read(), "pk_line_id", "line_name", "load_timestamp"
    )


def test_extract_casts_fields_and_keeps_last_duplicate_json_key(spark, tables):
    body = """{"A": {"LineName": "old"}, "B": null,
               "A": {"LineName": 12, "TransportType": "bus", "DataOwnerCode": "", "LinePlanningNumber": [1, 2],
                     "LineDirection": 1, "LineDirection": "-2", "DestinationName50": " caf\\u00e9\\n"}}"""
    rows = records(
        lines_extract(
            spark, tables.put(line_responses=[response(1, body)] * 2)
        ).orderBy("pk_line_id")
    )
    columns = [
        "line_name",
        "transport_type",
        "line_planning_number",
        "line_direction",
        "destination_name_50",
    ]
    assert [[row[name] for name in columns] for row in rows] == [
        ["12", None, "[1,2]", -2, " café\n"],
        [None] * 5,
    ]
    assert [row["accepted"] for row in rows] == [True, False]
    assert (
        len(
            {
                row["uuid_line"]
                for row in rows
                if UUID4_PATTERN.fullmatch(row["uuid_line"])
            }
        )
        == 2
    )


def test_numeric_literals_are_preserved_verbatim(spark, tables, warehouse):
    values = [
        "12345678901234567890.123",
        "1e400",
        "12345678.5",
        "1.50",
        "-0",
        '[1.0,"2.0, ",{"a":-1E-7}]',
    ]
    bodies = [
        json.dumps({"A": make_line_entry("here")}).replace('"here"', value)
        for value in values
    ]
    bodies += [
        '{"A": {"LineDirection": 1.0}}',
        '{"A": 2.50}',
        "{1.5: {}}",
        '{"A": {"LineName": 01.5}}',
        '{"A": 1.}',
    ]
    data_dir = tables.put(
        line_responses=[
            response(response_id, body) for response_id, body in enumerate(bodies)
        ]
    )
    assert collect_sorted(
        lines_extract(spark, data_dir).filter("accepted"), "response_id", "line_name"
    ) == [*enumerate(values)]
    lines_quarantine(spark, data_dir, warehouse.location)
    rejected = [
        text
        for _, text in collect_sorted(
            warehouse.table(RESPONSE_QUARANTINE).read(), "response_id", "raw_text"
        )
    ]
    assert rejected == ['{"LineDirection":1.0}', "2.50", *bodies[-3:]]


@pytest.mark.parametrize(
    "job", [lines_extract, transport_type_audit, payload_field_drift]
)
def test_status_filter_is_pushed_down_and_body_is_not_a_shuffle_key(
    spark, messy_dir, job
):
    plan_nodes = get_executed_plan(job(spark, messy_dir)).splitlines()
    assert all(
        "EqualNullSafe(http_status,200)" in node
        for node in plan_nodes
        if "FileScan" in node
    )
    assert not any("body" in node for node in plan_nodes if "Exchange" in node)


def test_backfill_matches_daily_runs_and_cleans_up_staging(spark, warehouse, tmp_path):
    responses_df = create_df(spark, RESPONSES, THREE_DAY_RESPONSES)
    existing_df = create_df(spark, LINES, [line("B"), line("Z")] * 2)
    backfill_warehouse = warehouse.starting_with(LINES, existing_df)
    daily_warehouse = warehouse.at(spark, str(tmp_path / "daily")).starting_with(
        LINES, existing_df
    )

    outcomes = LineLoader(backfill_warehouse).run_dates(responses_df, DAY_20, DAY_22)
    assert outcomes == [
        LineLoader(daily_warehouse).run_date(responses_df, day)
        for day in (DAY_20, DAY_21, DAY_22)
    ]
    assert [astuple(outcome)[1:] for outcome in outcomes] == [
        ("loaded", 3, 1, 2, 1, 2, 2, 5),
        ("loaded", 2, 0, 2, 1, 1, 4, 6),
        ("skipped", 0, 0, 0, 0, 0, 6, 6),
    ]
    assert names(backfill_warehouse) == names(daily_warehouse)
    assert collect_sorted(daily_warehouse.table(RUN_AUDIT).read()) == list(
        map(astuple, outcomes)
    )
    line_ids_by_uuid = dict(
        collect_sorted(
            backfill_warehouse.table(LINES).read(), "uuid_line", "pk_line_id"
        )
    )
    assert (
        line_ids_by_uuid.pop("id-Z") == "Z"
        and sorted(line_ids_by_uuid.values()) == ["A", "B", "D"]
        and all(map(UUID4_PATTERN.fullmatch, line_ids_by_uuid))
    )
    assert not list(Path(backfill_warehouse.location, "_staging").rglob("write=*"))


def test_load_without_successful_response_writes_nothing(spark, warehouse):
    with pytest.raises(NoUsableResponseError):
        LineLoader(warehouse).run_once(
            create_df(spark, RESPONSES, THREE_DAY_RESPONSES[-1:])
        )
    assert not Path(warehouse.location).exists()


def test_date_without_usable_response_is_audited_but_creates_no_target_table(
    spark, warehouse
):
    assert (
        LineLoader(warehouse)
        .run_date(create_df(spark, RESPONSES, THREE_DAY_RESPONSES), DAY_22)
        .status
        == "skipped"
    )
    assert warehouse.table(RUN_AUDIT).exists and not warehouse.table(LINES).exists


def test_failed_commit_leaves_table_unchanged_and_can_be_rerun(
    spark, warehouse, monkeypatch
):
    responses_df = create_df(spark, RESPONSES, THREE_DAY_RESPONSES)
    loader = LineLoader(warehouse, retries=Retries(1, 0))
    loader.run_date(responses_df, DAY_20)
    rows_before = names(warehouse)
    original_commit = StoredTable._commit
    pending_errors = [OSError("storage is down")] * 3

    def flaky_commit(table, *args):
        if table.spec is LINES and pending_errors:
            raise pending_errors.pop()
        original_commit(table, *args)

    monkeypatch.setattr(StoredTable, "_commit", flaky_commit)
    with pytest.raises(StepFailed, match="'merge' failed 2 times"):
        loader.run_date(responses_df, DAY_21)
    assert names(warehouse) == rows_before
    for _ in range(2):
        loader.run_date(responses_df, DAY_21)
        first_load_ts = at("2022-12-20")
        second_load_ts = at("2022-12-21")
        assert names(warehouse) == [
            ("A", "second", second_load_ts),
            ("B", "only", first_load_ts),
            ("D", "new", second_load_ts),
        ]
    assert warehouse.table(RUN_AUDIT).read().count() == 2


def test_rerun_after_post_merge_crash_cleans_up_staging_and_records_correct_counts(
    spark, warehouse, monkeypatch
):
    responses_df = create_df(spark, RESPONSES, THREE_DAY_RESPONSES)
    loader = LineLoader(warehouse, retries=Retries(0))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Retries, "attempt", lambda _, step, *args: step(*args))
        patch.setattr("wayline.plans.lines.load.record_outcomes", lambda *_: 1 / 0)
        patch.setattr(StagingArea, "__exit__", lambda *_: None)
        loader.run_date(responses_df, DAY_20)
    staging = warehouse.staging_area(LINES.name)
    assert [staging.run_dates(tag) for tag in staging.tags()] == [[DAY_20]] * 3

    loader.run_date(responses_df, DAY_20)
    assert collect_sorted(warehouse.table(RUN_AUDIT).read(), "inserted", "updated") == [
        (2, 0)
    ]
    assert [staging.run_dates(tag) for tag in staging.tags()] == [[]] * 3 and len(
        names(warehouse)
    ) == 2
    assert loader.run_date(responses_df, DAY_20).updated == 2


def test_daily_run_matches_merge_keys_once_before_writing(spark, messy_dir, warehouse):
    with spark_jobs(spark) as job_ids:
        lines_daily_run(spark, messy_dir, warehouse.location)
    assert len(job_ids) < 23


def test_saved_documents_load_ingests_raw_json_files(
    spark, tables, warehouse, tmp_path
):
    documents = {
        "2022-12-20_9.json": json.dumps(
            {"A": make_line_entry("ninth"), "B": make_line_entry(LineDirection=None)}
        ),
        "2022-12-20_10.json": json.dumps({"A": make_line_entry("tenth")}, indent=2),
        "2022-12-21_1.json": "{} trailing",
        "lines.json": json.dumps(
            {"C": make_line_entry("undated ☃")}, ensure_ascii=False
        ),
    }
    (input_dir := tmp_path / "documents").mkdir()
    for name, text in documents.items():
        (input_dir / name).write_text(text, encoding="utf-8")
    data_dir = tables.put(transit_lines=[line("A"), line("Z", load_timestamp=None)])
    start = utc_now()

    loaded_df = saved_documents_load(
        spark, data_dir, str(input_dir), warehouse.location
    )
    assert collect_sorted(loaded_df, "line_name", "loaded_now") == [
        ("Stored", False),
        ("tenth", True),
        ("undated ☃", True),
    ]
    assert all(
        start <= timestamp <= utc_now()
        for (timestamp,) in collect_sorted(
            loaded_df.filter("loaded_now"), "load_timestamp"
        )
    )
    reloaded_df = saved_documents_load(
        spark, data_dir, str(input_dir / "2022-12-20_10.json"), warehouse.location
    )
    assert collect_sorted(reloaded_df.filter("loaded_now"), "pk_line_id") == [("A",)]
    quarantine_df = warehouse.table(RESPONSE_QUARANTINE).read()
    rejected = [
        (Path(url).name, reason)
        for url, reason in collect_sorted(quarantine_df, "url", "reason")
    ]
    assert rejected == [
        ("2022-12-20_9.json", "missing_direction"),
        ("2022-12-21_1.json", "bad_body"),
    ]


@pytest.mark.parametrize("pattern", ["", "/*.json"])
def test_small_files_are_batched_into_few_tasks(
    spark, tables, warehouse, tmp_path, pattern
):
    tracker = spark.sparkContext.statusTracker()
    parallelism = spark.sparkContext.defaultParallelism
    (input_dir := tmp_path / "documents").mkdir()
    for n in range(300 * parallelism):
        (input_dir / f"2022-12-20_{n}.json").write_text(
            json.dumps({f"L{n}": make_line_entry()})
        )
    with spark_jobs(spark) as job_ids:
        loaded_df = saved_documents_load(
            spark, tables.dir, f"{input_dir}{pattern}", warehouse.location
        )
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= max(2 * parallelism, 8)
    assert loaded_df.filter("loaded_now").count() == 300 * parallelism


def test_distributed_file_listing_and_read_match_binary_file_reader(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wayline.sources.small_files._NAMES_PER_BATCH", 2)
    monkeypatch.setattr("wayline.sources.small_files._BYTES_PER_BATCH", 10)
    input_dir = tmp_path / "saved 100%"
    visible_files = ["a.json", "b c%20.json", "x/d.json", "x/y/e", "_day=1/f.json"]
    for name in [
        *visible_files,
        "_SUCCESS",
        ".draft",
        "_temporary/g.json",
        "h.json._COPYING_",
    ]:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(name)
    (input_dir / "empty.json").touch()
    expected_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(input_dir))
    )
    with whole_files(spark, str(input_dir)) as files_df:
        assert "binaryFile" not in get_executed_plan(
            files_df
        ) and files_df.count() == len(visible_files)
        assert collect_sorted(files_df) == collect_sorted(
            expected_df.selectExpr("path", "unix_seconds(modificationTime)", "content")
        )


def test_replay_records_every_repair_outcome_and_does_not_overwrite_newer_data(
    spark, tables, warehouse
):
    invalid_entry = make_line_entry(LineDirection="x")
    responses = [
        response(
            1, dict.fromkeys("ABC", invalid_entry) | {"D": make_line_entry("fine")}
        ),
        response(2, "<html>"),
    ]
    responses.append(response(3, {"B": make_line_entry("later")}, 21))
    repairs_by_outcome = {
        "superseded": (1, "A", make_line_entry("first try")),
        "merged": (1, "A", make_line_entry("repaired")),
        "delivered_later": (1, "B", make_line_entry("too late")),
        "missing_owner": (1, "C", {}),
        "not_quarantined": (1, "D", make_line_entry("needless")),
        "bad_body": (2, "E", '{}, "F": {}'),
        "unknown_response": (9, "A", make_line_entry()),
    }
    repair_rows = [
        repair(repair_id, *args)
        for repair_id, args in enumerate(repairs_by_outcome.values())
    ]
    data_dir = tables.put(line_responses=responses, line_repairs=repair_rows)
    lines_extract_and_load(spark, data_dir, warehouse.location)
    for _ in range(2):
        lines_quarantine_replay(spark, data_dir, warehouse.location)
        load_ts = at("2022-12-26")
        replay_ts = at("2022-12-27")
        assert names(warehouse) == [
            ("A", "repaired", replay_ts),
            ("B", "later", load_ts),
            ("D", "fine", load_ts),
        ]
        assert collect_sorted(
            warehouse.table(REPAIR_OUTCOMES).read(), "repair_id", "outcome"
        ) == [*enumerate(repairs_by_outcome)]
    assert warehouse.table(RESPONSE_QUARANTINE).read().count() == 4


def test_staged_files_load_is_idempotent_and_preserves_quality_split_quarantine(
    spark, tables, warehouse
):
    staged_rows = [
        line("A", ds=DAY_20, line_direction=None),
        line("B", ds=DAY_20, transport_type="bus"),
    ]
    data_dir = tables.put(line_staging=staged_rows)
    staging_quality_split(spark, data_dir, warehouse.location)
    for _ in range(2):
        assert collect_sorted(
            staged_files_load(spark, data_dir, warehouse.location), "pk_line_id"
        ) == [("B",)]
    assert [
        warehouse.table(spec).read().count()
        for spec in (STAGING_QUARANTINE, UNLOADABLE_LINES)
    ] == [2, 1]


def test_deduplication_preserves_data_loaded_into_warehouse(spark, tables, warehouse):
    data_dir = tables.put(
        line_responses=THREE_DAY_RESPONSES, transit_lines=[line("B"), line("Z")] * 2
    )
    loaded_rows = set(
        collect_sorted(lines_daily_run(spark, data_dir, warehouse.location))
    )
    lines_latest_per_key(spark, data_dir, warehouse.location)
    assert (
        collect_sorted(warehouse.table(LINES).read()) == sorted(loaded_rows)
        and len(loaded_rows) == 3
    )


def test_step_is_retried_three_times_unless_input_is_invalid():
    attempts = []

    def failing_step(error: Exception) -> None:
        attempts.append(error)
        raise error

    with pytest.raises(StepFailed):
        Retries(delay=0).attempt(failing_step, OSError())
    with pytest.raises(RefusedInput):
        Retries(delay=0).attempt(failing_step, RefusedInput())
    assert list(map(type, attempts)) == [OSError] * 4 + [RefusedInput]


def test_rerun_overwrites_quarantine_only_for_reprocessed_dates(
    spark, tables, warehouse
):
    invalid_responses = [
        response(1, "<html>"),
        response(2, {"A": {"Odd": [1]}, "B": make_line_entry()}, 21),
        response(3, {"C": "x"}, 21),
    ]
    lines_quarantine(
        spark, tables.put(line_responses=invalid_responses), warehouse.location
    )
    retained_rows = [("missing_owner", '{"Odd":[1]}'), ("not_object", "x")]
    assert collect_sorted(
        warehouse.table(RESPONSE_QUARANTINE).read(), "reason", "raw_text"
    ) == [("bad_body", "<html>"), *retained_rows]
    lines_quarantine(
        spark,
        tables.put(line_responses=[response(1, {"A": make_line_entry()})]),
        warehouse.location,
    )
    assert (
        collect_sorted(
            warehouse.table(RESPONSE_QUARANTINE).read(), "reason", "raw_text"
        )
        == retained_rows
    )


def test_landing_round_trip_preserves_responses_and_quarantines_corrupt_records(
    spark, warehouse, tmp_path
):
    bodies = [None, "", 'two\r\nlines "quoted" \\ \u2028 \x00 ☃ 🚌']
    rows = [
        response(n, body, fetched_at=at("2018-11-04 00:30:00.000001"))
        for n, body in enumerate(bodies)
    ]
    landing_dir = tmp_path / "landing"
    write_to_landing(
        to_records(create_df(spark, RESPONSES, rows + rows[:1])), str(landing_dir)
    )
    (landing_dir / "ds=2022-12-20" / "cut.txt").write_text(
        '{broken\n{"response_id": "x"}\n'
    )

    ingested_df = ingest_landing(warehouse, str(landing_dir))
    assert "from_json" not in get_executed_plan(ingested_df) and not any(
        ".txt" in file for file in ingested_df.inputFiles()
    )
    actual = records(ingested_df.orderBy("response_id"))
    assert actual == [row | {"copies": copies} for row, copies in zip(rows, (2, 1, 1))]
    corrupt_rows = records(warehouse.table(CORRUPT_RECORDS).read())
    assert [Path(row["file_name"]).name for row in corrupt_rows] == ["cut.txt"] * 2


def test_daily_run_loads_from_landing_zone_into_new_warehouse(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    write_to_landing(
        to_records(create_df(spark, RESPONSES, THREE_DAY_RESPONSES)), landing_dir
    )
    loaded_df = lines_daily_run(
        spark, warehouse.location, warehouse.location, DAY_21, landing_dir, "mirror"
    )
    assert collect_sorted(loaded_df, "line_name", "source_system") == [
        ("new", "mirror"),
        ("second", "mirror"),
    ]


def test_table_reconciles_with_source_after_backfill(spark, messy_dir, warehouse):
    lines_backfill(spark, messy_dir, warehouse.location)
    owner_stats = records(
        lines_source_reconciliation(spark, messy_dir, warehouse.location)
    )
    assert sum(row["in_sync"] for row in owner_stats) > 100
    assert not any(row["missing"] or row["outdated"] for row in owner_stats)


def test_quality_split_writes_valid_and_quarantined_rows_unless_strict(
    spark, tables, warehouse
):
    staged_rows = [line("A", ds=DAY_20), line("B", ds=DAY_20, transport_type="bus")]
    data_dir = tables.put(line_staging=staged_rows)
    with pytest.raises(RefusedInput, match="bad_transport_type"):
        staging_quality_split(spark, data_dir, warehouse.location, strict=True)
    assert not Path(warehouse.location).exists()
    staging_quality_split(spark, data_dir, warehouse.location)
    assert collect_sorted(warehouse.table(STAGED_LINES).read(), "pk_line_id") == [
        ("A",)
    ]
    assert collect_sorted(
        warehouse.table(STAGING_QUARANTINE).read(), "pk_line_id", "verdict"
    ) == [("B", "bad_transport_type")]


def test_upsert_is_idempotent(spark, messy_dir, warehouse):
    first_result = collect_sorted(
        lines_merge_upsert(spark, messy_dir, warehouse.location)
    )
    assert (
        collect_sorted(lines_merge_upsert(spark, messy_dir, warehouse.location))
        == first_result
    )


def test_deduplication_is_idempotent(spark, messy_dir, warehouse):
    assert (
        lines_latest_per_key(spark, messy_dir, warehouse.location)
        .filter("rows_removed > 0")
        .count()
        > 0
    )
    assert (
        lines_latest_per_key(spark, warehouse.location, warehouse.location)
        .filter("rows_removed > 0")
        .isEmpty()
    )


def test_missing_input_directory_raises_file_not_found(spark, tables, tmp_path):
    with pytest.raises(FileNotFoundError):
        lines_by_public_number(spark, str(tmp_path / "mistyped"))
    with pytest.raises(FileNotFoundError):
        lines_daily_run(spark, tables.dir, landing_dir=str(tmp_path / "mistyped"))
    with pytest.raises(FileNotFoundError):
        stream_landing(spark, str(tmp_path / "mistyped"))


def test_lookup_reads_warehouse_files_without_copying(spark, messy_dir, warehouse):
    stored_df = lines_by_public_number(spark, messy_dir, warehouse.location)
    assert sorted(
        lines_by_public_number(spark, warehouse.location).inputFiles()
    ) == sorted(stored_df.inputFiles())


def test_lookup_by_public_number_prunes_date_partitions(spark, messy_dir):
    result_df = lines_by_public_number(
        spark, messy_dir, first=date(2022, 12, 12), last=date(2022, 12, 13)
    )
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "load_date=2022-12-12",
        "load_date=2022-12-13",
    }
