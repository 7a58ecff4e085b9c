"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.support import (
    create_arrow_table,
    at,
    booking,
    delivered,
    make_line_entry,
    create_df,
    response,
    trip,
    collect_sorted,
)
from wayline.model.lines import RESPONSE_QUARANTINE, RESPONSES
from wayline.model.rides import BOOKING_FEED, TRIP_FEED, TRIPS
from wayline.sources.landing import CORRUPT_RECORDS, write_to_landing, to_records
from wayline.sources.tables import read_table
from wayline.storage.table import StoredTable
from wayline.streaming.bookings import (
    COUNTED_BOOKINGS,
    TRIP_EVENTS,
    BookingRevenue,
    CancellationAlerts,
)
from wayline.streaming.changelog import Changelog
from wayline.streaming.lines import (
    LinesUpsert,
    RejectedRecordsQuarantine,
    ResponseHealth,
    stream_lines_upsert,
)
from wayline.streaming.trips import DriverSessions, TripPublications, TripState

JOBS = [
    LinesUpsert,
    ResponseHealth,
    TripPublications,
    TripState,
    DriverSessions,
    BookingRevenue,
    CancellationAlerts,
]


def write_input_batch(input_dir: Path, spec, rows: list[dict]) -> None:
    table_dir = input_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(spec, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def inject_post_commit_failures(monkeypatch) -> None:
    """Make the next commit to each table succeed and then raise, failing the stream."""
    original_commit = StoredTable._commit
    failed_tables = set()

    def commit_then_fail(table, *args):
        original_commit(table, *args)
        if table.spec.name not in failed_tables:
            failed_tables.add(table.spec.name)
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(StoredTable, "_commit", commit_then_fail)


def corrupt_partition(warehouse, spec, partition_date: str) -> None:
    """Corrupt the files of a date partition so that any batch that reads them fails."""
    files = list(
        Path(warehouse.location, spec.name).glob(f"data/*/*={partition_date}/*.parquet")
    )
    assert files
    for file in files:
        file.write_text("made unreadable by the test")


def test_response_batch_reads_only_matching_quarantine_partitions(
    spark, warehouse, tmp_path
):
    write_input_batch(
        tmp_path, RESPONSES, [response(1, "cut", 20), response(2, "cut", 21)]
    )
    RejectedRecordsQuarantine(warehouse).follow(str(tmp_path))
    corrupt_partition(warehouse, RESPONSE_QUARANTINE, "2022-12-20")
    write_input_batch(
        tmp_path, RESPONSES, [response(2, "cut", 21), response(3, "cut", 21)]
    )
    RejectedRecordsQuarantine(warehouse).follow(str(tmp_path))
    assert collect_sorted(
        warehouse.table(RESPONSE_QUARANTINE).read(["2022-12-21"]), "response_id"
    ) == [(2,), (3,)]


def test_correction_reads_only_partitions_containing_its_booking(
    spark, warehouse, tmp_path
):
    job = BookingRevenue(warehouse, create_df(spark, TRIPS, [trip(1)]))
    write_input_batch(
        tmp_path,
        BOOKING_FEED,
        [delivered(day, booking(day, 1, 1, 1), f"2023-01-0{day}") for day in (1, 2)],
    )
    job.follow(str(tmp_path))
    corrupt_partition(warehouse, COUNTED_BOOKINGS, "2023-01-01")
    corrected = booking(2, 1, 1, 1, seats=3, total=30)
    new = booking(4, 1, 1, 1)
    write_input_batch(
        tmp_path,
        BOOKING_FEED,
        [delivered(3, corrected, "2023-01-05"), delivered(4, new, "2023-01-01")],
    )
    assert collect_sorted(
        job.follow(str(tmp_path)), "num_bookings", "seats_booked", "revenue"
    ) == [(3, 5, 50)]


def test_cancellation_is_stored_once_and_joins_only_nearby_partitions(
    spark, warehouse, tmp_path
):
    job = CancellationAlerts(warehouse)
    cancelled_trip = trip(1, deleted_at_date=at("2023-01-09"))
    write_input_batch(
        tmp_path,
        BOOKING_FEED,
        [delivered(day, booking(day, 1, 1, 1), f"2023-01-0{day}") for day in (1, 7)],
    )
    write_input_batch(tmp_path, TRIP_FEED, [])
    job.follow(str(tmp_path))
    corrupt_partition(warehouse, TRIP_EVENTS, "2023-01-01")
    write_input_batch(
        tmp_path, TRIP_FEED, [delivered(20, cancelled_trip, "2023-01-09")]
    )
    assert collect_sorted(
        job.follow(str(tmp_path)), "booking_feed_id", "trip_feed_id"
    ) == [(7, 20)]
    assert warehouse.table(TRIP_EVENTS).read(["2023-01-09"]).count() == 1


def test_backlog_is_processed_in_size_limited_batches(spark, warehouse, tmp_path):
    for trip_id in range(3):
        write_input_batch(tmp_path, TRIPS, [trip(trip_id)])
    job = TripPublications(warehouse)
    assert collect_sorted(
        job.follow(str(tmp_path), max_batch_bytes=1), "num_publications"
    ) == [(3,)]
    assert len(list(Path(warehouse.checkpoint(job.name), "commits").glob("[0-9]"))) == 3


def test_landing_zone_stream_does_not_overwrite_newer_entries(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    assert stream_lines_upsert(
        spark, warehouse.location, warehouse.location, str(landing_dir)
    ).isEmpty()
    for response_id, (name, day) in enumerate([("newer", 21), ("older", 20)]):
        write_to_landing(
            to_records(
                create_df(
                    spark,
                    RESPONSES,
                    [response(response_id, {"A": make_line_entry(name)}, day)],
                )
            ),
            str(landing_dir),
        )
        # Add a synthetic corrupt record.
        (landing_dir / f"ds=2022-12-{day}" / "cut.txt").write_text("{broken\n")
        loaded_df = stream_lines_upsert(
            spark, warehouse.location, warehouse.location, str(landing_dir)
        )
        assert collect_sorted(loaded_df, "line_name") == [("newer",)]
    assert warehouse.table(CORRUPT_RECORDS).read().count() == 2


def test_changelog_compaction_keeps_latest_row_per_key(spark, warehouse):
    changelog = Changelog(warehouse, RESPONSES, compact_after=2)
    for batch_id in range(4):
        changelog.apply(
            create_df(
                spark,
                RESPONSES,
                [response(9, str(batch_id)), response(batch_id, "own")],
            ),
            batch_id,
        )
    assert collect_sorted(changelog.read(), "response_id", "body") == [
        *((n, "own") for n in range(4)),
        (9, "3"),
    ]
    assert len({Path(file).parent for file in changelog.read().inputFiles()}) == 2
