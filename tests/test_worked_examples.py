"""Report tests on small datasets with hand-calculated expected results, independent of any SQL."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    InputTables,
    at,
    booking,
    delivered,
    make_line_entry,
    line,
    response,
    step,
    trip,
    collect_sorted,
    user,
)
from wayline.model.rides import RIDE_MODEL
from wayline.plans.lines.history import line_version_history
from wayline.plans.lines.merge import lines_merge_changes
from wayline.plans.lines.serving import lines_named_table
from wayline.plans.quality.consistency import overbooked_steps
from wayline.plans.quality.keys import orphan_references
from wayline.plans.rides.bookings import booking_facts, country_metrics
from wayline.plans.rides.changes import booking_trip_changes
from wayline.plans.rides.feeds import ride_model_refresh
from wayline.plans.rides.trips import trip_step_summary
from wayline.plans.rides.users import user_roles

GONE = {"deleted_at_date": at("2022-12-05")}
EDITED = {"last_updated_at_date": at("2023-01-01")}


@pytest.fixture(scope="module")
def rides(tmp_path_factory) -> str:
    return InputTables(tmp_path_factory.mktemp("rides") / "data").put(
        ride_users=[user(1), user(2), user(3, **GONE), user(4)],
        trips=[
            trip(10, 1),
            trip(11, 2, **GONE),
            trip(12, 99, price_per_seat=15, arrival_country="South"),
        ],
        trip_steps=[
            step(100, 10, price=4),
            step(101, 10, price=7),
            step(110, 11),
            step(190, 19),
        ],
        bookings=[
            *[booking(1, 10, 100, 2, seats=2, total=8)] * 2,
            booking(2, 11, 100, 3, seats=2, total=9),
            booking(3, 10, 101, 98, seats=3, total=21),
            booking(4, 18, 180, 2),
        ],
        user_feed=[
            delivered(1, user(5)),
            delivered(2, user(1, **EDITED)),
            delivered(3, user(2)),
            delivered(4, user(6, email=None)),
        ],
        trip_feed=[
            delivered(1, trip(10, 1, price_per_seat=12, **EDITED), "2023-01-03"),
            delivered(2, trip(10, 1, price_per_seat=14, **EDITED), "2023-01-05"),
            delivered(3, trip(13, 5), "2023-01-04"),
            delivered(4, trip(14, 6)),
        ],
        booking_feed=[
            delivered(1, booking(5, 10, 100, 5, total=4), "2023-01-02"),
            delivered(2, booking(6, 10, 101, 6, total=7), "2023-01-03"),
            delivered(3, booking(7, 13, 100, 1), "2023-01-03"),
            delivered(4, booking(8, 11, 110, 1), "2023-01-06"),
            delivered(5, booking(1, 10, 100, 2), "2023-01-06"),
        ],
    )


@pytest.fixture(scope="module")
def lines(tmp_path_factory) -> str:
    first_day = date(2022, 12, 17)
    second_day = date(2022, 12, 18)
    names_by_day = {20: "Ring", 21: "Ring", 23: "ring", 24: "Ring"}
    return InputTables(tmp_path_factory.mktemp("lines") / "data").put(
        transit_lines=[
            line("A"),
            line("A", uuid_line="twin", line_direction=2),
            line("B"),
            line("C"),
        ],
        line_staging=[
            line("A", ds=first_day, line_name=None),
            line("B", ds=first_day),
            *(line("C", ds=first_day, uuid_line=line_uuid) for line_uuid in "xy"),
            line("D", ds=first_day),
            line("E", ds=second_day),
        ],
        line_responses=[
            response(day, {"A": make_line_entry(name)}, day)
            for day, name in names_by_day.items()
        ],
    )


def test_booking_facts(spark, rides):
    columns = [
        "pk_booking_id",
        "fk_driver_id",
        "passenger_last_name",
        "step_price",
        "step_in_trip",
        "trip_deleted",
    ]
    expected = [(1, 1, "Tester2", 4, True, False), (2, 2, "Tester3", 4, False, True)]
    assert collect_sorted(booking_facts(spark, rides), *columns) == expected


def test_user_roles(spark, rides):
    expected = [
        (1, 1, 0, "driver"),
        (2, 1, 2, "both"),
        (3, 0, 1, "passenger"),
        (4, 0, 0, "neither"),
    ]
    assert collect_sorted(user_roles(spark, rides)) == expected


def test_orphan_references(spark, rides):
    assert collect_sorted(orphan_references(spark, rides)) == [
        ("booking_passenger", 3, 98),
        ("booking_step", 4, 180),
        ("booking_trip", 4, 18),
        ("step_trip", 190, 19),
        ("trip_driver", 12, 99),
    ]


def test_overbooked_steps(spark, rides):
    assert collect_sorted(overbooked_steps(spark, rides)) == [(100, 10, 2, 4, 3)]


def test_country_metrics(spark, rides):
    assert collect_sorted(country_metrics(spark, rides)) == [
        ("North", 2, 2, 1, 6, 12.5, 1, 2, 29)
    ]


def test_trip_step_summary(spark, rides):
    expected = [
        (10, 2, False, 10, 11, 1),
        (11, 1, True, 10, 10, 0),
        (12, 0, False, 15, None, None),
    ]
    assert collect_sorted(trip_step_summary(spark, rides)) == expected


def test_booking_trip_changes(spark, rides):
    columns = ["pk_booking_id", "booked_price", "current_price", "lead_days", "status"]
    expected = [
        (5, 10, 14, -23, "repriced"),
        (6, 12, 14, -24, "repriced"),
        (8, 10, 10, -27, "already_withdrawn"),
    ]
    assert collect_sorted(booking_trip_changes(spark, rides), *columns) == expected


def test_ride_model_refresh_applies_feeds_idempotently(spark, rides, warehouse):
    def collect_tables() -> list[list[tuple]]:
        return [
            collect_sorted(warehouse.table(spec).read()) for spec in RIDE_MODEL.values()
        ]

    assert [
        outcome
        for *_, outcome in collect_sorted(
            ride_model_refresh(spark, rides, warehouse.location)
        )
    ] == [
        *["appended", "unknown_passenger", "wrong_trip", "appended", "already_stored"],
        *["superseded", "updated", "inserted", "unknown_driver"],
        *["inserted", "updated", "stale", "invalid"],
    ]
    refreshed_tables = collect_tables()
    assert list(map(len, refreshed_tables)) == [5, 4, 4, 6]
    ride_model_refresh(spark, rides, warehouse.location)
    assert collect_tables() == refreshed_tables


def test_lines_merge_changes(spark, lines):
    assert collect_sorted(lines_merge_changes(spark, lines)) == [
        ("A", "update", 2, "line_direction,line_name"),
        ("B", "update", 1, ""),
        ("C", "retain", 1, None),
        ("D", "insert", 0, None),
    ]


def test_line_version_history(spark, lines):
    versions = collect_sorted(
        line_version_history(spark, lines),
        "version_number",
        "valid_from",
        "valid_to",
        "days_seen",
    )
    actual = [
        (version, start.day, end and end.day, days_seen)
        for version, start, end, days_seen in versions
    ]
    assert actual == [(1, 20, 23, 2), (2, 23, 24, 1), (3, 24, None, 1)]


def test_lines_named_table(spark, lines):
    actual = collect_sorted(
        lines_named_table(spark, lines), "stage", "load_date", "num_rows", "num_lines"
    )
    assert [
        (stage, load_date.day, *counts) for stage, load_date, *counts in actual
    ] == [
        ("created", 1, 4, 3),
        *[
            ("loaded", 1, 1, 1),
            ("loaded", 17, 2, 2),
            ("loaded", 18, 1, 1),
            ("loaded", 24, 2, 1),
        ],
        *[("merged", 1, 1, 1), ("merged", 17, 4, 3), ("merged", 18, 1, 1)],
        *[
            ("repaired", 1, 1, 1),
            ("repaired", 17, 2, 2),
            ("repaired", 18, 1, 1),
            ("repaired", 24, 1, 1),
        ],
    ]
