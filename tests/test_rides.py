"""Test ride-share job behaviour not covered by the reference SQL: parameters, reruns and written output."""

from __future__ import annotations

import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import at, booking, delivered, step, trip, collect_sorted, user
from wayline.errors import RefusedInput
from wayline.model.rides import (
    BOOKING_FEED,
    BOOKINGS,
    TRIP_FEED,
    TRIPS,
    USER_FEED,
    build_quarantine_spec,
)
from wayline.operators.rules import Rule
from wayline.plans.quality.consistency import booking_price_mismatch
from wayline.plans.quality.report import RULE_FAILURES, model_rule_report
from wayline.plans.rides import publications
from wayline.plans.rides.bookings import country_metrics
from wayline.plans.rides.feeds import (
    bookings_validated_append,
    trips_upsert,
    users_upsert,
)
from wayline.plans.rides.publish import ride_model_publish
from wayline.session import session_settings


def test_month_windows_have_inclusive_midnight_bounds(spark, tables):
    times = [
        "01-31 23:59:59.999999",
        "02-01",
        "02-28 23:59",
        "02-29",
        "03-01",
        "03-31",
        "03-31 00:00:00.000001",
    ]
    trips = [
        trip(n, created_at_date=at(f"2024-{time}")) for n, time in enumerate(times)
    ]
    data_dir = tables.put(
        trips=[
            *trips,
            trip(9, created_at_date=at("2024-02-29"), deleted_at_date=at("2025-01-01")),
        ]
    )
    assert collect_sorted(
        publications.trips_rolling_month(spark, data_dir, date(2024, 3, 31))
    ) == [(3, 4)]
    assert collect_sorted(
        publications.trips_calendar_month(spark, data_dir, date(2024, 3, 31))
    ) == [(4, 5, 3)]


def test_top_country_breaks_ties_by_code_point_order(spark, tables):
    data_dir = tables.put(
        trips=[
            trip(n, departure_country=name)
            for n, name in enumerate(["a", "Z", "Ä", "Ä"])
        ]
    )
    assert collect_sorted(
        publications.top_country_calendar_month(spark, data_dir, k=2)
    ) == [("Z", 1), ("Ä", 2)]


def test_top_country_prunes_columns_pushes_down_date_filter_and_avoids_full_sort(
    spark, messy_dir, capsys
):
    publications.top_country_rolling_month(spark, messy_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "TakeOrderedAndProject" in plan
        and "GreaterThanOrEqual(created_at_date,2022-11-30T00:00)" in plan
    )
    assert (
        "struct<departure_country:string,created_at_date:timestamp_ntz,deleted_at_date:timestamp_ntz>"
        in plan
    )


def test_trips_upsert_moves_rescheduled_trip_to_new_partition_and_is_idempotent(
    spark, tables, warehouse
):
    updated_at = at("2023-01-01")
    feed = [
        trip(1, departure_date=date(2023, 1, 9), last_updated_at_date=updated_at),
        trip(2, price_per_seat=99),
        trip(3, price_per_seat=None, last_updated_at_date=updated_at),
    ]
    existing_trips = [trip(1), trip(2, departure_date=date(2022, 12, 11))]
    data_dir = tables.put(
        trips=existing_trips,
        trip_feed=[delivered(n, row) for n, row in enumerate(feed)],
    )
    ride_model_publish(spark, data_dir, warehouse.location)
    for _ in range(2):
        merged_df = trips_upsert(spark, data_dir, warehouse.location)
        assert collect_sorted(merged_df, "pk_trip_id", "price_per_seat") == [
            (1, 10),
            (2, 10),
        ]
        assert sorted(warehouse.table(TRIPS).writes_by_day) == [
            "2022-12-11",
            "2023-01-09",
        ]
        assert warehouse.table(TRIPS).version == 1
        assert collect_sorted(
            warehouse.table(build_quarantine_spec(TRIP_FEED)).read(), "reason"
        ) == [("missing_price_per_seat",)]


def test_trips_upsert_does_not_broadcast_keys_of_oversized_feed(
    spark, tables, no_room_for_broadcasts
):
    rng = random.Random(1)
    updated_at = at("2023-01-01")
    # Random bytes are incompressible, so the feed stays above the broadcast threshold.
    feed = [
        trip(
            n,
            additional_information=rng.randbytes(50_000).hex(),
            last_updated_at_date=updated_at,
        )
        for n in (2, 3)
    ]
    data_dir = tables.put(
        trips=[trip(1), trip(2)],
        trip_feed=[delivered(n, row) for n, row in enumerate(feed)],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        merged_rows = collect_sorted(
            trips_upsert(spark, data_dir), "pk_trip_id", "last_updated_at_date"
        )
    assert merged_rows == [(1, at("2022-12-01")), (2, updated_at), (3, updated_at)]


def test_users_upsert_applies_defaults_before_validation(spark, tables, warehouse):
    feed = [
        user(1, phone_confirmed=None, music_preference_level=None),
        user(2, vaccinal_pass_preference_level=3),
    ]
    data_dir = tables.put(user_feed=[delivered(n, row) for n, row in enumerate(feed)])
    users = users_upsert(spark, data_dir, warehouse.location)
    assert collect_sorted(
        users, "pk_user_id", "phone_confirmed", "music_preference_level"
    ) == [(1, False, 2)]
    quarantined_df = warehouse.table(build_quarantine_spec(USER_FEED)).read()
    assert collect_sorted(quarantined_df, "reason") == [
        ("invalid_vaccinal_pass_preference_level",)
    ]


def test_booking_append_and_quarantine_are_idempotent(spark, tables, warehouse):
    feed = [
        delivered(1, booking(2, 1, 1, 1)),
        delivered(2, booking(3, 1, 1, 1, total=11)),
    ]
    tables.put(ride_users=[user(1)], trips=[trip(1)], trip_steps=[step(1, 1)])
    data_dir = tables.put(bookings=[booking(1, 1, 1, 1)], booking_feed=feed)
    for expected_outcome in "appended", "already_stored":
        outcomes = bookings_validated_append(spark, data_dir, warehouse.location)
        assert collect_sorted(outcomes) == [
            (1, 2, expected_outcome),
            (2, 3, "wrong_total"),
        ]
        assert collect_sorted(warehouse.table(BOOKINGS).read(), "pk_booking_id") == [
            (1,),
            (2,),
        ]
        assert collect_sorted(
            warehouse.table(build_quarantine_spec(BOOKING_FEED)).read(), "reason"
        ) == [("wrong_total",)]


def test_booking_validation_runs_without_broadcast(
    spark, tables, no_room_for_broadcasts
):
    feed = [
        delivered(1, booking(1, 1, 1, 1)),
        delivered(2, booking(2, 1, 1, 1)),
        delivered(3, booking(3, 9, 1, 1)),
    ]
    tables.put(ride_users=[user(1)], trips=[trip(1)], trip_steps=[step(1, 1)])
    outcomes = bookings_validated_append(
        spark, tables.put(bookings=[booking(1, 1, 1, 1)], booking_feed=feed)
    )
    assert collect_sorted(outcomes) == [
        (1, 1, "already_stored"),
        (2, 2, "appended"),
        (3, 3, "unknown_trip"),
    ]


def test_large_bookings_write_is_clustered_by_trip_id_across_tasks(
    spark, warehouse, tmp_path
):
    column_exprs = [
        f"abs(xxhash64(id, '{name}')) AS {name}" for name in BOOKINGS.columns
    ]
    spark.range(10**6).selectExpr(column_exprs).write.parquet(str(tmp_path / "export"))
    table = warehouse.table(BOOKINGS)
    table.overwrite(spark.read.parquet(str(tmp_path / "export")))
    files = sorted(
        pq.read_table(file)["fk_trip_id"].to_pylist()
        for file in Path(table.data_path).rglob("*.parquet")
    )
    trip_ids = [trip_id for file in files for trip_id in file]
    assert max(map(len, files)) < 500_000
    assert len(trip_ids) == 10**6 and trip_ids == sorted(trip_ids)


def test_price_mismatch_reports_null_on_bigint_overflow(spark, tables):
    bookings = [
        booking(1, 1, 1, 1, seats=2),
        booking(2, 1, 1, 1, seats=-1, total=2**62),
    ]
    data_dir = tables.put(trip_steps=[step(1, 1, price=2**62)], bookings=bookings)
    result_df = booking_price_mismatch(spark, data_dir)
    assert collect_sorted(
        result_df, "pk_booking_id", "expected_price", "difference"
    ) == [(1, None, None), (2, -(2**62), None)]


def test_published_tables_match_source_in_reports_and_catalog(
    spark, messy_dir, warehouse
):
    manifest = collect_sorted(
        ride_model_publish(spark, messy_dir, warehouse.location, "published")
    )
    assert (
        collect_sorted(
            ride_model_publish(spark, messy_dir, warehouse.location, "published")
        )
        == manifest
    )
    assert collect_sorted(country_metrics(spark, warehouse.location)) == collect_sorted(
        country_metrics(spark, messy_dir)
    )
    users = spark.read.parquet(f"{messy_dir}/ride_users.parquet")
    assert collect_sorted(spark.table("published.ride_users")) == collect_sorted(
        users.selectExpr("*", "date(created_at_date) AS day")
    )


def test_null_in_required_column_aborts_publish_of_all_tables(spark, tables, warehouse):
    data_dir = tables.put(ride_users=[user(1)], trips=[trip(1, departure_country=None)])
    with pytest.raises(RefusedInput, match="trips.departure_country"):
        ride_model_publish(spark, data_dir, warehouse.location)
    assert not Path(warehouse.location).exists()


def test_rule_report_loads_rules_from_file_and_stores_failing_keys(
    spark, tables, warehouse, tmp_path
):
    rules_path = tmp_path / "rules.json"
    rule_config = {
        "kind": "condition",
        "through": "fk_driver_id",
        "holds": "parent_phone_confirmed",
    }
    rules_path.write_text(
        json.dumps([{"table": "trips", "name": "reachable_driver", **rule_config}])
    )
    data_dir = tables.put(
        ride_users=[user(1), user(2, phone_confirmed=False)],
        trips=[trip(n, n) for n in (1, 2, 3)],
    )
    report = model_rule_report(spark, data_dir, warehouse.location, str(rules_path))
    assert collect_sorted(report) == [("trips", "reachable_driver", 3, 1)]
    assert collect_sorted(warehouse.table(RULE_FAILURES).read(), "row_key") == [(2,)]


@pytest.mark.parametrize("kind", ["condition", "has_parent", "unheard_of"])
def test_incomplete_rule_raises_value_error(kind):
    with pytest.raises(ValueError):
        Rule("trips", "incomplete", kind)
