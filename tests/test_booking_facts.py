"""Tests for the booking fact table: shuffle behavior, deduplication and handling of invalid bookings."""

from __future__ import annotations

import pytest

from tests.support import booking, get_executed_plan, step, trip, collect_sorted, user
from wayline.plans.rides.bookings import booking_facts
from wayline.sources.rides import once


@pytest.fixture
def rides(tables, as_on_a_cluster):
    tables.put(
        ride_users=[user(1)],
        trips=[trip(1), trip(2)],
        trip_steps=[step(1, 1), step(2, 2), step(3, None)],
    )
    return tables


def test_deduplication_shuffles_only_duplicate_bookings(spark, rides, monkeypatch):
    dedup_inputs = []
    monkeypatch.setattr(
        "wayline.plans.rides.bookings.once",
        lambda df: dedup_inputs.append(df) or once(df),
    )
    bookings = [booking(booking_id, 1, 1, 1) for booking_id in [*range(500), 7, 7, 9]]
    assert collect_sorted(
        booking_facts(spark, rides.put(bookings=bookings)), "pk_booking_id"
    ) == [(n,) for n in range(500)]
    assert [collect_sorted(df, "pk_booking_id") for df in dedup_inputs] == [
        [(7,), (7,), (7,), (9,), (9,)]
    ]


def test_step_trip_id_is_pruned_before_downstream_shuffles(spark, rides):
    plan = get_executed_plan(
        booking_facts(spark, rides.put(bookings=[booking(1, 1, 1, 1)]))
    )
    after_step_join, _ = plan.split("Exchange hashpartitioning(fk_passenger_id", 1)
    assert "step_trip_id" not in after_step_join


@pytest.mark.parametrize("bitmap_words", [1, 2**20])
def test_handles_nulls_duplicate_ids_and_orphaned_foreign_keys(
    spark, rides, monkeypatch, bitmap_words
):
    monkeypatch.setattr("wayline.operators.copies._BITMAP_WORDS", bitmap_words)
    valid = [booking(booking_id, 2, 2, 1) for booking_id in range(100, 300)]
    duplicates = [
        booking(booking_id, 1, 1, 1, seats)
        for booking_id in (None, 1)
        for seats in (1, 1, 2)
    ]
    step_mismatches = [booking(2, 1, 2, 1), booking(3, 1, 3, 1, None, None)]
    invalid_foreign_keys = [
        (None, 1, 1),
        (1, None, 1),
        (1, 1, None),
        (9, 1, 1),
        (1, 9, 1),
        (1, 1, 9),
    ]
    orphaned = [
        booking(booking_id, *keys)
        for booking_id, keys in enumerate(invalid_foreign_keys, 10)
    ]
    facts_df = booking_facts(
        spark,
        rides.put(
            bookings=valid + duplicates + step_mismatches + orphaned + orphaned[:2]
        ),
    )
    expected = [
        (None, True),
        (1, True),
        (2, False),
        (3, None),
        *((booking_id, True) for booking_id in range(100, 300)),
    ]
    assert collect_sorted(facts_df, "pk_booking_id", "step_in_trip") == expected


def test_empty_input(spark, rides):
    assert booking_facts(spark, rides.dir).count() == 0
