"""Booking and revenue reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from wayline.functions.dates import start_of_month
from wayline.functions.expressions import any_null, or_zero
from wayline.model.rides import BOOKING_FEED, BOOKINGS, STEPS, TRIPS, USERS
from wayline.operators.admission import admit_in_order
from wayline.operators.copies import split_by_candidate_keys
from wayline.operators.cube import cube_with_distinct
from wayline.operators.ranking import top_per_group
from wayline.operators.skew import find_hot_keys_by_column, skew_aware_join
from wayline.session import has_small_input, session_settings
from wayline.sources.rides import (
    ROUTE,
    key_by_trip,
    key_by_user,
    is_live,
    read_live_trips,
    once,
    sum_booked_seats_per_step,
    read_keyed_steps,
)
from wayline.sources.tables import read_table
from wayline.storage.scratch import materialize


def _booking_aggregates() -> list[Column]:
    return [
        count("*").alias("bookings"),
        F.sum("number_of_seats").alias("seats"),
        F.sum("total_price").alias("paid"),
    ]


def _deduplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Deduplicate bookings. For large tables, find duplicate ids first to avoid shuffling the other rows."""
    if has_small_input(bookings):
        return once(bookings)
    duplicate_ids = bookings.groupBy("pk_booking_id").count().filter("count > 1")
    # Ids compress so well that AQE-coalesced partitions would be too large to aggregate in memory.
    with session_settings(
        bookings.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        duplicate_ids = materialize(duplicate_ids, "repeated-bookings")
    possible_duplicates, unique_bookings = split_by_candidate_keys(
        bookings, duplicate_ids, "pk_booking_id"
    )
    return unique_bookings.unionByName(once(possible_duplicates))


def booking_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per booking whose step, trip and passenger all exist."""
    bookings = read_table(spark, data_dir, BOOKINGS)
    trip_columns = [
        "fk_driver_id",
        "departure_country",
        "arrival_country",
        "departure_date",
    ]
    trips = key_by_trip(
        read_table(spark, data_dir, TRIPS),
        *trip_columns,
        (~is_live()).alias("trip_deleted"),
    )
    users = read_table(spark, data_dir, USERS)
    passengers = key_by_user(
        users, "fk_passenger_id", col("last_name").alias("passenger_last_name")
    )
    hot_keys = find_hot_keys_by_column(
        bookings, ["fk_step_id", "fk_passenger_id", "fk_trip_id"]
    )
    # Join the narrowest table first so the string columns go through as few shuffles as possible.
    facts = skew_aware_join(
        _deduplicate_bookings(bookings),
        read_keyed_steps(spark, data_dir),
        ["fk_step_id"],
        keys_from=hot_keys["fk_step_id"],
    )
    # Compare the trip ids now so the remaining two shuffles carry a boolean instead of an id.
    facts = facts.withColumn(
        "step_in_trip", col("step_trip_id") == col("fk_trip_id")
    ).drop("step_trip_id")
    facts = skew_aware_join(
        facts, passengers, ["fk_passenger_id"], keys_from=hot_keys["fk_passenger_id"]
    )
    facts = skew_aware_join(
        facts, trips, ["fk_trip_id"], keys_from=hot_keys["fk_trip_id"]
    )
    return facts.select(
        "pk_booking_id",
        "fk_trip_id",
        "fk_step_id",
        "fk_passenger_id",
        *trip_columns,
        "passenger_last_name",
        "step_price",
        "number_of_seats",
        "total_price",
        "step_in_trip",
        "trip_deleted",
    )


def passenger_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate step-level bookings into one journey per passenger and trip."""
    bookings = read_table(spark, data_dir, BOOKINGS)
    steps = read_table(spark, data_dir, STEPS)
    step_keys = steps.select(col("pk_step_id").alias("fk_step_id"), "fk_trip_id")
    per_step = (
        skew_aware_join(
            once(bookings),
            step_keys,
            ["fk_step_id", "fk_trip_id"],
            "left_semi",
            keys_from=bookings,
        )
        .groupBy("fk_passenger_id", "fk_trip_id", "fk_step_id")
        .agg(*_booking_aggregates())
    )
    journeys = per_step.groupBy("fk_passenger_id", "fk_trip_id").agg(
        F.sum("bookings").alias("num_bookings"),
        count("*").alias("steps_booked"),
        F.max("seats").alias("party_size"),
        F.sum("paid").alias("amount_paid"),
    )
    step_counts = steps.groupBy("fk_trip_id").agg(count("*").alias("trip_step_count"))
    return skew_aware_join(
        journeys, step_counts, ["fk_trip_id"], keys_from=bookings
    ).select(
        "fk_trip_id",
        "fk_passenger_id",
        "num_bookings",
        "steps_booked",
        "trip_step_count",
        (col("steps_booked") == col("trip_step_count")).alias("whole_way"),
        "party_size",
        "amount_paid",
    )


def country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate supply, price and booking metrics for live trips by departure country."""
    per_trip = (
        once(read_table(spark, data_dir, BOOKINGS))
        .groupBy(col("fk_trip_id").alias("pk_trip_id"))
        .agg(count("*").alias("bookings"), F.sum("total_price").alias("revenue"))
    )
    return (
        read_live_trips(spark, data_dir)
        .join(per_trip, "pk_trip_id", "left")
        .groupBy("departure_country")
        .agg(
            count("*").alias("num_trips"),
            count_distinct("fk_driver_id").alias("num_drivers"),
            count_if(col("arrival_country") != col("departure_country")).alias(
                "cross_border_trips"
            ),
            F.sum("number_of_seats").alias("seats_offered"),
            avg("price_per_seat").alias("avg_price"),
            count("bookings").alias("booked_trips"),
            F.sum(or_zero("bookings")).alias("num_bookings"),
            F.sum(or_zero("revenue")).alias("revenue"),
        )
    )


def top_routes_per_country(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each departure country's top `k` routes by live trip count, with average price and rider count."""
    rider_counts = (
        read_table(spark, data_dir, BOOKINGS)
        .groupBy(col("fk_trip_id").alias("pk_trip_id"))
        .agg(count_distinct("fk_passenger_id").alias("riders"))
    )
    routes = (
        read_live_trips(spark, data_dir)
        .join(rider_counts, "pk_trip_id", "left")
        .groupBy(*ROUTE)
        .agg(
            count("*").alias("num_trips"),
            avg("price_per_seat").alias("avg_price"),
            F.sum(or_zero("riders")).alias("num_riders"),
        )
    )
    country, *other_route_columns = ROUTE
    ranked = top_per_group(
        routes, [country], [desc("num_trips"), *other_route_columns], k, "route_rank"
    )
    return ranked.select(
        country,
        "route_rank",
        *other_route_columns,
        "num_trips",
        "avg_price",
        "num_riders",
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings on live trips by departure country, arrival country and month, with all subtotals."""
    bookings = read_table(spark, data_dir, BOOKINGS)
    month = start_of_month("departure_date").alias("departure_month")
    trips = key_by_trip(
        read_live_trips(spark, data_dir), "departure_country", "arrival_country", month
    )
    dimensions = trips.columns[1:]
    per_passenger = (
        skew_aware_join(once(bookings), trips, ["fk_trip_id"], keys_from=bookings)
        .groupBy(*dimensions, "fk_passenger_id")
        .agg(*_booking_aggregates())
    )
    cube = cube_with_distinct(per_passenger, dimensions, "fk_passenger_id")
    return cube.toDF(
        *dimensions, "num_bookings", "seats_booked", "revenue", "num_passengers"
    )


def booking_seat_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new bookings in arrival order, admitting each only if its step has capacity for all its seats."""
    bookings = read_table(spark, data_dir, BOOKINGS)
    feed = read_table(spark, data_dir, BOOKING_FEED).filter(~any_null(BOOKINGS.columns))
    requests = (
        top_per_group(feed, ["pk_booking_id"], ["feed_id"], 1, "_rank")
        .join(bookings.select("pk_booking_id").distinct(), "pk_booking_id", "left_anti")
        .filter(col("number_of_seats") > 0)
        .select(
            "pk_booking_id",
            "fk_step_id",
            "number_of_seats",
            struct("received_at", "feed_id").alias("turn"),
        )
    )
    steps = read_table(spark, data_dir, STEPS).select("pk_step_id", "fk_trip_id")
    trip_capacity = key_by_trip(
        read_live_trips(spark, data_dir), col("number_of_seats").alias("offered")
    )
    offered_seats = col("offered")
    booked_seats = coalesce("load", lit(0))
    available_seats = when(
        offered_seats > booked_seats, offered_seats - booked_seats
    ).otherwise(0)
    step_availability = (
        skew_aware_join(steps, trip_capacity, ["fk_trip_id"])
        .join(sum_booked_seats_per_step(bookings), "pk_step_id", "left")
        .select(col("pk_step_id").alias("fk_step_id"), available_seats.alias("free"))
    )
    queued_requests = skew_aware_join(
        requests, step_availability, ["fk_step_id"], keys_from=feed
    ).withColumnsRenamed(
        {
            "pk_booking_id": "request",
            "fk_step_id": "queue",
            "number_of_seats": "size",
            "free": "capacity",
        }
    )
    return admit_in_order(queued_requests).toDF(
        "pk_booking_id", "fk_step_id", "number_of_seats", "admitted", "seats_left"
    )


def route_seat_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undersupplied routes, where new bookings are rejected for lack of seats."""
    seats = col("number_of_seats")
    per_trip = (
        booking_seat_admission(spark, data_dir)
        .groupBy("fk_step_id")
        .agg(
            F.sum(seats).alias("requested"),
            F.sum(when(~col("admitted"), seats)).alias("refused"),
        )
        .join(read_keyed_steps(spark, data_dir), "fk_step_id")
        .groupBy(col("step_trip_id").alias("pk_trip_id"))
        .agg(F.sum("requested").alias("requested"), F.sum("refused").alias("refused"))
    )
    return (
        per_trip.join(read_table(spark, data_dir, TRIPS), "pk_trip_id")
        .groupBy(*ROUTE)
        .agg(
            F.sum("requested").alias("seats_requested"),
            F.sum("refused").alias("seats_refused"),
            count("refused").alias("trips_short"),
        )
        .filter(col("trips_short") > 0)
    )
