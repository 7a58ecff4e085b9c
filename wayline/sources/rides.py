"""Base views of the ride-share model, shared by most reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_multiply

from wayline.functions.expressions import all_of
from wayline.model.rides import BOOKINGS, CONFIRMATIONS, STEPS, TRIPS
from wayline.operators.skew import skew_aware_join
from wayline.sources.tables import read_table

DEPARTURE_PLACE = ["departure_country", "departure_display_name"]
ARRIVAL_PLACE = ["arrival_country", "arrival_display_name"]
ROUTE = DEPARTURE_PLACE + ARRIVAL_PLACE


def is_live() -> Column:
    """Return a predicate matching users or trips that are not soft-deleted."""
    return col("deleted_at_date").isNull()


def is_verified() -> Column:
    """Return a predicate matching users who have confirmed their phone, email and identity."""
    return all_of(col(flag) for flag in CONFIRMATIONS)


def read_live_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIPS).filter(is_live())


def once(bookings: DataFrame) -> DataFrame:
    """Deduplicate bookings by ID. Rows with the same booking ID are exact duplicates."""
    return bookings.dropDuplicates(["pk_booking_id"])


def key_by_trip(trips: DataFrame, *columns: str | Column) -> DataFrame:
    """Select trip columns with `fk_trip_id` as the join key for bookings and steps."""
    return trips.select(col("pk_trip_id").alias("fk_trip_id"), *columns)


def key_by_user(users: DataFrame, join_key: str, *columns: str | Column) -> DataFrame:
    """Select user columns with the user ID aliased to `join_key`."""
    return users.select(col("pk_user_id").alias(join_key), *columns)


def read_keyed_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_by_step(read_table(spark, data_dir, STEPS))


def key_by_step(steps: DataFrame) -> DataFrame:
    """Select each step's trip ID and price, with `fk_step_id` as the join key for bookings."""
    return steps.select(
        col("pk_step_id").alias("fk_step_id"),
        col("fk_trip_id").alias("step_trip_id"),
        col("price_per_seat").alias("step_price"),
    )


def expected_price() -> Column:
    """Return the expected price of a booking joined to `read_keyed_steps`, or null on 64-bit overflow."""
    return try_multiply("step_price", "number_of_seats")


def sum_booked_seats_per_step(bookings: DataFrame) -> DataFrame:
    """Sum booked seats per `pk_step_id` as `load`, ignoring bookings with fewer than one seat."""
    valid_bookings = once(bookings.filter(col("number_of_seats") > 0))
    return valid_bookings.groupBy(col("fk_step_id").alias("pk_step_id")).agg(
        F.sum("number_of_seats").alias("load")
    )


def count_trips_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `pk_user_id` and `num_trips` for each user who has published a trip, including soft-deleted trips."""
    trips = read_table(spark, data_dir, TRIPS)
    return trips.groupBy(col("fk_driver_id").alias("pk_user_id")).agg(
        count("*").alias("num_trips")
    )


def count_passenger_driver_rides(
    spark: SparkSession, data_dir: str, *group_cols: Column
) -> DataFrame:
    """Count distinct non-deleted trips as `rides` for each `passenger` and `driver` pair, excluding self-bookings.

    `group_cols` are additional trip columns to group by.
    """
    bookings = read_table(spark, data_dir, BOOKINGS)
    passengers = bookings.select(
        col("fk_passenger_id").alias("passenger"), "fk_trip_id"
    ).distinct()
    drivers = key_by_trip(
        read_live_trips(spark, data_dir),
        col("fk_driver_id").alias("driver"),
        *group_cols,
    )
    return (
        skew_aware_join(
            passengers, drivers, ["fk_trip_id"], keys_from=bookings, shuffle=True
        )
        .filter(col("passenger") != col("driver"))
        .groupBy("passenger", *drivers.columns[1:])
        .agg(count("*").alias("rides"))
    )
