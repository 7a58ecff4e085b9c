"""Consistency checks that list conflicting rows in the ride-share model, with the details needed to fix them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_subtract

from wayline.model.rides import BOOKINGS, STEPS, TRIPS, USERS
from wayline.model.spec import TableSpec
from wayline.operators.skew import skew_aware_join
from wayline.sources.rides import (
    key_by_trip,
    expected_price,
    is_live,
    once,
    read_keyed_steps,
)
from wayline.sources.tables import read_table


def trips_without_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with no steps. Every trip must have at least one."""
    trip_ids_with_steps = (
        read_table(spark, data_dir, STEPS)
        .select(col("fk_trip_id").alias("pk_trip_id"))
        .distinct()
    )
    return (
        read_table(spark, data_dir, TRIPS)
        .join(trip_ids_with_steps, "pk_trip_id", "left_anti")
        .select(
            "pk_trip_id",
            "fk_driver_id",
            "departure_date",
            (~is_live()).alias("is_deleted"),
        )
    )


def booking_step_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings whose step belongs to a different trip than the one booked."""
    bookings = read_table(spark, data_dir, BOOKINGS).select(
        "pk_booking_id", "fk_step_id", col("fk_trip_id").alias("booked_trip_id")
    )
    return (
        skew_aware_join(
            bookings,
            read_keyed_steps(spark, data_dir).drop("step_price"),
            ["fk_step_id"],
        )
        .filter(col("booked_trip_id") != col("step_trip_id"))
        .select(*bookings.columns, "step_trip_id")
        .distinct()
    )


def booking_price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings whose total differs from step price times seats. Amounts that overflow 64 bits are null."""
    bookings = read_table(spark, data_dir, BOOKINGS).drop(
        "fk_trip_id", "fk_passenger_id"
    )
    return (
        skew_aware_join(
            bookings,
            read_keyed_steps(spark, data_dir).drop("step_trip_id"),
            ["fk_step_id"],
        )
        .select(
            "pk_booking_id",
            "fk_step_id",
            "total_price",
            expected_price().alias("expected_price"),
        )
        .filter(~col("total_price").eqNullSafe(col("expected_price")))
        .distinct()
        .withColumn("difference", try_subtract("total_price", "expected_price"))
    )


def overbooked_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return steps with more seats booked than their parent trip offers."""
    steps = read_table(spark, data_dir, STEPS).select("pk_step_id", "fk_trip_id")
    booking_totals = (
        once(read_table(spark, data_dir, BOOKINGS))
        .groupBy(col("fk_step_id").alias("pk_step_id"))
        .agg(
            count("*").alias("num_bookings"),
            F.sum("number_of_seats").alias("seats_booked"),
        )
    )
    trip_capacity = key_by_trip(
        read_table(spark, data_dir, TRIPS),
        col("number_of_seats").alias("seats_offered"),
    )
    return (
        skew_aware_join(
            steps.join(booking_totals, "pk_step_id"),
            trip_capacity,
            ["fk_trip_id"],
            keys_from=steps,
        )
        .filter(col("seats_booked") > col("seats_offered"))
        .select(
            "pk_step_id", "fk_trip_id", "num_bookings", "seats_booked", "seats_offered"
        )
    )


def timestamp_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users and trips updated or deleted before they were created, with one row per invalid timestamp."""

    def find_invalid_timestamps(spec: TableSpec) -> DataFrame:
        id_cols = [
            lit(spec.name).alias("table_name"),
            col(spec.primary_key).alias("row_id"),
            "created_at_date",
        ]
        return (
            read_table(spark, data_dir, spec)
            .unpivot(
                id_cols,
                ["last_updated_at_date", "deleted_at_date"],
                "column_name",
                "found_at",
            )
            .filter(col("found_at") < col("created_at_date"))
            .select(
                "table_name", "row_id", "column_name", "created_at_date", "found_at"
            )
        )

    return find_invalid_timestamps(USERS).union(find_invalid_timestamps(TRIPS))
