"""Reports on changes made to trips after they were booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, isnull, struct

from wayline.functions.dates import cast_to_date
from wayline.functions.expressions import first_matching_label
from wayline.model.rides import BOOKING_FEED, BOOKINGS, TRIP_FEED, TRIPS
from wayline.operators.constraints import first_constraint_violation
from wayline.operators.ranking import top_per_group
from wayline.operators.skew import skew_aware_join
from wayline.operators.slices import SlicedWindow
from wayline.sources.rides import key_by_trip, is_live
from wayline.sources.tables import read_table


def booking_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new booking, compare the trip at booking time with its current version and classify the change.

    The as-of join unions bookings and trip versions into one timeline per trip and uses a
    running maximum to find the effective version. This avoids joining each booking to every version.
    """
    feed = read_table(spark, data_dir, BOOKING_FEED)
    earliest_records = top_per_group(feed.dropna(), BOOKINGS.key, ["feed_id"], 1, "nth")
    stored_ids = (
        read_table(spark, data_dir, BOOKINGS).select("pk_booking_id").distinct()
    )
    new_bookings = earliest_records.join(stored_ids, "pk_booking_id", "left_anti")
    versions = _read_trip_versions(spark, data_dir)

    # Nulls sort first, so the stored trip precedes all feed rows and a version precedes a booking with the same timestamp.
    timeline = versions.unionByName(
        new_bookings.select("pk_booking_id", "fk_trip_id", "received_at", "feed_id"),
        allowMissingColumns=True,
    ).withColumn("turn", struct("received_at", "pk_booking_id", "feed_id"))
    window = SlicedWindow("fk_trip_id", "turn")
    as_booked = window.with_running_max(window.cut(timeline), "booked", col("version"))
    as_booked = as_booked.select(
        "pk_booking_id", "fk_trip_id", "received_at", "booked"
    ).dropna()
    latest_versions = versions.groupBy("fk_trip_id").agg(
        F.max("version").alias("current")
    )

    booked = col("booked")
    current = col("current")
    change_type = first_matching_label(
        {
            "already_withdrawn": booked["withdrawn"] & current["withdrawn"],
            "withdrawn": current["withdrawn"],
            "moved": booked["departure_date"] != current["departure_date"],
            "repriced": booked["price_per_seat"] != current["price_per_seat"],
        }
    )
    return skew_aware_join(
        as_booked, latest_versions, ["fk_trip_id"], keys_from=feed
    ).select(
        "pk_booking_id",
        "fk_trip_id",
        col("received_at").alias("booked_at"),
        booked["departure_date"].alias("booked_departure"),
        booked["price_per_seat"].alias("booked_price"),
        current["departure_date"].alias("current_departure"),
        current["price_per_seat"].alias("current_price"),
        date_diff(booked["departure_date"], cast_to_date("received_at")).alias(
            "lead_days"
        ),
        change_type.otherwise("unchanged").alias("status"),
    )


def _read_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored trips with valid trip feed records. The highest `version` of a trip takes precedence."""
    valid_feed = read_table(spark, data_dir, TRIP_FEED).filter(
        first_constraint_violation(TRIPS).isNull()
    )
    version = struct(
        "last_updated_at_date",
        isnull("feed_id").alias("is_stored"),
        "feed_id",
        "departure_date",
        "price_per_seat",
        (~is_live()).alias("withdrawn"),
    )
    all_versions = read_table(spark, data_dir, TRIPS).unionByName(
        valid_feed, allowMissingColumns=True
    )
    return key_by_trip(all_versions, "received_at", "feed_id", version.alias("version"))
