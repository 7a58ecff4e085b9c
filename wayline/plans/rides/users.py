"""User reports: roles, driver metrics, soft-delete impact, retention and preferences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    median,
    mode,
    struct,
    when,
)

from wayline.functions.dates import (
    cast_to_date,
    start_of_month,
    calendar_months_between,
)
from wayline.functions.expressions import or_zero
from wayline.model.rides import BOOKINGS, PREFERENCE_LEVELS, TRIPS, USERS, level_column
from wayline.operators.skew import skew_aware_join
from wayline.sources.rides import (
    key_by_trip,
    is_live,
    is_verified,
    read_live_trips,
    once,
    count_passenger_driver_rides,
    count_trips_per_user,
)
from wayline.sources.tables import read_table


def user_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user as 'driver', 'passenger', 'both' or 'neither', with their trip and booking counts."""
    booking_counts = (
        read_table(spark, data_dir, BOOKINGS)
        .groupBy(col("fk_passenger_id").alias("pk_user_id"))
        .agg(count_distinct("pk_booking_id").alias("num_bookings"))
    )
    is_driver = col("num_trips").isNotNull()
    is_passenger = col("num_bookings").isNotNull()
    role = (
        when(is_driver & is_passenger, "both")
        .when(is_driver, "driver")
        .when(is_passenger, "passenger")
        .otherwise("neither")
    )
    return (
        read_table(spark, data_dir, USERS)
        .join(count_trips_per_user(spark, data_dir), "pk_user_id", "left")
        .join(booking_counts, "pk_user_id", "left")
        .select(
            "pk_user_id",
            or_zero("num_trips"),
            or_zero("num_bookings"),
            role.alias("user_role"),
        )
    )


def verified_driver_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live, fully verified users as driver candidates, flagging those who already drive."""
    return (
        read_table(spark, data_dir, USERS)
        .filter(is_live() & is_verified())
        .join(count_trips_per_user(spark, data_dir), "pk_user_id", "left")
        .select("pk_user_id", "email", "created_at_date", or_zero("num_trips"))
        .withColumn("is_driver", col("num_trips") > 0)
    )


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's total and deleted trip counts, plus price, country, passenger and revenue metrics for live trips."""
    trips = read_table(spark, data_dir, TRIPS)
    bookings = read_table(spark, data_dir, BOOKINGS)
    # Median and mode keep a count per distinct value, combined map-side, instead of buffering all of a driver's trips.
    trip_metrics = trips.groupBy("fk_driver_id").agg(
        count("*").alias("num_trips"),
        count("deleted_at_date").alias("deleted_trips"),
        median(when(is_live(), col("price_per_seat"))).alias("median_price"),
        mode(when(is_live(), col("departure_country")), deterministic=True).alias(
            "main_country"
        ),
    )
    booking_metrics = (
        skew_aware_join(
            once(bookings),
            key_by_trip(trips.filter(is_live()), "fk_driver_id"),
            ["fk_trip_id"],
            keys_from=bookings,
        )
        .groupBy("fk_driver_id", "fk_passenger_id")
        .agg(
            (F.min("fk_trip_id") < F.max("fk_trip_id")).alias("came_back"),
            F.sum("total_price").alias("paid"),
        )
        .groupBy("fk_driver_id")
        .agg(
            count("*").alias("num_passengers"),
            count_if("came_back").alias("repeat_passengers"),
            F.sum("paid").alias("revenue"),
        )
    )
    return trip_metrics.join(booking_metrics, "fk_driver_id", "left").select(
        *trip_metrics.columns, *map(or_zero, booking_metrics.columns[1:])
    )


def soft_delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each soft-deleted user, summarise the live trips they drive or booked that depart after the deletion date."""
    bookings = read_table(spark, data_dir, BOOKINGS)
    trips = read_live_trips(spark, data_dir)
    users = read_table(spark, data_dir, USERS)
    deleted_users = users.filter(~is_live()).select(
        "pk_user_id", cast_to_date("deleted_at_date").alias("deleted_on")
    )
    departs_after_deletion = col("departure_date") > col("deleted_on")

    driver_trips = key_by_trip(
        trips, col("fk_driver_id").alias("pk_user_id"), "departure_date"
    )
    open_trips = (
        skew_aware_join(driver_trips, deleted_users, ["pk_user_id"])
        .filter(departs_after_deletion)
        .select("fk_trip_id", "pk_user_id")
    )
    open_trip_counts = open_trips.groupBy("pk_user_id").agg(
        count("*").alias("open_trips")
    )
    stranded_counts = (
        skew_aware_join(
            bookings.select("fk_passenger_id", "fk_trip_id"), open_trips, ["fk_trip_id"]
        )
        .groupBy("pk_user_id")
        .agg(count_distinct("fk_passenger_id").alias("stranded_passengers"))
    )

    user_bookings = bookings.select(
        "pk_booking_id",
        "fk_trip_id",
        "total_price",
        col("fk_passenger_id").alias("pk_user_id"),
    )
    deleted_user_bookings = once(
        skew_aware_join(user_bookings, deleted_users, ["pk_user_id"])
    )
    open_booking_totals = (
        skew_aware_join(
            deleted_user_bookings,
            key_by_trip(trips, "departure_date"),
            ["fk_trip_id"],
            keys_from=bookings,
        )
        .filter(departs_after_deletion)
        .groupBy("pk_user_id")
        .agg(
            count("*").alias("open_bookings"), F.sum("total_price").alias("open_amount")
        )
    )

    impact = deleted_users.select("pk_user_id")
    for metrics in open_trip_counts, stranded_counts, open_booking_totals:
        impact = impact.join(metrics, "pk_user_id", "left")
    return impact.select("pk_user_id", *map(or_zero, impact.columns[1:]))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention per sign-up cohort, counting users active as drivers or passengers."""
    trips = read_live_trips(spark, data_dir)
    passenger_trips = read_table(spark, data_dir, BOOKINGS).select(
        "fk_passenger_id", "fk_trip_id"
    )
    passenger_activity = skew_aware_join(
        passenger_trips,
        key_by_trip(trips, start_of_month("departure_date").alias("month")),
        ["fk_trip_id"],
    ).select(
        col("fk_passenger_id").alias("pk_user_id"), "month", lit(False).alias("driving")
    )
    driver_activity = trips.select(
        "fk_driver_id", start_of_month("created_at_date"), lit(True)
    )
    active_months = (
        passenger_activity.union(driver_activity)
        .groupBy("pk_user_id", "month")
        .agg(bool_or("driving").alias("drove"), bool_or(~col("driving")).alias("rode"))
    )
    users = read_table(spark, data_dir, USERS).select(
        "pk_user_id", start_of_month("created_at_date").alias("cohort_month")
    )
    cohort_activity = (
        active_months.join(users, "pk_user_id")
        .filter(col("month") >= col("cohort_month"))
        .groupBy(
            "cohort_month",
            calendar_months_between(col("cohort_month"), col("month")).alias(
                "month_offset"
            ),
        )
        .agg(
            count("*").alias("active_users"),
            count_if("drove").alias("active_drivers"),
            count_if("rode").alias("active_passengers"),
        )
    )
    cohort_sizes = users.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        *cohort_activity.columns[2:],
        (col("active_users") / col("cohort_size")).alias("retention"),
    )


def preference_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each travel preference, return the count and share of rides by driver level and passenger level."""
    users = read_table(spark, data_dir, USERS)
    rides = count_passenger_driver_rides(spark, data_dir)
    join_keys_by_role = {
        "driver": read_table(spark, data_dir, TRIPS).select(
            col("fk_driver_id").alias("driver")
        ),
        "passenger": read_table(spark, data_dir, BOOKINGS).select(
            col("fk_passenger_id").alias("passenger")
        ),
    }
    for role, join_keys in join_keys_by_role.items():
        levels = [
            col(level_column(preference)).alias(f"{role}_{preference}")
            for preference in PREFERENCE_LEVELS
        ]
        rides = skew_aware_join(
            rides,
            users.select(col("pk_user_id").alias(role), *levels),
            [role],
            keys_from=join_keys,
        )

    def build_preference_struct(preference: str) -> Column:
        levels = [
            col(f"{role}_{preference}").alias(f"{role}_level")
            for role in join_keys_by_role
        ]
        return struct(lit(preference).alias("preference"), *levels)

    return (
        rides.select(
            inline(array(*map(build_preference_struct, PREFERENCE_LEVELS))), "rides"
        )
        .groupBy("preference", "driver_level", "passenger_level")
        .agg(F.sum("rides").alias("num_rides"))
        .withColumn(
            "share",
            col("num_rides")
            / F.sum("num_rides").over(Window.partitionBy("preference")),
        )
    )
