"""Streaming jobs over published trips and their change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from wayline.functions.dates import cast_to_date, time_bucket
from wayline.model.rides import TRIP_FEED, TRIPS
from wayline.model.spec import BIGINT, BOOLEAN, DATE, TIMESTAMP, Field, TableSpec
from wayline.sources.rides import is_live
from wayline.storage.warehouse import Warehouse
from wayline.streaming.changelog import Changelog
from wayline.streaming.job import StreamJob, deduplicate_stream

SESSION_GAP = timedelta(minutes=30)

DAILY_PUBLICATIONS = TableSpec(
    name="daily_publications",
    description="Trips published per day and departure country.",
    fields=(
        Field("publication_date", DATE, "Day of publication.", required=True),
        TRIPS["departure_country"],
        Field("num_publications", BIGINT, "Live trips.", required=True),
        Field("seats_offered", BIGINT, "Seats on the live trips.", required=True),
        Field("num_deleted", BIGINT, "Withdrawn trips.", required=True),
    ),
    key=("publication_date", "departure_country"),
)

_CURRENT_VALUE_COLUMNS = [
    "last_updated_at_date",
    "departure_date",
    "price_per_seat",
    "number_of_seats",
]

TRIP_STATES = TableSpec(
    name="trip_states",
    description="Each trip of the change feed as its latest version has it, and what its versions have in common.",
    fields=(
        TRIPS["pk_trip_id"],
        *(TRIP_FEED[name] for name in _CURRENT_VALUE_COLUMNS),
        Field(
            "is_deleted",
            BOOLEAN,
            "Whether the latest version is withdrawn.",
            required=True,
        ),
        Field("ever_deleted", BOOLEAN, "Whether any version was.", required=True),
        Field(
            "num_versions", BIGINT, "Different update times delivered.", required=True
        ),
        Field("lowest_price", BIGINT, "Least seat price of any version."),
    ),
    key=TRIPS.key,
)

PUBLICATION_SLOTS = TableSpec(
    name="publication_slots",
    description="Each driver's publications per half hour: the pieces that their sittings are made of.",
    fields=(
        TRIPS["fk_driver_id"],
        Field("slot", BIGINT, "Number of the half hour since 1970.", required=True),
        Field(
            "first_published", TIMESTAMP, "Earliest publication in it.", required=True
        ),
        Field("last_published", TIMESTAMP, "Latest publication in it.", required=True),
        Field("num_trips", BIGINT, "Trips published.", required=True),
        Field("seats_offered", BIGINT, "Seats on these trips.", required=True),
    ),
    key=("fk_driver_id", "slot"),
)


class TripPublications(StreamJob):
    """Maintains daily publication counts per country."""

    name = "trip_publications"
    inputs = (TRIPS,)

    def writer(self, trips_df: DataFrame) -> DataStreamWriter:
        counts_df = trips_df.groupBy(
            cast_to_date("created_at_date").alias("publication_date"),
            "departure_country",
        ).agg(
            count_if(is_live()).alias("num_publications"),
            F.sum(when(is_live(), col("number_of_seats")).otherwise(0)).alias(
                "seats_offered"
            ),
            count("deleted_at_date").alias("num_deleted"),
        )
        return self.each_batch(
            counts_df, Changelog(self.warehouse, DAILY_PUBLICATIONS).apply
        )

    def result(self) -> DataFrame:
        return Changelog(self.warehouse, DAILY_PUBLICATIONS).read()


class TripState(StreamJob):
    """Maintains each trip's current state. The per-trip aggregate has a fixed size, regardless of version count."""

    name = "trip_state"
    inputs = (TRIP_FEED,)

    def writer(self, trip_feed_df: DataFrame) -> DataStreamWriter:
        version_key = ["pk_trip_id", "last_updated_at_date"]
        valid_df = trip_feed_df.dropna(subset=version_key)
        update_struct = struct(
            "last_updated_at_date",
            "feed_id",
            *_CURRENT_VALUE_COLUMNS[1:],
            (~is_live()).alias("is_deleted"),
        )
        updates_df = valid_df.select("pk_trip_id", update_struct.alias("delivery"))
        # Streaming does not support distinct counts, so emit one marker row per version and count those.
        versions_df = deduplicate_stream(
            valid_df.select(version_key), version_key
        ).selectExpr("pk_trip_id", "1 AS new_version")
        states_df = (
            updates_df.unionByName(versions_df, allowMissingColumns=True)
            .groupBy("pk_trip_id")
            .agg(
                F.max("delivery").alias("current"),
                bool_or("delivery.is_deleted").alias("ever_deleted"),
                count("new_version").alias("num_versions"),
                F.min("delivery.price_per_seat").alias("lowest_price"),
            )
        )
        return self.each_batch(
            states_df.select("*", "current.*"),
            Changelog(self.warehouse, TRIP_STATES).apply,
        )

    def result(self) -> DataFrame:
        return Changelog(self.warehouse, TRIP_STATES).read()


class DriverSessions(StreamJob):
    """Groups each driver's publications into sessions, split by inactivity gaps of more than 30 minutes.

    Spark's session windows need a watermark and shuffle all of a driver's trips to
    one task. This job instead pre-aggregates per driver and 30-minute bucket. Trips in
    one bucket always share a session, so sessions are built by merging nearby buckets,
    and a late trip that bridges two sessions is just another bucket.
    """

    name = "driver_sessions"
    inputs = (TRIPS,)

    def writer(self, trips_df: DataFrame) -> DataStreamWriter:
        buckets_df = trips_df.groupBy(
            "fk_driver_id",
            time_bucket(col("created_at_date"), SESSION_GAP).alias("slot"),
        ).agg(
            F.min("created_at_date").alias("first_published"),
            F.max("created_at_date").alias("last_published"),
            count("*").alias("num_trips"),
            F.sum("number_of_seats").alias("seats_offered"),
        )
        return self.each_batch(
            buckets_df, Changelog(self.warehouse, PUBLICATION_SLOTS).apply
        )

    def result(self) -> DataFrame:
        driver_window = Window.partitionBy("fk_driver_id").orderBy("slot")
        is_new_session = col("first_published") - lag("last_published").over(
            driver_window
        ) > lit(SESSION_GAP)
        return (
            Changelog(self.warehouse, PUBLICATION_SLOTS)
            .read()
            .withColumn("after_pause", is_new_session)
            .withColumn("sitting", count_if("after_pause").over(driver_window))
            .groupBy("fk_driver_id", "sitting")
            .agg(
                F.min("first_published").alias("first_published"),
                F.max("last_published").alias("last_published"),
                F.sum("num_trips").alias("num_trips"),
                F.sum("seats_offered").alias("seats_offered"),
            )
            .drop("sitting")
        )


def stream_trip_publications(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the available trips and return the daily publication counts per country."""
    return TripPublications(Warehouse.at(spark, warehouse_dir)).follow(data_dir)


def stream_trip_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the available change feed and return the current state of each trip."""
    return TripState(Warehouse.at(spark, warehouse_dir)).follow(data_dir)


def stream_driver_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the available trips and return each driver's sessions."""
    return DriverSessions(Warehouse.at(spark, warehouse_dir)).follow(data_dir)
