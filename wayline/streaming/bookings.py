"""Streaming jobs over the booking feed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from wayline.functions.dates import cast_to_date, time_bucket
from wayline.model.rides import BOOKING_FEED, BOOKINGS, TRIP_FEED, TRIPS
from wayline.model.spec import BIGINT, TIMESTAMP, DayPartitioning, Field, TableSpec
from wayline.operators.skew import skew_aware_join
from wayline.sources.rides import key_by_trip, is_live
from wayline.sources.tables import read_table
from wayline.storage.scratch import save
from wayline.storage.warehouse import Warehouse
from wayline.streaming.changelog import Changelog
from wayline.streaming.job import StreamJob

# A cancellation triggers alerts for bookings received from ALERT_BEFORE before it to ALERT_AFTER after it.
ALERT_BEFORE = timedelta(hours=48)
ALERT_AFTER = timedelta(hours=1)

_DEPARTURE_KEYS = ("departure_country", "departure_date")
_BY_DELIVERY_DAY = DayPartitioning("received_at", "received_day")

COUNTED_BOOKINGS = TableSpec(
    name="counted_bookings",
    description="The latest delivery of each booking, and the total to which it was added, if any.",
    fields=(
        BOOKINGS["pk_booking_id"],
        BOOKING_FEED["feed_id"],
        BOOKING_FEED["received_at"],
        BOOKINGS["number_of_seats"],
        BOOKINGS["total_price"],
        *(TRIP_FEED[name] for name in _DEPARTURE_KEYS),
    ),
    key=BOOKINGS.key,
    partitioning=_BY_DELIVERY_DAY,
)

BOOKING_TOTALS = TableSpec(
    name="booking_totals",
    description="Delivered bookings of live trips per departure country and day.",
    fields=(
        *(TRIPS[name] for name in _DEPARTURE_KEYS),
        Field("num_bookings", BIGINT, "Bookings, each counted once.", required=True),
        Field("seats_booked", BIGINT, "Seats that they reserve.", required=True),
        Field("revenue", BIGINT, "Sum of their prices.", required=True),
    ),
    key=_DEPARTURE_KEYS,
)

TRIP_EVENTS = TableSpec(
    name="bookings_and_cancellations",
    description="Delivered bookings and cancellations, kept to meet later arrivals. Only a booking has a passenger.",
    fields=tuple(
        BOOKING_FEED[name]
        for name in (
            "feed_id",
            "received_at",
            "fk_trip_id",
            "pk_booking_id",
            "fk_passenger_id",
        )
    ),
    key=("feed_id", "fk_passenger_id"),
    partitioning=_BY_DELIVERY_DAY,
)

CANCELLATION_ALERTS = TableSpec(
    name="cancellation_alerts",
    description="Bookings whose trip was withdrawn around the time at which they were made.",
    fields=(
        Field("booking_feed_id", BIGINT, "Delivery of the booking.", required=True),
        Field("trip_feed_id", BIGINT, "Delivery of the cancellation.", required=True),
        TRIPS["pk_trip_id"],
        BOOKING_FEED["pk_booking_id"],
        BOOKINGS["fk_passenger_id"],
        Field("booked_at", TIMESTAMP, "When the booking was received.", required=True),
        Field(
            "cancelled_at",
            TIMESTAMP,
            "When the cancellation was received.",
            required=True,
        ),
    ),
    key=("booking_feed_id", "trip_feed_id"),
)


class BookingRevenue(StreamJob):
    """Maintains seats and revenue per country and departure date. A correction retracts the booking's old amounts.

    The state store holds each booking's latest record and all dates on which it was received.
    A new booking therefore needs no lookup, and a redelivered one reads only those date partitions.
    """

    name = "booking_revenue"
    inputs = (BOOKING_FEED,)

    def __init__(self, warehouse: Warehouse, trips: DataFrame):
        super().__init__(warehouse)
        self._departures = key_by_trip(trips.filter(is_live()), *_DEPARTURE_KEYS)
        self._counted = Changelog(warehouse, COUNTED_BOOKINGS)

    def writer(self, booking_feed_df: DataFrame) -> DataStreamWriter:
        latest_record = F.max(
            struct(
                "feed_id", "received_at", "fk_trip_id", "number_of_seats", "total_price"
            )
        )
        lookup_days = when(count("*") > 1, collect_set(cast_to_date("received_at")))
        bookings_df = (
            booking_feed_df.dropna()
            .groupBy("pk_booking_id")
            .agg(latest_record.alias("latest"), lookup_days.alias("days"))
        )
        return self.each_batch(
            bookings_df.select("pk_booking_id", "latest.*", "days"), self.apply
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the totals, then record the counted bookings in the changelog.

        The totals are committed atomically with the batch ID. If the job fails between the
        two steps, the replayed batch finds the same changes and only updates the changelog.
        """
        with self.stored(batch_df) as bookings_df:
            newer_df = self._counted.newer(
                bookings_df.drop("days"),
                ["feed_id"],
                _collect_distinct_days(bookings_df, col("days")),
            )
            changes = save(
                skew_aware_join(
                    newer_df,
                    self._departures,
                    ["fk_trip_id"],
                    "left",
                    keys_from=bookings_df,
                ),
                "changed-bookings",
            )
        with changes:
            if changes.count:
                totals_table = self.warehouse.table(BOOKING_TOTALS)
                if totals_table.progress.get(self.name, -1) < batch_id:
                    totals_table.overwrite(
                        _apply_changes_to_totals(totals_table.read(), changes.rows),
                        progress={self.name: batch_id},
                    )
                self._counted.apply(changes.rows, batch_id)

    def result(self) -> DataFrame:
        return self.warehouse.table(BOOKING_TOTALS).read()


def _collect_distinct_days(df: DataFrame, days: Column) -> list[date]:
    return [day for (day,) in df.select(explode(days)).distinct().collect()]


def _apply_changes_to_totals(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    def compute_deltas(bookings_df: DataFrame, sign: int) -> DataFrame:
        matched_df = bookings_df.filter(col("departure_date").isNotNull())
        return matched_df.select(
            *_DEPARTURE_KEYS,
            lit(sign),
            col("number_of_seats") * sign,
            col("total_price") * sign,
        )

    return (
        totals_df.union(compute_deltas(changes_df, 1))
        .union(compute_deltas(changes_df.select("replaced.*"), -1))
        .groupBy(*_DEPARTURE_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in totals_df.columns[len(_DEPARTURE_KEYS) :]
            )
        )
        .filter(col("num_bookings") > 0)
    )


class CancellationAlerts(StreamJob):
    """Joins bookings to cancellations of their trip, regardless of arrival order.

    Each event is stored once, partitioned by received date. However late a batch
    arrives, it is joined with itself and with the stored partitions for nearby dates.
    """

    name = "cancellation_alerts"
    inputs = (BOOKING_FEED, TRIP_FEED)

    def writer(
        self, booking_feed_df: DataFrame, trip_feed_df: DataFrame
    ) -> DataStreamWriter:
        bookings_df = booking_feed_df.dropna(
            subset=["fk_trip_id", "fk_passenger_id"]
        ).select(TRIP_EVENTS.columns)
        cancellations_df = key_by_trip(
            trip_feed_df.dropna(subset=["pk_trip_id", "deleted_at_date"]),
            "feed_id",
            "received_at",
        )
        return self.each_batch(
            bookings_df.unionByName(cancellations_df, allowMissingColumns=True),
            self.apply,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the alerts, then the batch's events. Both steps are idempotent, so each alert is written exactly once."""
        margin_days = max(ALERT_BEFORE, ALERT_AFTER).days + 1
        received_day = cast_to_date("received_at")
        with self.stored(batch_df) as new_df:
            lookup_days = _collect_distinct_days(
                new_df,
                sequence(
                    date_sub(received_day, margin_days),
                    date_add(received_day, margin_days),
                ),
            )
            existing_df = self.warehouse.table(TRIP_EVENTS).read(lookup_days)
            self.append_once(
                CANCELLATION_ALERTS,
                _build_alerts(new_df, new_df.union(existing_df)).union(
                    _build_alerts(existing_df, new_df)
                ),
                batch_id,
            )
            self.append_once(TRIP_EVENTS, new_df, batch_id)

    def result(self) -> DataFrame:
        return self.warehouse.table(CANCELLATION_ALERTS).read()


def _build_alerts(left_events_df: DataFrame, right_events_df: DataFrame) -> DataFrame:
    """Join bookings in `left_events_df` to cancellations in `right_events_df` within the alert window.

    The join key includes a time bucket as well as the trip ID, so only rows close in time are compared.
    """
    bucket_size = ALERT_BEFORE + ALERT_AFTER
    is_booking = isnotnull("fk_passenger_id")
    window_start = col("cancelled_at") - lit(ALERT_BEFORE)
    window_end = col("cancelled_at") + lit(ALERT_AFTER)
    bookings_df = (
        left_events_df.filter(is_booking)
        .withColumnsRenamed({"feed_id": "booking_feed_id", "received_at": "booked_at"})
        .withColumn("slot", time_bucket(col("booked_at"), bucket_size))
    )
    cancellations_df = (
        right_events_df.filter(~is_booking)
        .selectExpr(
            "feed_id AS trip_feed_id", "fk_trip_id", "received_at AS cancelled_at"
        )
        .withColumn(
            "slot",
            explode(
                sequence(
                    time_bucket(window_start, bucket_size),
                    time_bucket(window_end, bucket_size),
                )
            ),
        )
    )
    candidates_df = skew_aware_join(
        bookings_df, cancellations_df, ["fk_trip_id", "slot"]
    ).withColumnRenamed("fk_trip_id", "pk_trip_id")
    return candidates_df.filter(
        col("booked_at").between(window_start, window_end)
    ).select(CANCELLATION_ALERTS.columns)


def stream_booking_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the available booking feed and return the totals per country and departure date."""
    return BookingRevenue(
        Warehouse.at(spark, warehouse_dir), read_table(spark, data_dir, TRIPS)
    ).follow(data_dir)


def stream_cancellation_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the available booking and trip feeds and return all cancellation alerts."""
    return CancellationAlerts(Warehouse.at(spark, warehouse_dir)).follow(data_dir)
