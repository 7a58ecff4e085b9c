"""Reports with one row per trip or per trip price period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from wayline.functions.dates import (
    age_in_years,
    combine_date_time,
    date_range,
    seconds_between,
)
from wayline.functions.expressions import any_null
from wayline.functions.geo import distance_km, with_points
from wayline.model.rides import BOOKINGS, STEPS, TRIP_FEED, TRIPS, USERS
from wayline.operators.ranking import top_per_group
from wayline.operators.skew import find_hot_keys, skew_aware_join
from wayline.operators.slices import SlicedWindow
from wayline.session import repartition_if_small
from wayline.sources.rides import (
    ARRIVAL_PLACE,
    DEPARTURE_PLACE,
    ROUTE,
    is_live,
    is_verified,
    read_live_trips,
    sum_booked_seats_per_step,
)
from wayline.sources.tables import get_or_create_stored_table, read_table

_PRICE_PERIOD_COLUMNS = [
    "pk_trip_id",
    "valid_from",
    "valid_to",
    "price_per_seat",
    "previous_price",
]


def trips_by_departure_range(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first: date = date(2022, 12, 1),
    last: date = date(2022, 12, 31),
) -> DataFrame:
    """Return live trips departing between `first` and `last` inclusive, with departure timestamp and lead time.

    The trips table is created if missing, partitioned by departure date. Only the requested partitions are read.
    """
    trips_table = get_or_create_stored_table(spark, data_dir, warehouse_dir, TRIPS)
    departure_ts = combine_date_time(col("departure_date"), col("departure_time"))
    lead_minutes = floor(
        seconds_between(col("created_at_date"), departure_ts) / 60
    ).cast("bigint")
    return (
        trips_table.read(date_range(first, last))
        .filter(is_live())
        .withColumns({"departure_ts": departure_ts, "lead_minutes": lead_minutes})
        .select(
            "pk_trip_id",
            "departure_country",
            "departure_date",
            "departure_ts",
            "lead_minutes",
        )
    )


def trip_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's numeric endpoint coordinates, straight-line distance and price per kilometre."""
    with_coordinates = with_points(
        repartition_if_small(read_table(spark, data_dir, TRIPS))
    )
    return with_coordinates.withColumn(
        "distance_km", distance_km(col("departure"), col("arrival"))
    ).select(
        "pk_trip_id",
        *(
            col(endpoint)[axis].alias(f"{endpoint}_{axis}")
            for endpoint in ("departure", "arrival")
            for axis in ("lat", "lon")
        ),
        "distance_km",
        try_divide("price_per_seat", "distance_km").alias("price_per_km"),
    )


def trips_with_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join trips to drivers, adding the driver's name, age at departure and verification status."""
    trips = read_table(spark, data_dir, TRIPS).select(
        "pk_trip_id",
        "fk_driver_id",
        "departure_country",
        "departure_date",
        (~is_live()).alias("trip_deleted"),
    )
    drivers = read_table(spark, data_dir, USERS).select(
        col("pk_user_id").alias("fk_driver_id"),
        "first_name",
        "last_name",
        "birthdate",
        is_verified().alias("driver_verified"),
        (~is_live()).alias("driver_deleted"),
    )
    return skew_aware_join(trips, drivers, ["fk_driver_id"]).select(
        "pk_trip_id",
        "fk_driver_id",
        "departure_country",
        "departure_date",
        "first_name",
        "last_name",
        age_in_years(col("departure_date"), col("birthdate")).alias("driver_age"),
        "driver_verified",
        "trip_deleted",
        "driver_deleted",
    )


def trip_step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trip's steps and compare the sum of their prices with the full-trip price."""
    step_totals = (
        read_table(spark, data_dir, STEPS)
        .groupBy(col("fk_trip_id").alias("pk_trip_id"))
        .agg(
            count("*").alias("num_steps"), F.sum("price_per_seat").alias("steps_price")
        )
    )
    num_steps = coalesce("num_steps", lit(0))
    return (
        read_table(spark, data_dir, TRIPS)
        .join(step_totals, "pk_trip_id", "left")
        .select(
            "pk_trip_id",
            num_steps.alias("num_steps"),
            (num_steps == 1).alias("is_direct"),
            col("price_per_seat").alias("trip_price"),
            "steps_price",
            (col("steps_price") - col("price_per_seat")).alias("price_gap"),
        )
    )


def trip_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live trip's peak step load, overall load factor and seats available for the full trip."""
    load = coalesce("load", lit(0))
    trip_loads = (
        read_table(spark, data_dir, STEPS)
        .join(
            sum_booked_seats_per_step(read_table(spark, data_dir, BOOKINGS)),
            "pk_step_id",
            "left",
        )
        .groupBy(col("fk_trip_id").alias("pk_trip_id"))
        .agg(
            count("*").alias("num_steps"),
            F.max(load).alias("peak_load"),
            F.sum(load.cast("double")).alias("total_load"),
        )
    )
    seats = col("number_of_seats")
    peak_load = col("peak_load")
    return (
        read_live_trips(spark, data_dir)
        .join(trip_loads, "pk_trip_id")
        .select(
            "pk_trip_id",
            seats.alias("seats_offered"),
            "num_steps",
            "peak_load",
            when(seats > peak_load, seats - peak_load).otherwise(0).alias("free_seats"),
            when(
                seats > 0, col("total_load") / (seats.cast("double") * col("num_steps"))
            ).alias("load_factor"),
        )
    )


def trip_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history from the stored trips and their change feed."""
    price_columns = ["pk_trip_id", "last_updated_at_date", "price_per_seat"]
    feed = (
        read_table(spark, data_dir, TRIP_FEED)
        .filter(~any_null(price_columns))
        .select(*price_columns, "feed_id")
    )
    stored_prices = read_table(spark, data_dir, TRIPS).select(*price_columns)
    # On timestamp ties, the stored row (null feed id) takes precedence over feed rows.
    prices = top_per_group(
        stored_prices.unionByName(feed, allowMissingColumns=True),
        price_columns[:2],
        [desc_nulls_first("feed_id")],
        1,
        "_rank",
    ).select(
        "pk_trip_id", col("last_updated_at_date").alias("valid_from"), "price_per_seat"
    )

    hot_keys = find_hot_keys(feed, ["pk_trip_id"])
    if not hot_keys:
        return _build_price_periods(prices)
    return _build_price_periods(prices.filter(~hot_keys.matches())).union(
        _build_sliced_price_periods(prices.filter(hot_keys.matches()))
    )


def _price_changed() -> Column:
    return ~col("price_per_seat").eqNullSafe(col("previous_price"))


def _build_price_periods(prices: DataFrame) -> DataFrame:
    window = Window.partitionBy("pk_trip_id").orderBy("valid_from")
    changes = prices.withColumn(
        "previous_price", lag("price_per_seat").over(window)
    ).filter(_price_changed())
    return changes.withColumn("valid_to", lead("valid_from").over(window)).select(
        _PRICE_PERIOD_COLUMNS
    )


def _build_sliced_price_periods(prices: DataFrame) -> DataFrame:
    """Build price periods for skewed trips that have too many versions to sort in a single task."""
    window = SlicedWindow("pk_trip_id", "valid_from")
    changes = window.with_previous(
        window.cut(prices), "previous_price", "price_per_seat"
    ).filter(_price_changed())
    return window.with_next(changes, "valid_to", "valid_from").select(
        _PRICE_PERIOD_COLUMNS
    )


def return_trip_pairs(
    spark: SparkSession, data_dir: str, max_stay_days: int = 30
) -> DataFrame:
    """Match each live trip flagged `return_trip` to the driver's earliest return within `max_stay_days`.

    Return trips are deduplicated by driver, route and day, and the range join is
    bucketed into blocks of `max_stay_days` days. Each outbound trip therefore joins
    to at most two blocks, however often its driver travels the route.
    """
    trips = read_live_trips(spark, data_dir).withColumn(
        "day", unix_date("departure_date")
    )
    day, return_day = col("day"), col("back_day")

    def get_block_id(epoch_day: Column) -> Column:
        return floor(epoch_day / max_stay_days)

    reversed_route = [
        col(name).alias(alias)
        for name, alias in zip(ARRIVAL_PLACE + DEPARTURE_PLACE, ROUTE)
    ]
    return_trips = (
        trips.groupBy("fk_driver_id", *reversed_route, day.alias("back_day"))
        .agg(F.min("pk_trip_id").alias("return_trip_id"))
        .withColumn("block", get_block_id(return_day))
    )
    block_ids = explode(
        sequence(get_block_id(day + 1), get_block_id(day + max_stay_days))
    )
    outbound_trips = trips.filter("return_trip").select(
        "pk_trip_id", "fk_driver_id", *ROUTE, day, block_ids.alias("block")
    )
    stay_days = return_day - day
    candidate = when(
        stay_days.between(1, max_stay_days),
        struct(stay_days.alias("stay_days"), "return_trip_id"),
    )
    return (
        skew_aware_join(
            outbound_trips, return_trips, ["fk_driver_id", *ROUTE, "block"], "left"
        )
        .groupBy("pk_trip_id", "fk_driver_id")
        .agg(F.min(candidate).alias("first"))
        .select("pk_trip_id", "fk_driver_id", "first.return_trip_id", "first.stay_days")
    )
