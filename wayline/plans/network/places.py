"""Routing and trip search over the network of places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from wayline.functions.geo import with_points
from wayline.model.rides import STEPS, TRIPS
from wayline.operators.nearest import find_nearest_journeys
from wayline.operators.paths import shortest_paths
from wayline.operators.skew import skew_aware_join
from wayline.operators.walks import walk_routes
from wayline.session import repartition_if_small
from wayline.sources.rides import is_live, read_live_trips
from wayline.sources.tables import read_table
from wayline.storage.scratch import materialize


def trip_itinerary(
    spark: SparkSession, data_dir: str, steps_per_task: int = 5000
) -> DataFrame:
    """Order each trip's steps by chaining their endpoints, and flag whether they reach the trip's destination."""
    routes = with_points(
        repartition_if_small(read_table(spark, data_dir, TRIPS))
    ).select(
        col("pk_trip_id").alias("route"),
        col("departure").alias("start"),
        col("arrival").alias("goal"),
    )
    legs = read_table(spark, data_dir, STEPS).withColumnsRenamed(
        {"fk_trip_id": "route", "pk_step_id": "leg", "price_per_seat": "price"}
    )
    return walk_routes(
        routes,
        with_points(repartition_if_small(legs)),
        legs.groupBy("route").count(),
        steps_per_task,
    ).select(
        col("leg").alias("pk_step_id"),
        col("route").alias("fk_trip_id"),
        col("number").alias("step_number"),
        "running_price",
        col("complete").alias("trip_complete"),
    )


def cheapest_fares_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest fare and fewest rides from the place with the most departures to each reachable place."""
    src, dst = (
        struct(
            col(f"{endpoint}_country").alias("country"),
            col(f"{endpoint}_display_name").alias("display_name"),
        )
        for endpoint in ("departure", "arrival")
    )
    offers = read_live_trips(spark, data_dir).filter(col("price_per_seat") > 0)
    offers_by_edge = offers.groupBy(src.alias("src"), dst.alias("dst"))
    fares = materialize(
        offers_by_edge.agg(
            F.min("price_per_seat").alias("cost"), count("*").alias("trips")
        ),
        "fares",
    )
    departure_counts = fares.groupBy(col("src").alias("node")).agg(
        F.sum("trips").alias("trips")
    )
    hub = departure_counts.orderBy(desc("trips"), "node").limit(1).select("node")
    return shortest_paths(fares, hub).selectExpr(
        "node.*",
        "cost AS cheapest_fare",
        "cost_hops AS cheapest_rides",
        "hops AS fewest_rides",
    )


def replacement_trip_search(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0, k: int = 3
) -> DataFrame:
    """For each deleted trip, find the `k` same-day live trips with the nearest endpoints, within `radius_km`."""
    eligible_trips = read_table(spark, data_dir, TRIPS).filter(
        ~is_live() | (col("number_of_seats") > 0)
    )
    trips_with_points = (
        with_points(repartition_if_small(eligible_trips))
        .withColumnsRenamed({"pk_trip_id": "id", "departure_date": "day"})
        .select(
            "id",
            "day",
            "departure",
            "arrival",
            "price_per_seat",
            is_live().alias("live"),
        )
    )
    journeys = materialize(
        trips_with_points.dropna(subset=["departure", "arrival"]), "journeys"
    )
    offers = journeys.filter("live")
    matches = find_nearest_journeys(journeys.filter(~col("live")), offers, radius_km, k)
    prices = offers.select(col("id").alias("offer_id"), "price_per_seat")
    return skew_aware_join(matches, prices, ["offer_id"]).select(
        col("wanted_id").alias("deleted_trip_id"),
        col("rank").alias("offer_rank"),
        col("offer_id").alias("replacement_trip_id"),
        "detour_m",
        "price_per_seat",
    )
