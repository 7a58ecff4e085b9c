"""Approximate distinct counts, quantiles and frequent routes without shuffling the underlying rows."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    json_tuple,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
)

from wayline.functions.dates import create_calendar_df, start_of_month
from wayline.functions.expressions import or_zero
from wayline.model.rides import BOOKINGS
from wayline.model.spec import BINARY, DATE, STRING, Field, TableSpec
from wayline.operators.skew import skew_aware_join
from wayline.plans.rides.publications import (
    AS_OF,
    FIRST_DAY,
    build_rolling_daily_summaries,
)
from wayline.sources.rides import ROUTE, key_by_trip, read_live_trips
from wayline.sources.tables import read_table
from wayline.storage.warehouse import Warehouse

# 2^14 registers give a standard error of 0.8%, and small counts are exact.
_HLL_BITS = 14
# Rank error is below 0.1% at this size.
_KLL_SIZE = 4096
_PRICE_QUANTILES = {
    "price_p10": 0.1,
    "price_p50": 0.5,
    "price_p90": 0.9,
    "price_p99": 0.99,
}
# Per-task frequent-items sketches are first merged into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256

PASSENGER_SKETCHES = TableSpec(
    name="passenger_sketches",
    description="HyperLogLog sketches of the passengers of live trips, to unite over any months or countries.",
    fields=(
        Field(
            "departure_country", STRING, "Country where the trips start.", required=True
        ),
        Field(
            "departure_month",
            DATE,
            "First day of the month in which they leave.",
            required=True,
        ),
        Field("passengers", BINARY, "Sketch of the passenger ids.", required=True),
    ),
    key=("departure_country", "departure_month"),
)


def _estimate_hll_union(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def approx_distinct_passengers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch per country and month, then estimate each country's monthly and total distinct passengers."""
    bookings = read_table(spark, data_dir, BOOKINGS).select(
        "fk_passenger_id", "fk_trip_id"
    )
    country, month = PASSENGER_SKETCHES.key
    trips = key_by_trip(
        read_live_trips(spark, data_dir),
        country,
        start_of_month("departure_date").alias(month),
    )
    sketch_table = Warehouse.at(spark, warehouse_dir).table(PASSENGER_SKETCHES)
    sketch_table.overwrite(
        skew_aware_join(bookings, trips, ["fk_trip_id"])
        .groupBy(country, month)
        .agg(hll_sketch_agg("fk_passenger_id", _HLL_BITS).alias("passengers"))
    )
    grouped = sketch_table.read().groupingSets(
        [[country, month], [country]], country, month
    )
    return grouped.agg(_estimate_hll_union("passengers").alias("approx_passengers"))


def approx_active_drivers(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = AS_OF
) -> DataFrame:
    """For each day from `first` to `last`, estimate how many drivers published a live trip in the rolling month."""
    driver_sketch = hll_sketch_agg("fk_driver_id", _HLL_BITS).alias("drivers")
    sketches = build_rolling_daily_summaries(
        read_live_trips(spark, data_dir), first, last, driver_sketch
    )
    estimates = sketches.groupBy("as_of").agg(
        _estimate_hll_union("drivers").alias("approx_drivers")
    )
    calendar = create_calendar_df(spark, first, last, "as_of")
    return calendar.join(estimates, "as_of", "left").select(
        "as_of", or_zero("approx_drivers")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seat price quantiles for each country pair. Each quantile is an observed price, not an interpolation."""
    country_cols = ["departure_country", "arrival_country"]
    sketches = (
        read_live_trips(spark, data_dir)
        .filter(col("price_per_seat") > 0)
        .groupBy(*country_cols)
        .agg(
            count("*").alias("num_trips"),
            kll_sketch_agg_bigint("price_per_seat", _KLL_SIZE).alias("prices"),
        )
    )
    quantiles = [
        kll_sketch_get_quantile_bigint("prices", lit(rank)).alias(name)
        for name, rank in _PRICE_QUANTILES.items()
    ]
    return sketches.select(*country_cols, "num_trips", *quantiles)


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return all routes that account for at least `share` of live trips, and none below half of `share`.

    The frequent-items sketch is sized to keep the error within a tenth of `share`.
    The reporting threshold is three quarters of `share`.
    """
    max_items_tracked = lit(math.ceil(35 / share))
    max_results = lit(math.ceil(2 / share))
    route = to_json(struct(*ROUTE))
    sketch = col("sketch")
    accumulate_expr = call_function(
        "approx_top_k_accumulate", col("route"), max_items_tracked
    )
    combine_expr = call_function("approx_top_k_combine", sketch, max_items_tracked)
    partial_sketches = (
        read_live_trips(spark, data_dir)
        .select(
            route.alias("route"),
            pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(count("*").alias("trips"), accumulate_expr.alias("sketch"))
    )
    # Group by a constant: Spark cannot combine zero sketches, which a global aggregate would attempt on empty partitions.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("trips").alias("total_trips"), combine_expr.alias("sketch")
    )
    top_routes = call_function("approx_top_k_estimate", sketch, max_results)
    return (
        merged.select(inline(top_routes), "total_trips")
        .filter(col("count") >= col("total_trips") * (0.75 * share))
        .select(
            json_tuple("item", *ROUTE).alias(*ROUTE),
            col("count").alias("approx_trips"),
            "total_trips",
        )
    )
