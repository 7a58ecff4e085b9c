"""Data profiling for issues the declared rules do not catch: column anomalies, feed lag and price outliers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    median,
)

from wayline.functions.dates import cast_to_date, seconds_between
from wayline.model.rides import RIDE_MODEL, TRIP_FEED, TRIPS, USER_FEED, USERS
from wayline.model.spec import STRING, Field, TableSpec
from wayline.operators.skew import skew_aware_join
from wayline.sources.rides import ROUTE, read_live_trips
from wayline.sources.tables import read_table

_MINUTES_PER_DAY = 24 * 60


def model_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the ride-share model: null and blank counts, approximate distinct count, min and max.

    Each table is scanned once. String columns report min and max length to avoid exposing names or addresses.
    """

    def profile_column(field: Field) -> Column:
        name, is_string = field.name, field.type == STRING
        range_expr = f"length({name})" if is_string else name
        metrics = {
            "column_name": f"'{name}'",
            "num_rows": "count(*)",
            "null_rows": f"count(*) - count({name})",
            "blank_rows": f"count_if(trim({name}) = '')" if is_string else "0L",
            "approx_values": f"hll_sketch_estimate(hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), 14))",
            "range_of": "'length'" if is_string else "'value'",
            "least": f"string(min({range_expr}))",
            "greatest": f"string(max({range_expr}))",
        }
        return F.expr(
            f"struct({', '.join(f'{expr} AS {alias}' for alias, expr in metrics.items())})"
        )

    def profile_table(spec: TableSpec) -> DataFrame:
        profiles = read_table(spark, data_dir, spec).agg(
            array(*map(profile_column, spec.fields)).alias("profiles")
        )
        return profiles.select(lit(spec.name).alias("table_name"), inline("profiles"))

    return reduce(DataFrame.union, map(profile_table, RIDE_MODEL.values()))


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new versions, resent rows and delivery lag per change feed and delivery date.

    A version is identified by its primary key and update time; rows missing either are dropped.
    Lag is the time from the update to its first delivery, in whole minutes.
    """

    def compute_lag_stats(feed: TableSpec, table: TableSpec) -> DataFrame:
        version_cols = [table.primary_key, "last_updated_at_date"]
        feed_df = read_table(spark, data_dir, feed).dropna(subset=version_cols)
        received_date = cast_to_date("received_at").alias("received_date")
        lag = col("lag")
        first_deliveries = (
            feed_df.groupBy(*version_cols)
            .agg(F.min("received_at").alias("received_at"))
            .withColumn(
                "lag",
                floor(
                    seconds_between(col(version_cols[1]), col("received_at")) / 60
                ).cast("bigint"),
            )
            .select(received_date, lag)
        )
        return (
            first_deliveries.unionByName(
                feed_df.select(received_date), allowMissingColumns=True
            )
            .groupBy(lit(feed.name).alias("feed_name"), "received_date")
            .agg(
                count(lag).alias("new_versions"),
                (count_if(lag.isNull()) - count(lag)).alias("resent_rows"),
                count_if(lag >= _MINUTES_PER_DAY).alias("late_by_a_day"),
                median(lag).alias("median_lag_minutes"),
                F.max(lag).alias("max_lag_minutes"),
            )
        )

    return compute_lag_stats(USER_FEED, USERS).union(
        compute_lag_stats(TRIP_FEED, TRIPS)
    )


def trip_price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0, min_trips: int = 5
) -> DataFrame:
    """Return live trips priced more than `factor` times above or below their route's median, which suggests a typo.

    The median uses positive prices only. Routes with fewer than `min_trips` such prices are skipped.
    """
    trips = read_live_trips(spark, data_dir).select(
        "pk_trip_id", "fk_driver_id", *ROUTE, "price_per_seat"
    )
    price = col("price_per_seat")
    ratio = col("price_ratio")
    route_stats = (
        trips.filter(price > 0)
        .groupBy(*ROUTE)
        .agg(count("*").alias("route_trips"), median(price).alias("route_median"))
        .filter(col("route_trips") >= min_trips)
    )
    trips_with_ratio = skew_aware_join(trips, route_stats, ROUTE).withColumn(
        "price_ratio", price / col("route_median")
    )
    return trips_with_ratio.filter(
        (ratio > factor) | (price * factor < col("route_median"))
    )
