"""Counts of published trips by period and departure country.

Rolling and calendar months both start and end at midnight, with inclusive bounds.
A rolling month therefore excludes the rest of the `as_of` day, and a trip published
at exactly midnight on the first of a month falls in two calendar months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lag,
    min_by,
    sequence,
    struct,
    when,
)

from wayline.functions.dates import (
    Period,
    create_calendar_df,
    cast_to_date,
    timestamp_literal,
    start_of_day,
    start_of_month,
)
from wayline.functions.expressions import or_zero
from wayline.model.rides import TRIPS
from wayline.operators.ranking import top_per_group
from wayline.sources.rides import is_live, read_live_trips
from wayline.sources.tables import read_table

# Bounds of the reporting year. AS_OF is also the default reference date for the monthly reports.
FIRST_DAY = date(2022, 1, 1)
AS_OF = date(2022, 12, 31)

_MAX_MONTH_DAYS = 31


def filter_published_in(trips: DataFrame, period: Period) -> DataFrame:
    return trips.filter(period.contains(col("created_at_date")))


def get_top_countries(trips: DataFrame, k: int = 1) -> DataFrame:
    """Return the `k` departure countries with the most trips, breaking ties alphabetically."""
    counts = trips.groupBy("departure_country").agg(
        count("*").alias("num_publications")
    )
    return counts.orderBy(desc("num_publications"), "departure_country").limit(k)


def _trip_counts() -> list[Column]:
    return [
        count_if(is_live()).alias("num_trips"),
        count("*").alias("num_trips_with_deleted"),
    ]


def trips_rolling_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count trips published in the rolling month ending at `as_of`, excluding and including soft-deleted trips."""
    return filter_published_in(
        read_table(spark, data_dir, TRIPS), Period.rolling_month(as_of)
    ).agg(*_trip_counts())


def trips_calendar_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count trips published in the calendar month before `as_of`.

    `num_trips_half_open` excludes the upper bound, so it is additive across months.
    """
    month = Period.last_calendar_month(as_of)
    half_open_count = count_if(
        is_live() & (col("created_at_date") < timestamp_literal(month.end))
    ).alias("num_trips_half_open")
    return filter_published_in(read_table(spark, data_dir, TRIPS), month).agg(
        *_trip_counts(), half_open_count
    )


def top_country_rolling_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, k: int = 1
) -> DataFrame:
    """Return the top `k` countries by live trips published in the rolling month ending at `as_of`."""
    return get_top_countries(
        filter_published_in(
            read_live_trips(spark, data_dir), Period.rolling_month(as_of)
        ),
        k,
    )


def top_country_calendar_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, k: int = 1
) -> DataFrame:
    """Return the top `k` countries by live trips published in the calendar month before `as_of`."""
    return get_top_countries(
        filter_published_in(
            read_live_trips(spark, data_dir), Period.last_calendar_month(as_of)
        ),
        k,
    )


def monthly_country_ranking(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top `k` countries per calendar month, with their share of trips and previous month's count."""
    month = col("publication_month")
    counts = (
        read_live_trips(spark, data_dir)
        .groupBy(
            start_of_month("created_at_date").alias("publication_month"),
            "departure_country",
        )
        .agg(count("*").alias("num_publications"))
    )
    country_window = Window.partitionBy("departure_country").orderBy(month)
    is_consecutive = lag(month).over(country_window) == add_months(month, -1)
    with_previous = counts.withColumn(
        "previous_publications",
        when(is_consecutive, lag("num_publications").over(country_window)),
    )
    share = col("num_publications") / F.sum("num_publications").over(
        Window.partitionBy(month)
    )
    order_by = [desc("num_publications"), "departure_country"]
    return top_per_group(
        with_previous.withColumn("share", share),
        ["publication_month"],
        order_by,
        k,
        "country_rank",
    ).select(
        month,
        "country_rank",
        "departure_country",
        "num_publications",
        "share",
        or_zero("previous_publications"),
    )


def build_rolling_daily_summaries(
    trips: DataFrame,
    start_date: date,
    end_date: date,
    agg_expr: Column,
    *group_columns: str,
) -> DataFrame:
    """Compute `agg_expr` per publication day and explode it to every `as_of` whose rolling month includes that day.

    Trips are pre-aggregated so that only the aggregates are exploded. Trips published exactly at midnight
    are grouped separately, because a rolling month includes only that instant of its final day.
    """
    created_at = col("created_at_date")
    day = col("day")
    as_of = col("as_of")
    summaries = (
        filter_published_in(
            trips, Period(Period.rolling_month(start_date).start, end_date)
        )
        .groupBy(
            cast_to_date(created_at).alias("day"),
            (created_at == start_of_day(created_at)).alias("at_midnight"),
            *group_columns,
        )
        .agg(agg_expr)
    )
    first_as_of = when(col("at_midnight"), day).otherwise(date_add(day, 1))
    exploded = summaries.withColumn(
        "as_of", explode(sequence(first_as_of, date_add(day, _MAX_MONTH_DAYS)))
    )
    return exploded.filter(
        as_of.between(start_date, end_date) & (add_months(as_of, -1) <= day)
    )


def rolling_month_daily_series(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = AS_OF
) -> DataFrame:
    """Return the rolling-month live trip count and top country for each day from `first` to `last`."""
    per_country = (
        build_rolling_daily_summaries(
            read_live_trips(spark, data_dir),
            first,
            last,
            count("*").alias("trips"),
            "departure_country",
        )
        .groupBy("as_of", "departure_country")
        .agg(F.sum("trips").alias("trips"))
    )
    per_day = per_country.groupBy("as_of").agg(
        F.sum("trips").alias("num_trips"),
        min_by("departure_country", struct(-col("trips"), "departure_country")).alias(
            "top_country"
        ),
        F.max("trips").alias("top_publications"),
    )
    daily_series = create_calendar_df(spark, first, last, "as_of").join(
        per_day, "as_of", "left"
    )
    return daily_series.select(
        "as_of", or_zero("num_trips"), "top_country", or_zero("top_publications")
    )
