"""Demand models: pickup zone clustering, destination recommendations and departure forecasts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_diff,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    when,
)

from wayline.functions.expressions import or_zero
from wayline.functions.geo import with_points
from wayline.model.rides import BOOKINGS
from wayline.operators.kmeans import cluster_points
from wayline.operators.ranking import top_per_group
from wayline.operators.skew import skew_aware_join, hint_sort_merge_join
from wayline.session import repartition_if_small
from wayline.sources.rides import (
    ARRIVAL_PLACE,
    DEPARTURE_PLACE,
    ROUTE,
    key_by_trip,
    read_live_trips,
)
from wayline.sources.tables import read_table
from wayline.storage.scratch import materialize

# The grouping columns for each scope of passenger similarity, and each scope's weight in the score.
_TOWN = tuple(DEPARTURE_PLACE)
_COUNTRY = ("departure_country",)
_EVERYONE = ("everyone",)
_SCOPE_WEIGHTS = {_TOWN: 1.0, _COUNTRY: 1.0, _EVERYONE: 0.05}
# Smoothing term added to a group's total visits when computing shares, to downweight small groups.
_PRIOR_VISITS = 100

_PASSENGER_KEY = "fk_passenger_id"

_BASELINE_DAYS = 28
# Weekly exponential decay factors for the current level and the long-run average.
_LEVEL_DECAY, _LONG_RUN_DECAY = 0.6, 0.9
# The trip count at which a country's weekly seasonality has the same weight as the global one.
_PRIOR_TRIPS = 2000
_TREND_DAMPING = 0.5


def pickup_zone_clusters(
    spark: SparkSession, data_dir: str, zones: int = 8, tolerance: float = 0.05
) -> DataFrame:
    """Assign each live trip to one of at most `zones` pickup zones per country, using k-means on departure points."""
    trips_with_points = with_points(
        repartition_if_small(read_live_trips(spark, data_dir)), "departure"
    )
    departure_points = trips_with_points.select(
        "pk_trip_id", "departure_country", "departure.*"
    )
    clustered = cluster_points(
        materialize(departure_points.dropna(), "starts"),
        "departure_country",
        zones,
        tolerance,
    )
    return clustered.select(
        "pk_trip_id",
        "departure_country",
        col("cluster").alias("zone_number"),
        col("centre.lat").alias("centre_lat"),
        col("centre.lon").alias("centre_lon"),
    )


def destination_recommendation(
    spark: SparkSession, data_dir: str, split: date = date(2022, 11, 1), k: int = 5
) -> DataFrame:
    """Recommend `k` unvisited destinations to each passenger, based on trips before `split`.

    Passengers are similar if they usually depart from the same town or, more
    loosely, the same country. A destination is scored by its share of visits in those
    scopes, with global popularity as a fallback. The home town determines all three
    scopes, so destinations are ranked once per town, and each passenger is joined to
    just enough top positions to leave `k` after excluding visited destinations.
    """
    bookings = read_table(spark, data_dir, BOOKINGS).select(
        _PASSENGER_KEY, "fk_trip_id"
    )
    trips = key_by_trip(
        read_live_trips(spark, data_dir).filter(col("departure_date") < split), *ROUTE
    )
    booked_trips = skew_aware_join(bookings, trips, ["fk_trip_id"], shuffle=True)
    history = materialize(
        booked_trips.groupBy(_PASSENGER_KEY, *ROUTE).count(), "history"
    )
    visits = materialize(
        history.select(*ARRIVAL_PLACE, _PASSENGER_KEY).distinct(), "visits"
    )
    home_towns = materialize(_find_home_towns(history, visits, k), "homes")
    visits_by_home = skew_aware_join(
        visits, home_towns, [_PASSENGER_KEY], keys_from=history, shuffle=True
    )
    rankings = materialize(_rank_places_by_town(visits_by_home, home_towns), "rankings")

    candidates = skew_aware_join(
        _explode_rank_positions(home_towns),
        rankings,
        [*_TOWN, "position"],
        shuffle=True,
    )
    unvisited = candidates.join(
        hint_sort_merge_join(visits), [_PASSENGER_KEY, *ARRIVAL_PLACE], "left_anti"
    )
    recommendations = top_per_group(
        unvisited, [_PASSENGER_KEY], ["position"], k, "suggestion_rank"
    )
    return recommendations.select(
        _PASSENGER_KEY, "suggestion_rank", *ARRIVAL_PLACE, "score"
    )


def _find_home_towns(history: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Return each passenger's most frequent departure town and the ranking `depth` needed for `k` unvisited places."""
    departure_counts = history.groupBy(_PASSENGER_KEY, *_TOWN).agg(
        F.sum("count").alias("rides")
    )
    home_towns = top_per_group(
        departure_counts, [_PASSENGER_KEY], [desc("rides"), *_TOWN], 1, "nth"
    )
    depths = visits.groupBy(_PASSENGER_KEY).agg(
        (count("*") + k).cast("int").alias("depth")
    )
    return home_towns.join(hint_sort_merge_join(depths), _PASSENGER_KEY).select(
        _PASSENGER_KEY, *_TOWN, lit(True).alias(*_EVERYONE), "depth"
    )


def _explode_rank_positions(df: DataFrame) -> DataFrame:
    return df.withColumn("position", explode(sequence(lit(1), "depth")))


def _rank_places_by_town(visits: DataFrame, home_towns: DataFrame) -> DataFrame:
    """Rank destinations per town by total `score`. Each `position` is exact up to the town's maximum `depth`.

    Pruning candidates to that depth is safe: a destination with no visits from the country is scored
    on its global share alone, so it ranks below every globally more popular one. Likewise, one with
    no visits from the town ranks below every destination ahead of it in the country ranking.
    """
    visit_counts = materialize(
        visits.groupBy(*_TOWN, *_EVERYONE, *ARRIVAL_PLACE).count(), "town-visits"
    )

    def compute_shares(scope: tuple[str, ...]) -> DataFrame:
        share = col("visits") / (
            F.sum("visits").over(Window.partitionBy(*scope)) + _PRIOR_VISITS
        )
        scope_counts = visit_counts.groupBy(*scope, *ARRIVAL_PLACE).agg(
            F.sum("count").alias("visits")
        )
        return scope_counts.select(
            *scope, *ARRIVAL_PLACE, (_SCOPE_WEIGHTS[scope] * share).alias("share")
        )

    def rank_by(order_col: str, scope: tuple[str, ...]) -> Column:
        return (
            row_number()
            .over(Window.partitionBy(*scope).orderBy(desc(order_col), *ARRIVAL_PLACE))
            .alias("position")
        )

    def rank_candidates(candidates: DataFrame, *scopes: tuple[str, ...]) -> DataFrame:
        partition_cols = scopes[0]
        scored = (
            candidates.select(*partition_cols, *_EVERYONE, *ARRIVAL_PLACE)
            .distinct()
            .withColumn("score", lit(0.0))
        )
        for scope in scopes:
            scored = scored.join(
                hint_sort_merge_join(compute_shares(scope)),
                [*scope, *ARRIVAL_PLACE],
                "left",
            )
            scored = scored.withColumn("score", col("score") + or_zero("share")).drop(
                "share"
            )
        return scored.select(
            *partition_cols, *ARRIVAL_PLACE, "score", rank_by("score", partition_cols)
        )

    positions = _explode_rank_positions(
        home_towns.groupBy(*_TOWN, *_EVERYONE).agg(F.max("depth").alias("depth"))
    )
    global_ranking = compute_shares(_EVERYONE).select(
        *ARRIVAL_PLACE, rank_by("share", _EVERYONE)
    )
    candidate_cols = [*_TOWN, *_EVERYONE, *ARRIVAL_PLACE]
    country_candidates = positions.join(
        hint_sort_merge_join(rank_candidates(visit_counts, _COUNTRY, _EVERYONE)),
        [*_COUNTRY, "position"],
    ).select(candidate_cols)
    global_candidates = positions.join(
        hint_sort_merge_join(global_ranking), "position"
    ).select(candidate_cols)
    return rank_candidates(
        visit_counts.select(candidate_cols)
        .union(country_candidates)
        .union(global_candidates),
        _TOWN,
        _COUNTRY,
        _EVERYONE,
    )


def departure_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2022, 11, 30),
    days: int = 28,
) -> DataFrame:
    """Forecast live departures per country for `days` days after `cutoff`, alongside a flat baseline and actuals.

    The forecast is the product of the country's recent daily level, its weekly seasonality
    and a damped trend. Seasonality and trend use data pooled across countries, since estimates
    for small countries are noisy. All past weeks contribute, with exponentially decaying weights.
    """
    horizon_end = cutoff + timedelta(days=days)
    trips = read_live_trips(spark, data_dir).filter(
        col("departure_date") <= horizon_end
    )
    daily_counts = materialize(
        trips.groupBy("departure_country", "departure_date").count(), "departures"
    )
    age_days = date_diff(lit(cutoff), "departure_date")
    weekday = F.weekday("departure_date")
    history = daily_counts.filter(age_days >= 0)
    age_weeks = floor(age_days / 7)

    def sum_weighted_trips(decay: float, condition: Column = lit(True)) -> Column:
        return coalesce(
            F.sum(when(condition, col("count") * F.pow(lit(decay), age_weeks))),
            lit(0.0),
        )

    agg_exprs = [
        sum_weighted_trips(1, age_days < _BASELINE_DAYS).alias("recent"),
        sum_weighted_trips(_LEVEL_DECAY).alias("level"),
        sum_weighted_trips(_LONG_RUN_DECAY).alias("long_run"),
        array(
            *(sum_weighted_trips(_LONG_RUN_DECAY, weekday == day) for day in range(7))
        ).alias("by_weekday"),
    ]
    global_stats = history.agg(*agg_exprs, F.max(age_weeks).alias("oldest")).first()
    level_days, level_age = _weighted_days(_LEVEL_DECAY, global_stats.oldest or 0)
    long_run_days, long_run_age = _weighted_days(
        _LONG_RUN_DECAY, global_stats.oldest or 0
    )
    # Add one trip per day to both rates to avoid division by zero.
    growth = (global_stats.level / level_days + 1) / (
        global_stats.long_run / long_run_days + 1
    )
    daily_growth = growth ** (_TREND_DAMPING / (long_run_age - level_age + 7))

    global_seasonality = lit(
        [
            (trip_count + 1) / (global_stats.long_run + 7)
            for trip_count in global_stats.by_weekday
        ]
    )
    weekday_trips = (
        col("by_weekday")[weekday] + global_seasonality[weekday] * _PRIOR_TRIPS
    )
    weekday_share = weekday_trips / (col("long_run") + _PRIOR_TRIPS)
    baseline = col("recent") / _BASELINE_DAYS
    forecast = (
        col("level")
        / level_days
        * 7
        * weekday_share
        * F.pow(lit(daily_growth), level_age - age_days)
    )
    return (
        history.groupBy("departure_country")
        .agg(*agg_exprs)
        .withColumn(
            "departure_date",
            explode(sequence(lit(cutoff + timedelta(days=1)), lit(horizon_end))),
        )
        .join(
            daily_counts.withColumnRenamed("count", "actual_trips"),
            ["departure_country", "departure_date"],
            "left",
        )
        .withColumns({"baseline_trips": baseline, "forecast_trips": forecast})
        .select(
            "departure_country",
            "departure_date",
            or_zero("actual_trips"),
            "baseline_trips",
            "forecast_trips",
        )
    )


def _weighted_days(decay: float, oldest_week: int) -> tuple[float, float]:
    """Return the effective number of days of history under a weekly decay, and their weighted mean age."""
    weights = [decay**week for week in range(oldest_week + 1)]
    return 7 * sum(weights), 3 + 7 * sum(
        week * weight for week, weight in enumerate(weights)
    ) / sum(weights)
