"""Test the prediction models on held-out data, edge cases and empty training sets."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.messy import generate_messy_tables
from tests.support import (
    at,
    booking,
    run_sql,
    run_reference_query,
    trip,
    collect_sorted,
    user,
)
from wayline.errors import ConvergenceError
from wayline.plans.predictions import demand, offers
from wayline.plans.predictions.learning import fit_and_predict

VISITS_SQL = """
    SELECT DISTINCT fk_passenger_id, arrival_country, arrival_display_name, departure_date < '2022-11-01'
    FROM bookings JOIN trips ON pk_trip_id = fk_trip_id WHERE deleted_at_date IS NULL"""
DEPARTURES_SQL = """
    SELECT fk_passenger_id, departure_country, departure_display_name
    FROM bookings JOIN trips ON pk_trip_id = fk_trip_id
    WHERE deleted_at_date IS NULL AND departure_date < '2022-11-01'"""


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def split_visits_by_date(data_dir: str) -> tuple[dict, dict]:
    train_visits = defaultdict(set)
    test_visits = defaultdict(set)
    for passenger, country, town, is_train in collect_sorted(
        run_sql(VISITS_SQL, data_dir)
    ):
        (train_visits if is_train else test_visits)[passenger].add((country, town))
    return train_visits, test_visits


def get_validated_recommendations(spark, data_dir: str, train_visits: dict) -> dict:
    """Return each passenger's recommended destinations, asserting they are unvisited, complete and ranked by score."""
    suggested = defaultdict(set)
    scores = defaultdict(list)
    known = set().union(*train_visits.values())
    for passenger, rank, country, town, score in collect_sorted(
        demand.destination_recommendation(spark, data_dir)
    ):
        suggested[passenger].add((country, town))
        scores[passenger].append(score)
        assert rank == len(suggested[passenger]) and score == min(scores[passenger])
    assert suggested.keys() <= train_visits.keys()
    for passenger, visited in train_visits.items():
        assert suggested[passenger] <= known - visited and len(
            suggested[passenger]
        ) == min(5, len(known - visited))
    return suggested


def test_suggested_prices_beat_median_baseline(spark, sample):
    predictions = to_pandas_df(offers.price_suggestion(spark, sample))
    median_sql = "SELECT median(price_per_seat) FROM trips WHERE created_at_date < '2022-11-01' AND price_per_seat > 0"
    ((median,),) = collect_sorted(run_sql(median_sql, sample))
    error = (predictions.suggested_price - predictions.actual_price).abs().median()
    assert error <= 0.6 * (median - predictions.actual_price).abs().median()


def test_booking_probabilities_meet_auc_threshold_and_are_calibrated(spark, sample):
    predictions = to_pandas_df(offers.trip_booking_probability(spark, sample))
    assert compute_roc_auc(predictions.was_booked, predictions.probability) >= 0.63
    assert predictions.probability.mean() == pytest.approx(
        predictions.was_booked.mean(), abs=0.07
    )


def test_driver_propensity_meets_auc_threshold(spark, sample):
    predictions = to_pandas_df(offers.driver_propensity(spark, sample))
    assert compute_roc_auc(predictions.is_driver, predictions.score) >= 0.65


def test_forecast_beats_flat_baseline(spark, sample):
    forecast = to_pandas_df(demand.departure_forecast(spark, sample))
    errors = (
        forecast[["forecast_trips", "baseline_trips"]]
        .sub(forecast.actual_trips, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_trips <= 0.8 * errors.baseline_trips


def test_recommendations_beat_popularity_baseline(spark, sample):
    train_visits, test_visits = split_visits_by_date(sample)
    suggested = get_validated_recommendations(spark, sample, train_visits)
    popular = [
        dest
        for dest, _ in Counter(
            dest for visited in train_visits.values() for dest in visited
        ).most_common()
    ]
    hits = sum(
        bool(suggested[passenger] & test_visits[passenger])
        for passenger in train_visits
    )
    baseline_hits = sum(
        bool(
            test_visits[passenger].intersection(
                [dest for dest in popular if dest not in visited][:5]
            )
        )
        for passenger, visited in train_visits.items()
    )
    assert hits >= 1.2 * baseline_hits


def test_recommendations_match_brute_force_scores_summed_over_all_segments(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    departures = defaultdict(Counter)
    train_visits, _ = split_visits_by_date(data_dir)
    for passenger, *town in collect_sorted(run_sql(DEPARTURES_SQL, data_dir)):
        departures[passenger][tuple(town)] += 1
    homes = {
        passenger: min(towns, key=lambda town: (-towns[town], town))
        for passenger, towns in departures.items()
    }
    visits = defaultdict(Counter)
    for passenger, home in homes.items():
        for segment in home, home[:1], ():
            visits[segment].update(train_visits[passenger])
    totals = {segment: counts.total() + 100 for segment, counts in visits.items()}

    def score(home: tuple, dest: tuple) -> float:
        return sum(
            weight * (visits[s][dest] / totals[s])
            for s, weight in ((home, 1), (home[:1], 1), ((), 0.05))
        )

    actual_scores = defaultdict(list)
    for passenger, _, country, town, value in collect_sorted(
        demand.destination_recommendation(spark, data_dir)
    ):
        assert value == pytest.approx(score(homes[passenger], (country, town)))
        actual_scores[passenger].append(value)
    for passenger, home in homes.items():
        expected = sorted(
            (score(home, dest) for dest in visits[()].keys() - train_visits[passenger]),
            reverse=True,
        )
        assert actual_scores[passenger] == pytest.approx(expected[:5])


def test_recommendations_fall_back_from_town_to_country_to_global_without_broadcast(
    spark, tables, no_room_for_broadcasts
):
    routes = [
        ("North", "Aby", "Known"),
        ("North", "Aby", "Local"),
        *[("South", "Cove", "Abroad")] * 9,
    ]
    routes += [
        ("North", "Bree", f"National {n}") for n in range(1, 5) for _ in range(2)
    ]
    train_fields = {"departure_date": date(2022, 10, 1)}
    trips = [
        trip(
            n,
            departure_country=country,
            departure_display_name=town,
            arrival_display_name=dest,
            **train_fields,
        )
        for n, (country, town, dest) in enumerate(routes)
    ]
    data_dir = tables.put(
        trips=trips, bookings=[booking(n, n, n, n) for n in range(len(trips))]
    )
    expected = ["Local", *(f"National {n}" for n in range(1, 5)), "Abroad"]
    for k in 2, 6:
        result_df = demand.destination_recommendation(spark, data_dir, k=k).where(
            "fk_passenger_id = 0"
        )
        assert collect_sorted(
            result_df, "suggestion_rank", "arrival_display_name"
        ) == list(enumerate(expected[:k], 1))


def test_fit_learns_one_weight_per_category_and_does_not_round_numeric_features(spark):
    df = spark.range(4000).selectExpr(
        "id", "string(id % 300) AS kind", "id % 7 / 20 AS x"
    )
    df = df.selectExpr("*", "hash(kind) % 10 + 5 * x AS y")
    features = {name: col(name) for name in ("kind", "x")}
    is_train = df.id < 3500
    predictions = fit_and_predict(
        df,
        keep=["y"],
        features=features,
        label=df.y,
        is_past=is_train,
        family="gaussian",
    )
    assert (
        max(
            abs(actual - predicted) for actual, predicted in collect_sorted(predictions)
        )
        < 0.02
    )


def test_fit_raises_when_not_converged(spark):
    df = spark.range(200)
    fit_kwargs = {
        "keep": [],
        "features": {"x": df.id},
        "label": df.id % 100 > 20,
        "is_past": df.id < 150,
    }
    with pytest.raises(ConvergenceError):
        fit_and_predict(df, **fit_kwargs, family="binomial", max_iterations=1)


def test_forecast_learns_weekly_seasonality_from_older_history(spark, tables):
    base_trips = [
        trip(1, departure_date=date(2022, 11, 30)),
        trip(2, departure_date=date(2022, 1, 1)),
    ]
    monday_trips = [trip(n, departure_date=date(2022, 7, 4)) for n in range(3, 200)]
    without_mondays, with_mondays = (
        dict(
            collect_sorted(
                demand.departure_forecast(spark, tables.put(trips=trips)),
                "departure_date",
                "forecast_trips",
            )
        )
        for trips in (base_trips, base_trips + monday_trips)
    )
    assert with_mondays[date(2022, 12, 5)] > 2 * without_mondays[date(2022, 12, 5)]


def test_recommends_remaining_destinations_when_most_are_visited(
    spark, messy_dir, as_on_a_cluster
):
    get_validated_recommendations(spark, messy_dir, split_visits_by_date(messy_dir)[0])


@pytest.mark.parametrize("data", ["sample", "messy_dir"])
def test_pickup_zones_have_low_inertia_and_assign_trips_to_nearest_centroid(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    zones = to_pandas_df(demand.pickup_zone_clusters(spark, data_dir))
    active = run_sql(
        "SELECT pk_trip_id FROM trips WHERE deleted_at_date IS NULL", data_dir
    ).to_pandas()
    coords = (
        run_reference_query("trip_coordinates", data_dir)
        .to_pandas()
        .dropna(subset="departure_lat")
        .merge(active)
    )
    assert sorted(zones.pk_trip_id) == sorted(coords.pk_trip_id)

    inertia = single_cluster_inertia = 0
    for _, trips in zones.merge(coords).groupby("departure_country"):
        points = trips[["departure_lat", "departure_lon"]].values
        centres = trips[["centre_lat", "centre_lon"]].values
        means = trips.groupby("zone_number")[
            ["departure_lat", "departure_lon", "centre_lat", "centre_lon"]
        ].mean()
        assert list(means.index) == list(range(1, 9))[: len(means)]
        assert (
            np.linalg.norm(means.values[:, :2] - means.values[:, 2:], axis=1).max()
            <= 0.1
        )
        min_sq_distances = (
            ((points[:, None] - means.values[None, :, 2:]) ** 2).sum(axis=2).min(axis=1)
        )
        assert ((points - centres) ** 2).sum(axis=1) == pytest.approx(
            min_sq_distances, abs=1e-9
        )
        inertia += min_sq_distances.sum()
        single_cluster_inertia += ((points - points.mean(axis=0)) ** 2).sum()
    assert inertia <= 0.2 * single_cluster_inertia


@pytest.mark.parametrize(
    "job", [offers.trip_booking_probability, offers.price_suggestion]
)
def test_messy_trips_get_valid_scores_without_label_leakage(
    spark, messy_dir, tables, job
):
    rows = generate_messy_tables()
    cutoff = at("2022-11-01")
    if job is offers.price_suggestion:
        for row in rows["trips"]:
            row["price_per_seat"] *= 7 if row["created_at_date"] >= cutoff else 1
    else:
        train_trip_ids = {
            row["pk_trip_id"]
            for row in rows["trips"]
            if row["departure_date"] < cutoff.date()
        }
        rows["bookings"] = [
            row for row in rows["bookings"] if row["fk_trip_id"] in train_trip_ids
        ]
    scores, new_scores = (
        [row[-1] for row in collect_sorted(job(spark, path))]
        for path in (messy_dir, tables.put(**rows))
    )
    assert len(scores) > 100 and np.isfinite(scores).all() and min(scores) > 0
    assert new_scores == pytest.approx(scores, rel=1e-3)


def test_forecast_ignores_future_trips_and_covers_country_with_one_old_trip(
    spark, tables
):
    history = [
        trip(1, departure_date=date(2022, 11, 30)),
        trip(2, departure_country="Old", departure_date=date.min),
    ]
    columns = ["departure_country", "departure_date", "forecast_trips"]
    forecast = collect_sorted(
        demand.departure_forecast(spark, tables.put(trips=history)), *columns
    )
    assert len(forecast) == 56 and all(0 <= trips < 1 for *_, trips in forecast)
    extended_dir = tables.put(
        trips=[*history, trip(3), trip(4, departure_country="New")]
    )
    assert (
        collect_sorted(demand.departure_forecast(spark, extended_dir), *columns)
        == forecast
    )


def test_single_class_training_set_predicts_that_class(spark, tables):
    data_dir = tables.put(
        ride_users=[
            user(1),
            user(2, created_at_date=at("2022-07-01"), birthdate=date.max),
        ]
    )
    assert collect_sorted(offers.driver_propensity(spark, data_dir)) == [
        (2, False, 0.0)
    ]


@pytest.mark.parametrize(
    "job",
    [
        offers.price_suggestion,
        offers.trip_booking_probability,
        offers.driver_propensity,
        demand.departure_forecast,
        demand.destination_recommendation,
    ],
)
def test_empty_training_set_returns_no_predictions(spark, tables, job):
    data_dir = tables.put(
        trips=[trip(1)], ride_users=[user(1, created_at_date=at("2022-08-01"))]
    )
    assert job(spark, data_dir).collect() == []


def test_empty_input_returns_no_zones(spark, tables):
    assert demand.pickup_zone_clusters(spark, tables.dir).collect() == []
