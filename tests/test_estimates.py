"""Tests comparing approximate aggregations with exact results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import records, run_sql, collect_sorted
from wayline.model.rides import RIDE_MODEL
from wayline.plans.estimates import sketches
from wayline.plans.quality.profiles import model_column_profile
from wayline.sources.rides import ROUTE

ACTIVE_TRIPS_SQL = "(FROM trips WHERE deleted_at_date IS NULL)"


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, data_root, messy_dir, tables) -> str:
    return {
        "sample": str(data_root / "sf0.1"),
        "messy": messy_dir,
        "empty": tables.dir,
    }[request.param]


def collect_as_map(table) -> dict:
    return {row[:-1]: row[-1] for row in collect_sorted(table)}


def test_approx_distinct_passengers_per_month_and_overall(spark, data_dir):
    exact_sql = f"""
        SELECT departure_country, date_trunc('month', departure_date)::DATE AS month, count(DISTINCT fk_passenger_id)
        FROM bookings JOIN {ACTIVE_TRIPS_SQL} ON pk_trip_id = fk_trip_id GROUP BY departure_country, ROLLUP (month)"""
    estimated = collect_as_map(sketches.approx_distinct_passengers(spark, data_dir))
    assert estimated == pytest.approx(
        collect_as_map(run_sql(exact_sql, data_dir)), rel=0.05, abs=2
    )


def test_approx_active_drivers_per_rolling_month(spark, data_dir):
    exact_sql = f"""
        SELECT day::DATE, count(DISTINCT fk_driver_id)
        FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2022-12-31', INTERVAL 1 DAY) AS days (day)
        LEFT JOIN {ACTIVE_TRIPS_SQL} ON created_at_date BETWEEN day - INTERVAL 1 MONTH AND day GROUP BY day"""
    estimated = collect_as_map(sketches.approx_active_drivers(spark, data_dir))
    assert estimated == pytest.approx(
        collect_as_map(run_sql(exact_sql, data_dir)), rel=0.05, abs=2
    )


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT departure_country, arrival_country, list(price_per_seat) FROM {ACTIVE_TRIPS_SQL}
        WHERE price_per_seat > 0 GROUP BY ALL"""
    prices_by_country_pair = collect_as_map(run_sql(exact_sql, data_dir))
    for origin, destination, trip_count, *quantiles in collect_sorted(
        sketches.approx_price_quantiles(spark, data_dir)
    ):
        prices = prices_by_country_pair.pop((origin, destination))
        assert trip_count == len(prices) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert quantile in prices
            assert (
                sum(price < quantile for price in prices)
                <= (probability + 0.005) * trip_count + 1
            )
            assert (
                sum(price <= quantile for price in prices)
                >= (probability - 0.005) * trip_count - 1
            )
    assert not prices_by_country_pair


def test_approx_frequent_routes_includes_all_frequent_and_no_rare_routes(
    spark, data_dir
):
    exact_counts = collect_as_map(
        run_sql(
            f"SELECT {', '.join(ROUTE)}, count(*) FROM {ACTIVE_TRIPS_SQL} GROUP BY ALL",
            data_dir,
        )
    )
    total = sum(exact_counts.values())
    result = sketches.approx_frequent_routes(spark, data_dir).toArrow()
    estimated_counts = collect_as_map(result.drop_columns("total_trips"))
    assert set(result["total_trips"].to_pylist()) <= {total}
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= estimated_counts.keys()
    for route, count in estimated_counts.items():
        assert (
            exact_counts[route] >= 0.001 * total
            and abs(count - exact_counts[route]) <= 0.001 * total
        )


def test_column_profile_reports_statistics_for_every_column(spark, data_dir):
    profile = {
        (row["table_name"], row["column_name"]): row
        for row in records(model_column_profile(spark, data_dir))
    }
    for table_name in RIDE_MODEL:
        for column, values in (
            pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict().items()
        ):
            row, non_null = profile.pop((table_name, column)), [
                value for value in values if value is not None
            ]
            assert (row["num_rows"], row["null_rows"]) == (
                len(values),
                len(values) - len(non_null),
            )
            assert row["approx_values"] == pytest.approx(len(set(non_null)), rel=0.05)
            assert row["blank_rows"] == sum(
                not str(value).strip(" ") for value in non_null
            )
            if non_null and type(non_null[0]) in (int, str):
                measures = [
                    len(value) if isinstance(value, str) else value
                    for value in non_null
                ]
                assert (row["least"], row["greatest"]) == (
                    str(min(measures)),
                    str(max(measures)),
                )
    assert not profile
