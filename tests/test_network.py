"""Test the graph and search jobs against brute-force results. All emails and phone numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    booking,
    get_executed_plan,
    make_point_json,
    records,
    run_sql,
    run_reference_query,
    step,
    trip,
    collect_sorted,
    user,
)
from wayline.operators.components import connected_components
from wayline.operators.cooccurrence import find_candidate_cooccurrences
from wayline.plans.network import people, places
from wayline.portable_sql import portable_sql
from wayline.storage.scratch import IterationState


def query_ride_pairs(data_dir) -> list[tuple[int, int]]:
    return collect_sorted(
        run_sql(portable_sql("plans.rides", "rides"), data_dir), "passenger", "driver"
    )


def write_ride_tables(tables, rides: list[tuple[int, int]]) -> str:
    """Write one trip and booking per (passenger, driver) pair and return the data directory."""
    return tables.put(
        trips=[trip(n, driver) for n, (_, driver) in enumerate(rides)],
        bookings=[
            booking(n, n, n, passenger) for n, (passenger, _) in enumerate(rides)
        ],
    )


def assert_valid_pagerank(spark, data_dir) -> None:
    rides = query_ride_pairs(data_dir)
    index = {
        user_id: n
        for n, user_id in enumerate(
            sorted({user_id for ride in rides for user_id in ride})
        )
    }
    adj = np.zeros((len(index), len(index)))
    for passenger, driver in rides:
        adj[index[driver], index[passenger]] += 1
    adj[:, adj.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adj / adj.sum(axis=0),
        np.full(len(index), 0.15 / len(index)),
    )

    user_ids, scores, rides_given = zip(
        *collect_sorted(people.driver_trust_rank(spark, str(data_dir)))
    )
    assert list(user_ids) == list(index)
    assert np.allclose(scores, exact, rtol=1e-7, atol=0)
    assert Counter(dict(zip(user_ids, rides_given))) == Counter(
        driver for _, driver in rides
    )


def test_trust_rank_matches_exact_pagerank_on_sample_data(spark, data_root):
    assert_valid_pagerank(spark, data_root / "sf0.01")


def test_trust_rank_matches_exact_pagerank_on_skewed_data(
    spark, messy_dir, as_on_a_cluster
):
    assert_valid_pagerank(spark, messy_dir)


@pytest.mark.parametrize(
    "rides", [[(1, 2), (3, 2), (4, 4)], [(1, 2), (2, 1), (3, 1), (3, 1), (3, 4)]]
)
def test_trust_rank_handles_acyclic_and_cyclic_graphs(spark, tables, rides):
    assert_valid_pagerank(spark, write_ride_tables(tables, rides))


def test_trust_rank_runs_without_broadcast(spark, tables, no_room_for_broadcasts):
    assert_valid_pagerank(
        spark, write_ride_tables(tables, [(1, 2), (2, 3), (3, 1), (3, 4), (5, 1)])
    )


def test_communities_have_high_modularity_on_sample_data(spark, data_root):
    rides = query_ride_pairs(data_root / "sf0.01")
    rows = records(people.ride_communities(spark, str(data_root / "sf0.01")))
    community = {row["user_id"]: row["community_id"] for row in rows}
    volumes = Counter(community[user_id] for ride in rides for user_id in ride)
    internal_edges = sum(
        community[passenger] == community[driver] for passenger, driver in rides
    )
    assert (
        internal_edges / len(rides)
        - sum((volume / 2 / len(rides)) ** 2 for volume in volumes.values())
        >= 0.355
    )

    sizes = Counter(community.values())
    assert {row["user_id"]: row["num_rides"] for row in rows} == Counter(
        user_id for ride in rides for user_id in ride
    )
    assert all(row["community_size"] == sizes[row["community_id"]] for row in rows)
    assert all(
        community[community_id] == community_id <= user_id
        for user_id, community_id in community.items()
    )


def test_disconnected_riders_never_share_a_community(spark, tables, as_on_a_cluster):
    star_edges = [
        (hub + n, hub)
        for hub, size in ((1000, 600), (2000, 3), (3000, 1))
        for n in range(1, size + 1)
    ]
    rows = collect_sorted(
        people.ride_communities(spark, write_ride_tables(tables, star_edges)),
        "user_id",
        "community_id",
    )
    assert len(rows) == 607 and all(
        user_id // 1000 == community_id // 1000 for user_id, community_id in rows
    )


def test_community_detection_broadcasts_only_community_volumes(
    spark, tables, monkeypatch
):
    plans, advance = [], IterationState.advance

    def capture_plan_and_advance(self, df, **kwargs):
        plans.append(get_executed_plan(df))
        return advance(self, df, **kwargs)

    monkeypatch.setattr(IterationState, "advance", capture_plan_and_advance)
    result_df = people.ride_communities(
        spark, write_ride_tables(tables, [(1, 2), (2, 3), (3, 1), (4, 5)])
    )
    assert collect_sorted(result_df, "user_id", "community_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
    ]
    assert set(
        re.findall(
            r"BroadcastHashJoin \[(\w+)", "".join(plans) + get_executed_plan(result_df)
        )
    ) == {"option"}


def test_connected_components_runs_without_broadcast(spark, no_room_for_broadcasts):
    edges_df = spark.range(5).selectExpr("id AS a", "id + 1 AS b")
    assert collect_sorted(connected_components(edges_df)) == [
        (node, 0) for node in range(6)
    ]


def test_long_chain_of_duplicate_accounts_forms_one_group(spark, tables):
    ids = random.Random(1).sample(range(10, 10_000), 300)
    chain = [
        user(i, email=f"{n // 2}@mail.example", phone=f"000-{(n + 1) // 2:04d}")
        for n, i in enumerate(ids)
    ]
    duplicates_df = people.duplicate_accounts(
        spark, tables.put(ride_users=[*chain, user(1), user(2)])
    )
    assert collect_sorted(duplicates_df) == [
        (user_id, min(ids), 300, min(ids)) for user_id in sorted(ids)
    ]


def test_cheapest_fares_match_bellman_ford(spark, tables, as_on_a_cluster):
    rng = random.Random(2)
    edges = [
        (f"P{rng.randrange(40)}", f"P{rng.randrange(45)}", rng.randint(-1, 9))
        for _ in range(120)
    ]
    edges += [("Hub", "P1", 5)] * 300 + [
        ("Hub", "C0", 1),
        ("Hub", "C11", 50),
        ("Hub", "Hub", 1),
    ]
    edges += [(f"C{n}", f"C{n + 1}", 1) for n in range(11)]
    trips = [
        trip(
            n,
            departure_display_name=start,
            arrival_display_name=end,
            price_per_seat=price,
        )
        for n, (start, end, price) in enumerate(edges)
    ]
    min_cost, min_hops = {"Hub": (0, 0)}, {"Hub": 0}
    for start, end, price in edges * 60:
        if price > 0 and start in min_cost:
            path_cost = (min_cost[start][0] + price, min_cost[start][1] + 1)
            min_cost[end] = min(path_cost, min_cost.get(end, path_cost))
            min_hops[end] = min(min_hops[start] + 1, min_hops.get(end, len(edges)))
    fares_df = places.cheapest_fares_from_hub(spark, tables.put(trips=trips))
    assert collect_sorted(fares_df) == sorted(
        ("North", name, *min_cost[name], min_hops[name]) for name in min_cost
    )


def test_itinerary_handles_trips_exceeding_steps_per_task(spark, tables):
    rng = random.Random(3)
    points = [make_point_json(40 + n / 100, 4) for n in range(71)]
    ids = rng.sample(range(1000, 2000), 70)
    steps = [
        step(i, 1, start, end, i) for i, start, end in zip(ids, points, points[1:])
    ]
    steps += [
        step(n, 2, rng.choice(points[:5]), rng.choice(points[:5])) for n in range(60)
    ]
    steps += [step(100 + n, 3, points[0], "broken") for n in range(40)] + [
        step(200, 4, points[0], points[-1])
    ]
    trips = [
        trip(n, departure_gps_coordinate=points[0], arrival_gps_coordinate=points[-1])
        for n in range(1, 5)
    ]
    data_dir = tables.put(trips=trips, trip_steps=steps)
    itinerary_df = places.trip_itinerary(spark, data_dir, steps_per_task=32)
    assert_same_rows(itinerary_df, run_reference_query("trip_itinerary", data_dir))


def test_itinerary_handles_chains_cycles_and_branches_in_long_trips(spark, tables):
    rng = random.Random(8)
    points = [make_point_json(40 + n / 100, 4) for n in range(60)]
    steps = []
    for trip_id in range(1, 13):
        path = [points[0], *rng.choices(points[:55], k=rng.randint(5, 50))]
        cycle = [
            (points[55], points[56]),
            (points[56], points[57]),
            (points[57], points[55]),
            (points[58], points[58]),
        ]
        legs = [*zip(path, path[1:]), *cycle, (points[1], "broken")]
        rng.shuffle(legs)
        steps += [
            step(100 * trip_id + n, trip_id, start, end, n)
            for n, (start, end) in enumerate(legs)
        ]
    trips = [
        trip(
            n, departure_gps_coordinate=points[0], arrival_gps_coordinate=points[n - 1]
        )
        for n in range(1, 13)
    ]
    data_dir = tables.put(trips=trips, trip_steps=steps)
    itinerary_df = places.trip_itinerary(spark, data_dir, steps_per_task=16)
    assert_same_rows(itinerary_df, run_reference_query("trip_itinerary", data_dir))


def test_itinerary_resolves_long_chain_in_logarithmic_iterations(
    spark, tables, monkeypatch
):
    calls, advance = [], IterationState.advance
    monkeypatch.setattr(
        IterationState,
        "advance",
        lambda *args, **kwargs: calls.append(1) or advance(*args, **kwargs),
    )
    points = [make_point_json(n / 1000, 4) for n in range(50_001)]
    ids = random.Random(5).sample(range(50_000), 50_000)
    steps = [
        step(i, 1, start, end, 2) for i, start, end in zip(ids, points, points[1:])
    ]
    trips = [
        trip(1, departure_gps_coordinate=points[0], arrival_gps_coordinate=points[-1])
    ]
    itinerary_df = places.trip_itinerary(
        spark, tables.put(trips=trips, trip_steps=steps)
    )
    assert collect_sorted(itinerary_df) == sorted(
        (i, 1, number, 2 * number, True) for number, i in enumerate(ids, 1)
    )
    assert len(calls) <= 20


def test_single_cooccurrence_in_large_groups_yields_no_candidate_pairs(spark):
    grid = spark.range(150 * 150).selectExpr(
        "id AS member", "explode(array(id % 150, 150 + id div 150)) AS occasion"
    )
    assert find_candidate_cooccurrences(
        grid.selectExpr("*", "occasion AS slot"), crowd_limit=64
    ).isEmpty()


def test_finds_all_co_traveller_pairs_in_large_groups(spark, messy_dir):
    expected = run_reference_query("co_traveller_pairs", messy_dir)
    assert expected.num_rows > 100
    assert_same_rows(
        people.co_traveller_pairs(spark, messy_dir, crowd_limit=4), expected
    )


def test_replacement_search_matches_brute_force_on_busy_route(spark, tables):
    rng = random.Random(4)

    def jitter(lat: float, lon: float) -> str:
        spread = rng.choice([0, 0.001, 0.1])
        return make_point_json(
            round(lat + rng.uniform(-spread, spread), 4),
            round(lon + rng.uniform(-spread, spread), 4),
        )

    trips = [
        trip(
            n,
            departure_gps_coordinate=jitter(50, 4),
            arrival_gps_coordinate=jitter(51, 4),
            price_per_seat=n,
        )
        for n in range(700)
    ]
    deleted_trips = [
        row | {"deleted_at_date": row["created_at_date"]} for row in trips[:100]
    ]
    data_dir = tables.put(trips=deleted_trips + trips[100:])
    expected = run_reference_query("replacement_trip_search", data_dir)
    assert_same_rows(places.replacement_trip_search(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job",
    [people.driver_trust_rank, people.ride_communities, places.cheapest_fares_from_hub],
)
def test_empty_input_returns_no_rows(spark, tables, job):
    assert job(spark, tables.dir).collect() == []
