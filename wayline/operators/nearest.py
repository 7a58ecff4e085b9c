"""k-nearest-neighbour search that matches journey requests to offers by departure and arrival points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    xxhash64,
)

from wayline.functions.geo import distance_km, to_cartesian_km
from wayline.operators.ranking import top_per_group
from wayline.operators.skew import skew_aware_join
from wayline.storage.scratch import IterationState

_ENDPOINTS = ("departure", "arrival")
_AXES = [f"{endpoint}_{axis}" for endpoint in _ENDPOINTS for axis in "xyz"]
_CELL_KEY = ["day", "cell"]

# Initial cell width, in search radii. Subdivision stops below one metre, the precision to which detours are rounded.
_INITIAL_CELL_RADII = 6
_MIN_CELL_KM = 0.0005
_ROUNDING_TOLERANCE_KM = 0.001


def find_nearest_journeys(
    requests: DataFrame,
    offers: DataFrame,
    radius_km: float,
    k: int,
    offers_per_cell: int = 32,
) -> DataFrame:
    """Return the `k` nearest same-day offers per request as `wanted_id`, `offer_id`, `detour_m` and `rank`.

    Both inputs must have `id`, `day` and the points `departure` and `arrival`.
    Each offer endpoint must be within `radius_km` of the request's. Offers are
    ranked by detour, the sum of both distances, with ties broken by lowest id.

    This is an exact branch-and-bound search on a grid over both endpoints. Each
    iteration compares a request with at most `offers_per_cell` offers per nearby
    cell. Denser cells are subdivided, and subcells are searched only for requests
    whose top `k` they could still improve. This avoids a cross join on busy routes.
    """
    cell_size = radius_km * _INITIAL_CELL_RADII
    journeys = _add_cartesian_coordinates(requests).withColumnsRenamed(
        {name: f"wanted_{name}" for name in ("id", *_ENDPOINTS)}
    )
    candidate_cells = _initial_candidate_cells(journeys, cell_size, radius_km)
    offers = _add_cartesian_coordinates(offers).withColumnRenamed("id", "offer_id")
    top_k = None
    states = {
        name: IterationState(name) for name in ("met", "best", "offers", "visits")
    }
    while True:
        offers = offers.withColumn(
            "cell", _cell_id([floor(col(axis) / cell_size) for axis in _AXES])
        )
        if cell_size < _MIN_CELL_KM:
            return _update_top_k(candidate_cells, offers, top_k, radius_km, k)
        first_offers = top_per_group(
            offers, _CELL_KEY, ["offer_id"], offers_per_cell, "nth"
        )
        batch = states["met"].advance(first_offers, fullest=F.max("nth"))
        updated_top_k = _update_top_k(candidate_cells, batch.rows, top_k, radius_km, k)
        if (batch.figures["fullest"] or 0) < offers_per_cell:
            return updated_top_k

        top_k, cell_size = states["best"].advance(updated_top_k).rows, cell_size / 2
        # Among same-day offers with identical endpoints, only the k lowest ids can be selected.
        remaining_offers = offers.join(
            batch.rows.select("offer_id"), "offer_id", "left_anti"
        )
        eligible_offers = top_per_group(
            remaining_offers, ["day", *_ENDPOINTS], ["offer_id"], k, "nth"
        ).drop("nth")
        offers = states["offers"].advance(eligible_offers).rows
        kth_matches = top_k.filter(col("rank") == k)
        refined_cells = states["visits"].advance(
            _refine_candidate_cells(
                candidate_cells, offers, kth_matches, cell_size, radius_km
            )
        )
        if not refined_cells.count:
            return top_k
        candidate_cells = refined_cells.rows


def _add_cartesian_coordinates(journeys: DataFrame) -> DataFrame:
    coords = [
        coord for endpoint in _ENDPOINTS for coord in to_cartesian_km(col(endpoint))
    ]
    return journeys.select(
        "id",
        "day",
        *_ENDPOINTS,
        *(coord.alias(axis) for coord, axis in zip(coords, _AXES)),
    )


def _cell_id(indexes: list[Column]) -> Column:
    return xxhash64(*indexes)


def _initial_candidate_cells(
    journeys: DataFrame, cell_size: float, radius_km: float
) -> DataFrame:
    """Pair each journey with every cell its search radius may overlap: one or two along each axis."""
    padded_radius = radius_km + _ROUNDING_TOLERANCE_KM
    expanded = journeys
    for axis in _AXES:
        indexes = sequence(
            floor((col(axis) - padded_radius) / cell_size),
            floor((col(axis) + padded_radius) / cell_size),
        )
        expanded = expanded.withColumn(f"index_{axis}", explode(indexes))
    return expanded.select(
        *journeys.columns,
        _cell_id([col(f"index_{axis}") for axis in _AXES]).alias("cell"),
    )


def _update_top_k(
    candidate_cells: DataFrame,
    offers: DataFrame,
    top_k: DataFrame | None,
    radius_km: float,
    k: int,
) -> DataFrame:
    """Return the best `k` matches per request from the offers in `candidate_cells` and the previous `top_k`."""
    distances = {
        f"{endpoint}_km": distance_km(col(f"wanted_{endpoint}"), col(endpoint))
        for endpoint in _ENDPOINTS
    }
    departure_km, arrival_km = map(col, distances)
    matches = (
        skew_aware_join(
            candidate_cells.drop(*_AXES),
            offers.select(*_CELL_KEY, "offer_id", *_ENDPOINTS),
            _CELL_KEY,
        )
        .withColumns(distances)
        .filter((departure_km <= radius_km) & (arrival_km <= radius_km))
        .select(
            "wanted_id",
            "offer_id",
            F.round((departure_km + arrival_km) * 1000)
            .cast("bigint")
            .alias("detour_m"),
        )
    )
    if top_k is not None:
        matches = matches.union(top_k.drop("rank"))
    return top_per_group(matches, ["wanted_id"], ["detour_m", "offer_id"], k, "rank")


def _refine_candidate_cells(
    candidate_cells: DataFrame,
    offers: DataFrame,
    kth_matches: DataFrame,
    cell_size: float,
    radius_km: float,
) -> DataFrame:
    """Subdivide candidate cells, keeping subcells whose offer bounding box is close enough to improve the top k."""
    subcell = _cell_id([floor(col(axis) / cell_size) for axis in _AXES]).alias("part")
    bounding_boxes = offers.groupBy(*_CELL_KEY, subcell).agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )

    def axis_distance(axis: str) -> Column:
        return greatest(
            col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"), lit(0.0)
        )

    def distance_to_box(endpoint: str) -> Column:
        return sqrt(
            sum(axis_distance(axis) ** 2 for axis in _AXES if axis.startswith(endpoint))
        )

    departure_km, arrival_km = map(distance_to_box, _ENDPOINTS)
    max_detour_km = coalesce(col("detour_m") / 1000, lit(2.0 * radius_km))
    within_radius = (
        greatest(departure_km, arrival_km) <= radius_km + _ROUNDING_TOLERANCE_KM
    )
    with_bounds = candidate_cells.join(
        kth_matches.select("wanted_id", "detour_m"), "wanted_id", "left"
    )
    return (
        skew_aware_join(
            with_bounds, bounding_boxes, _CELL_KEY, keys_from=candidate_cells
        )
        .filter(
            within_radius
            & (departure_km + arrival_km <= max_detour_km + _ROUNDING_TOLERANCE_KM)
        )
        .withColumn("cell", col("part"))
        .select(candidate_cells.columns)
    )
