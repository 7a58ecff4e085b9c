"""Geospatial functions on points represented as `struct<lat, lon>` in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    cos,
    get,
    inline,
    lit,
    nanvl,
    radians,
    sin,
    size,
    sqrt,
    struct,
    substring_index,
    when,
)

from wayline.functions.expressions import let
from wayline.functions.json_text import parse_object

EARTH_RADIUS_KM = 6371.0

# Fast-path format used by nearly all points: only `type` and `coordinates`, in either order, with plain decimals.
_DECIMAL_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?"
_TYPE = r'"type": ?"Point"'
_COORDINATES = rf'"coordinates": ?\[{_DECIMAL_PATTERN}, ?{_DECIMAL_PATTERN}\]'
_SIMPLE_POINT_PATTERN = (
    rf"\A\{{ ?(?:{_TYPE}, ?{_COORDINATES}|{_COORDINATES}, ?{_TYPE}) ?\}}\z"
)


def _extract_simple_coordinates(text: Column) -> Column:
    """Extract coordinates from the fast-path format, or return null. This is much cheaper than parsing JSON."""
    pair = substring_index(substring_index(text, "[", -1), "]", 1)
    coordinates = [substring_index(pair, ",", side).cast("double") for side in (1, -1)]
    return when(text.rlike(_SIMPLE_POINT_PATTERN), array(*coordinates))


def _parse_json_coordinates(text: Column) -> Column:
    parsed = parse_object(text, "type: string", "coordinates: array<double>")
    return let(
        parsed, lambda point: when(point["type"] == "Point", point["coordinates"])
    )


def _coordinates_to_point(coordinates: Column) -> Column:
    """Build a point, or null if invalid. The ride-share model stores latitude first, unlike standard GeoJSON."""
    lat = get(coordinates, 0)
    lon = get(coordinates, 1)
    is_valid = (size(coordinates) == 2) & lat.between(-90, 90) & lon.between(-180, 180)
    return when(is_valid, struct(lat.alias("lat"), lon.alias("lon")))


def with_points(df: DataFrame, *endpoints: str) -> DataFrame:
    """Add `departure` and `arrival` points, or only the given `endpoints`, parsed from their GeoJSON columns.

    A point is null unless its GeoJSON is a Point with two in-range coordinates.
    The coordinates pass through a generator (`inline`) to stop the optimizer from
    duplicating the parse in every downstream filter and field access.
    """
    json_cols = {
        name: col(f"{name}_gps_coordinate")
        for name in endpoints or ("departure", "arrival")
    }
    coordinates = [
        coalesce(name, _parse_json_coordinates(text)).alias(f"_{name}")
        for name, text in json_cols.items()
    ]
    return (
        df.withColumns(
            {
                name: _extract_simple_coordinates(text)
                for name, text in json_cols.items()
            }
        )
        .select(*df.columns, inline(array(struct(*coordinates))))
        .select(
            *df.columns,
            *(_coordinates_to_point(col(f"_{name}")).alias(name) for name in json_cols),
        )
    )


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance using the haversine formula, or null if either point is null."""
    sin_half_dlat = sin(radians(b["lat"] - a["lat"]) / 2)
    sin_half_dlon = sin(radians(b["lon"] - a["lon"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(a["lat"]))
        * cos(radians(b["lat"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    # Rounding can push the haversine of antipodal points slightly above 1.
    return nanvl(asin(sqrt(haversine)), lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def to_cartesian_km(point: Column) -> list[Column]:
    """Convert a point to Earth-centred x, y and z coordinates.

    Two points never differ on any axis by more than their distance, even across a pole or the date line.
    """
    lat = radians(point["lat"])
    lon = radians(point["lon"])
    return [
        cos(lat) * cos(lon) * EARTH_RADIUS_KM,
        cos(lat) * sin(lon) * EARTH_RADIUS_KM,
        sin(lat) * EARTH_RADIUS_KM,
    ]
