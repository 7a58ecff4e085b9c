"""Per-group k-means clustering that fits all groups at once.

MLlib's KMeans fits one model per call, which would require looping over the
groups and scanning the data for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_repeat,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from wayline.operators.skew import skew_aware_join
from wayline.storage.scratch import IterationState, materialize

_SEED_GRID_SIZE = 128


def cluster_points(
    points: DataFrame, group_col: str, k: int, tolerance: float
) -> DataFrame:
    """Cluster each group by `lat` and `lon`, adding a 1-based `cluster` id and its centroid, `centre`.

    Every row is assigned to its nearest centroid, no cluster is empty, and
    each centroid is within `tolerance` of the mean of its rows.
    """
    weighted_points = materialize(
        points.groupBy("lat", "lon", group_col).agg(count("*").alias("weight")),
        "places",
    )
    # Always read centroids back from scratch storage so Spark knows their size when planning a broadcast.
    centroids = materialize(_init_centroids(weighted_points, group_col, k), "seeds")
    state = IterationState("centres")
    shift = sqrt(_squared_distance(col("centre"), col("mean")))
    while True:
        clusters = (
            _assign_nearest_centroid(weighted_points, centroids, group_col)
            .groupBy(group_col, "centre")
            .agg(_weighted_centroid().alias("mean"))
        )
        checkpoint = state.advance(clusters, shift=F.max(shift))
        if (checkpoint.figures["shift"] or 0.0) <= tolerance:
            break
        centroids = _collect_centroids(checkpoint.rows, group_col, "mean")

    # Use the centroids from before the last update, since convergence was checked on their clusters.
    cluster_id = array_position("centres", col("centre")).cast("int").alias("cluster")
    return _assign_nearest_centroid(
        points, _collect_centroids(checkpoint.rows, group_col, "centre"), group_col
    ).select(*points.columns, cluster_id, "centre")


def _assign_nearest_centroid(
    points: DataFrame, centroids: DataFrame, group_col: str
) -> DataFrame:
    """Add a `centre` column with the nearest centroid in each point's group."""
    point = struct("lat", "lon")
    distances = transform(
        "centres",
        lambda centroid: struct(
            _squared_distance(point, centroid), centroid.alias("centre")
        ),
    )
    return skew_aware_join(points, centroids, [group_col]).withColumn(
        "centre", array_min(distances)["centre"]
    )


def _collect_centroids(
    clusters: DataFrame, group_col: str, centroid_col: str
) -> DataFrame:
    return clusters.groupBy(group_col).agg(
        sort_array(collect_list(centroid_col)).alias("centres")
    )


def _weighted_centroid() -> Column:
    weight = col("weight")
    return struct(
        *(
            (F.sum(col(axis) * weight) / F.sum(weight)).alias(axis)
            for axis in ("lat", "lon")
        )
    )


def _squared_distance(a: Column, b: Column) -> Column:
    dlat = a["lat"] - b["lat"]
    dlon = a["lon"] - b["lon"]
    return dlat * dlat + dlon * dlon


def _init_centroids(weighted_points: DataFrame, group_col: str, k: int) -> DataFrame:
    """Pick initial centroids from a fixed-size grid over each group's extent, using a greedy variant of k-means++."""
    extent = greatest(
        F.max("lat") - F.min("lat"), F.max("lon") - F.min("lon"), lit(1e-6)
    )
    cell_sizes = materialize(
        weighted_points.groupBy(group_col).agg(
            (extent / _SEED_GRID_SIZE).alias("size")
        ),
        "grids",
    )
    cells = (
        skew_aware_join(weighted_points, cell_sizes, [group_col])
        .groupBy(
            group_col, floor(col("lat") / col("size")), floor(col("lon") / col("size"))
        )
        .agg(F.sum("weight").alias("weight"), _weighted_centroid().alias("mean"))
        .groupBy(group_col)
        .agg(collect_list(struct("weight", "mean")).alias("cells"))
    )

    def add_seed(seeds: Column, _: Column) -> Column:
        def score_cell(cell: Column) -> Column:
            min_squared_distance = array_min(
                transform(seeds, lambda seed: _squared_distance(cell["mean"], seed))
            )
            return struct(cell["weight"] * min_squared_distance, cell["mean"])

        return array_append(seeds, array_max(transform("cells", score_cell))["mean"])

    seeds = aggregate(
        array_repeat(lit(0), k - 1), array(array_max("cells")["mean"]), add_seed
    )
    return cells.select(group_col, array_distinct(seeds).alias("centres"))
