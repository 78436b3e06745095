"""Geospatial distance join, implemented as an equi-join on a 3D grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfolio.functions.geo import haversine_distance_m, to_ecef

_AXES = ["_x", "_y", "_z"]


def join_within_radius(
    points: DataFrame, places: DataFrame, radius_m: float
) -> DataFrame:
    """Left join each point to every place at most ``radius_m`` away, and add ``distance_m``.

    ``points`` must have a ``point`` position column and ``places`` a ``place`` position column. An
    unmatched point yields one row, with nulls. ECEF coordinates are bucketed into grid cells two
    radii wide: each point maps to one cell, and each place is replicated to the eight cells that
    its search radius can overlap.
    """
    cell_size_m = 2.0 * radius_m
    for axis, coord_m in zip(_AXES, to_ecef(F.col("point"))):
        points = points.withColumn(axis, F.floor(coord_m / cell_size_m))
    for axis, coord_m in zip(_AXES, to_ecef(F.col("place"))):
        min_index = F.floor((coord_m - radius_m) / cell_size_m)
        places = places.withColumn(
            f"{axis}_reached", F.explode(F.array(min_index, min_index + 1))
        )

    distance = haversine_distance_m(F.col("point"), F.col("place"))
    same_grid_cell = [F.col(axis) == F.col(f"{axis}_reached") for axis in _AXES]
    return (
        points.join(places, [*same_grid_cell, distance <= radius_m], "left")
        .withColumn("distance_m", distance)
        .drop(*_AXES, *(f"{axis}_reached" for axis in _AXES))
    )
