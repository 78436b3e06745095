"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(longitude: Column, latitude: Column) -> Column:
    """Check that coordinates in degrees are in range and non-zero; sources use 0 for "no fix"."""
    return (
        (longitude != 0)
        & (F.abs(longitude) <= 180)
        & (latitude != 0)
        & (F.abs(latitude) <= 90)
    )


def position(longitude: Column, latitude: Column) -> Column:
    """Build a position struct that sorts by longitude, then latitude."""
    return F.struct(longitude.alias("longitude"), latitude.alias("latitude"))


def haversine_distance_m(start: Column, end: Column) -> Column:
    """Return the great-circle (haversine) distance between two positions, in metres."""
    sin_half_dlat = F.sin(F.radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(end.longitude - start.longitude) / 2)
    cos_lat_product = F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_ecef(point: Column) -> list[Column]:
    """Convert a position to ECEF x, y, z in metres, avoiding pole and date line discontinuities."""
    longitude = F.radians(point.longitude)
    latitude = F.radians(point.latitude)
    return [
        EARTH_RADIUS_M * F.cos(latitude) * F.cos(longitude),
        EARTH_RADIUS_M * F.cos(latitude) * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    ]


def from_ecef(x: Column, y: Column, z: Column) -> Column:
    """Project an ECEF point (see :func:`to_ecef`) to a surface position, rounded to about 10 cm."""
    angles = F.atan2(y, x), F.atan2(z, F.hypot(x, y))
    return position(*(F.round(F.degrees(angle), 6) for angle in angles))
