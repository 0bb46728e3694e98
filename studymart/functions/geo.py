"""Coordinate and distance calculations on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are both non-null and in range. NaN is out of range."""
    return F.expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def cartesian_position() -> Column:
    """Convert ``latitude`` and ``longitude`` to a struct of Earth-centred x, y and z coordinates in kilometres.

    Cartesian coordinates need no special handling at the antimeridian or the poles.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axis_distance = F.cos(latitude) * EARTH_RADIUS_KM
    return F.struct(
        (axis_distance * F.cos(longitude)).alias("x"),
        (axis_distance * F.sin(longitude)).alias("y"),
        (F.sin(latitude) * EARTH_RADIUS_KM).alias("z"),
    )


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance; the inverse of :func:`chord_km`."""
    return F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0))) * (
        2 * EARTH_RADIUS_KM
    )


def great_circle_km(a: str, b: str) -> Column:
    """Return the great-circle distance between two :func:`cartesian_position` columns."""
    return arc_km(
        F.expr(
            f"sqrt(pow({a}.x - {b}.x, 2) + pow({a}.y - {b}.y, 2) + pow({a}.z - {b}.z, 2))"
        )
    )
