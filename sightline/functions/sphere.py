"""Coordinate and distance functions for a spherical Earth.

Proximity uses Cartesian coordinates, which are continuous across the poles and the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def distance_m(
    latitude: Column | str,
    longitude: Column | str,
    other_latitude: Column | str,
    other_longitude: Column | str,
) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    lat1 = F.radians(latitude)
    lat2 = F.radians(other_latitude)
    delta_lon = F.radians(other_longitude) - F.radians(longitude)
    haversine = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(
        F.sin(delta_lon / 2), 2
    )
    return F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine))) * (
        2 * EARTH_RADIUS_M
    )


def to_cartesian(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` columns, in metres."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    xy_radius = F.cos(lat) * EARTH_RADIUS_M
    return {
        "x": xy_radius * F.cos(lon),
        "y": xy_radius * F.sin(lon),
        "z": F.sin(lat) * EARTH_RADIUS_M,
    }


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to a chord (straight-line) distance, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def chord_to_arc_m(chord_m: Column) -> Column:
    """Convert a chord (straight-line) distance to a great-circle distance, in metres."""
    return F.asin(F.least(chord_m / (2 * EARTH_RADIUS_M), F.lit(1.0))) * (
        2 * EARTH_RADIUS_M
    )
