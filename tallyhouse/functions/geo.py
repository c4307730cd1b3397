"""Geospatial distance helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_coordinates(location: Column) -> Column:
    """Check that a struct's ``latitude`` and ``longitude`` are both non-null."""
    return location["latitude"].isNotNull() & location["longitude"].isNotNull()


def distance_km(origin: Column, dest: Column) -> Column:
    """Compute the haversine distance in km between two structs with ``latitude`` and ``longitude`` in degrees."""
    lat_term = sin(radians(dest["latitude"] - origin["latitude"]) / 2)
    lon_term = sin(radians(dest["longitude"] - origin["longitude"]) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(origin["latitude"]))
        * cos(radians(dest["latitude"]))
        * lon_term
        * lon_term
    )
    clamped = when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))
