"""Distances between points given as (latitude, longitude) in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0

Point = tuple[Column, Column]


def point_from_columns(prefix: str) -> Point:
    """Build a point from the ``<prefix>_lat`` and ``<prefix>_lon`` columns."""
    return col(f"{prefix}_lat"), col(f"{prefix}_lon")


def planar_distance(start: Point, end: Point) -> Column:
    """Compute the published distance: Euclidean on raw degrees, with no antimeridian wrapping."""
    d_lat = end[0] - start[0]
    d_lon = end[1] - start[1]
    return sqrt(d_lat * d_lat + d_lon * d_lon)


def great_circle_km(start: Point, end: Point) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    d_lat = radians(end[0] - start[0])
    d_lon = radians(end[1] - start[1])
    cos_lat_product = cos(radians(start[0])) * cos(radians(end[0]))
    haversine = sin(d_lat / 2) ** 2 + cos_lat_product * sin(d_lon / 2) ** 2
    # abs() guards against rounding error making the sqrt argument negative for antipodal points.
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
