"""Geographic locations as Earth-centred Cartesian coordinates, in kilometres.

The Euclidean distance between two points increases with their great-circle distance, so a uniform
3D grid works as a spatial index, with no special cases for the poles or the antimeridian.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def vector(component: Callable[[str], Column]) -> Column:
    """Build a struct with one field per axis."""
    return F.struct(*[component(axis).alias(axis) for axis in AXES])


def length(component: Callable[[str], Column]) -> Column:
    """Return the Euclidean norm of the vector with the given component on each axis."""
    x, y, z = (component(axis) for axis in AXES)
    return F.sqrt(x * x + y * y + z * z)


def distance(point_a: Column, point_b: Column) -> Column:
    return length(lambda axis: point_a[axis] - point_b[axis])


def is_located(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def position(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates in degrees to a Cartesian point. Equivalent coordinates map to the same point."""
    normalized_lon = (
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(normalized_lon)
    unit_vector = {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }
    return vector(lambda axis: unit_vector[axis] * EARTH_RADIUS_KM)


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the index of the grid cell containing a point, for cubic cells with edge length ``cell_size``."""
    return vector(lambda axis: F.floor(point[axis] / cell_size))


def bounding_box(point: Column) -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of a group's bounding box."""
    low = vector(lambda axis: F.min(point[axis]))
    high = vector(lambda axis: F.max(point[axis]))
    return [low.alias("low"), high.alias("high")]


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length (straight-line distance)."""
    angle = min(arc_km / EARTH_RADIUS_KM, math.pi)
    return 2 * EARTH_RADIUS_KM * math.sin(angle / 2)


def great_circle_km(chord: Column) -> Column:
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )
