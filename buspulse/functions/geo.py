"""Geospatial distance and grid functions. A position is a struct of ``latitude`` and ``longitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, floor, radians, sin, sqrt, struct

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def position() -> Column:
    """Build a position struct from the ``latitude`` and ``longitude`` columns."""
    return struct("latitude", "longitude")


def has_gps_fix(point: Column) -> Column:
    """Return whether the position is a GPS fix. Without a fix, the receiver reports null or (0, 0)."""
    latitude = point["latitude"]
    longitude = point["longitude"]
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )


def distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance between two positions in metres, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_M * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def to_cartesian_m(point: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates in metres, keyed by ``AXES``.

    Chord distance never exceeds great-circle distance, so a grid search on these axes finds every
    neighbour, including at the poles and across the antimeridian.
    """
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    xy_radius = EARTH_RADIUS_M * cos(latitude)
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": EARTH_RADIUS_M * sin(latitude),
    }


def to_grid_cell(point: Column, cells_per_degree: int) -> dict[str, Column]:
    """Return the ``cell_y`` and ``cell_x`` indexes of the grid cell containing a position."""
    return {
        "cell_y": floor(point["latitude"] * cells_per_degree),
        "cell_x": floor(point["longitude"] * cells_per_degree),
    }
