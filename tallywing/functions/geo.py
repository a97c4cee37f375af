"""Spherical geometry expressions.

A point is a struct of earth-centred Cartesian coordinates (x, y, z) in metres, and a cell is a cube in a 3D grid.
This grid has no discontinuity at the antimeridian and no singularity at the poles. A bounding box is a pair of
points, its minimum and maximum corners. Distances are compared as squared chord lengths, which sort in the same
order as great-circle distances and need no trigonometry. Points are passed as column names.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")

Box = tuple[str, str]


def has_valid_coordinates() -> Column:
    """Return whether `latitude` and `longitude` are in range and not the placeholder (0, 0)."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def lat_lon_grid_cell(cell_size_deg: float) -> Column:
    """Return the `row` and `column` in a lat/lon grid with a south-west origin, or null for invalid coordinates."""
    row = F.least(
        F.floor((F.col("latitude") + 90) / cell_size_deg),
        F.lit(math.ceil(180 / cell_size_deg) - 1),
    )
    column = F.floor(F.pmod(F.col("longitude") + 180, 360) / cell_size_deg)
    return F.when(
        has_valid_coordinates(), F.struct(row.alias("row"), column.alias("column"))
    )


def to_cartesian(latitude: str, longitude: str) -> Column:
    """Convert coordinates in degrees to a Cartesian point. At a pole, all longitudes map to the same point."""
    xy_radius = F.when(
        F.abs(latitude) < 90, EARTH_RADIUS_M * F.cos(F.radians(latitude))
    ).otherwise(0.0)
    return F.struct(
        (xy_radius * F.cos(F.radians(longitude))).alias("x"),
        (xy_radius * F.sin(F.radians(longitude))).alias("y"),
        (EARTH_RADIUS_M * F.sin(F.radians(latitude))).alias("z"),
    )


def _per_axis(template: str) -> Column:
    return F.expr(
        "struct("
        + ", ".join(f"{template.format(axis=axis)} AS {axis}" for axis in AXES)
        + ")"
    )


def _sum_of_squares(template: str) -> Column:
    deltas = (template.format(axis=axis) for axis in AXES)
    return F.expr(" + ".join(f"({delta}) * ({delta})" for delta in deltas))


def gap(a: str, b: str) -> Column:
    """Return the squared Euclidean distance (squared chord length) between two points."""
    return _sum_of_squares(f"{a}.{{axis}} - {b}.{{axis}}")


def min_squared_distance(a: Box, b: Box) -> Column:
    """Return a lower bound on the squared distance between points in two bounding boxes."""
    return _sum_of_squares(
        f"greatest({a[0]}.{{axis}} - {b[1]}.{{axis}}, {b[0]}.{{axis}} - {a[1]}.{{axis}}, 0)"
    )


def max_squared_distance(a: Box, b: Box) -> Column:
    """Return an upper bound on the squared distance between points in two bounding boxes."""
    return _sum_of_squares(
        f"greatest({a[1]}.{{axis}} - {b[0]}.{{axis}}, {b[1]}.{{axis}} - {a[0]}.{{axis}})"
    )


def squared_chord_to_metres(squared_chord: Column) -> Column:
    """Convert a squared chord length to a great-circle distance, rounded to the nearest metre."""
    half_angle = F.asin(
        F.least(F.sqrt(squared_chord) / (2 * EARTH_RADIUS_M), F.lit(1.0))
    )
    return F.when(
        squared_chord.isNotNull(), F.floor(2 * EARTH_RADIUS_M * half_angle + 0.5)
    )


def squared_chord_threshold(distance_m: int) -> float:
    """Return the smallest squared chord length for which `squared_chord_to_metres` exceeds `distance_m`."""
    return (
        2 * EARTH_RADIUS_M * math.sin((distance_m + 0.5) / (2 * EARTH_RADIUS_M))
    ) ** 2


def bounding_box(point: str) -> tuple[Column, Column]:
    """Aggregate points into the `low` and `high` corners of their axis-aligned bounding box."""
    return _per_axis(f"min({point}.{{axis}})").alias("low"), _per_axis(
        f"max({point}.{{axis}})"
    ).alias("high")


def cartesian_grid_cell(point: str, cell_size: str | float) -> Column:
    """Return the grid cell containing a point. Grids nest when the ratio of their cell sizes is a power of two."""
    return _per_axis(f"floor({point}.{{axis}} / double({cell_size}))")
