"""Geometry on a spherical Earth. Positions are structs of x, y and z in metres from its centre."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether the row's ``latitude`` and ``longitude`` are valid degrees. Returns false for NaN."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def position() -> Column:
    """Return the row's Cartesian position, which needs no special handling at the poles or the antimeridian."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axis_distance = F.cos(latitude) * EARTH_RADIUS_M
    return F.struct(
        (axis_distance * F.cos(longitude)).alias("x"),
        (axis_distance * F.sin(longitude)).alias("y"),
        (F.sin(latitude) * EARTH_RADIUS_M).alias("z"),
    )


def arc_to_chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_metres / (2 * EARTH_RADIUS_M))


def _arc_metres(offsets: list[str]) -> Column:
    chord = F.sqrt(F.expr(" + ".join(f"pow({offset}, 2)" for offset in offsets)))
    return F.rint(
        F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0))) * (2 * EARTH_RADIUS_M)
    )


def great_circle_distance(a: str, b: str) -> Column:
    """Return the great-circle distance between two position columns, in whole metres."""
    return _arc_metres([f"{a}.{axis} - {b}.{axis}" for axis in AXES])


def bounding_box(point: str) -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        F.struct(*(agg_fn(f"{point}.{axis}").alias(axis) for axis in AXES)).alias(
            corner
        )
        for corner, agg_fn in (("low", F.min), ("high", F.max))
    ]


def distance_to_bounding_box(point: str) -> Column:
    """Return a lower bound on the ``great_circle_distance`` from the point to any point in the row's ``bounding_box``."""
    return _arc_metres(
        [
            f"greatest(low.{axis} - {point}.{axis}, {point}.{axis} - high.{axis}, 0)"
            for axis in AXES
        ]
    )


def grid_cell(
    point: str, cell_size: float, shift: tuple[float, ...] = (0.0, 0.0, 0.0)
) -> Column:
    """Return the index of the cubic grid cell containing the point, after offsetting the point by ``shift`` cells."""
    indexes = [
        f"floor({point}.{axis} / {cell_size}D + {offset}D) AS {axis}"
        for axis, offset in zip(AXES, shift)
    ]
    return F.expr(f"struct({', '.join(indexes)})")
