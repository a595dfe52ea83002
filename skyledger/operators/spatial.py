"""Exact neighbour search that scales linearly regardless of city density.

Space is partitioned into cubic grid cells. Each cell exposes a limited number of its cities, those with the
smallest ids, as join candidates. The rest overflow to a finer grid, and a probe descends only into child
cells whose bounding box could still change its result. This avoids all-pairs comparisons in dense cells
without missing any neighbour. Sparse regions are fully resolved by the first grid.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    bounding_box,
    arc_to_chord_metres,
    grid_cell,
    has_valid_coordinates,
    great_circle_distance,
    distance_to_bounding_box,
    position,
)
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_lookup
from skyledger.operators.keyed import top_n_per_key
from skyledger.storage.scratch import stage

CITIES_PER_CELL = 32
# Must be a power of two so that child cells nest exactly in floating point.
GRID_REFINEMENT_FACTOR = 4


def _to_points(cities: DataFrame) -> DataFrame:
    return cities.filter(has_valid_coordinates()).select(
        "city_id", position().alias("point")
    )


def _explode_probe_cells(points: DataFrame, side: float) -> DataFrame:
    """Explode each point into the eight cells that cover everything within ``side / 2`` of it."""
    cells = [
        grid_cell("point", side, shift) for shift in product((-0.5, 0.5), repeat=3)
    ]
    return points.withColumn("cell", F.explode(F.array(*cells)))


@dataclass
class _Grid:
    """One grid level: the ``points`` not indexed by a coarser level, in cells of edge length ``side``."""

    points: DataFrame
    side: float
    capacity: int

    @cached_property
    def offered(self) -> DataFrame:
        points_with_cell = self.points.withColumn("cell", grid_cell("point", self.side))
        return stage(
            top_n_per_key(points_with_cell, ["cell"], ["city_id"], self.capacity + 1)
        )

    def meet(self, probes: DataFrame, radius_m: int) -> DataFrame:
        """Join probes to their cell's candidates within the radius, adding ``other_id``, ``other`` and ``metres``."""
        member = F.struct(
            F.col("city_id").alias("other_id"), F.col("point").alias("other")
        )
        cell_members = (
            self._within_capacity()
            .groupBy("cell")
            .agg(F.collect_list(member).alias("members"))
        )
        return (
            join_lookup(probes, cell_members, ["cell"])
            .select("city_id", "point", F.inline("members"))
            .withColumn("metres", great_circle_distance("point", "other"))
            .filter(
                (F.col("metres") <= radius_m) & (F.col("city_id") != F.col("other_id"))
            )
        )

    def finer(self) -> "_Grid | None":
        """Return a finer grid of the points that exceed cell capacity, or ``None`` if there are none."""
        if self.offered.filter(F.col("rank") > self.capacity).isEmpty():
            return None
        overflow_points = self.points.join(
            self._within_capacity(), "city_id", "left_anti"
        )
        return _Grid(
            stage(overflow_points), self.side / GRID_REFINEMENT_FACTOR, self.capacity
        )

    def enter(self, probes: DataFrame, radius_m: int) -> DataFrame:
        """Map probes from the parent grid to this grid's non-empty cells within the radius.

        ``at_best`` is a lower bound on the (distance, id) of any match in the probe's new cell.
        """
        bounding_boxes = self.points.groupBy(
            grid_cell("point", self.side * GRID_REFINEMENT_FACTOR).alias("cell"),
            grid_cell("point", self.side).alias("child"),
        ).agg(F.min("city_id").alias("other_id"), *bounding_box("point"))
        # The list is bounded: a cell has at most GRID_REFINEMENT_FACTOR ** 3 children.
        children = F.collect_list(F.struct("child", "other_id", "low", "high")).alias(
            "children"
        )
        lower_bound = F.struct(
            distance_to_bounding_box("point").alias("metres"), "other_id"
        )
        return (
            join_lookup(probes, bounding_boxes.groupBy("cell").agg(children), ["cell"])
            .select("city_id", "point", F.inline("children"))
            .select(
                "city_id",
                "point",
                F.col("child").alias("cell"),
                lower_bound.alias("at_best"),
            )
            .filter(F.col("at_best.metres") <= radius_m)
        )

    def _within_capacity(self) -> DataFrame:
        return self.offered.filter(F.col("rank") <= self.capacity)


def find_nearest_neighbours(
    cities: DataFrame, k: int, radius_m: int, capacity: int = CITIES_PER_CELL
) -> DataFrame:
    """Return each city's ``k`` nearest neighbours within the radius, as ``other_id``, ``metres`` and ``rank``.

    Ties are broken by the smaller id. Cities with invalid coordinates are excluded. ``capacity`` does not
    affect the result; it trades the number of grid levels against the work per level.
    """
    points = _to_points(cities)
    grid = _Grid(points, 2.0 * (radius_m + 1), capacity)
    probes = _explode_probe_cells(points, grid.side)
    nearest = None
    while True:
        matches = grid.meet(probes, radius_m).select("city_id", "other_id", "metres")
        candidates = (
            matches if nearest is None else matches.unionByName(nearest.drop("rank"))
        )
        nearest = stage(
            top_n_per_key(candidates, ["city_id"], ["metres", "other_id"], k)
        )

        if (grid := grid.finer()) is None:
            return nearest
        kth_nearest = nearest.filter(F.col("rank") == k)
        upper_bounds = kth_nearest.select(
            "city_id", F.struct("metres", "other_id").alias("to_beat")
        )
        child_probes = grid.enter(probes, radius_m).join(
            upper_bounds, "city_id", "left"
        )
        probes = stage(
            child_probes.filter("to_beat IS NULL OR at_best < to_beat").drop(
                "at_best", "to_beat"
            )
        )
        if probes.isEmpty():
            return nearest


def _encode_cell_id(point_col: str, side: float) -> Column:
    """Encode a point's grid cell as a single integer, using 21 bits per axis."""
    cell = grid_cell(point_col, side)
    return (cell["x"] * (1 << 21) + cell["y"]) * (1 << 21) + cell["z"]


def _find_linked_cells(
    points: DataFrame, side: float, radius_m: int, capacity: int
) -> DataFrame:
    """Return the cell pairs ``a`` < ``b`` where a city in ``a`` is within the radius of a city in ``b``."""
    grid = _Grid(points, side, capacity)
    probes = _explode_probe_cells(points, side * GRID_REFINEMENT_FACTOR)
    edges = None
    while True:
        centre = F.struct(
            *(((F.col("cell")[axis] + 0.5) * grid.side).alias(axis) for axis in "xyz")
        )
        probes = (
            grid.enter(probes, radius_m)
            .withColumn("centre", centre)
            .withColumns(
                {
                    "a": _encode_cell_id("point", side),
                    "b": _encode_cell_id("centre", side),
                }
            )
            .filter("a < b")
        )
        if edges is not None:
            # One matching city pair is enough to link two cells, so skip cell pairs that are already linked.
            probes = stage(
                join_lookup(probes, edges, ["a", "b"], "left_anti").select(
                    "city_id", "point", "cell"
                )
            )
            if probes.isEmpty():
                return edges
        new_edges = grid.meet(probes, radius_m).select(
            _encode_cell_id("point", side).alias("a"),
            _encode_cell_id("other", side).alias("b"),
        )
        edges = stage(
            (new_edges if edges is None else new_edges.unionByName(edges)).distinct()
        )
        if (grid := grid.finer()) is None:
            return edges


def find_proximity_groups(
    cities: DataFrame, radius_m: int, capacity: int = CITIES_PER_CELL
) -> DataFrame:
    """Group cities that are transitively within the radius of each other, as ``group_id`` and ``group_size``.

    ``group_id`` is the smallest city id in the group. Cells are sized so that all cities in a cell are within
    the radius of each other, so connected components can run on cells. The radius must be at least 11 metres.
    """
    if radius_m < 11:
        raise ValueError("cells for a radius below 11 metres cannot be numbered")
    side = arc_to_chord_metres(radius_m) / math.sqrt(3)
    points = _to_points(cities)
    labels = connected_components(_find_linked_cells(points, side, radius_m, capacity))

    city_cells = points.select("city_id", _encode_cell_id("point", side).alias("node"))
    labelled = join_lookup(city_cells, labels, ["node"], "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )
    groups = labelled.groupBy("leader").agg(
        F.min("city_id").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = join_lookup(labelled, groups, ["leader"]).select(
        "city_id", "group_id", "group_size"
    )
    unlocated = cities.filter(~has_valid_coordinates()).selectExpr(
        "city_id", "city_id AS group_id", "1L AS group_size"
    )
    return grouped.unionByName(unlocated)
