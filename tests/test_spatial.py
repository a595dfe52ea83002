"""Tests for nearest-neighbour search and proximity grouping against a brute-force pairwise reference."""

import math
import random

import pytest

from skyledger.operators.components import connected_components
from skyledger.operators.spatial import find_nearest_neighbours, find_proximity_groups
from skyledger.schema import CITY
from tests.builders import make_df, collect_sorted_rows


def metres(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


@pytest.fixture(scope="module")
def places():
    """Return coordinates by city ID, covering spatial edge cases.

    Includes identical points, a cluster about a metre wide, clusters of two densities,
    a chain crossing the antimeridian, and points at a pole.
    """
    rng = random.Random(5)

    def make_cluster(latitude, longitude, spread_degrees, count):
        return [
            (
                latitude + rng.uniform(0, spread_degrees),
                longitude + rng.uniform(0, spread_degrees),
            )
            for _ in range(count)
        ]

    points = (
        [(45.0, 7.0)] * 60
        + make_cluster(45.01, 7.0, 1e-5, 40)
        + make_cluster(45.0, 7.0, 0.5, 90)
    )
    points += make_cluster(-30.0, 20.0, 0.01, 30) + make_cluster(
        -30.053, 20.0, 0.01, 30
    )
    points += [(0.0, (359.5 + step * 0.04) % 360 - 180) for step in range(30)]
    points += [(90.0, 10.0), (90.0, -170.0), (89.98, 60.0), (12.0, 12.0)]
    rng.shuffle(points)
    return {f"c{index:03}": point for index, point in enumerate(points)}


@pytest.fixture(scope="module")
def cities(spark, places):
    coordinates = places | {"beyond": (45.0, 367.0), "nan": (math.nan, 7.0)}
    return make_df(
        [
            {"city_id": city, "latitude": lat, "longitude": lon}
            for city, (lat, lon) in coordinates.items()
        ],
        CITY,
    )


def find_neighbors_within_radius(places, city, radius):
    candidates = (
        (metres(places[city], point), other)
        for other, point in places.items()
        if other != city
    )
    return sorted(pair for pair in candidates if pair[0] <= radius)


@pytest.mark.parametrize("capacity", [4, 32])
def test_nearest_neighbours_match_brute_force_at_any_capacity(places, cities, capacity):
    expected = [
        (city, rank, *pair)
        for city in places
        for rank, pair in enumerate(
            find_neighbors_within_radius(places, city, 50_000)[:5], 1
        )
    ]
    neighbours_df = find_nearest_neighbours(cities, 5, 50_000, capacity)
    assert (
        collect_sorted_rows(neighbours_df, "city_id", "rank", "metres", "other_id")
        == expected
    )


@pytest.mark.parametrize("capacity", [1, 32])
def test_proximity_groups_match_brute_force_at_any_capacity(places, cities, capacity):
    groups = {city: {city} for city in [*places, "beyond", "nan"]}
    for city in places:
        merged_group = groups[city].union(
            *(
                groups[other]
                for _, other in find_neighbors_within_radius(places, city, 5000)
            )
        )
        groups |= dict.fromkeys(merged_group, merged_group)
    expected = sorted((city, min(group), len(group)) for city, group in groups.items())
    assert (
        collect_sorted_rows(find_proximity_groups(cities, 5000, capacity)) == expected
    )


def test_connected_components_handles_long_chains(spark):
    edges_df = (
        spark.range(3000).filter("id <> 1000").selectExpr("id AS a", "id + 1 AS b")
    )
    component_sizes_df = connected_components(edges_df).groupBy("leader").count()
    assert collect_sorted_rows(component_sizes_df, "count") == [(1001,), (2000,)]
