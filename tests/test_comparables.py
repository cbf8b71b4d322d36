"""Nearest listings by the grid against a comparison of every request with every listing."""

from __future__ import annotations

import math
import os
import random

import pytest

from lodgeflow.operators import neighbours
from lodgeflow.plans import comparables
from rowcheck import assert_same_rows, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_comparables_match_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no such tables next to the scale folders")
    assert_same_rows(comparables.comparable_listings(spark, folder), duck(folder), comparables.COMPARABLE_LISTINGS_SQL)


def metres(a, b) -> int:
    x, y = math.radians(a[0]), math.radians(b[0])
    half = math.sin((x - y) / 2) ** 2 + math.cos(x) * math.cos(y) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return math.floor(2 * neighbours.EARTH_RADIUS_M * math.asin(math.sqrt(min(1, half))) + 0.5)


def test_nearest_places_anywhere(spark):
    """Dense spots, thin areas, the far side of the earth, a rare kind and missing coordinates."""
    pick = random.Random(8)
    spots = [(40 + pick.random(), -74 + pick.random()) for _ in range(200)] + [(40.5, -73.5)] * 60
    spots += [(40.5 + pick.gauss(0, 0.001), -73.5 + pick.gauss(0, 0.001)) for _ in range(300)] + [(-60.0, 179.9), (70.0, 10.0)]
    places = [("a" if i % 3 else "b", lat, lon, i, i) for i, (lat, lon) in enumerate(spots)] + [("rare", 40.0, -74.0, 900, 1), ("a", None, 1.0, 901, 1)]
    points = [(kind, lat, lon) for kind in ("a", "b", "rare", "none") for lat, lon in [*pick.sample(spots, 40), (0.0, 0.0), (40.1, -71.0), (-59.0, -179.9), (89.9, 0.0), (None, 2.0)]]
    frames = spark.createDataFrame(points, "kind string, lat double, lon double"), spark.createDataFrame(places, "kind string, lat double, lon double, place long, value long")
    found = {(r.kind, r.lat, r.lon): [(n.distance_m, n.place) for n in r.near] for r in neighbours.nearest_places(*frames, k=5).collect()}
    for kind, lat, lon in points:
        want = sorted((metres((lat, lon), p[1:3]), p[3]) for p in places if p[0] == kind and p[1] is not None and lat is not None)[:5]
        assert found.get((kind, lat, lon), []) == want, (kind, lat, lon)


def test_far_points_are_compared_with_few_places(spark, monkeypatch):
    pick = random.Random(3)
    places = [("a", 40.5 + pick.gauss(0, 0.05), -73.9 + pick.gauss(0, 0.05), i, i) for i in range(3000)]
    points = [("a", pick.uniform(-60, 60), pick.uniform(0, 170)) for _ in range(50)]
    frames = spark.createDataFrame(points, "kind string, lat double, lon double"), spark.createDataFrame(places, "kind string, lat double, lon double, place long, value long")
    compared, closest = [], neighbours._closest
    monkeypatch.setattr(neighbours, "_closest", lambda pairs, *rest: (compared.append(pairs.count()), closest(pairs, *rest))[1])
    found = {(r.lat, r.lon): [(n.distance_m, n.place) for n in r.near] for r in neighbours.nearest_places(*frames, k=5).collect()}
    assert found == {p[1:]: sorted((metres(p[1:], q[1:3]), q[3]) for q in places)[:5] for p in points}
    assert sum(compared) < len(points) * len(places) / 20
