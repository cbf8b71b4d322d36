"""Nearest places on a sphere, found with a grid instead of comparing every point with every place.

Places are counted in grids of rising cell width, each three times as wide as the one before. A point takes the finest grid in which
the nine cells around it hold enough places. The nearest ones are then no further away than the far corner of these cells, which the nine cells
of the next wider grid enclose, so only places in those are compared. Dense and thin areas so cost about the same per point.

Points for which the grids give no answer that is certain, such as those far from all places, go through the grids from the widest to the
finest. In each, cells that are surely further away than enough places are left out, so few places remain to compare.
Equal points are looked up once, and of places at one spot only as many as are wanted are kept, the lowest ids first.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
# Cell heights in degrees: about 40 m, then three times as much each; the last is wider than a city.
CELL_DEGREES = tuple(0.00036 * 3**i for i in range(9))
PAIRS_AT_ONCE = 2_000_000


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in whole metres."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_a - lon_b) / 2), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("bigint")


def _cells(stretch: float) -> Column:
    """The grid cells (level, x, y) of a row, one per grid."""
    return F.array(
        *(
            F.struct(F.lit(level).alias("level"), F.floor(F.col("lon") / (width * stretch)).alias("x"), F.floor(F.col("lat") / width).alias("y"))
            for level, width in enumerate(CELL_DEGREES)
        )
    )


def _certain_m(stretch: float) -> Column:
    """How far around a point, in metres, the nine cells of its grid reach at least."""
    height = F.get(F.lit([math.radians(w) for w in CELL_DEGREES]), F.col("level"))
    # The nearest point of a meridian lies off the point's own latitude.
    aside = F.asin(F.cos(F.radians("lat")) * F.sin(F.least(height * stretch, F.lit(math.pi / 2))))
    return EARTH_RADIUS_M * F.least(height, aside)


def _likely_pairs(points: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """Each point with the places of its cell that can be among its ``k`` nearest: those up to two metres beyond the k-th."""

    def unit(rows: pa.Table, lat: str, lon: str) -> np.ndarray:
        y, x = (np.radians(rows[c].to_numpy()) for c in (lat, lon))
        return np.stack([np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)], axis=1)

    def pairs(some: pa.Table, around: pa.Table) -> pa.Table:
        a, b = unit(some, "lat", "lon"), unit(around, "place_lat", "place_lon")
        found = [np.empty((2, 0), np.int64)]
        step = max(1, PAIRS_AT_ONCE // max(1, len(b)))
        for lo in range(0, len(a) if len(b) else 0, step):
            # Squares of the straight lines through the earth.
            apart = np.maximum(2 - 2 * (a[lo : lo + step] @ b.T), 0)
            last = min(k, len(b)) - 1
            limit = (np.sqrt(np.partition(apart, last, axis=1)[:, last]) + 2 / EARTH_RADIUS_M) ** 2
            found.append(np.stack(np.nonzero(apart <= limit[:, None])) + [[lo], [0]])
        i, j = np.concatenate(found, axis=1)
        taken = [*some.select(["kind", "lat", "lon"]).take(i).columns, *around.select(kept).take(j).columns]
        return pa.table(taken, names=["kind", "lat", "lon", *kept])

    kept, cell = ["place_lat", "place_lon", "place", "value"], ["kind", "level", "x", "y"]
    types = dict(points.dtypes) | dict(places.dtypes)
    schema = ", ".join(f"{c} {types[c]}" for c in ("kind", "lat", "lon", *kept))
    return points.groupBy(*cell).cogroup(places.groupBy(*cell)).applyInArrow(pairs, schema)


def _cells_in_reach(points: DataFrame, places: DataFrame, stretch: float, k: int) -> DataFrame:
    """(kind, lat, lon, x, y): for each point the cells of the finest grid that may hold one of its ``k`` nearest places."""
    point, top = ["kind", "lat", "lon"], len(CELL_DEGREES) - 1
    filled = places.groupBy("kind", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    held = points
    for level in range(top, -1, -2):
        # Wider cells are made of whole finer ones.
        at = lambda c, up: F.floor(F.col(c) / 3**up)
        cells = filled.groupBy("kind", at("x", level).alias("x"), at("y", level).alias("y")).agg(F.sum("n").alias("n"))
        if level == top:
            # The widest cells are a few thousand for the whole earth.
            pairs = held.join(F.broadcast(cells), "kind")
        else:
            pairs = held.join(cells.withColumns({"up_x": at("x", 2), "up_y": at("y", 2)}), ["kind", "up_x", "up_y"])
        height = CELL_DEGREES[0] * 3**level
        corner = math.radians(height) / 2 * math.hypot(1, stretch)
        # From the middle of a cell to its corner, with room for rounding; cells as wide as a continent are never left out.
        radius = 1.01 * corner * EARTH_RADIUS_M + 2 if corner < 0.2 else math.pi * EARTH_RADIUS_M
        middle = distance_m(F.col("lat"), F.col("lon"), (F.col("y") + 0.5) * height, (F.col("x") + 0.5) * height * stretch)
        nearer = F.sum("n").over(Window.partitionBy(*point).orderBy("middle"))
        enough = F.min(F.when(F.col("nearer") >= k, F.col("middle"))).over(Window.partitionBy(*point))
        measured = pairs.withColumn("middle", middle).withColumn("nearer", nearer).withColumn("enough", enough)
        kept = measured.filter(F.col("enough").isNull() | (F.col("middle") <= F.col("enough") + 2 * radius))
        held = kept.select(*point, *(F.col(c).alias(f"up_{c}" if level else c) for c in ("x", "y")))
    return held


def _closest(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest places of each point as a sorted array ``near`` of (distance_m, place, value)."""
    far = distance_m(F.col("lat"), F.col("lon"), F.col("place_lat"), F.col("place_lon"))
    point = ["kind", "lat", "lon"]
    rank = F.row_number().over(Window.partitionBy(*point).orderBy("distance_m", "place"))
    ranked = pairs.withColumn("distance_m", far).withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.groupBy(*point).agg(F.sort_array(F.collect_list(F.struct("distance_m", "place", "value"))).alias("near"))


def nearest_places(points: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """(kind, lat, lon, near) of every distinct point: its ``k`` nearest places of the same kind, ties to the lower id.

    ``points`` has the columns kind, lat and lon, ``places`` also place (an id) and value; rows without coordinates have no neighbours.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    points = points.select("kind", "lat", "lon").filter(located).distinct()
    spot = Window.partitionBy("kind", "lat", "lon").orderBy("place")
    places = places.filter(located).withColumn("at_spot", F.row_number().over(spot)).filter(F.col("at_spot") <= k).drop("at_spot").checkpoint()
    middle = places.agg(F.avg("lat")).first()[0] or 0.0
    # Cells are as wide as they are high in the middle of the places.
    stretch = 1 / max(0.01, math.cos(math.radians(middle)))

    cell = ["kind", "level", "x", "y"]
    filed = places.select("*", F.inline(_cells(stretch)))
    counts = filed.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"))
    near = [F.struct((F.col("x") + i).alias("x"), (F.col("y") + j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    blocks = counts.select("kind", "level", "n", F.inline(F.array(*near))).groupBy(*cell).agg(F.sum("n").alias("n")).filter(F.col("n") >= k)
    enough = points.select("*", F.inline(_cells(stretch))).join(blocks, cell)
    level = enough.groupBy("kind", "lat", "lon").agg((F.min("level") + 1).alias("level")).filter(F.col("level") < len(CELL_DEGREES))

    wanted = level.select("kind", "lat", "lon", F.col("level").alias("own"), F.inline(_cells(stretch))).filter("level = own").drop("own").checkpoint()
    others = filed.withColumnsRenamed({"lat": "place_lat", "lon": "place_lon"})
    # Points of one cell have the same nine cells around them.
    homes = wanted.select(*cell).distinct().select("kind", "level", F.col("x").alias("home_x"), F.col("y").alias("home_y"), F.inline(F.array(*near)))
    placed = {"kind": "kind", "level": "level", "home_x": "x", "home_y": "y"} | {c: c for c in ("place_lat", "place_lon", "place", "value")}
    around = homes.join(others, cell).select(*(F.col(c).alias(name) for c, name in placed.items()))
    found = _closest(_likely_pairs(wanted, around, k), k).join(wanted.drop("x", "y"), ["kind", "lat", "lon"])
    last = F.get(F.col("near"), F.lit(k - 1))["distance_m"]
    found = found.filter(last < _certain_m(stretch) - 1).select("kind", "lat", "lon", "near").checkpoint()

    open_points = points.join(found, ["kind", "lat", "lon"], "left_anti")
    finest = others.filter("level = 0").drop("level")
    return found.unionByName(_closest(_cells_in_reach(open_points, finest, stretch, k).join(finest, ["kind", "x", "y"]), k))
