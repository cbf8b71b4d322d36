"""Relisted properties against a comparison of all pairs."""

from __future__ import annotations

import datetime
import os

import pytest

from lodgeflow.plans import relistings
from lodgeflow.settings import LISTING_DDL
from rowcheck import assert_same_rows, duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_equal_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no such tables next to the scale folders")
    assert_same_rows(relistings.relisted_requests(spark, folder), duck(folder), relistings.RELISTED_REQUESTS_SQL)


def test_planted_relistings_are_found_anywhere(spark, tmp_path):
    """Invented properties at the equator, the date line, the 60th parallel and near a pole."""
    places = [(40.7, -73.9), (0.0, 0.0), (10.0, 179.99999), (59.9999, 5.0), (60.0001, 5.0), (89.0, 30.0), (-70.0, -179.9999)]
    now = datetime.datetime(2026, 1, 5)
    line = lambda i, name, lat, lon: (i, name, 7, "Ann", "Queens", "Astoria", lat, lon, "Private room", 100 + i, 1, 0, None, None, 1, 10)
    old = [line(i, f"Sunny room number{i} by the park", lat, lon) for i, (lat, lon) in enumerate(places)]
    moved = [(lat + 0.001 if lat < 60 else lat - 0.001, ((lon + 0.0001 + 180) % 360) - 180) for lat, lon in places]
    new = [line(100 + i, f"PARK room sunny Number{i}", lat, lon) for i, (lat, lon) in enumerate(moved)] + [line(200, "other words here", *places[0])]
    spark.createDataFrame([(1, *r, now) for r in old], f"delivery_id long, {LISTING_DDL}, loaded_at timestamp_ntz").write.parquet(f"{tmp_path}/listing_rows.parquet")
    requests = spark.createDataFrame([(r[0], now, *r) for r in new], f"request_id long, requested_at timestamp_ntz, {LISTING_DDL}")
    requests.unionByName(requests).drop("price").write.parquet(f"{tmp_path}/price_requests.parquet")
    found = {r.id: (r.matched_id, r.last_price) for r in relistings.relisted_requests(spark, str(tmp_path)).collect()}
    assert found == {**{100 + i: (i, 100 + i) for i in range(len(places))}, 200: (None, None)}
