"""Distances of numeric inputs from stored summaries, against exact ones."""

from __future__ import annotations

import os

import pytest

from lodgeflow.operators import distributions
from lodgeflow.plans import drift
from lodgeflow.session import new_run_dir
from rowcheck import duck


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_distances_are_close_to_exact(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no such tables next to the scale folders")
    want = {r[:2]: r[2:] for r in duck(folder).execute(drift.NUMERIC_INPUT_DRIFT_SQL).fetchall()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in drift.numeric_input_drift(spark, folder).collect()}
    assert found.keys() == want.keys()
    for key, (present, missing, distance) in want.items():
        assert found[key][:2] == (present, missing)
        assert (found[key][2] is None) == (distance is None)
        assert distance is None or abs(found[key][2] - distance) <= 0.005, key


def test_stored_summaries_spare_earlier_deliveries(spark, sf, tmp_path):
    lines = spark.read.parquet(f"{sf}/listing_rows.parquet")
    table = new_run_dir(spark, "test_summaries")
    for i, limit in enumerate((3, 5)):
        rows = lines.filter(f"delivery_id <= {limit}")
        # The second time the earlier deliveries' values are gone, and their summaries still count.
        rows = rows.withColumn("minimum_nights", drift.F.when(drift.F.col("delivery_id") > 3 * i, drift.F.col("minimum_nights")))
        rows.write.parquet(f"{tmp_path}/{i}/listing_rows.parquet")
        out = drift.numeric_input_drift(spark, f"{tmp_path}/{i}", table_dir=table).filter("column_name = 'minimum_nights'").collect()
        assert sorted(r.delivery_id for r in out) == list(range(1, limit + 1)) and all(r.present > 0 for r in out)


def test_extreme_distances(spark):
    rows = [(1, float(i % 10)) for i in range(100)] + [(2, float(i % 10)) for i in range(50)] + [(3, 20.0), (4, None), (4, float("nan"))]
    summary = distributions.summarise(spark.createDataFrame(rows, "d long, v double"), "d", ["v"])
    out = {r.d: (r.present, r.missing, r.distance) for r in distributions.distances(summary, "d", summary.filter("d = 1")).collect()}
    assert out == {1: (100, 0, 0.0), 2: (50, 0, 0.0), 3: (1, 0, 1.0), 4: (0, 2, None)}
