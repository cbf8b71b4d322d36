"""Loads that stop half-way, deliveries that cleaning leaves empty, and models that must not be published.

The records, prices and boroughs are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lodgeflow.__main__ import _settings
from lodgeflow.operators import checks, models
from lodgeflow.plans import checks as check_jobs
from lodgeflow.plans import modeling, records
from lodgeflow.settings import DEFAULTS, LISTING_COLUMNS
from lodgeflow.sources import records as rec
from lodgeflow.sources import tables

SMALL = DEFAULTS.replace(num_trees=10, max_depth=6)
LINE = "{},flat,1,Ann,Queens,Astoria,40.7,-73.9,Private room,80,1,0,,,1,10"


def _file(name: str, *lines: str) -> list[tuple]:
    return [(name, i, 1, text) for i, text in enumerate((rec.HEADER, *lines), 1)]


def _records(spark, rows):
    return spark.createDataFrame(rows, "file_name string, record_no bigint, delivery_id bigint, record string")


def _held(spark, table):
    return sorted((r.file_name, r.record_no, r.reason) for r in records.record_table(spark, table).collect())


def test_a_stopped_load_takes_in_every_record_once(spark):
    first = _file("a.csv", LINE.format(1), "too,short", LINE.format(2))
    want = [("a.csv", 2, None), ("a.csv", 3, "field_count"), ("a.csv", 4, None)]
    table = tempfile.mkdtemp(prefix="lodgeflow-load-")
    # A write that was stopped leaves a folder without its end mark.
    os.makedirs(f"{table}/records/batch-stopped/_temporary")
    assert records.record_table(spark, table) is None
    batch = records.load_new_files(spark, _records(spark, first), table)
    assert _held(spark, table) == want
    assert records.load_new_files(spark, _records(spark, first), table) is None
    os.remove(f"{table}/records/{batch}/_SUCCESS")
    records.load_new_files(spark, _records(spark, first), table)
    assert _held(spark, table) == want
    both = first + _file("b.csv", LINE.format(3))
    records.load_new_files(spark, _records(spark, both), table)
    assert _held(spark, table) == [*want, ("b.csv", 2, None)]


def test_files_without_a_valid_header_are_set_aside(spark):
    rows = [*_file("good.csv", LINE.format(1)), ("none.csv", 2, 1, LINE.format(2)), ("bad.csv", 1, 1, "id,name"), ("bad.csv", 2, 1, LINE.format(3))]
    got = {(r.file_name, r.reason) for r in rec.parse(_records(spark, rows)).collect()}
    assert got == {("good.csv", None), ("none.csv", "bad_header"), ("bad.csv", "bad_header")}


@pytest.fixture(scope="module")
def priceless(spark, sf):
    """A folder whose newest delivery has no prices at all."""
    folder = tempfile.mkdtemp(prefix="lodgeflow-priceless-")
    lines = spark.read.parquet(f"{sf}/listing_rows.parquet").filter("delivery_id >= 26")
    price = F.when(F.col("delivery_id") != 27, F.col("price"))
    lines.withColumn("price", price).write.parquet(f"{folder}/listing_rows.parquet")
    spark.read.parquet(f"{sf}/deliveries.parquet").write.parquet(f"{folder}/deliveries.parquet")
    return folder


def test_a_delivery_without_prices_fails_its_checks(spark, priceless):
    for report in (check_jobs.data_check_run(spark, priceless), check_jobs.delivery_quality_report(spark, priceless).filter("delivery_id = 27")):
        passed = {r.check: r.passed for r in report.collect()}
        assert len(passed) == 6 and not passed["borough_set"] and not passed["row_count"]
    assert modeling.weekly_retrain(spark, priceless, settings=SMALL).first().status == "check_failed"


def test_an_empty_table_has_all_checks(spark, sf):
    empty = tables.delivery_lines(tables.listing_rows(spark, sf), -1).select(*LISTING_COLUMNS)
    assert {r.check for r in checks.validate(empty, empty).collect() if not r.passed} == {"borough_set", "row_count"}


def test_only_gated_models_are_published_and_used(spark, sf, monkeypatch):
    out = tempfile.mkdtemp(prefix="lodgeflow-weekly-")
    result = modeling.retrain(spark, sf, 27, SMALL, out_dir=out)
    assert result["status"] == "passed"

    def no_fit(*args, **kwargs):
        raise AssertionError("scoring must not train")

    monkeypatch.setattr(models, "fit_price_model", no_fit)
    requests = tables.price_requests(spark, sf)
    assert modeling.score_price_requests(spark, sf, SMALL).count() == requests.select("request_id").distinct().count()

    # One test row of a room type never seen in training: the gate refuses, so nothing may be published.
    split = spark.read.parquet(f"{out}/split.parquet")
    row = split.filter("split = 'test'").limit(1).withColumn("room_type", F.lit("Hotel room"))
    row.write.mode("append").partitionBy("split").parquet(f"{out}/split.parquet")
    published = modeling.finished_folders(spark, modeling._published_dir(spark, sf, SMALL))
    again = modeling.retrain(spark, sf, 27, SMALL, out_dir=out, start_at="gate")
    assert again["status"] == "gate_failed" and not again["passed"]
    assert modeling.finished_folders(spark, modeling._published_dir(spark, sf, SMALL)) == published


def test_the_loaded_model_predicts_like_the_fresh_one(spark, sf):
    row = modeling.model_reload_check(spark, sf, 27, SMALL).first()
    assert row.rows > 0 and row.mismatches == 0 and row.max_abs_diff == 0.0


def test_settings_from_text():
    s = _settings(["test_size=500", "val_size=0.25", "clean_box=-74,-73.5,40.5,41"])
    assert (s.test_size, s.val_size, s.clean_box.min_lon) == (500, 0.25, -74.0) and isinstance(s.test_size, int)
