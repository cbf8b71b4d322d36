"""Price histories merged delivery by delivery, outcomes of requests, and deliveries read from CSV folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgeflow.operators import history
from lodgeflow.plans import deliveries as delivery_jobs
from lodgeflow.plans import listings
from lodgeflow.session import new_run_dir
from lodgeflow.settings import LISTING_COLUMNS
from lodgeflow.sources import tables
from lodgeflow.sources.csv import write_csv
from rowcheck import assert_same_rows, duck


def test_merging_deliveries_one_by_one_or_twice(spark):
    rows = [(1, 7, 50), (2, 7, 50), (3, 7, 60), (1, 8, None), (3, 8, None), (2, 9, 10)]
    lines = spark.createDataFrame(rows, "delivery_id long, id long, price long")
    weeks = spark.createDataFrame([(i, None) for i in (1, 2, 3)], "delivery_id long, week_start date")
    grown = history.price_periods(lines.filter("delivery_id = 1"), weeks)
    for d in (2, 2, 3, 1, 3):
        grown = history.extend_periods(grown, lines.filter(F.col("delivery_id") == d), weeks).checkpoint()
    got = sorted((r.id, r.valid_from_delivery, r.valid_to_delivery, r.price, r.deliveries, r.is_current) for r in grown.collect())
    assert got == [(7, 1, 2, 50, 2, False), (7, 3, 3, 60, 1, True), (8, 1, 3, None, 2, True), (9, 2, 2, 10, 1, True)]


def test_next_delivered_prices(spark, tiny):
    found = listings.next_delivered_prices(tables.price_requests(spark, tiny), tables.listing_rows(spark, tiny), tables.deliveries(spark, tiny))
    assert_same_rows(found, duck(tiny), listings.NEXT_DELIVERED_PRICES_SQL)


def test_delivery_folder_with_files_in_different_column_orders(spark, tiny):
    lines = tables.listing_rows(spark, tiny).filter("delivery_id = 5").select(*LISTING_COLUMNS)
    root = new_run_dir(spark, "test_folder")
    write_csv(lines.filter("id % 2 = 0"), f"{root}/even")
    write_csv(lines.filter("id % 2 = 1").select(*reversed(LISTING_COLUMNS)), f"{root}/odd")
    parts = [delivery_jobs.read_folder(spark, f"{root}/{side}") for side in ("even", "odd")]
    both = delivery_jobs.read_folder(spark, root, recursive=True)
    assert both.exceptAll(parts[0].unionByName(parts[1])).count() == 0
    assert both.count() == lines.count()
    assert both.agg(F.sum("price"), F.sum("host_id")).first() == lines.agg(F.sum("price"), F.sum("host_id")).first()
    write_csv(lines.drop("price"), f"{root}/bad")
    with pytest.raises(ValueError, match="price"):
        delivery_jobs.clean_delivery_folder(spark, f"{root}/bad", 5)
