"""Streams split into many micro-batches, stopped and restarted, give the batch result exactly once."""

from __future__ import annotations

import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.plans import listings, records as record_jobs
from lodgeflow.sources import tables
from lodgeflow.streaming import loading, upserts
from lodgeflow.streaming.sources import table_stream


def _rows(df):
    return sorted(map(str, df.collect()))


def _scatter(df, folder: str, name: str, parts: int) -> None:
    """Write a table as several files in shuffled order, so the stream sees many micro-batches."""
    df.withColumn("__p", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition(parts, "__p").drop("__p").write.parquet(
        f"{folder}/{name}.parquet"
    )


def test_delivery_load_survives_restarts(spark, tiny):
    work = tempfile.mkdtemp(prefix="lodgeflow-stream-")
    _scatter(tables.delivery_records(spark, tiny), work, "delivery_records", 5)
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    def stream():
        return table_stream(spark, work, "delivery_records", max_files_per_trigger=1)

    loading.start_delivery_load(stream(), table, checkpoint, once=True)
    loading.start_delivery_load(stream(), table, checkpoint, once=True)
    loading.start_delivery_load(stream(), table, checkpoint)
    loading.start_delivery_load(stream(), table, checkpoint)
    assert _rows(loading.loaded_rows(spark, table)) == _rows(record_jobs.load_delivery_files(spark, tiny))
    assert _rows(loading.quarantine(spark, table)) == _rows(record_jobs.quarantine_bad_records(spark, tiny))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_late_wrong_and_missing_headers(spark, tiny, order):
    """Files in made-up states: a header that arrives last, one with a wrong name, and none at all."""
    work = tempfile.mkdtemp(prefix="lodgeflow-stream-")
    records = tables.delivery_records(spark, tiny).filter("record_no <= 12")
    first = records.select("file_name").distinct().orderBy("file_name").limit(1).first()[0]
    header = F.col("record_no") == 1
    states = {
        "late": records.filter(F.col("file_name") == first),
        "wrong": records.filter(F.col("file_name") == first).withColumn("record", F.when(header, F.lit("id,title")).otherwise(F.col("record"))),
        "missing": records.filter((F.col("file_name") == first) & ~header),
    }
    table = reduce(DataFrame.unionByName, (df.withColumn("file_name", F.lit(name)) for name, df in states.items())).persist()
    parts = [table.filter(header & (F.col("file_name") == "late")), table.filter(~header), table.filter(header & (F.col("file_name") != "late"))]
    folder, target = f"{work}/delivery_records.parquet", f"{work}/table"
    for i in range(3):
        parts[(i + order) % 3].coalesce(1).write.mode("append").parquet(folder)
        # Every part is a run of its own, which resumes from the saved progress.
        loading.start_delivery_load(table_stream(spark, work, "delivery_records"), target, f"{work}/checkpoint")
    assert _rows(loading.loaded_rows(spark, target)) == _rows(record_jobs.load_delivery_files(spark, work))
    assert _rows(loading.quarantine(spark, target)) == _rows(record_jobs.quarantine_bad_records(spark, work))
    assert {r.file_name for r in loading.loaded_rows(spark, target).collect()} == {"late"}


def test_listing_upserts_match_the_batch_table(spark, tiny):
    work = tempfile.mkdtemp(prefix="lodgeflow-stream-")
    _scatter(tables.listing_rows(spark, tiny), work, "listing_rows", 4)
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    dels = tables.deliveries(spark, tiny)
    def stream():
        return table_stream(spark, work, "listing_rows", max_files_per_trigger=1)

    upserts.start_listing_upserts(stream(), dels, table, checkpoint, once=True)
    upserts.compact(spark, table)
    upserts.start_listing_upserts(stream(), dels, table, checkpoint)
    assert _rows(upserts.read_current(spark, table).drop("version")) == _rows(listings.current_listings(spark, tiny))
    upserts.compact(spark, table)
    assert _rows(upserts.read_current(spark, table).drop("version")) == _rows(listings.current_listings(spark, tiny))


def test_hourly_counts_from_scattered_requests(spark, tiny):
    from lodgeflow.streaming import requests

    work = tempfile.mkdtemp(prefix="lodgeflow-stream-")
    _scatter(tables.price_requests(spark, tiny), work, "price_requests", 4)
    counts = requests.hourly_counts(table_stream(spark, work, "price_requests", max_files_per_trigger=1))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, b: requests.upsert_counts(df, b, f"{work}/table")
    )
    from lodgeflow.streaming.sources import run_to_end

    run_to_end(writer, f"{work}/checkpoint")
    got = requests.read_counts(spark, f"{work}/table")
    want = (
        tables.price_requests(spark, tiny)
        .dropDuplicates(["request_id"])
        .groupBy(F.window("requested_at", "1 hour").start.cast("timestamp_ntz").alias("window_start"), "neighbourhood_group")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    assert _rows(got) == _rows(want)
