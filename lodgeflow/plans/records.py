"""Newly arrived delivery files: inventory, loading, quarantine and checks before use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checks
from ..operators.cleaning import basic_clean
from ..session import new_run_dir
from ..settings import DEFAULTS, LISTING_COLUMNS, Settings
from ..sources import records as rec
from ..sources import tables
from .common import finished_folders, resolve_delivery


class MissingDeliveryFile(RuntimeError):
    """A delivery announced in the delivery table has no file."""


def delivery_file_inventory(spark: SparkSession, folder: str, require_files: bool = True) -> DataFrame:
    """Per delivered file: records, data records, header validity, repeated records, record number range.

    With ``require_files`` a delivery that is announced but neither loaded nor
    delivered as any file fails the job.
    """
    records = tables.delivery_records(spark, folder)
    if require_files:
        announced = tables.deliveries(spark, folder).select("delivery_id")
        loaded = tables.listing_rows(spark, folder).select("delivery_id").distinct()
        arrived = records.select("delivery_id").distinct()
        missing = announced.join(loaded, "delivery_id", "left_anti").join(arrived, "delivery_id", "left_anti").collect()
        if missing:
            raise MissingDeliveryFile(f"deliveries without a file: {sorted(r[0] for r in missing)}")
    data = F.col("record_no") > 1
    per_file = records.groupBy("file_name").agg(
        F.min("delivery_id").alias("delivery_id"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(data).alias("data_records"),
        F.max(F.when(F.col("record_no") == 1, F.col("record") == F.lit(rec.HEADER))).alias("header_ok"),
        F.count_distinct(F.when(data, F.col("record"))).alias("distinct_data"),
        F.min("record_no").alias("first_record_no"),
        F.max("record_no").alias("last_record_no"),
    )
    return per_file.select(
        "file_name",
        "delivery_id",
        "records",
        "data_records",
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        (F.col("data_records") - F.col("distinct_data")).alias("repeated_records"),
        "first_record_no",
        "last_record_no",
    )


DELIVERY_FILE_INVENTORY_SQL = f"""
SELECT file_name, min(delivery_id) AS delivery_id, count(*) AS records,
       count(*) FILTER (WHERE record_no > 1) AS data_records,
       coalesce(bool_or(record = '{rec.HEADER}') FILTER (WHERE record_no = 1), false) AS header_ok,
       count(*) FILTER (WHERE record_no > 1) - count(DISTINCT record) FILTER (WHERE record_no > 1) AS repeated_records,
       min(record_no) AS first_record_no, max(record_no) AS last_record_no
FROM delivery_records GROUP BY file_name
"""


def load_delivery_files(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Typed listing rows of every loadable data record; bad records are quarantined in the same table.

    ``table_dir`` is the table to add to, by default a new one. A load that was
    stopped is resumed by running it again on the same table.
    """
    table_dir = table_dir or new_run_dir(spark, "load_delivery_files")
    records = tables.delivery_records(spark, folder)
    load_new_files(spark, records, table_dir)
    table = record_table(spark, table_dir)
    return rec.loaded(rec.parse(records.limit(0)) if table is None else table)


def record_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All parsed records of a table's finished batches (see ``loaded`` and ``quarantined``); None before the first."""
    batches = finished_folders(spark, f"{table_dir}/records")
    return spark.read.parquet(*batches) if batches else None


def load_new_files(spark: SparkSession, records: DataFrame, table_dir: str) -> str | None:
    """Add the records of files not yet in the table, loadable and quarantined ones in one write; returns the batch's name.

    Only finished batches count, and a batch is named after its files, so a
    load stopped at any point and started again takes in every record once.
    """
    table = record_table(spark, table_dir)
    new = records
    if table is not None:
        done = table.select(F.col("file_name").alias("__done")).distinct()
        new = records.join(done, F.col("file_name").eqNullSafe(F.col("__done")), "left_anti")
    names = new.select("file_name").distinct()
    n, mark = names.agg(F.count(F.lit(1)), F.sum(F.xxhash64("file_name").cast("decimal(38,0)"))).first()
    if not n:
        return None
    batch = f"batch-{n}-{mark}"
    parsed = rec.parse(new).withColumn("loaded_at", F.localtimestamp())
    parsed.write.mode("overwrite").parquet(f"{table_dir}/records/{batch}")
    return batch


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of newly arrived files that cannot be loaded, with the reason and offending column."""
    return rec.quarantined(rec.parse(tables.delivery_records(spark, folder)))


def incoming_delivery_checks(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The six data checks of every newly arrived delivery, loaded and cleaned, against the newest loaded delivery.

    Adds a 'quarantined' check: records of the delivery that could not be loaded.
    """
    parsed = rec.parse(tables.delivery_records(spark, folder))
    current = basic_clean(rec.loaded(parsed), settings).select("delivery_id", *LISTING_COLUMNS)
    lines = tables.listing_rows(spark, folder)
    latest = resolve_delivery(lines, None)
    incoming = tables.delivery_records(spark, folder).select("delivery_id").distinct()
    # The baseline is the same for all: its few counts per borough are repeated for each incoming delivery.
    newest = checks.category_counts(tables.delivery_lines(lines, latest), "neighbourhood_group").collect()
    base = F.lit(None).cast("array<struct<neighbourhood_group:string,base:bigint>>")
    if newest:
        base = F.array(*(F.struct(F.lit(r[0]).cast("string").alias("neighbourhood_group"), F.lit(r[1]).cast("bigint").alias("base")) for r in newest))
    none = F.lit(0).cast("bigint")
    counts = checks.check_counts(current, ["delivery_id"], settings).drop("raw").withColumn("base", none)
    shared = incoming.select("delivery_id", F.inline_outer(base)).withColumns({c: none for c in ("n", "bbox_bad", "price_bad")})
    report = checks.report_from_counts(counts.unionByName(shared.withColumn("base", F.coalesce("base", none))), ["delivery_id"], settings)
    bad = parsed.filter(F.col("reason").isNotNull()).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n"))
    quarantine = incoming.join(bad, "delivery_id", "left").select(
        "delivery_id",
        F.lit("quarantined").alias("check"),
        F.coalesce("n", F.lit(0)).cast("double").alias("observed"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
        (F.coalesce("n", F.lit(0)) == 0).alias("passed"),
    )
    return report.unionByName(quarantine)
