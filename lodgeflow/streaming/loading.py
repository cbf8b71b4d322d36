"""Continuous loading of newly arriving CSV records into the typed listing table.

Each micro-batch is parsed by the fixed 16-column layout and written to a
folder named by its batch id, in overwrite mode. After a stop, Structured
Streaming replays an uncommitted batch with the same id and the same records,
so the rewrite leaves exactly one copy: no record is lost or loaded twice.

A file's header may arrive after its data. Headers are therefore kept in a table of their own, and reading the loaded rows or the quarantine
applies them: records of a file without a valid header count as quarantined, for as long as none has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..settings import LISTING_COLUMNS
from ..sources import records as rec
from .sources import run_to_end, table_stream


def load_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    headers = batch.filter("record_no = 1").select("file_name", (F.col("record") == rec.HEADER).alias("header_ok"))
    headers.write.mode("overwrite").parquet(f"{table_dir}/headers/batch={batch_id}")
    parsed = rec.parse(batch, check_header=False).persist()
    try:
        rows = parsed.filter("reason IS NULL").drop("reason", "bad_column").withColumn("loaded_at", F.localtimestamp())
        rows.write.mode("overwrite").parquet(f"{table_dir}/listing_rows/batch={batch_id}")
        rec.quarantined(parsed).write.mode("overwrite").parquet(f"{table_dir}/quarantine/batch={batch_id}")
    finally:
        parsed.unpersist()


def start_delivery_load(records: DataFrame, table_dir: str, checkpoint: str, once: bool = False) -> None:
    """Run the load over a stream of delivery records until it has caught up (or for one batch)."""
    writer = records.writeStream.foreachBatch(lambda df, batch_id: load_batch(df, batch_id, table_dir))
    run_to_end(writer, checkpoint, once)


def _valid_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files whose header has arrived and is right."""
    return spark.read.parquet(f"{table_dir}/headers").filter("header_ok").select("file_name").distinct()


def loaded_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded rows of files with a valid header."""
    rows = spark.read.parquet(f"{table_dir}/listing_rows").join(_valid_files(spark, table_dir), "file_name", "left_semi")
    return rows.select("file_name", "record_no", "delivery_id", *LISTING_COLUMNS)


def quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records that can't be loaded, all those of files without a valid header included."""
    valid = _valid_files(spark, table_dir)
    bad = spark.read.parquet(f"{table_dir}/quarantine").drop("batch")
    refused = bad.select("file_name", "record_no", "delivery_id", "record").unionByName(
        spark.read.parquet(f"{table_dir}/listing_rows").select("file_name", "record_no", "delivery_id", "record")
    )
    refused = refused.join(valid, "file_name", "left_anti").withColumns({"reason": F.lit("bad_header"), "bad_column": F.lit(None).cast("string")})
    return bad.join(valid, "file_name", "left_semi").unionByName(refused)


def stream_delivery_load(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the delivery records as a stream into a fresh table and return the loaded rows."""
    out = new_run_dir(spark, "stream_delivery_load")
    start_delivery_load(table_stream(spark, folder, "delivery_records", max_files_per_trigger), f"{out}/table", f"{out}/checkpoint")
    return loaded_rows(spark, f"{out}/table")
