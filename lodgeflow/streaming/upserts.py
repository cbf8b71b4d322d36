"""Continuous maintenance of the current-listings table from streamed listing lines.

The newest line per listing is a streaming aggregation keyed by id, so its
state lives in Spark's state store, partitioned by id across executors and
saved with the query's progress. In update mode every micro-batch emits the
ids it changed; they are upserted into the current table, which keeps one
change folder per batch and reads the newest change per id. A late line of
an older delivery loses to the newer line already in state, so it never
overwrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import LINE_COLUMNS
from ..session import new_run_dir
from ..settings import LISTING_COLUMNS
from ..sources import tables
from .sources import run_to_end, table_stream

_PAYLOAD = [c for c in LINE_COLUMNS if c not in ("delivery_id", "loaded_at", "id")]


def current_state(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Streaming aggregation: newest line and the set of weeks per id."""
    weeks = deliveries.select("delivery_id", "week_start")
    tagged = lines.join(F.broadcast(weeks), "delivery_id", "left")
    return tagged.groupBy("id").agg(
        F.max(F.struct("delivery_id", "loaded_at", *_PAYLOAD)).alias("latest"),
        F.collect_set("week_start").alias("weeks"),
    )


def upsert_batch(changed: DataFrame, batch_id: int, table_dir: str) -> None:
    changed.select(
        "id",
        *[F.col(f"latest.{c}").alias(c) for c in _PAYLOAD],
        "latest.delivery_id",
        "latest.loaded_at",
        F.size("weeks").cast("bigint").alias("weeks_seen"),
        F.lit(batch_id).cast("bigint").alias("version"),
    ).write.mode("overwrite").parquet(f"{table_dir}/changes/batch={batch_id}")


def _snapshots(spark: SparkSession, table_dir: str) -> list[int]:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/snapshots")
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(jvm_path)]
    done = [n for n in names if n.startswith("upto=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/snapshots/{n}/_SUCCESS"))]
    return sorted(int(n.split("=", 1)[1]) for n in done)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: for every id, its row from the newest batch that changed it.

    Reads the newest complete snapshot (if any) plus the change folders of later batches only.
    """
    changes = spark.read.parquet(f"{table_dir}/changes")
    snaps = _snapshots(spark, table_dir)
    if snaps:
        upto = snaps[-1]
        base = spark.read.parquet(f"{table_dir}/snapshots/upto={upto}")
        changes = changes.filter(F.col("batch") > upto).drop("batch").unionByName(base)
    else:
        changes = changes.drop("batch")
    rest = [c for c in changes.columns if c not in ("id", "version")]
    newest = changes.groupBy("id").agg(F.max(F.struct("version", *rest)).alias("r"))
    return newest.select(
        "id", *[F.col(f"r.{c}").alias(c) for c in rest], F.col("r.version").alias("version")
    ).select(*LISTING_COLUMNS, "delivery_id", "loaded_at", "weeks_seen", "version")


def compact(spark: SparkSession, table_dir: str) -> int:
    """Fold all change folders into a snapshot named by the newest batch it covers; returns that batch.

    Earlier folders are left in place; readers simply start from the newest snapshot.
    """
    upto = spark.read.parquet(f"{table_dir}/changes").agg(F.max("batch")).first()[0]
    read_current(spark, table_dir).write.mode("overwrite").parquet(f"{table_dir}/snapshots/upto={upto}")
    return int(upto)


def start_listing_upserts(
    lines: DataFrame, deliveries: DataFrame, table_dir: str, checkpoint: str, once: bool = False
) -> None:
    """Run the upserts until the stream has caught up (or for one batch)."""
    writer = current_state(lines, deliveries).writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: upsert_batch(df, batch_id, table_dir)
    )
    run_to_end(writer, checkpoint, once)


def stream_listing_upserts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the loaded lines into a fresh current-listings table and return it."""
    out = new_run_dir(spark, "stream_listing_upserts")
    lines = table_stream(spark, folder, "listing_rows", max_files_per_trigger)
    start_listing_upserts(lines, tables.deliveries(spark, folder), f"{out}/table", f"{out}/checkpoint")
    return read_current(spark, f"{out}/table").drop("version")
