"""Continuous jobs over the price-request stream: hourly counts and scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..settings import DEFAULTS, Settings
from .sources import run_to_end, table_stream


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Distinct requests per (hour, borough as written).

    Retries repeat a request_id, so requests are deduplicated in state first.
    No watermark: a request arriving after later ones still counts, at the
    price of keeping every request id in the state store.
    """
    unique = requests.dropDuplicates(["request_id"])
    return unique.groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), "neighbourhood_group").agg(
        F.count(F.lit(1)).alias("requests")
    )


def upsert_counts(changed: DataFrame, batch_id: int, table_dir: str) -> None:
    changed.withColumn("version", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{table_dir}/changes/batch={batch_id}"
    )


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    changes = spark.read.parquet(f"{table_dir}/changes").drop("batch")
    newest = changes.groupBy("window_start", "neighbourhood_group").agg(F.max(F.struct("version", "requests")).alias("r"))
    return newest.select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"), "neighbourhood_group", F.col("r.requests").alias("requests")
    )


def stream_request_counts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly distinct requests per borough, computed as a stream; returns the final counts."""
    out = new_run_dir(spark, "stream_request_counts")
    counts = hourly_counts(table_stream(spark, folder, "price_requests", max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, b: upsert_counts(df, b, f"{out}/table"))
    run_to_end(writer, f"{out}/checkpoint")
    return read_counts(spark, f"{out}/table")


def score_batch(model: PipelineModel, batch: DataFrame, batch_id: int, table_dir: str) -> None:
    from ..plans.modeling import score_requests

    score_requests(model, batch).write.mode("overwrite").parquet(f"{table_dir}/predictions/batch={batch_id}")


def stream_request_scoring(spark: SparkSession, folder: str, settings: Settings = DEFAULTS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score requests as they arrive with the published model; each micro-batch is one scoring batch."""
    from ..plans.modeling import published_model

    model = published_model(spark, folder, settings)
    out = new_run_dir(spark, "stream_request_scoring")
    requests = table_stream(spark, folder, "price_requests", max_files_per_trigger).dropDuplicates(["request_id"])
    writer = requests.writeStream.foreachBatch(lambda df, b: score_batch(model, df, b, f"{out}/table"))
    run_to_end(writer, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table/predictions").drop("batch")


# The same counts over the whole request table, as SQL.
HOURLY_REQUEST_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start, neighbourhood_group,
       count(DISTINCT request_id) AS requests
FROM price_requests GROUP BY ALL
"""
