"""Reading the delivery tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table: ``deliveries``,
``listing_rows``, ``delivery_records`` and ``price_requests``. Readers only
declare what they need; Catalyst prunes columns and pushes filters down to the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..settings import LISTING_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_rows")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deliveries")


def delivery_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivery_records")


def price_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_requests")


def latest_delivery_id(lines: DataFrame) -> int:
    """The highest delivery_id present (one small aggregate)."""
    value = lines.agg(F.max("delivery_id")).first()[0]
    if value is None:
        raise ValueError("the listing table holds no delivery")
    return int(value)


def delivery_lines(lines: DataFrame, delivery_id: int) -> DataFrame:
    """One delivery as the 16 listing columns in the supplier's order."""
    return lines.filter(F.col("delivery_id") == F.lit(delivery_id)).select(*LISTING_COLUMNS)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: client retries repeat a whole row, so keep one copy."""
    return requests.dropDuplicates(["request_id"])
