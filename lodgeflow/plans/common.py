"""Shared building blocks of the jobs: choosing a delivery and cleaning it."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import basic_clean
from ..settings import DEFAULTS, LISTING_COLUMNS, Settings
from ..sources import tables

# SQL (DuckDB and Spark) for the cleaning rule of a delivery.
CLEAN_PREDICATE_SQL = (
    "price BETWEEN 10 AND 350 AND longitude BETWEEN -74.25 AND -73.50 AND latitude BETWEEN 40.5 AND 41.0"
)
LATEST_DELIVERY_SQL = "(SELECT max(delivery_id) FROM listing_rows)"
LISTING_COLUMNS_SQL = ", ".join(LISTING_COLUMNS)


def resolve_delivery(lines: DataFrame, delivery_id: int | None) -> int:
    return tables.latest_delivery_id(lines) if delivery_id is None else int(delivery_id)


def cleaned_delivery(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> tuple[int, DataFrame]:
    """The chosen delivery (default the newest) as 16 cleaned listing columns."""
    lines = tables.listing_rows(spark, folder)
    d = resolve_delivery(lines, delivery_id)
    return d, basic_clean(tables.delivery_lines(lines, d), settings)


def cleaned_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Every delivery cleaned at once (the rules are row-local, so no grouping is needed).

    The rules are plain range predicates, which reject nulls and reach the Parquet reader as
    pushed filters.
    """
    return basic_clean(lines, settings)


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON document (a report, a metrics file) as one text file."""
    text = json.dumps(payload, sort_keys=True, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    row = spark.read.text(path).first()
    return json.loads(row[0])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def finished(spark: SparkSession, path: str) -> bool:
    """Whether the folder ``path`` was written to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders below ``root`` that were written to their end, by name; those of stopped writes are left out."""
    jvm_root = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_root):
        return []
    folders = sorted(f.getPath().toString() for f in fs.listStatus(jvm_root) if f.isDirectory())
    return [f for f in folders if finished(spark, f)]
