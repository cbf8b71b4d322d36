"""Per-delivery profiles of the loaded listing lines.

Each job groups by ``delivery_id`` (and a category where asked) in one
aggregate: partial aggregates on the map side, so a hot borough or host adds
rows to a task's input but not to what is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..operators import profiling
from ..operators.cleaning import basic_clean
from ..settings import DEFAULTS, LISTING_COLUMNS, Settings
from ..sources import tables
from ..sources.csv import read_csv, read_folder, write_csv, write_parquet
from ..operators.cleaning import strict_clean
from .common import (
    CLEAN_PREDICATE_SQL,
    LATEST_DELIVERY_SQL,
    LISTING_COLUMNS_SQL,
    cleaned_delivery,
    cleaned_lines,
    resolve_delivery,
    write_json,
)
from ..session import new_run_dir


def funnel_per_delivery(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Lines per delivery before cleaning, after the price rule and after the box rule."""
    funnel = profiling.cleaning_funnel(tables.listing_rows(spark, folder), by=["delivery_id"], settings=settings)
    return funnel.select(
        "delivery_id",
        "rows_raw",
        "rows_price_filtered",
        "rows_bbox_filtered",
        (F.col("rows_raw") - F.col("rows_price_filtered")).alias("removed_price"),
        (F.col("rows_price_filtered") - F.col("rows_bbox_filtered")).alias("removed_bbox"),
    )


FUNNEL_PER_DELIVERY_SQL = f"""
SELECT delivery_id,
       count(*) AS rows_raw,
       count(*) FILTER (WHERE price BETWEEN 10 AND 350) AS rows_price_filtered,
       count(*) FILTER (WHERE {CLEAN_PREDICATE_SQL}) AS rows_bbox_filtered,
       count(*) - count(*) FILTER (WHERE price BETWEEN 10 AND 350) AS removed_price,
       count(*) FILTER (WHERE price BETWEEN 10 AND 350)
         - count(*) FILTER (WHERE {CLEAN_PREDICATE_SQL}) AS removed_bbox
FROM listing_rows GROUP BY delivery_id
"""


def borough_price_summary(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Cleaned lines and mean price per (delivery, borough as written)."""
    clean = cleaned_lines(tables.listing_rows(spark, folder), settings)
    return clean.groupBy("delivery_id", "neighbourhood_group").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price")
    )


BOROUGH_PRICE_SUMMARY_SQL = f"""
SELECT delivery_id, neighbourhood_group, count(*) AS listings, avg(price) AS mean_price
FROM listing_rows WHERE {CLEAN_PREDICATE_SQL}
GROUP BY delivery_id, neighbourhood_group
"""


def price_range_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest delivered price, missing prices and lines per delivery."""
    return (
        tables.listing_rows(spark, folder)
        .groupBy("delivery_id")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count_if(F.col("price").isNull()).alias("null_prices"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


PRICE_RANGE_BY_DELIVERY_SQL = """
SELECT delivery_id, min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (WHERE price IS NULL) AS null_prices, count(*) AS rows
FROM listing_rows GROUP BY delivery_id
"""


def distinct_boroughs(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Distinct borough values per delivery, null included, flagged when they are a known borough."""
    values = profiling.distinct_values(tables.listing_rows(spark, folder), "neighbourhood_group", by=["delivery_id"])
    known = F.coalesce(F.col("neighbourhood_group").isin(*settings.boroughs), F.lit(False))
    return values.select("delivery_id", "neighbourhood_group", known.alias("known"))


DISTINCT_BOROUGHS_SQL = """
SELECT DISTINCT delivery_id, neighbourhood_group,
       coalesce(neighbourhood_group IN ('Bronx', 'Brooklyn', 'Manhattan', 'Queens', 'Staten Island'), false) AS known
FROM listing_rows
"""


def borough_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per non-null borough in every delivery, with the borough's share of the delivery."""
    lines = tables.listing_rows(spark, folder)
    counts = (
        lines.filter(F.col("neighbourhood_group").isNotNull())
        .groupBy("delivery_id", "neighbourhood_group")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    total = F.sum("rows").over(Window.partitionBy("delivery_id"))
    return counts.select("delivery_id", "neighbourhood_group", "rows", (F.col("rows") / total).alias("share"))


BOROUGH_COUNTS_SQL = """
SELECT delivery_id, neighbourhood_group, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY delivery_id) AS share
FROM listing_rows WHERE neighbourhood_group IS NOT NULL
GROUP BY delivery_id, neighbourhood_group
"""


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and present values of every column of the listing lines."""
    return profiling.column_info(tables.listing_rows(spark, folder))


COLUMN_INFO_SQL = """
SELECT * FROM (VALUES
  (1, 'delivery_id', 'bigint'), (2, 'id', 'bigint'), (3, 'name', 'string'), (4, 'host_id', 'bigint'),
  (5, 'host_name', 'string'), (6, 'neighbourhood_group', 'string'), (7, 'neighbourhood', 'string'),
  (8, 'latitude', 'double'), (9, 'longitude', 'double'), (10, 'room_type', 'string'), (11, 'price', 'bigint'),
  (12, 'minimum_nights', 'bigint'), (13, 'number_of_reviews', 'bigint'), (14, 'last_review', 'string'),
  (15, 'reviews_per_month', 'double'), (16, 'calculated_host_listings_count', 'bigint'),
  (17, 'availability_365', 'bigint'), (18, 'loaded_at', 'timestamp_ntz')
) AS t(position, column_name, data_type)
JOIN (
  UNPIVOT (
    SELECT count(delivery_id) AS delivery_id, count(id) AS id, count(name) AS name, count(host_id) AS host_id,
           count(host_name) AS host_name, count(neighbourhood_group) AS neighbourhood_group,
           count(neighbourhood) AS neighbourhood,
           count(*) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude)) AS latitude,
           count(*) FILTER (WHERE longitude IS NOT NULL AND NOT isnan(longitude)) AS longitude,
           count(room_type) AS room_type, count(price) AS price, count(minimum_nights) AS minimum_nights,
           count(number_of_reviews) AS number_of_reviews, count(last_review) AS last_review,
           count(*) FILTER (WHERE reviews_per_month IS NOT NULL AND NOT isnan(reviews_per_month)) AS reviews_per_month,
           count(calculated_host_listings_count) AS calculated_host_listings_count,
           count(availability_365) AS availability_365, count(loaded_at) AS loaded_at
    FROM listing_rows
  ) ON COLUMNS(*) INTO NAME column_name VALUE non_null
) USING (column_name)
CROSS JOIN (SELECT count(*) AS rows FROM listing_rows)
"""

DESCRIBED_COLUMNS = (
    "delivery_id",
    "id",
    "host_id",
    "latitude",
    "longitude",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample deviation, min, exact interpolated quartiles and max per numeric column."""
    return profiling.describe(tables.listing_rows(spark, folder), DESCRIBED_COLUMNS)


def _describe_sql_part(column: str) -> str:
    v = f"CAST(CASE WHEN isnan(CAST({column} AS DOUBLE)) THEN NULL ELSE {column} END AS DOUBLE)"
    return (
        f"SELECT '{column}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
        f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
        f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM listing_rows"
    )


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(_describe_sql_part(c) for c in DESCRIBED_COLUMNS)




def head_preview(spark: SparkSession, folder: str, delivery_id: int | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` lines of a delivery (default the newest) by id, load time and price."""
    lines = tables.listing_rows(spark, folder)
    d = resolve_delivery(lines, delivery_id)
    return profiling.head(lines.filter(F.col("delivery_id") == d), n, [F.col("id").asc(), F.col("loaded_at").asc(), F.col("price").asc_nulls_first()])


HEAD_PREVIEW_SQL = f"""
SELECT * FROM listing_rows WHERE delivery_id = {LATEST_DELIVERY_SQL}
ORDER BY id, loaded_at, price NULLS FIRST LIMIT 5
"""


def basic_cleaning_run(
    spark: SparkSession,
    folder: str,
    delivery_id: int | None = None,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Clean one delivery, write it as CSV with a header and record its row funnel.

    The funnel is observed while the cleaned file is written, so the delivery
    is scanned once for both.
    """
    from pyspark.sql import Observation

    from ..operators.cleaning import cleaning_flags
    from ..operators.profiling import funnel_bounds

    lines = tables.listing_rows(spark, folder)
    d = resolve_delivery(lines, delivery_id)
    out_dir = out_dir or new_run_dir(spark, "basic_cleaning")
    raw = tables.delivery_lines(lines, d)
    price_ok, clean_ok = cleaning_flags(settings)
    obs = Observation("funnel")
    observed = raw.observe(
        obs,
        F.count(F.lit(1)).alias("rows_raw"),
        F.count_if(price_ok).alias("rows_price_filtered"),
        F.count_if(clean_ok).alias("rows_bbox_filtered"),
    )
    write_csv(observed.filter(clean_ok), f"{out_dir}/clean_sample.csv")
    counts = {k: int(v) for k, v in obs.get.items()}
    write_json(spark, f"{out_dir}/funnel.json", {"delivery_id": d, **counts, **funnel_bounds(settings)})
    return basic_clean(raw, settings)


BASIC_CLEANING_RUN_SQL = f"""
SELECT {LISTING_COLUMNS_SQL} FROM listing_rows
WHERE delivery_id = {LATEST_DELIVERY_SQL} AND {CLEAN_PREDICATE_SQL}
"""


def strict_clean_run(
    spark: SparkSession,
    folder: str,
    delivery_id: int | None = None,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Strict cleaning of one delivery, written as Parquet and as CSV with a header."""
    lines = tables.listing_rows(spark, folder)
    d = resolve_delivery(lines, delivery_id)
    out_dir = out_dir or new_run_dir(spark, "strict_clean")
    result = strict_clean(tables.delivery_lines(lines, d), settings)
    write_parquet(result, f"{out_dir}/clean.parquet")
    saved = spark.read.parquet(f"{out_dir}/clean.parquet")
    write_csv(saved, f"{out_dir}/clean.csv")
    return saved


STRICT_CLEAN_RUN_SQL = f"""
SELECT id, host_id, neighbourhood_group, neighbourhood, latitude, longitude, room_type, price,
       minimum_nights, number_of_reviews, reviews_per_month, calculated_host_listings_count, availability_365
FROM listing_rows
WHERE delivery_id = {LATEST_DELIVERY_SQL}
  AND id IS NOT NULL AND name IS NOT NULL AND host_id IS NOT NULL AND host_name IS NOT NULL
  AND neighbourhood_group IS NOT NULL AND neighbourhood IS NOT NULL
  AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
  AND room_type IS NOT NULL AND price IS NOT NULL AND minimum_nights IS NOT NULL
  AND number_of_reviews IS NOT NULL AND last_review IS NOT NULL
  AND reviews_per_month IS NOT NULL AND NOT isnan(reviews_per_month)
  AND calculated_host_listings_count IS NOT NULL AND availability_365 IS NOT NULL
  AND price < 1000
"""


def export_clean_csv(
    spark: SparkSession,
    folder: str,
    delivery_id: int | None = None,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a cleaned delivery as a CSV folder and read it back with the listing types."""
    _, clean = cleaned_delivery(spark, folder, delivery_id, settings)
    target = f"{out_dir or new_run_dir(spark, 'export_clean_csv')}/clean.csv"
    write_csv(clean, target)
    return read_csv(spark, target, LISTING_COLUMNS, missing=("",))


EXPORT_CLEAN_CSV_SQL = f"""
SELECT id, nullif(name, '') AS name, host_id, nullif(host_name, '') AS host_name,
       nullif(neighbourhood_group, '') AS neighbourhood_group, nullif(neighbourhood, '') AS neighbourhood,
       latitude, longitude, nullif(room_type, '') AS room_type, price, minimum_nights, number_of_reviews,
       nullif(last_review, '') AS last_review, reviews_per_month, calculated_host_listings_count, availability_365
FROM listing_rows
WHERE delivery_id = {LATEST_DELIVERY_SQL} AND {CLEAN_PREDICATE_SQL}
"""


def clean_delivery_folder(spark: SparkSession, path: str, delivery_id: int, settings: Settings = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """Clean a delivery that lies as CSV files in the folder ``path``; writes it as CSV with its row funnel.

    Fails when the folder holds no CSV file or a file lacks one of the listing columns.
    """
    out_dir = out_dir or new_run_dir(spark, "clean_delivery_folder")
    raw = read_folder(spark, path)
    basic_clean(raw, settings).write.mode("overwrite").parquet(f"{out_dir}/clean.parquet")
    saved = spark.read.parquet(f"{out_dir}/clean.parquet")
    write_csv(saved, f"{out_dir}/clean.csv")
    funnel = profiling.cleaning_funnel(raw, settings=settings).first().asDict()
    write_json(spark, f"{out_dir}/funnel.json", {**funnel, **profiling.funnel_bounds(settings)})
    return saved.select(F.lit(delivery_id).cast("bigint").alias("delivery_id"), *LISTING_COLUMNS)


def price_drift_by_borough(spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Mean and median cleaned price per delivery and borough, and their change against a training delivery (default the newest)."""
    lines = tables.listing_rows(spark, folder)
    trained = resolve_delivery(lines, delivery_id)
    keys = ("delivery_id", "neighbourhood_group")
    # One row per price of a borough; everything after works on these few rows.
    counted = cleaned_lines(lines, settings).groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    ranked = counted.withColumns({"through": F.sum("n").over(group.orderBy("price")), "total": F.sum("n").over(group)})

    def at(rank):
        return F.min(F.when(F.col("through") >= rank, F.col("price")))

    half = F.col("total") / 2
    figures = ranked.groupBy(*keys).agg(
        F.sum("n").alias("listings"),
        (F.sum(F.col("n") * F.col("price")) / F.sum("n")).alias("mean_price"),
        ((at(half) + at(F.floor(half) + 1)) / 2).alias("median_price"),
    )

    def change(column):
        base = F.max(F.when(F.col("delivery_id") == trained, F.col(column))).over(Window.partitionBy("neighbourhood_group"))
        return F.col(column) - base

    return figures.select("*", change("mean_price").alias("mean_change"), change("median_price").alias("median_change"))


PRICE_DRIFT_BY_BOROUGH_SQL = f"""
WITH g AS (
  SELECT delivery_id, neighbourhood_group, count(*) AS listings, avg(price) AS mean_price, median(price) AS median_price
  FROM listing_rows WHERE {CLEAN_PREDICATE_SQL} GROUP BY ALL
)
SELECT g.*, g.mean_price - t.mean_price AS mean_change, g.median_price - t.median_price AS median_change
FROM g LEFT JOIN g t ON t.delivery_id = {LATEST_DELIVERY_SQL} AND t.neighbourhood_group IS NOT DISTINCT FROM g.neighbourhood_group
"""
