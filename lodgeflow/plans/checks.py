"""Validation jobs: data checks per delivery, drift of categories, unseen request values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import checks
from ..operators.cleaning import basic_clean, cleaning_flags
from ..settings import DEFAULTS, Settings
from ..sources import tables
from .common import CLEAN_PREDICATE_SQL, LATEST_DELIVERY_SQL, cleaned_lines, resolve_delivery


def data_check_run(spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """The six checks of one cleaned delivery (default the newest) against its raw lines."""
    lines = tables.listing_rows(spark, folder)
    d = resolve_delivery(lines, delivery_id)
    raw = tables.delivery_lines(lines, d)
    return checks.validate(basic_clean(raw, settings), raw, settings=settings)


def _six_checks_sql(current: str, baseline: str, keys: str = "") -> str:
    """SQL for the six checks; ``current`` and ``baseline`` are relations with the listing columns."""
    k = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    using = f"USING ({keys})" if keys else "ON true"
    every = f"SELECT {keys} FROM cur UNION SELECT {keys} FROM base" if keys else "SELECT 1 AS one"
    return f"""
WITH cur AS ({current}), base AS ({baseline}),
stats AS (
  SELECT {k}count(*) AS rows,
         count(*) FILTER (WHERE NOT coalesce(longitude BETWEEN -74.25 AND -73.50 AND latitude BETWEEN 40.5 AND 41.2, false)) AS bbox_bad,
         count(*) FILTER (WHERE NOT coalesce(price BETWEEN 10 AND 350, false)) AS price_bad
  FROM cur {group}
),
bset AS (
  SELECT {k}count(*) AS n_values,
         count(*) FILTER (WHERE coalesce(neighbourhood_group IN ('Bronx', 'Brooklyn', 'Manhattan', 'Queens', 'Staten Island'), false)) AS known
  FROM (SELECT DISTINCT {k}neighbourhood_group FROM cur) {group}
),
p AS (
  SELECT {k}neighbourhood_group, count(*) / sum(count(*)) OVER ({('PARTITION BY ' + keys) if keys else ''}) AS p
  FROM cur WHERE neighbourhood_group IS NOT NULL GROUP BY {k}neighbourhood_group
),
q AS (
  SELECT {k}neighbourhood_group, count(*) / sum(count(*)) OVER ({('PARTITION BY ' + keys) if keys else ''}) AS q
  FROM base WHERE neighbourhood_group IS NOT NULL GROUP BY {k}neighbourhood_group
),
kl AS (
  SELECT {k}sum(CASE WHEN p IS NULL OR p = 0 THEN 0.0 WHEN q IS NULL OR q = 0 THEN 'inf'::DOUBLE
                     ELSE p * log2(p / q) END) AS kl_bits
  FROM p FULL JOIN q USING ({k}neighbourhood_group) {group}
),
brows AS (SELECT {k}count(*) AS base_rows FROM base {group}),
every AS ({every}),
f AS (
  SELECT {k}coalesce(rows, 0) AS rows, coalesce(bbox_bad, 0) AS bbox_bad, coalesce(price_bad, 0) AS price_bad,
         coalesce(n_values, 0) AS n_values, coalesce(known, 0) AS known, coalesce(kl_bits, 0.0) AS kl_bits,
         coalesce(base_rows, 0) AS base_rows
  FROM every LEFT JOIN stats {using} LEFT JOIN bset {using} LEFT JOIN kl {using} LEFT JOIN brows {using}
)
SELECT {k}'column_names' AS "check", 1.0::DOUBLE AS observed, 1.0::DOUBLE AS lower, 1.0::DOUBLE AS upper, true AS passed FROM f
UNION ALL SELECT {k}'borough_set', n_values::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, known = 5 AND n_values = 5 FROM f
UNION ALL SELECT {k}'bbox', bbox_bad::DOUBLE, 0.0, 0.0, bbox_bad = 0 FROM f
UNION ALL SELECT {k}'price_range', price_bad::DOUBLE, 0.0, 0.0, price_bad = 0 FROM f
UNION ALL SELECT {k}'borough_drift', kl_bits, NULL::DOUBLE, NULL::DOUBLE, kl_bits < 0.2 FROM f
UNION ALL SELECT {k}'row_count', rows::DOUBLE, 0.5 * base_rows, 1.5 * base_rows,
                 rows > 0 AND rows BETWEEN 0.5 * base_rows AND 1.5 * base_rows FROM f
"""


DATA_CHECK_RUN_SQL = _six_checks_sql(
    f"SELECT * FROM listing_rows WHERE delivery_id = {LATEST_DELIVERY_SQL} AND {CLEAN_PREDICATE_SQL}",
    f"SELECT * FROM listing_rows WHERE delivery_id = {LATEST_DELIVERY_SQL}",
)


def delivery_quality_report(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The six checks of every cleaned delivery, with the previous delivery's raw lines as baseline.

    One aggregate counts the cleaned and the raw lines of every delivery and
    borough; all checks follow from those few rows. A delivery that cleaning
    leaves empty keeps all its checks and fails those on boroughs and row count.
    """
    _, clean = cleaning_flags(settings)
    counts = checks.check_counts(tables.listing_rows(spark, folder), ["delivery_id"], settings, clean)
    # A delivery's counts serve twice: its cleaned rows as its own, its raw rows as the baseline of the next one.
    none = F.lit(0).cast("bigint")
    own = [F.col("delivery_id"), *map(F.col, ("neighbourhood_group", "n", "bbox_bad", "price_bad")), none.alias("base")]
    following = [
        (F.col("delivery_id") + 1).alias("delivery_id"),
        F.col("neighbourhood_group"),
        *(none.alias(c) for c in ("n", "bbox_bad", "price_bad")),
        F.col("raw").alias("base"),
    ]
    both = counts.select(F.inline(F.array(F.struct(*own), F.struct(*following))))
    report = checks.report_from_counts(both, ["delivery_id"], settings)
    loaded = counts.select("delivery_id").distinct().withColumn("lowest", F.min("delivery_id").over(Window.partitionBy()))
    compared = F.col("check").isin("borough_drift", "row_count")
    report = report.join(loaded, "delivery_id").filter(~(compared & (F.col("delivery_id") == F.col("lowest"))))
    weeks = tables.deliveries(spark, folder).select("delivery_id", "week_start")
    return report.join(weeks, "delivery_id", "left").select("delivery_id", "week_start", *checks.REPORT_COLUMNS)


DELIVERY_QUALITY_REPORT_SQL = f"""
WITH r AS ({_six_checks_sql(
    f"SELECT * FROM listing_rows WHERE {CLEAN_PREDICATE_SQL}",
    "SELECT * REPLACE (delivery_id + 1 AS delivery_id) FROM listing_rows",
    keys="delivery_id",
)})
SELECT r.delivery_id, d.week_start, r."check", r.observed, r.lower, r.upper, r.passed
FROM r LEFT JOIN deliveries d USING (delivery_id)
WHERE r.delivery_id IN (SELECT delivery_id FROM listing_rows)
  AND NOT (r."check" IN ('borough_drift', 'row_count') AND r.delivery_id = (SELECT min(delivery_id) FROM listing_rows))
"""


def room_type_drift(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """KL divergence of each cleaned delivery's room-type mix against the previous delivery's raw mix."""
    lines = tables.listing_rows(spark, folder)
    present = lines.select("delivery_id").distinct()
    prev = present.select(
        "delivery_id", F.lag("delivery_id").over(Window.orderBy("delivery_id")).alias("prev_delivery")
    ).filter(F.col("prev_delivery").isNotNull())
    current = checks.category_counts(cleaned_lines(lines, settings), "room_type", ["delivery_id"])
    baseline = (
        checks.category_counts(lines, "room_type", ["delivery_id"])
        .withColumnRenamed("delivery_id", "prev_delivery")
        .join(F.broadcast(prev), "prev_delivery")
        .drop("prev_delivery")
    )
    current = current.join(F.broadcast(prev.select("delivery_id")), "delivery_id", "left_semi")
    kl = checks.kl_divergence(current, baseline, "room_type", ["delivery_id"])
    out = prev.select("delivery_id").join(kl, "delivery_id", "left")
    return out.select(
        "delivery_id",
        F.coalesce("kl_bits", F.lit(0.0)).alias("kl_bits"),
        F.coalesce(F.col("kl_bits") < settings.kl_threshold, F.lit(True)).alias("passed"),
        F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"),
        F.coalesce("baseline_categories", F.lit(0)).cast("bigint").alias("baseline_categories"),
    )


ROOM_TYPE_DRIFT_SQL = f"""
WITH ds AS (
  SELECT delivery_id, lag(delivery_id) OVER (ORDER BY delivery_id) AS prev_d
  FROM (SELECT DISTINCT delivery_id FROM listing_rows)
),
p AS (
  SELECT delivery_id, room_type, count(*) / sum(count(*)) OVER (PARTITION BY delivery_id) AS p
  FROM listing_rows WHERE {CLEAN_PREDICATE_SQL} AND room_type IS NOT NULL GROUP BY delivery_id, room_type
),
q AS (
  SELECT ds.delivery_id, room_type, count(*) / sum(count(*)) OVER (PARTITION BY ds.delivery_id) AS q
  FROM listing_rows l JOIN ds ON l.delivery_id = ds.prev_d WHERE room_type IS NOT NULL GROUP BY ds.delivery_id, room_type
),
kl AS (
  SELECT delivery_id,
         sum(CASE WHEN p IS NULL OR p = 0 THEN 0.0 WHEN q IS NULL OR q = 0 THEN 'inf'::DOUBLE ELSE p * log2(p / q) END) AS kl_bits,
         count(p) AS categories, count(q) AS baseline_categories
  FROM p FULL JOIN q USING (delivery_id, room_type) GROUP BY delivery_id
)
SELECT ds.delivery_id, coalesce(kl_bits, 0.0) AS kl_bits, coalesce(kl_bits < 0.2, true) AS passed,
       coalesce(categories, 0) AS categories, coalesce(baseline_categories, 0) AS baseline_categories
FROM ds LEFT JOIN kl USING (delivery_id) WHERE ds.prev_d IS NOT NULL
"""


def _training_delivery(spark: SparkSession, folder: str, delivery_id: int | None, settings: Settings) -> DataFrame:
    lines = tables.listing_rows(spark, folder)
    d = resolve_delivery(lines, delivery_id)
    return basic_clean(tables.delivery_lines(lines, d), settings)


def request_drift_check(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Weekly KL divergence of the requests' borough mix against the training delivery's mix."""
    trained = checks.category_counts(_training_delivery(spark, folder, delivery_id, settings), "neighbourhood_group")
    reqs = tables.distinct_requests(tables.price_requests(spark, folder)).withColumn(
        "week_start", F.to_date(F.date_trunc("week", "requested_at"))
    )
    weekly = reqs.groupBy("week_start").agg(F.count(F.lit(1)).alias("requests"))
    p_counts = checks.category_counts(reqs, "neighbourhood_group", ["week_start"])
    kl = checks.kl_against(p_counts, trained, "neighbourhood_group", ["week_start"])
    out = weekly.join(kl, "week_start", "left")
    return out.select(
        "week_start",
        "requests",
        F.coalesce("kl_bits", F.lit(0.0)).alias("kl_bits"),
        F.coalesce(F.col("kl_bits") < settings.kl_threshold, F.lit(True)).alias("passed"),
    )


REQUEST_DRIFT_CHECK_SQL = f"""
WITH reqs AS (
  SELECT DISTINCT ON (request_id) request_id, CAST(date_trunc('week', requested_at) AS DATE) AS week_start, neighbourhood_group
  FROM price_requests
),
q AS (
  SELECT neighbourhood_group, count(*) / sum(count(*)) OVER () AS q
  FROM listing_rows WHERE delivery_id = {LATEST_DELIVERY_SQL} AND {CLEAN_PREDICATE_SQL} AND neighbourhood_group IS NOT NULL
  GROUP BY neighbourhood_group
),
p AS (
  SELECT week_start, neighbourhood_group, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS p
  FROM reqs WHERE neighbourhood_group IS NOT NULL GROUP BY week_start, neighbourhood_group
),
kl AS (
  SELECT week_start,
         sum(CASE WHEN q IS NULL OR q = 0 THEN 'inf'::DOUBLE ELSE p * log2(p / q) END) AS kl_bits
  FROM p LEFT JOIN q USING (neighbourhood_group) GROUP BY week_start
)
SELECT w.week_start, w.requests, coalesce(kl_bits, 0.0) AS kl_bits, coalesce(kl_bits < 0.2, true) AS passed
FROM (SELECT week_start, count(*) AS requests FROM reqs GROUP BY week_start) w LEFT JOIN kl USING (week_start)
"""


def unseen_request_categories(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Weekly requests whose borough or room type the training delivery never had, by offending value."""
    trained = _training_delivery(spark, folder, delivery_id, settings)
    reqs = tables.distinct_requests(tables.price_requests(spark, folder)).withColumn(
        "week_start", F.to_date(F.date_trunc("week", "requested_at"))
    )
    parts = []
    for column in ("neighbourhood_group", "room_type"):
        seen = trained.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
        values = reqs.select("week_start", F.col(column).alias("value"))
        unseen = values.join(seen, "value", "left_anti")
        parts.append(
            unseen.groupBy("week_start", "value").agg(F.count(F.lit(1)).alias("requests")).select(
                "week_start", F.lit(column).alias("column_name"), "value", "requests"
            )
        )
    return parts[0].unionByName(parts[1])


UNSEEN_REQUEST_CATEGORIES_SQL = f"""
WITH reqs AS (
  SELECT DISTINCT ON (request_id) request_id, CAST(date_trunc('week', requested_at) AS DATE) AS week_start,
         neighbourhood_group, room_type
  FROM price_requests
),
trained AS (
  SELECT * FROM listing_rows WHERE delivery_id = {LATEST_DELIVERY_SQL} AND {CLEAN_PREDICATE_SQL}
)
SELECT week_start, 'neighbourhood_group' AS column_name, neighbourhood_group AS value, count(*) AS requests
FROM reqs WHERE neighbourhood_group IS NULL
   OR neighbourhood_group NOT IN (SELECT neighbourhood_group FROM trained WHERE neighbourhood_group IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT week_start, 'room_type', room_type, count(*)
FROM reqs WHERE room_type IS NULL OR room_type NOT IN (SELECT room_type FROM trained WHERE room_type IS NOT NULL)
GROUP BY ALL
"""
