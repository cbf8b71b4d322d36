"""Drift of the price model's numeric inputs since the delivery it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import basic_clean
from ..operators.distributions import distances, summarise
from ..session import new_run_dir
from ..settings import DEFAULTS, ZERO_FILLED_COLUMNS, Settings
from ..sources import tables
from .common import CLEAN_PREDICATE_SQL, LATEST_DELIVERY_SQL, finished_folders


def stored_summaries(spark: SparkSession, folder: str, table_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """One summary per cleaned delivery and numeric input, kept in ``table_dir``.

    Only deliveries without a stored summary are read. A summary shows its delivery as it was then: lines loaded later aren't in it.
    """
    lines = tables.listing_rows(spark, folder)
    present = {r[0] for r in lines.select("delivery_id").distinct().collect()}
    done = finished_folders(spark, table_dir)
    known = {r[0] for r in spark.read.parquet(*done).select("delivery_id").distinct().collect()} if done else set()
    if new := sorted(present - known):
        rows = basic_clean(lines.filter(F.col("delivery_id").isin(new)), settings)
        # Deliveries are named in the folder, so a load that was stopped is written again in the same place.
        target = f"{table_dir}/{new[0]:012d}-{new[-1]:012d}-{len(new)}"
        summarise(rows, "delivery_id", ZERO_FILLED_COLUMNS).write.mode("overwrite").parquet(target)
        done = finished_folders(spark, table_dir)
    if not done:
        return summarise(lines.limit(0), "delivery_id", ZERO_FILLED_COLUMNS)
    return spark.read.parquet(*done).dropDuplicates(["delivery_id", "column_name"])


def numeric_input_drift(
    spark: SparkSession, folder: str, trained_on: int | None = None, settings: Settings = DEFAULTS, table_dir: str | None = None
) -> DataFrame:
    """How far each numeric input of every cleaned delivery lies from the training delivery (default the newest).

    The distance is the largest difference between the shares of values up to any number: 0 for equal distributions, 1 for ranges
    that don't overlap. It is off by less than 0.005. ``table_dir`` holds the summaries of earlier runs, by default none.
    """
    summaries = stored_summaries(spark, folder, table_dir or new_run_dir(spark, "input_summaries"), settings)
    if trained_on is None:
        trained_on = tables.latest_delivery_id(tables.listing_rows(spark, folder))
    return distances(summaries, "delivery_id", summaries.filter(F.col("delivery_id") == trained_on))


_VALUES_SQL = " UNION ALL ".join(
    f"SELECT delivery_id, '{c}' AS column_name, CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS x FROM listing_rows WHERE {CLEAN_PREDICATE_SQL}"
    for c in ZERO_FILLED_COLUMNS
)
# The exact distances, which the stored summaries approximate.
NUMERIC_INPUT_DRIFT_SQL = f"""
WITH v AS ({_VALUES_SQL}),
n AS (SELECT delivery_id, column_name, count(x) AS present, count(*) - count(x) AS missing FROM v GROUP BY ALL),
base AS (SELECT * FROM v WHERE delivery_id = {LATEST_DELIVERY_SQL}),
steps AS (
  SELECT delivery_id, column_name, x, 1 AS own, 0 AS other FROM v WHERE x IS NOT NULL
  UNION ALL SELECT n.delivery_id, column_name, x, 0, 1 FROM n JOIN base USING (column_name) WHERE x IS NOT NULL
), shares AS (
  SELECT delivery_id, column_name, sum(sum(own)) OVER w AS own, sum(sum(other)) OVER w AS other
  FROM steps GROUP BY delivery_id, column_name, x WINDOW w AS (PARTITION BY delivery_id, column_name ORDER BY x)
), totals AS (SELECT delivery_id, column_name, max(own) AS own, max(other) AS other FROM shares GROUP BY ALL),
gaps AS (
  SELECT delivery_id, column_name, max(abs(s.own / nullif(t.own, 0) - s.other / nullif(t.other, 0))) AS distance
  FROM shares s JOIN totals t USING (delivery_id, column_name) GROUP BY ALL
)
SELECT delivery_id, column_name, present, missing, distance FROM n LEFT JOIN gaps USING (delivery_id, column_name)
"""
