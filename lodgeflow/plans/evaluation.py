"""Metric jobs that need no forest: a group-mean stand-in predictor on every cleaned delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics
from ..settings import DEFAULTS, Settings
from ..sources import tables
from .common import CLEAN_PREDICATE_SQL, cleaned_lines

STAND_IN_KEYS = ("delivery_id", "neighbourhood_group", "room_type")


def _stand_in_metrics(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    clean = cleaned_lines(tables.listing_rows(spark, folder), settings)
    counted = clean.groupBy(*STAND_IN_KEYS, "price").agg(F.count(F.lit(1)).alias("lines"))
    return metrics.regression_metrics_of_counts(metrics.group_mean_predictions(counted, STAND_IN_KEYS), by=["delivery_id"])


def regression_metrics(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """R², MAE and RMSE per cleaned delivery of the mean price per (borough, room type)."""
    return _stand_in_metrics(spark, folder, settings).select("delivery_id", "rows", "r2", "mae", "rmse")


_STAND_IN_SQL = f"""
WITH c AS (SELECT delivery_id, neighbourhood_group, room_type, price FROM listing_rows WHERE {CLEAN_PREDICATE_SQL}),
m AS (SELECT delivery_id, neighbourhood_group, room_type, avg(price) AS prediction FROM c GROUP BY ALL),
s AS (
  SELECT c.delivery_id, c.price::DOUBLE AS y, m.prediction AS p FROM c JOIN m
    ON c.delivery_id = m.delivery_id AND c.neighbourhood_group IS NOT DISTINCT FROM m.neighbourhood_group
   AND c.room_type IS NOT DISTINCT FROM m.room_type
),
r AS (
  SELECT delivery_id, count(*) AS rows,
         CASE WHEN var_pop(y) * count(*) = 0 THEN 0.0 ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
         avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse
  FROM s GROUP BY delivery_id
)"""

REGRESSION_METRICS_SQL = _STAND_IN_SQL + "\nSELECT delivery_id, rows, r2, mae, rmse FROM r"


def quality_gate(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The acceptance gate (R² ≥ 0.50, MAE ≤ 40.0) applied to the stand-in predictor of every delivery.

    Deliveries left empty by cleaning fail with 'empty'.
    """
    measured = _stand_in_metrics(spark, folder, settings)
    present = tables.listing_rows(spark, folder).select("delivery_id").distinct()
    full = present.join(measured, "delivery_id", "left").select(
        "delivery_id",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        "r2",
        "mae",
        F.coalesce("missing", F.lit(0)).alias("missing"),
    )
    gated = metrics.gate(full, settings.min_r2, settings.max_mae)
    return gated.select("delivery_id", "r2", "mae", "min_r2_gate", "max_mae_gate", "passed", "failed_on")


QUALITY_GATE_SQL = _STAND_IN_SQL + """
SELECT d.delivery_id, r.r2, r.mae, 0.5 AS min_r2_gate, 40.0 AS max_mae_gate,
       coalesce(r.rows > 0 AND r.r2 >= 0.5 AND r.mae <= 40.0, false) AS passed,
       CASE WHEN coalesce(r.rows, 0) = 0 THEN 'empty'
            WHEN r.r2 < 0.5 AND r.mae > 40.0 THEN 'r2,mae' WHEN r.r2 < 0.5 THEN 'r2' WHEN r.mae > 40.0 THEN 'mae' END AS failed_on
FROM (SELECT DISTINCT delivery_id FROM listing_rows) d LEFT JOIN r USING (delivery_id)
"""
