"""Regression metrics and the model acceptance gate as aggregates.

Metrics are one grouped aggregate over (label, prediction) pairs, so every
delivery of a table is measured in one pass. R² follows the gate's rule: 0.0
when the label is constant (no variance to explain), and it is not a squared
correlation, so a constant offset lowers it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import stats


def regression_metrics(df: DataFrame, label: str = "price", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """rows, r2, mae, rmse and the count of rows missing a label or prediction, per group."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    both = F.when(y.isNotNull() & p.isNotNull(), F.lit(True))
    yy = F.when(both, y)
    pp = F.when(both, p)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        stats.r2(yy, pp).alias("r2"),
        stats.mae(yy, pp).alias("mae"),
        stats.rmse(yy, pp).alias("rmse"),
        F.count_if(y.isNull() | p.isNull()).alias("missing"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def gate(metrics: DataFrame, min_r2: float = 0.5, max_mae: float = 40.0) -> DataFrame:
    """Adds the thresholds, ``passed`` (equality passes) and ``failed_on``.

    A run fails on empty input, on any missing label or prediction, and on a
    null or NaN metric, whatever the thresholds.
    """
    r2, mae = F.col("r2"), F.col("mae")
    r2_fail = _missing(r2) | (r2 < F.lit(min_r2))
    mae_fail = _missing(mae) | (mae > F.lit(max_mae))
    empty = (F.col("rows") == 0) | (F.col("missing") > 0)
    failed_on = (
        F.when(empty, F.lit("empty"))
        .when(r2_fail & mae_fail, F.lit("r2,mae"))
        .when(r2_fail, F.lit("r2"))
        .when(mae_fail, F.lit("mae"))
    )
    return metrics.withColumn("min_r2_gate", F.lit(float(min_r2))).withColumn(
        "max_mae_gate", F.lit(float(max_mae))
    ).withColumn("failed_on", failed_on).withColumn("passed", failed_on.isNull())


def _missing(c):
    return c.isNull() | F.isnan(c)


def group_mean_predictions(counted: DataFrame, keys: Sequence[str], label: str = "price", lines: str = "lines") -> DataFrame:
    """Stand-in predictor: the mean label of the row's group.

    ``counted`` has one row per group and label with the number of lines, so a group that holds most lines is a few rows.
    """
    group = Window.partitionBy(*keys)
    mean = F.sum(F.col(label) * F.col(lines)).over(group) / F.sum(lines).over(group)
    return counted.withColumn("prediction", mean)


def regression_metrics_of_counts(counted: DataFrame, by: Sequence[str], label: str = "price", lines: str = "lines") -> DataFrame:
    """``regression_metrics`` of rows that stand for ``lines`` lines each, with label and prediction."""
    n, y = F.col(lines), F.col(label).cast("double")
    err = y - F.col("prediction")
    mean = F.sum(n * y).over(Window.partitionBy(*by)) / F.sum(n).over(Window.partitionBy(*by))
    ss_res, ss_tot = F.sum(n * err * err), F.sum(n * F.col("from_mean") * F.col("from_mean"))
    return counted.withColumn("from_mean", y - mean).groupBy(*by).agg(
        F.sum(n).alias("rows"),
        F.when(F.min(y) == F.max(y), 0.0).otherwise(1 - ss_res / ss_tot).alias("r2"),
        (F.sum(n * F.abs(err)) / F.sum(n)).alias("mae"),
        F.sqrt(ss_res / F.sum(n)).alias("rmse"),
        F.lit(0).cast("long").alias("missing"),
    )
