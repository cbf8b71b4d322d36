"""Summaries of numeric columns that can be compared without the rows they came from.

A summary holds ``POINTS`` quantiles: the value at which a share of 1/POINTS, 2/POINTS and so on of all values is reached. The share of
values up to any number x then is the share of quantiles up to x, less than 1/POINTS too low, also where many values are equal. Spark's
quantile sketch, which tasks merge, adds at most 1/ACCURACY.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POINTS = 400
ACCURACY = 4000


def summarise(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, column_name, present, missing, quantiles) of every numeric column per ``key``, from one pass; NaN counts as missing."""
    shares = [i / POINTS for i in range(1, POINTS + 1)]
    value = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns}
    found = {
        c: F.struct(
            F.lit(c).alias("column_name"),
            F.count(v).alias("present"),
            F.count_if(v.isNull()).alias("missing"),
            F.percentile_approx(v, shares, ACCURACY).alias("quantiles"),
        )
        for c, v in value.items()
    }
    per_key = rows.groupBy(key).agg(*(s.alias(f"of_{c}") for c, s in found.items()))
    return per_key.select(key, F.inline(F.array(*(F.col(f"of_{c}") for c in columns))))


def distances(summaries: DataFrame, key: str, base: DataFrame) -> DataFrame:
    """``summaries`` with ``distance``: the largest difference between the shares of values up to any number, here and in ``base``.

    ``base`` has one summary per column_name. The distance is null where either side has no value.
    """
    side = lambda df, **steps: df.select(key, "column_name", F.explode("quantiles").alias("x"), *(F.lit(n).alias(c) for c, n in steps.items()))
    keys = summaries.select(key, "column_name")
    reference = keys.join(base.select("column_name", "quantiles"), "column_name")
    steps = side(summaries, own=1, other=0).unionByName(side(reference, own=0, other=1))
    # Both sides' quantiles up to each value, at most POINTS each.
    at = steps.groupBy(key, "column_name", "x").agg(F.sum("own").alias("own"), F.sum("other").alias("other"))
    up_to = Window.partitionBy(key, "column_name").orderBy("x")
    gap = F.abs(F.sum("own").over(up_to) - F.sum("other").over(up_to)) / POINTS
    widest = at.select(key, "column_name", gap.alias("gap")).groupBy(key, "column_name").agg(F.max("gap").alias("distance"))
    present = base.select("column_name", F.col("present").alias("base_present"))
    both = (F.col("present") > 0) & (F.col("base_present") > 0)
    joined = summaries.join(widest, [key, "column_name"], "left").join(present, "column_name", "left")
    return joined.select(key, "column_name", "present", "missing", F.when(both, F.col("distance")).alias("distance"))
