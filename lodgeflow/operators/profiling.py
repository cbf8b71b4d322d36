"""Profiling: row funnels, column summaries, previews and category counts.

Each profile is one aggregate pass (partial aggregation on the map side, a
small final merge), then a reshape of the single result row. Nothing scales
with the table on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..session import new_run_dir
from ..settings import DEFAULTS, Settings
from .cleaning import cleaning_flags


def present(column: Column, is_float: bool) -> Column:
    """A value that is not null and, for floats, not NaN."""
    return column.isNotNull() & ~F.isnan(column) if is_float else column.isNotNull()


def as_number(column: Column, is_float: bool) -> Column:
    """The value as DOUBLE with NaN turned into null."""
    value = column.cast("double")
    return F.nanvl(value, F.lit(None).cast("double")) if is_float else value


def _is_float(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("double", "float")


def cleaning_funnel(df: DataFrame, by: Sequence[str] = (), settings: Settings = DEFAULTS) -> DataFrame:
    """Rows left after each cleaning rule: raw, price rule, then location box.

    With ``by`` the funnel is computed per group in one pass.
    """
    price_ok, clean_ok = cleaning_flags(settings)
    aggs = [
        F.count(F.lit(1)).alias("rows_raw"),
        F.count_if(price_ok).alias("rows_price_filtered"),
        F.count_if(clean_ok).alias("rows_bbox_filtered"),
    ]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return out


def funnel_bounds(settings: Settings = DEFAULTS) -> dict:
    """The bounds a funnel was computed with, recorded next to it."""
    box = settings.clean_box
    return {
        "min_price": settings.min_price,
        "max_price": settings.max_price,
        "min_longitude": box.min_lon,
        "max_longitude": box.max_lon,
        "min_latitude": box.min_lat,
        "max_latitude": box.max_lat,
    }


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark type and present-value count of every column, in one pass."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[
            F.count_if(present(F.col(f"`{f.name}`"), _is_float(df, f.name))).alias(f"c{i}")
            for i, f in enumerate(fields)
        ],
    )
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col(f"c{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e"), F.col("__rows")).select(
        "e.position", "e.column_name", "e.data_type", "e.non_null", F.col("__rows").alias("rows")
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def value_quantiles(df: DataFrame, values: Sequence[Column], counts: Sequence[int], probs: Sequence[float]) -> list[list[float | None]]:
    """Exact quantiles of every column of ``values``, interpolated between neighbours; ``counts`` holds their present values.

    Rows are counted per distinct value, and the counts are written in ranges of rising values. The ranges' totals tell which
    ranges hold the wanted positions, and only those are read in order.
    """
    spark = df.sparkSession
    pairs = df.select(F.inline(F.array(*(F.struct(F.lit(i).alias("i"), v.alias("v")) for i, v in enumerate(values)))))
    distinct = pairs.filter("v IS NOT NULL").groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    path = new_run_dir(spark, "value_counts")
    distinct.repartitionByRange("i", "v").select("i", "v", "n", F.spark_partition_id().alias("part")).write.parquet(path)
    ranged = spark.read.parquet(path)
    parts = ranged.groupBy("i", "part").agg(F.sum("n").alias("held"))
    end = F.sum("held").over(Window.partitionBy("i").orderBy("part"))
    positions = {(i, q): q * (n - 1) for i, n in enumerate(counts) if n for q in probs}
    ranks = sorted({(i, r) for (i, _), at in positions.items() for r in (math.floor(at), math.ceil(at))})
    wanted = spark.createDataFrame(ranks, "i int, r bigint")
    places = parts.select("i", "part", end.alias("end"), (end - F.col("held")).alias("start")).join(wanted, "i").filter("r >= start AND r < end")
    read = ranged.join(places.select("i", "part", "start").distinct(), ["i", "part"])
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("i", "part").orderBy("v"))
    found = read.select("i", "part", "v", "n", upto.alias("upto")).join(places.select("i", "part", "r"), ["i", "part"])
    at_rank = {(x.i, x.r): x.v for x in found.filter("upto > r AND upto - n <= r").select("i", "r", "v").collect()}  # two per quantile

    def between(i: int, q: float) -> float | None:
        if (i, q) not in positions:
            return None
        at = positions[i, q]
        low, high = at_rank[i, math.floor(at)], at_rank[i, math.ceil(at)]
        return low + (high - low) * (at - math.floor(at))

    return [[between(i, q) for q in probs] for i in range(len(values))]


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated exact quartiles and max of numeric columns."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    values = [as_number(F.col(f"`{name}`"), _is_float(df, name)) for name in columns]
    figures = [(F.count, "n"), (F.avg, "mean"), (F.stddev_samp, "std"), (F.min, "min"), (F.max, "max")]
    stats = df.agg(*(f(v).alias(f"{name}{i}") for i, v in enumerate(values) for f, name in figures)).first()
    quartiles = value_quantiles(df, values, [stats[f"n{i}"] for i in range(len(columns))], (0.25, 0.5, 0.75))
    rows = [
        (name, stats[f"n{i}"], stats[f"mean{i}"], stats[f"std{i}"], stats[f"min{i}"], *quartiles[i], stats[f"max{i}"])
        for i, name in enumerate(columns)
    ]
    schema = (
        "column_name string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double"
    )
    return df.sparkSession.createDataFrame(rows, schema)


def head(df: DataFrame, n: int = 5, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows in a stable order (a top-n, not a full sort)."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)


def value_range(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.min(column).alias("min"), F.max(column).alias("max"))


def distinct_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values, a missing value being one of them."""
    return df.select(*by, column).distinct()


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per non-null value, with each value's share of its group, sorted by value."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(*by, column).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(_window(by))
    return counts.withColumn("share", F.col("rows") / total).orderBy(*by, column)


def _window(by: Sequence[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy()
