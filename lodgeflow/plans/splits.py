"""Splitting a cleaned delivery into training, validation and test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import splitting
from ..session import new_run_dir
from ..settings import DEFAULTS, Settings
from ..sources.csv import write_csv
from .common import CLEAN_PREDICATE_SQL, LATEST_DELIVERY_SQL, cleaned_delivery


def segregate_run(
    spark: SparkSession,
    folder: str,
    delivery_id: int | None = None,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """80/20 split of a cleaned delivery, stratified by borough; writes the trainval and test files."""
    _, clean = cleaned_delivery(spark, folder, delivery_id, settings)
    out = splitting.split(clean, settings.stratify_by, settings.test_size, settings.seed)
    out_dir = out_dir or new_run_dir(spark, "segregate")
    out.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/split.parquet")
    saved = spark.read.parquet(f"{out_dir}/split.parquet").select(*out.columns)
    for side in ("trainval", "test"):
        write_csv(saved.filter(F.col("split") == side).drop("split"), f"{out_dir}/{side}_data.csv")
    return saved


def random_split(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unstratified split of a cleaned delivery with an exact, seeded test side."""
    _, clean = cleaned_delivery(spark, folder, delivery_id, settings)
    return splitting.split(clean, "none", settings.test_size, settings.seed)


def train_val_test_split(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """64/16/20 split of a cleaned delivery, stratified by borough at both stages."""
    _, clean = cleaned_delivery(spark, folder, delivery_id, settings)
    return splitting.three_way_split(clean, settings.stratify_by, settings.test_size, settings.val_size, settings.seed)


def split_quotas(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rows per (borough, side) of the three-way split, fixed by the quota rule alone."""
    _, clean = cleaned_delivery(spark, folder, delivery_id, settings)
    s = splitting.STRATUM
    counts = clean.groupBy(F.col(settings.stratify_by).alias(s)).agg(F.count(F.lit(1)).alias("n_g"))
    sizes = counts.collect()  # one row per stratum
    n = sum(r["n_g"] for r in sizes)
    test = splitting.quotas(counts, settings.test_size, n).withColumnRenamed("quota", "test_g")
    rest = test.select(s, (F.col("n_g") - F.col("test_g")).alias("n_g"), "test_g")
    m = n - splitting._test_total(settings.test_size, n)
    val = splitting.quotas(rest.select(s, "n_g"), settings.val_size, m).withColumnRenamed("quota", "val_g")
    val = val.select(F.col(s).alias("__s2"), "val_g")
    both = rest.join(val, F.col(s).eqNullSafe(F.col("__s2"))).select(
        F.col(s).alias("neighbourhood_group"), "n_g", "test_g", "val_g"
    )
    return both.select(
        "neighbourhood_group",
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), (F.col("n_g") - F.col("val_g")).alias("rows")),
                F.struct(F.lit("val").alias("split"), F.col("val_g").alias("rows")),
                F.struct(F.lit("test").alias("split"), F.col("test_g").alias("rows")),
            )
        ).alias("e"),
    ).select("neighbourhood_group", "e.split", F.col("e.rows").cast("bigint").alias("rows"))


def _quota_sql(source: str, size_col: str, share: float, out: str) -> str:
    return f"""
  SELECT *, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, g ASC NULLS FIRST) <= t - sum(base) OVER ()
                        THEN 1 ELSE 0 END AS {out}
  FROM (
    SELECT *, ({size_col} * t) // n AS base, ({size_col} * t) % n AS rem
    FROM (SELECT *, CAST(ceil({share}::DOUBLE * sum({size_col}) OVER ()) AS BIGINT) AS t,
                 sum({size_col}) OVER () AS n FROM {source})
  )"""


SPLIT_QUOTAS_SQL = f"""
WITH c AS (
  SELECT neighbourhood_group AS g, count(*) AS n_g FROM listing_rows
  WHERE delivery_id = {LATEST_DELIVERY_SQL} AND {CLEAN_PREDICATE_SQL} GROUP BY neighbourhood_group
),
r1 AS ({_quota_sql("c", "n_g", 0.2, "test_g")}),
c2 AS (SELECT g, n_g, test_g, n_g - test_g AS m_g FROM r1),
r2 AS ({_quota_sql("(SELECT g, n_g, test_g, m_g FROM c2)", "m_g", 0.2, "val_g")})
SELECT g AS neighbourhood_group, 'train' AS split, n_g - test_g - val_g AS rows FROM r2
UNION ALL SELECT g, 'val', val_g FROM r2
UNION ALL SELECT g, 'test', test_g FROM r2
"""
