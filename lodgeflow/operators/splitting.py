"""Exact, repeatable train/test splits, optionally stratified.

Sizes are exact: the test side holds ``ceil(share · n)`` rows, shared among
strata by the largest-remainder rule. Which rows is decided by a seeded hash of
the whole row, so the choice is repeatable and does not depend on partitioning;
identical rows are interchangeable, so ties between them do not matter.

The rows of least hash are taken. To find the hash at which a stratum's quota ends, its rows are counted per
hash bucket of about ``rows_per_bucket`` rows, and then per hash in the one bucket where the quota ends. All other
rows are decided by comparing their hash, so full rows are not shuffled, however large a stratum is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRATUM = "__stratum"


class SplitError(ValueError):
    """A split that cannot be made (a stratum too small to be shared)."""


def _test_total(share: float | int, n: int) -> int:
    if isinstance(share, int) and not isinstance(share, bool):
        return share
    return int(math.ceil(float(share) * n))


def quotas(counts: DataFrame, share: float | int, n: int) -> DataFrame:
    """Test rows per stratum from a table of (``__stratum``, ``n_g``).

    Stratum g gets floor(n_g · t / n); the seats left over go one each to the
    largest remainders, ties to the smaller stratum value (null first).
    """
    t = _test_total(share, n)
    if n == 0:
        return counts.withColumn("quota", F.lit(0).cast("bigint"))
    # Decimals hold the product of any two row counts exactly.
    product = F.col("n_g").cast("decimal(19,0)") * F.lit(t).cast("decimal(18,0)")
    remainder = F.pmod(product, F.lit(n).cast("decimal(19,0)"))
    base = counts.select(
        STRATUM,
        "n_g",
        ((product - remainder) / F.lit(n)).cast("bigint").alias("base"),
        remainder.alias("remainder"),
    )
    # The window runs over one row per stratum, not over data rows.
    everything = Window.partitionBy()
    by_remainder = Window.orderBy(F.col("remainder").desc(), F.col(STRATUM).asc_nulls_first())
    leftover = F.lit(t) - F.sum("base").over(everything)
    return base.select(
        STRATUM,
        "n_g",
        (F.col("base") + F.when(F.row_number().over(by_remainder) <= leftover, 1).otherwise(0)).cast("bigint").alias("quota"),
    )


def _order_columns(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns if c not in exclude]


def mark_test(
    df: DataFrame,
    stratify_by: str | None,
    share: float | int,
    seed: int,
    salt: str = "test",
    rows_per_bucket: int = 1_000_000,
    flag: str = "is_test",
) -> DataFrame:
    """Add a boolean ``flag`` marking the rows chosen for the test side."""
    strat = F.col(stratify_by) if stratify_by else F.lit(None).cast("string")
    cols = list(df.columns)
    keyed = df.withColumn(STRATUM, strat)
    counts = keyed.groupBy(STRATUM).agg(F.count(F.lit(1)).alias("n_g"))
    sizes = counts.collect()  # one row per stratum
    n = sum(r["n_g"] for r in sizes)
    too_small = [r[STRATUM] for r in sizes if r["n_g"] < 2]
    if stratify_by and too_small:
        raise SplitError(f"strata with fewer than 2 rows: {too_small}")
    # Buckets are ranges of a 62-bit hash (the top bits), so the order (bucket, hash) is the hash order
    # whatever the bucket count, and the rows chosen do not depend on it.
    bits = max(0, math.ceil(math.log2(max(1, math.ceil(n / rows_per_bucket)))))
    h = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(f"`{c}`") for c in cols]), 2)
    hashed = keyed.withColumn("__h", h).withColumn("__bucket", F.shiftright(F.col("__h"), 62 - bits))
    per_bucket = hashed.groupBy(STRATUM, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    through = F.sum("__n").over(Window.partitionBy(STRATUM).orderBy("__bucket"))
    wanted = quotas(counts, share, n).select(F.col(STRATUM).alias("__qs"), "quota")
    edge = (
        per_bucket.withColumn("__left", through - F.col("__n"))
        .join(wanted, F.col(STRATUM).eqNullSafe(F.col("__qs")))
        .filter((F.col("__left") < F.col("quota")) & (F.col("quota") <= F.col("__left") + F.col("__n")))
        .select("__qs", F.col("__bucket").alias("__qb"), (F.col("quota") - F.col("__left")).alias("__wanted"))
    )
    # Only the bucket in which a stratum's quota ends is looked at hash by hash.
    inside = hashed.select(STRATUM, "__bucket", "__h").join(edge, F.col(STRATUM).eqNullSafe(F.col("__qs")) & (F.col("__bucket") == F.col("__qb")))
    per_hash = inside.groupBy(STRATUM, "__wanted", "__h").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(STRATUM).orderBy("__h")) - F.col("__n")
    cuts = (
        per_hash.withColumn("__before", before)
        .filter((F.col("__before") < F.col("__wanted")) & (F.col("__wanted") <= F.col("__before") + F.col("__n")))
        .select(F.col(STRATUM).alias("__cs"), F.col("__h").alias("__cut"), (F.col("__wanted") - F.col("__before")).alias("__ties"))
    )
    found = df.sparkSession.createDataFrame(cuts.collect(), cuts.schema)  # one row per stratum
    placed = hashed.join(found, F.col(STRATUM).eqNullSafe(F.col("__cs")), "left")
    clear = placed.filter(~F.col("__h").eqNullSafe(F.col("__cut"))).withColumn(flag, F.coalesce(F.col("__h") < F.col("__cut"), F.lit(False)))
    # Rows with the very hash at which the quota ends are mostly repeats of one row; some of them are taken.
    place = F.row_number().over(Window.partitionBy(STRATUM).orderBy(*_order_columns(df, ())))
    tied = placed.filter(F.col("__h") == F.col("__cut")).withColumn(flag, place <= F.col("__ties"))
    kept = [F.col(f"`{c}`") for c in (*cols, flag)]
    return clear.select(*kept).unionByName(tied.select(*kept))


def is_none(stratify_by: str | None) -> bool:
    return stratify_by is None or str(stratify_by).lower() == "none"


def split(
    df: DataFrame,
    stratify_by: str | None = "neighbourhood_group",
    test_size: float | int = 0.2,
    seed: int = 42,
    label: str | None = "price",
) -> DataFrame:
    """Two-way split: ``split`` is 'test' or 'trainval'; the label moves to the last column."""
    strat = None if is_none(stratify_by) else stratify_by
    marked = mark_test(df, strat, test_size, seed, salt="test")
    cols = [c for c in df.columns if c != label] + ([label] if label in df.columns else [])
    return marked.select(*cols, F.when(F.col("is_test"), "test").otherwise("trainval").alias("split"))


def three_way_split(
    df: DataFrame,
    stratify_by: str | None = "neighbourhood_group",
    test_size: float | int = 0.2,
    val_size: float | int = 0.2,
    seed: int = 42,
    label: str | None = "price",
) -> DataFrame:
    """Hold out the test rows, then split the remainder again: ``split`` is 'train', 'val' or 'test'.

    The input is read twice (counts, then ranking); persist it first when it is expensive to
    recompute. The choice is deterministic, so a recomputed partition is identical.
    """
    strat = None if is_none(stratify_by) else stratify_by
    # Stage 2 reads stage 1 three times (counts, ranking, the test rows); a reliable checkpoint in the
    # shared checkpoint folder computes it once and cuts the lineage.
    marked = mark_test(df, strat, test_size, seed, salt="test").checkpoint()
    test = marked.filter("is_test").drop("is_test")
    rest = marked.filter(~F.col("is_test")).drop("is_test")
    second = mark_test(rest, strat, val_size, seed, salt="val", flag="is_val")
    cols = [c for c in df.columns if c != label] + ([label] if label in df.columns else [])
    return (
        second.select(*cols, F.when(F.col("is_val"), "val").otherwise("train").alias("split"))
        .unionByName(test.select(*cols, F.lit("test").alias("split")))
    )
