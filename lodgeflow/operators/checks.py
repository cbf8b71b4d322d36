"""Data checks on a cleaned table against a baseline, as a report instead of exceptions.

Each check yields rows ``(check, observed, lower, upper, passed)``; ``lower`` and
``upper`` are inclusive bounds where the check has them. All checks are grouped
aggregates over optional key columns, so one pass checks every delivery of a
table at once. A missing value never passes silently: predicates are coalesced
to false before they are counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import kl_term
from ..settings import DEFAULTS, LISTING_COLUMNS, Settings
from .cleaning import in_box, in_range

REPORT_COLUMNS = ("check", "observed", "lower", "upper", "passed")


class CheckFailed(RuntimeError):
    """Raised when a validation report holds a failed check."""


def _report(df: DataFrame, keys: Sequence[str], check: str, observed: Column, lower, upper, passed: Column) -> DataFrame:
    def num(v):
        return v.cast("double") if isinstance(v, Column) else F.lit(v).cast("double")

    return df.select(
        *keys,
        F.lit(check).alias("check"),
        num(observed).alias("observed"),
        num(lower).alias("lower"),
        num(upper).alias("upper"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def category_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per value of ``column`` (null included) within each key."""
    return df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("n"))


def kl_divergence(
    current: DataFrame, baseline: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """KL(current ‖ baseline) in bits over the shares of non-null values, per key.

    Inputs are category counts (``category_counts``). Categories are matched by
    value through a full outer join, never by position: a value only the
    baseline has adds nothing, a value only the current table has gives +inf.
    """

    def shares(counts: DataFrame, name: str) -> DataFrame:
        # ``counts`` is already one row per (key, value), so this window runs over aggregated rows only.
        nonnull = counts.filter(F.col(column).isNotNull())
        total = F.sum("n").over(Window.partitionBy(*keys))
        return nonnull.select(*keys, column, (F.col("n") / total).alias(name))

    p = shares(current, "p")
    q = shares(baseline, "q")
    joined = p.join(q, [*keys, column], "full")
    return joined.groupBy(*keys).agg(
        F.sum(kl_term(F.col("p"), F.col("q"))).alias("kl_bits"),
        F.count(F.col("p")).alias("categories"),
        F.count(F.col("q")).alias("baseline_categories"),
    )


def kl_against(current: DataFrame, baseline: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """KL divergence in bits of every key's value shares against one shared baseline distribution.

    Values only the baseline has add nothing, so a left join of each key's
    values onto the baseline's shares is enough.
    """
    p = current.filter(F.col(column).isNotNull())
    p = p.select(*keys, column, (F.col("n") / F.sum("n").over(Window.partitionBy(*keys))).alias("p"))
    ref = baseline.filter(F.col(column).isNotNull())
    q = ref.select(column, (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("q"))
    return p.join(q, column, "left").groupBy(*keys).agg(F.sum(kl_term(F.col("p"), F.col("q"))).alias("kl_bits"))


def check_columns(df: DataFrame, expected: Sequence[str] = LISTING_COLUMNS) -> bool:
    """Column names equal the expected list, order included (no scan)."""
    return list(df.columns) == list(expected)


def check_counts(rows: DataFrame, keys: Sequence[str], settings: Settings = DEFAULTS, kept: Column | None = None) -> DataFrame:
    """What the checks need to know of ``rows``, per key and borough: ``n`` rows, how many break a rule, and ``raw`` rows.

    ``kept`` limits all but ``raw`` to the rows for which it holds, so that cleaned and raw rows are counted in one pass.
    """
    kept = F.lit(True) if kept is None else F.coalesce(kept, F.lit(False))
    return rows.groupBy(*keys, "neighbourhood_group").agg(
        F.count_if(kept).alias("n"),
        F.count_if(kept & ~in_box(settings.check_box)).alias("bbox_bad"),
        F.count_if(kept & ~in_range("price", settings.min_price, settings.max_price)).alias("price_bad"),
        F.count(F.lit(1)).alias("raw"),
    )


def report_from_counts(
    counts: DataFrame, keys: Sequence[str], settings: Settings = DEFAULTS, columns_ok: bool = True, with_baseline: bool = True
) -> DataFrame:
    """The report of every key from its counts per borough: ``n``, ``bbox_bad``, ``price_bad`` and ``base`` (baseline rows).

    Rows of one borough may be spread over several count rows. A key without current rows still gets all its checks; it has no
    boroughs and no rows, so ``borough_set`` and ``row_count`` fail.
    """
    figures = [F.sum(c).alias(c) for c in ("n", "bbox_bad", "price_bad", "base")]
    merged = counts.groupBy(*keys, "neighbourhood_group").agg(*figures)
    named = F.col("neighbourhood_group").isNotNull()
    per_key = Window.partitionBy(*keys)

    def share(column: str) -> Column:
        value = F.when(named, F.col(column))
        return F.try_divide(value, F.sum(value).over(per_key))

    allowed = F.coalesce(F.col("neighbourhood_group").isin(*settings.boroughs), F.lit(False))
    totals = merged.select("*", share("n").alias("p"), share("base").alias("q")).groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("n", "bbox_bad", "price_bad", "base")),
        F.count_if(F.col("n") > 0).alias("values"),
        F.count_if((F.col("n") > 0) & allowed).alias("known"),
        F.sum(kl_term(F.col("p"), F.col("q"))).alias("kl_bits"),
    )
    n_boroughs = len(settings.boroughs)
    lo, hi = F.col("base") * settings.min_row_ratio, F.col("base") * settings.max_row_ratio
    none = F.lit(None)
    checks = [
        ("column_names", F.lit(int(columns_ok)), F.lit(1), F.lit(1), F.lit(columns_ok)),
        ("borough_set", F.col("values"), none, none, (F.col("known") == n_boroughs) & (F.col("values") == n_boroughs)),
        ("bbox", F.col("bbox_bad"), F.lit(0), F.lit(0), F.col("bbox_bad") == 0),
        ("price_range", F.col("price_bad"), F.lit(0), F.lit(0), F.col("price_bad") == 0),
    ]
    if with_baseline:
        checks += [
            ("borough_drift", F.col("kl_bits"), none, none, F.col("kl_bits") < settings.kl_threshold),
            ("row_count", F.col("n"), lo, hi, (F.col("n") > 0) & F.col("n").between(lo, hi)),
        ]
    rows = [
        F.struct(
            F.lit(name).alias("check"),
            observed.cast("double").alias("observed"),
            lower.cast("double").alias("lower"),
            upper.cast("double").alias("upper"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
        )
        for name, observed, lower, upper, passed in checks
    ]
    return totals.select(*keys, F.inline(F.array(*rows)))


def validate(
    current: DataFrame,
    baseline: DataFrame | None,
    keys: Sequence[str] = (),
    settings: Settings = DEFAULTS,
    columns: Sequence[str] | None = None,
    present: DataFrame | None = None,
) -> DataFrame:
    """The six checks of a cleaned table against a raw baseline, one report row per (key, check).

    ``baseline`` must carry the same key columns (already aligned to the current key); without it the two baseline checks
    are left out. ``present`` lists the keys to report even if neither table has rows of them. ``columns`` are the columns that
    ``column_names`` inspects (default: the current table's, minus the keys).
    """
    columns = list(columns) if columns is not None else [c for c in current.columns if c not in keys]
    if not keys:
        # One table: give it a constant key, which is reported whatever the table holds.
        table = F.lit(0).alias("__table")
        one = current.sparkSession.range(1).select(table)
        baseline = baseline.select("*", table) if baseline is not None else None
        return validate(current.select("*", table), baseline, ["__table"], settings, columns, one).drop("__table")
    keys = list(keys)
    counts = check_counts(current, keys, settings).drop("raw").withColumn("base", F.lit(0).cast("bigint"))

    def without_current(df: DataFrame, borough: Column, base: Column) -> DataFrame:
        nothing = [F.lit(0).cast("bigint").alias(c) for c in ("n", "bbox_bad", "price_bad")]
        return df.select(*keys, borough.cast("string").alias("neighbourhood_group"), *nothing, base.cast("bigint").alias("base"))

    if baseline is not None:
        base = category_counts(baseline, "neighbourhood_group", keys).withColumnRenamed("n", "base")
        counts = counts.unionByName(without_current(base, F.col("neighbourhood_group"), F.col("base")))
    if present is not None:
        counts = counts.unionByName(without_current(present, F.lit(None), F.lit(0)))
    return report_from_counts(counts, keys, settings, columns == list(LISTING_COLUMNS), baseline is not None)


def check_categories(df: DataFrame, column: str, allowed) -> DataFrame:
    """The distinct values (null included) must be exactly ``allowed``: one report row."""
    values = category_counts(df, column).select(F.coalesce(F.col(column).isin(*allowed), F.lit(False)).alias("known"))
    stats = values.agg(F.count(F.lit(1)).alias("values"), F.count_if("known").alias("known"))
    return _report(stats, [], f"categories:{column}", F.col("values"), None, None,
                   (F.col("values") == len(allowed)) & (F.col("known") == len(allowed)))


def check_bbox(df: DataFrame, box, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """No row may lie outside the box; a missing coordinate counts as outside."""
    bad = df.agg(F.count_if(~in_box(box, lon, lat)).alias("bad"))
    return _report(bad, [], "bbox", F.col("bad"), 0.0, 0.0, F.col("bad") == 0)


def check_drift(df: DataFrame, baseline: DataFrame, column: str, threshold: float = 0.2) -> DataFrame:
    """KL divergence in bits of the value shares against the baseline's, strictly below ``threshold``."""
    kl = kl_divergence(category_counts(df, column), category_counts(baseline, column), column).select("kl_bits")
    return _report(kl, [], f"drift:{column}", F.col("kl_bits"), None, None, F.col("kl_bits") < threshold)


def check_row_count(df: DataFrame, baseline: DataFrame, lo: float = 0.5, hi: float = 1.5) -> DataFrame:
    """lo·n_baseline ≤ n ≤ hi·n_baseline (the baseline count is one scalar)."""
    n_base = baseline.count()
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    return _report(rows, [], "row_count", F.col("rows"), lo * n_base, hi * n_base, F.col("rows").between(lo * n_base, hi * n_base))


def check_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Every value within [lo, hi]; a missing value fails; an empty table passes."""
    bad = df.agg(F.count_if(~in_range(column, lo, hi)).alias("bad"))
    return _report(bad, [], f"range:{column}", F.col("bad"), 0.0, 0.0, F.col("bad") == 0)


def raise_on_failure(report: DataFrame) -> None:
    """Stop the run when any check failed (collects only the failed rows)."""
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        names = sorted({r["check"] for r in failed})
        raise CheckFailed(f"data checks failed: {', '.join(names)}")
