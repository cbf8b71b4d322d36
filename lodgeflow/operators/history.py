"""Listing identity across deliveries: deduplication, the current table and price periods.

The reductions are ``max`` over a struct whose leading fields are the ordering
keys (delivery, load time) and whose remaining fields are the whole line. The
result is therefore deterministic, exact repeats collapse to one, and Spark
computes it as a partial aggregate before the shuffle, so merging deliveries
one at a time or all at once gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..settings import LISTING_COLUMNS

LINE_COLUMNS = ("delivery_id", *LISTING_COLUMNS, "loaded_at")
_PAYLOAD = tuple(c for c in LISTING_COLUMNS if c != "id")


def _latest_line(keys: tuple[str, ...]) -> Column:
    """The newest line by (delivery_id, loaded_at), whole line as tie-break."""
    order = [c for c in ("delivery_id", "loaded_at") if c not in keys]
    rest = [c for c in LINE_COLUMNS if c not in keys and c not in order]
    return F.max(F.struct(*order, *rest)).alias("latest")


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One line per (delivery_id, id): the latest load wins; ``copies`` counts the input lines."""
    keys = ("delivery_id", "id")
    reduced = lines.groupBy(*keys).agg(_latest_line(keys), F.count(F.lit(1)).alias("copies"))
    return reduced.select(*keys, *[F.col(f"latest.{c}").alias(c) for c in _PAYLOAD], "latest.loaded_at", "copies")


def with_weeks(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Attach each line's week_start; the delivery table has one row per delivered file."""
    weeks = deliveries.select("delivery_id", "week_start")
    return lines.join(weeks, "delivery_id", "left")


def reduce_current(lines: DataFrame) -> DataFrame:
    """Fold lines (or earlier current rows) into one current row per id.

    Input rows carry ``weeks``: an array of the week_start values they stand for.
    The fold is associative, commutative and idempotent, which is what makes a
    re-merge of an already merged delivery a no-op.
    """
    reduced = lines.groupBy("id").agg(
        _latest_line(("id",)),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("weeks")))).alias("weeks"),
    )
    return reduced.select(
        "id",
        *[F.col(f"latest.{c}").alias(c) for c in _PAYLOAD],
        "latest.delivery_id",
        "latest.loaded_at",
        "weeks",
    )


def as_current_input(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Loaded lines in the shape ``reduce_current`` folds."""
    tagged = with_weeks(lines, deliveries)
    weeks = F.when(F.col("week_start").isNull(), F.array().cast("array<date>")).otherwise(F.array("week_start"))
    return tagged.select("id", *_PAYLOAD, "delivery_id", "loaded_at", weeks.alias("weeks"))


def merge_current(current: DataFrame | None, new_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert newly loaded lines into a current-listings table by id."""
    incoming = reduce_current(as_current_input(new_lines, deliveries))
    if current is None:
        return incoming
    return reduce_current(current.unionByName(incoming))


def finish_current(current: DataFrame) -> DataFrame:
    """The published shape: the listing columns, the kept line's delivery and load time, weeks seen."""
    return current.select(
        *LISTING_COLUMNS, "delivery_id", "loaded_at", F.size("weeks").cast("bigint").alias("weeks_seen")
    )


def price_periods(reduced: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Runs of consecutive deliveries of an id with an unchanged price (null equals null).

    ``reduced`` holds one line per (delivery_id, id). The window is partitioned
    by id, so each task sees whole listings and no listing is split.
    """
    w = Window.partitionBy("id").orderBy("delivery_id")
    same = F.lag("price").over(w).eqNullSafe(F.col("price")) & F.lag("delivery_id").over(w).isNotNull()
    runs = reduced.select("id", "delivery_id", "price", F.when(same, 0).otherwise(1).alias("starts"))
    runs = runs.withColumn("period", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = runs.groupBy("id", "period").agg(
        F.first("price").alias("price"),
        F.min("delivery_id").alias("valid_from_delivery"),
        F.max("delivery_id").alias("valid_to_delivery"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    last = F.max("period").over(Window.partitionBy("id"))
    periods = periods.withColumn("is_current", F.col("period") == last)
    weeks = deliveries.select(F.col("delivery_id").alias("valid_from_delivery"), F.col("week_start").alias("valid_from_week"))
    return periods.join(weeks, "valid_from_delivery", "left").select(
        "id", "price", "valid_from_delivery", "valid_to_delivery", "valid_from_week", "deliveries", "is_current"
    )


def extend_periods(history: DataFrame, delivery: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge one newer delivery (one line per id) into an existing price history.

    An id whose current period has the delivery's price extends that period;
    otherwise its current period is closed and a new one opens. Only the
    current periods of ids in the delivery change. Lines of a delivery that the
    history already holds are ignored, so merging a delivery twice changes nothing.
    """
    merged = history.filter("is_current").select(F.col("id").alias("merged_id"), F.col("valid_to_delivery").alias("merged_to"))
    known = (F.col("id") == F.col("merged_id")) & (F.col("merged_to") >= F.col("delivery_id"))
    d = delivery.select("id", "delivery_id", "price").join(merged, known, "left_anti")
    cur = history.filter("is_current").alias("h")
    joined = d.alias("n").join(cur, "id", "left")
    extend = joined.filter(F.col("h.price").eqNullSafe(F.col("n.price")) & F.col("h.valid_from_delivery").isNotNull())
    extended = extend.select(
        "id",
        F.col("h.price").alias("price"),
        F.col("h.valid_from_delivery").alias("valid_from_delivery"),
        F.col("n.delivery_id").alias("valid_to_delivery"),
        F.col("h.valid_from_week").alias("valid_from_week"),
        (F.col("h.deliveries") + 1).alias("deliveries"),
        F.lit(True).alias("is_current"),
    )
    opened = (
        joined.filter(~(F.col("h.price").eqNullSafe(F.col("n.price")) & F.col("h.valid_from_delivery").isNotNull()))
        .select(
            "id",
            F.col("n.price").alias("price"),
            F.col("n.delivery_id").alias("valid_from_delivery"),
            F.col("n.delivery_id").alias("valid_to_delivery"),
            F.lit(1).cast("bigint").alias("deliveries"),
            F.lit(True).alias("is_current"),
        )
        .join(
            deliveries.select(F.col("delivery_id").alias("valid_from_delivery"), F.col("week_start").alias("valid_from_week")),
            "valid_from_delivery",
            "left",
        )
        .select("id", "price", "valid_from_delivery", "valid_to_delivery", "valid_from_week", "deliveries", "is_current")
    )
    touched = d.select("id")
    kept_current = history.filter("is_current").join(touched, "id", "left_anti")
    closed = history.filter("is_current").join(extend.select("id"), "id", "left_anti").join(touched, "id", "left_semi")
    closed = closed.withColumn("is_current", F.lit(False))
    past = history.filter(~F.col("is_current"))
    return past.unionByName(kept_current).unionByName(closed).unionByName(extended).unionByName(opened)
