"""Price requests for properties that were delivered before under another listing id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import raw_tokens
from ..operators.neighbours import distance_m
from ..sources import tables

LEAST_SIMILARITY = 0.5
MOST_METRES = 150
# Cells that are 150 m or more in both directions up to the 60th parallel; nearer to the poles a row of cells is one.
CELL_HEIGHT, CELL_WIDTH, POLAR = 0.0015, 0.003, 60.0
_ROW = round(360 / CELL_WIDTH)


def last_lines(lines: DataFrame) -> DataFrame:
    """One line per listing id: from its newest delivery, the latest loaded, ties to the lowest price, place, room type, title and host."""
    order = [F.col("delivery_id").desc(), F.col("loaded_at").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in ("price", "latitude", "longitude", "room_type", "name", "host_id")]
    return lines.withColumn("__line", F.row_number().over(Window.partitionBy("id").orderBy(*order))).filter("__line = 1").drop("__line")


def _described(rows: DataFrame) -> DataFrame:
    words = F.array_distinct(raw_tokens(F.col("name")))
    return rows.select("*", words.alias("words"), F.floor(F.col("latitude") / CELL_HEIGHT).alias("y"))


def _column(longitude: Column, step: int = 0) -> Column:
    return F.pmod(F.floor(longitude / CELL_WIDTH) + step, F.lit(_ROW))


def relisted_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The best match among earlier listings for every request whose id was never delivered, with the price last asked for it.

    A match has the same host and room type, lies within 150 m and shares half of the title's words or more. The highest
    similarity wins, then the smallest distance, then the lowest id. Hosts with very many listings are compared within small cells only.
    """
    lines = tables.listing_rows(spark, folder)
    requests = tables.distinct_requests(tables.price_requests(spark, folder))
    columns = ["id", "host_id", "room_type", "name", "latitude", "longitude"]
    new = _described(requests.select("request_id", *columns).join(lines.select("id").distinct(), "id", "left_anti"))
    old = _described(last_lines(lines).select(*columns, "price").filter("latitude IS NOT NULL AND longitude IS NOT NULL"))

    # Listings near the limit are filed both ways, and every request looks in one of them.
    ways = F.array_compact(
        F.array(
            F.when(F.abs("latitude") < POLAR + 1, _column(F.col("longitude"))),
            F.when(F.abs("latitude") > POLAR - 1, F.lit(-1).cast("bigint")),
        )
    )
    old = old.select(*(F.col(c).alias(f"old_{c}") for c in ("id", "latitude", "longitude", "words", "price")), "host_id", "room_type", "y", F.explode(ways).alias("x"))
    across = F.when(F.abs("latitude") > POLAR, F.array(F.lit(-1).cast("bigint"))).otherwise(F.array(*(_column(F.col("longitude"), i) for i in (-1, 0, 1))))
    around = new.filter("latitude IS NOT NULL AND longitude IS NOT NULL").withColumn("y", F.explode(F.array(*(F.col("y") + j for j in (-1, 0, 1)))))
    pairs = around.withColumn("x", F.explode(across)).join(old, ["host_id", "room_type", "y", "x"])

    common = F.size(F.array_intersect("words", "old_words"))
    measured = pairs.select(
        "request_id",
        "old_id",
        "old_price",
        F.try_divide(common, F.size("words") + F.size("old_words") - common).alias("similarity"),
        distance_m(F.col("latitude"), F.col("longitude"), F.col("old_latitude"), F.col("old_longitude")).alias("distance_m"),
    ).filter((F.col("similarity") >= LEAST_SIMILARITY) & (F.col("distance_m") <= MOST_METRES))
    best = F.max(F.struct("similarity", (-F.col("distance_m")).alias("nearness"), (-F.col("old_id")).alias("minus_id"), "old_price"))
    matched = measured.groupBy("request_id").agg(best.alias("best"))
    return new.select("request_id", "id").join(matched, "request_id", "left").select(
        "request_id",
        "id",
        (-F.col("best.minus_id")).alias("matched_id"),
        F.col("best.similarity").alias("similarity"),
        (-F.col("best.nearness")).alias("distance_m"),
        F.col("best.old_price").alias("last_price"),
    )


_WORDS_SQL = r"list_distinct(regexp_extract_all(lower(coalesce(name, '')), '[\p{L}\p{N}_]{2,}'))"
RELISTED_REQUESTS_SQL = f"""
WITH old AS (
  SELECT *, {_WORDS_SQL} AS words FROM listing_rows
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC, loaded_at DESC NULLS LAST, price NULLS LAST, latitude NULLS LAST,
                             longitude NULLS LAST, room_type NULLS LAST, name NULLS LAST, host_id NULLS LAST) = 1
), new AS (
  SELECT DISTINCT request_id, id, host_id, room_type, latitude, longitude, {_WORDS_SQL} AS words
  FROM price_requests WHERE id NOT IN (SELECT id FROM listing_rows)
), pairs AS (
  SELECT n.request_id, o.id, o.price, len(list_intersect(n.words, o.words)) AS common,
         common / nullif(len(n.words) + len(o.words) - common, 0) AS similarity,
         CAST(round(2 * 6371000 * asin(sqrt(least(1, sin(radians(n.latitude - o.latitude) / 2) ** 2
           + cos(radians(n.latitude)) * cos(radians(o.latitude)) * sin(radians(n.longitude - o.longitude) / 2) ** 2)))) AS BIGINT) AS metres
  FROM new n JOIN old o USING (host_id, room_type)
), best AS (
  SELECT * FROM pairs WHERE similarity >= 0.5 AND metres <= 150
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, metres, id) = 1
)
SELECT n.request_id, n.id, b.id AS matched_id, b.similarity, b.metres AS distance_m, b.price AS last_price
FROM new n LEFT JOIN best b USING (request_id)
"""
