"""Prices of similar properties: what listings near a requested property cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cleaning import basic_clean
from ..operators.neighbours import nearest_places
from ..settings import DEFAULTS, Settings
from ..sources import tables
from .common import CLEAN_PREDICATE_SQL, LATEST_DELIVERY_SQL, resolve_delivery

COMPARABLES = 10


def stock(lines: DataFrame, delivery_id: int, settings: Settings = DEFAULTS) -> DataFrame:
    """The cleaned listings of a delivery, one line per id: the latest loaded, ties to the lowest price, place and room type."""
    order = [F.col("loaded_at").desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in ("price", "latitude", "longitude", "room_type"))]
    newest = F.row_number().over(Window.partitionBy("id").orderBy(*order))
    one = lines.filter(F.col("delivery_id") == delivery_id).withColumn("__line", newest).filter("__line = 1").drop("__line")
    return basic_clean(one, settings)


def comparable_listings(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS, comparables: int = COMPARABLES
) -> DataFrame:
    """A typical price for every price request: the median of the nearest listings of the same room type.

    Distances are great-circle ones in whole metres, ties go to the lower id, and a request is never compared with its own listing.
    Without coordinates or listings of the room type there are no comparables, and the price is null.
    """
    lines = tables.listing_rows(spark, folder)
    places = stock(lines, resolve_delivery(lines, delivery_id), settings).select(
        F.col("room_type").alias("kind"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("id").alias("place"), F.col("price").alias("value")
    )
    asked = tables.distinct_requests(tables.price_requests(spark, folder)).select(
        "request_id", "id", F.col("room_type").alias("kind"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    # One more than wanted, as the requested listing itself may be among them.
    around = nearest_places(asked, places, comparables + 1)
    others = F.slice(F.filter(F.coalesce("near", F.array().cast("array<struct<distance_m:bigint,place:bigint,value:bigint>>")), lambda n: n["place"] != F.col("id")), 1, comparables)
    prices = F.array_sort(F.transform("others", lambda n: n["value"].cast("double")))
    n = F.size("others")
    lower, upper = F.get("prices", F.floor((n - 1) / 2).cast("int")), F.get("prices", F.floor(n / 2).cast("int"))
    return (
        asked.join(around, ["kind", "lat", "lon"], "left")
        .withColumn("others", others)
        .withColumn("prices", prices)
        .select(
            "request_id",
            "id",
            n.cast("bigint").alias("comparables"),
            F.when(n > 0, (lower + upper) / 2).alias("typical_price"),
            F.element_at("others", F.when(n > 0, -1))["distance_m"].alias("farthest_m"),
        )
    )


COMPARABLE_LISTINGS_SQL = f"""
WITH stock AS (
  SELECT id, room_type, latitude, longitude, price FROM (
    SELECT * FROM listing_rows WHERE delivery_id = {LATEST_DELIVERY_SQL}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST, price NULLS LAST, latitude NULLS LAST,
                               longitude NULLS LAST, room_type NULLS LAST) = 1
  ) WHERE {CLEAN_PREDICATE_SQL}
), asked AS (SELECT DISTINCT request_id, id, room_type, latitude, longitude FROM price_requests),
near AS (
  SELECT a.request_id, s.id, s.price, CAST(round(2 * 6371000 * asin(sqrt(least(1, sin(radians(a.latitude - s.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(s.latitude)) * sin(radians(a.longitude - s.longitude) / 2) ** 2)))) AS BIGINT) AS metres
  FROM asked a JOIN stock s ON s.room_type = a.room_type AND s.id <> a.id
  WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY metres, s.id) <= 10
)
SELECT a.request_id, a.id, count(n.id) AS comparables, median(n.price) AS typical_price, max(n.metres) AS farthest_m
FROM asked a LEFT JOIN near n USING (request_id) GROUP BY a.request_id, a.id
"""
