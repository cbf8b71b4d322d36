"""Listings across deliveries: the current table, price history, churn, lateness, hosts, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import strict_date
from ..operators import history
from ..session import new_run_dir
from ..settings import DEFAULTS, Settings
from ..sources import tables
from .common import CLEAN_PREDICATE_SQL, cleaned_lines, finished_folders
from .features import tokens_sql

_DEDUPE_ORDER_SQL = (
    "loaded_at DESC, name DESC, host_id DESC, host_name DESC, neighbourhood_group DESC, neighbourhood DESC, "
    "latitude DESC, longitude DESC, room_type DESC, price DESC, minimum_nights DESC, number_of_reviews DESC, "
    "last_review DESC, reviews_per_month DESC, calculated_host_listings_count DESC, availability_365 DESC"
)


def dedupe_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One line per (delivery, listing): exact repeats collapse, the latest re-sent correction wins."""
    return history.dedupe_lines(tables.listing_rows(spark, folder))


DEDUPE_DELIVERY_LINES_SQL = f"""
SELECT delivery_id, id, name, host_id, host_name, neighbourhood_group, neighbourhood, latitude, longitude,
       room_type, price, minimum_nights, number_of_reviews, last_review, reviews_per_month,
       calculated_host_listings_count, availability_365, loaded_at, copies
FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id, id ORDER BY {_DEDUPE_ORDER_SQL}) AS rn,
         count(*) OVER (PARTITION BY delivery_id, id) AS copies
  FROM listing_rows
) WHERE rn = 1
"""


def current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per listing: its newest delivery's line, the latest load within it."""
    lines = tables.listing_rows(spark, folder)
    current = history.merge_current(None, lines, tables.deliveries(spark, folder))
    return history.finish_current(current)


CURRENT_LISTINGS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC, {_DEDUPE_ORDER_SQL}) AS rn
  FROM listing_rows
), weeks AS (
  SELECT l.id, count(DISTINCT d.week_start) AS weeks_seen
  FROM listing_rows l JOIN deliveries d USING (delivery_id) GROUP BY l.id
)
SELECT r.id, name, host_id, host_name, neighbourhood_group, neighbourhood, latitude, longitude, room_type, price,
       minimum_nights, number_of_reviews, last_review, reviews_per_month, calculated_host_listings_count,
       availability_365, delivery_id, loaded_at, w.weeks_seen
FROM ranked r JOIN weeks w USING (id) WHERE rn = 1
"""


def listing_price_history(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Each listing's price periods: maximal runs of its deliveries with one price.

    ``table_dir`` is the stored history to bring up to date, by default a new one. A new history is built in one
    pass; later calls merge only the deliveries that arrived since. Every state has a folder named after its newest delivery.
    """
    table_dir = table_dir or new_run_dir(spark, "listing_price_history")
    lines, deliveries = tables.listing_rows(spark, folder), tables.deliveries(spark, folder)
    states = finished_folders(spark, table_dir)
    if not states:
        periods = history.price_periods(history.dedupe_lines(lines), deliveries)
        newest = lines.agg(F.coalesce(F.max("delivery_id"), F.lit(0))).first()[0]
        states = [f"{table_dir}/{newest:012d}"]
        periods.write.mode("overwrite").parquet(states[0])
    merged = int(states[-1].rsplit("/", 1)[1])
    for (d,) in lines.filter(F.col("delivery_id") > merged).select("delivery_id").distinct().orderBy("delivery_id").collect():
        delivery = history.dedupe_lines(lines.filter(F.col("delivery_id") == d))
        extended = history.extend_periods(spark.read.parquet(states[-1]), delivery, deliveries)
        states.append(f"{table_dir}/{d:012d}")
        extended.write.mode("overwrite").parquet(states[-1])
    return spark.read.parquet(states[-1])


LISTING_PRICE_HISTORY_SQL = f"""
WITH one AS (
  SELECT delivery_id, id, price FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, id ORDER BY {_DEDUPE_ORDER_SQL}) AS rn FROM listing_rows
  ) WHERE rn = 1
), flagged AS (
  SELECT *, CASE WHEN lag(delivery_id) OVER w IS NOT NULL AND lag(price) OVER w IS NOT DISTINCT FROM price
                 THEN 0 ELSE 1 END AS starts
  FROM one WINDOW w AS (PARTITION BY id ORDER BY delivery_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY delivery_id ROWS UNBOUNDED PRECEDING) AS period FROM flagged
), periods AS (
  SELECT id, period, first(price) AS price, min(delivery_id) AS valid_from_delivery,
         max(delivery_id) AS valid_to_delivery, count(*) AS deliveries
  FROM numbered GROUP BY id, period
)
SELECT p.id, p.price, p.valid_from_delivery, p.valid_to_delivery, d.week_start AS valid_from_week, p.deliveries,
       p.period = max(p.period) OVER (PARTITION BY p.id) AS is_current
FROM periods p LEFT JOIN deliveries d ON d.delivery_id = p.valid_from_delivery
"""


def next_delivered_prices(requests: DataFrame, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(request_id, id, outcome_delivery_id, outcome_price): where each requested listing was next delivered, and at what price.

    The first delivery that arrived after the request counts, and in it the line loaded last, ties to the lower price.
    """
    latest = F.max(F.struct("loaded_at", (-F.col("price")).alias("minus_price")))
    offers = lines.groupBy("id", "delivery_id").agg(latest.alias("line")).join(deliveries.select("delivery_id", "delivered_at"), "delivery_id")
    offer = F.struct("delivered_at", "delivery_id", (-F.col("line.minus_price")).alias("price"))
    # A listing has one offer per delivery, so its list stays short.
    per_listing = offers.groupBy("id").agg(F.sort_array(F.collect_list(offer)).alias("offers"))
    asked = tables.distinct_requests(requests).select("request_id", "id", "requested_at").join(per_listing, "id", "left")
    following = F.get(F.filter("offers", lambda o: o["delivered_at"] > F.col("requested_at")), F.lit(0))
    return asked.withColumn("next", following).select(
        "request_id", "id", F.col("next.delivery_id").alias("outcome_delivery_id"), F.col("next.price").alias("outcome_price")
    )


NEXT_DELIVERED_PRICES_SQL = """
WITH r AS (SELECT DISTINCT request_id, id, requested_at FROM price_requests),
o AS (
  SELECT id, delivery_id, delivered_at, price FROM listing_rows JOIN deliveries USING (delivery_id)
  QUALIFY row_number() OVER (PARTITION BY id, delivery_id ORDER BY loaded_at DESC, price NULLS LAST) = 1
)
SELECT r.request_id, r.id, o.delivery_id AS outcome_delivery_id, o.price AS outcome_price
FROM r LEFT JOIN o ON o.id = r.id AND o.delivered_at > r.requested_at
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY o.delivered_at, o.delivery_id) = 1
"""


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines loaded after the next delivery had arrived, and how late the latest was."""
    deliveries = tables.deliveries(spark, folder)
    nxt = deliveries.select(
        "delivery_id",
        F.lead("delivered_at").over(Window.orderBy("delivery_id")).alias("next_delivered_at"),
    )
    lines = tables.listing_rows(spark, folder).select("delivery_id", "loaded_at")
    joined = lines.join(F.broadcast(nxt), "delivery_id", "left")
    late = F.col("loaded_at") > F.col("next_delivered_at")
    out = joined.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.max(F.when(late, F.col("loaded_at"))).alias("latest_late"),
        F.first("next_delivered_at").alias("next_delivered_at"),
    )
    seconds = F.timestamp_diff("SECOND", F.col("next_delivered_at"), F.col("latest_late"))
    return out.select("delivery_id", "rows", "late_rows", seconds.alias("max_late_seconds"))


LATE_LINES_SQL = """
WITH nxt AS (
  SELECT delivery_id, lead(delivered_at) OVER (ORDER BY delivery_id) AS next_at FROM deliveries
)
SELECT l.delivery_id, count(*) AS rows, count(*) FILTER (WHERE l.loaded_at > n.next_at) AS late_rows,
       CAST(floor(epoch_us(max(l.loaded_at) FILTER (WHERE l.loaded_at > n.next_at)) / 1e6
                  - epoch_us(any_value(n.next_at)) / 1e6) AS BIGINT) AS max_late_seconds
FROM listing_rows l LEFT JOIN nxt n USING (delivery_id)
GROUP BY l.delivery_id
"""


def listing_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: listings that are new, returning after a gap, kept, or dropped since the previous one."""
    pairs = tables.listing_rows(spark, folder).select("delivery_id", "id").distinct()
    present = pairs.select("delivery_id").distinct()
    order = Window.orderBy("delivery_id")
    neighbours = present.select(
        "delivery_id",
        F.lag("delivery_id").over(order).alias("prev_delivery"),
        F.lead("delivery_id").over(order).alias("next_delivery"),
    )
    by_id = Window.partitionBy("id").orderBy("delivery_id")
    seen = pairs.select(
        "delivery_id",
        "id",
        F.lag("delivery_id").over(by_id).alias("prev_seen"),
        F.lead("delivery_id").over(by_id).alias("next_seen"),
    ).join(F.broadcast(neighbours), "delivery_id")
    per_delivery = seen.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("prev_seen").isNull()).alias("new_ids"),
        F.count_if(F.col("prev_seen") < F.col("prev_delivery")).alias("returning"),
        F.count_if(F.col("prev_seen") == F.col("prev_delivery")).alias("kept"),
    )
    dropped = (
        seen.filter(
            F.col("next_delivery").isNotNull()
            & (F.col("next_seen").isNull() | (F.col("next_seen") != F.col("next_delivery")))
        )
        .groupBy(F.col("next_delivery").alias("delivery_id"))
        .agg(F.count(F.lit(1)).alias("dropped"))
    )
    return per_delivery.join(dropped, "delivery_id", "left").select(
        "delivery_id", "listings", "new_ids", "returning", "kept", F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped")
    )


LISTING_CHURN_SQL = """
WITH pairs AS (SELECT DISTINCT delivery_id, id FROM listing_rows),
ds AS (
  SELECT delivery_id, lag(delivery_id) OVER (ORDER BY delivery_id) AS prev_d
  FROM (SELECT DISTINCT delivery_id FROM pairs)
),
cur AS (
  SELECT p.delivery_id, p.id, ds.prev_d,
         EXISTS (SELECT 1 FROM pairs q WHERE q.id = p.id AND q.delivery_id < p.delivery_id) AS seen_before,
         EXISTS (SELECT 1 FROM pairs q WHERE q.id = p.id AND q.delivery_id = ds.prev_d) AS in_prev
  FROM pairs p JOIN ds USING (delivery_id)
)
SELECT c.delivery_id, count(*) AS listings,
       count(*) FILTER (WHERE NOT seen_before) AS new_ids,
       count(*) FILTER (WHERE seen_before AND NOT in_prev) AS returning,
       count(*) FILTER (WHERE in_prev) AS kept,
       coalesce(any_value(dr.dropped), 0) AS dropped
FROM cur c LEFT JOIN (
  SELECT ds.delivery_id, count(*) AS dropped
  FROM ds JOIN pairs q ON q.delivery_id = ds.prev_d
  WHERE NOT EXISTS (SELECT 1 FROM pairs r WHERE r.id = q.id AND r.delivery_id = ds.delivery_id)
  GROUP BY ds.delivery_id
) dr USING (delivery_id)
GROUP BY c.delivery_id
"""


def host_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery and host: the reported listing count against the distinct listings delivered."""
    lines = tables.listing_rows(spark, folder)
    agg = lines.groupBy("delivery_id", "host_id").agg(
        F.count_distinct("id").alias("listings"),
        F.count(F.lit(1)).alias("lines"),
        F.min("calculated_host_listings_count").alias("reported_min"),
        F.max("calculated_host_listings_count").alias("reported_max"),
        F.count_distinct("host_name").alias("host_names"),
    )
    consistent = F.coalesce(
        (F.col("reported_min") == F.col("reported_max")) & (F.col("reported_min") == F.col("listings")), F.lit(False)
    )
    return agg.withColumn("consistent", consistent)


HOST_LISTING_COUNTS_SQL = """
SELECT delivery_id, host_id, count(DISTINCT id) AS listings, count(*) AS lines,
       min(calculated_host_listings_count) AS reported_min, max(calculated_host_listings_count) AS reported_max,
       count(DISTINCT host_name) AS host_names,
       coalesce(min(calculated_host_listings_count) = max(calculated_host_listings_count)
                AND min(calculated_host_listings_count) = count(DISTINCT id), false) AS consistent
FROM listing_rows GROUP BY delivery_id, host_id
"""


def neighbourhood_price_quantiles(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Exact interpolated price quartiles per (delivery, borough, neighbourhood) after cleaning.

    ``percentile`` aggregates a price-to-frequency map per group, merged across
    tasks, so a large group costs memory in its distinct prices only.
    """
    clean = cleaned_lines(tables.listing_rows(spark, folder), settings)
    q = F.percentile(F.col("price").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = clean.groupBy("delivery_id", "neighbourhood_group", "neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"), q.alias("q"), F.avg("price").alias("mean_price")
    )
    return agg.select(
        "delivery_id",
        "neighbourhood_group",
        "neighbourhood",
        "listings",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "mean_price",
    )


NEIGHBOURHOOD_PRICE_QUANTILES_SQL = f"""
SELECT delivery_id, neighbourhood_group, neighbourhood, count(*) AS listings,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75,
       avg(price) AS mean_price
FROM listing_rows WHERE {CLEAN_PREDICATE_SQL}
GROUP BY delivery_id, neighbourhood_group, neighbourhood
"""


def approx_price_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS, accuracy: int = 10_000
) -> DataFrame:
    """Price quartiles per (delivery, borough) from a mergeable quantile sketch.

    The sketch's rank error is 1/accuracy of the group size; its memory is
    bounded by the accuracy, whatever the group size.
    """
    clean = cleaned_lines(tables.listing_rows(spark, folder), settings)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = clean.groupBy("delivery_id", "neighbourhood_group").agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
    return agg.select(
        "delivery_id",
        "neighbourhood_group",
        "listings",
        F.col("q")[0].cast("bigint").alias("p25"),
        F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p75"),
    )


def approx_distinct_listings(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listings and hosts per delivery and overall (the row with a null delivery_id).

    HyperLogLog++ sketches merge across tasks and across the rollup's levels,
    so the whole table is read once.
    """
    lines = tables.listing_rows(spark, folder)
    return lines.rollup("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).alias("approx_listings"),
        F.approx_count_distinct("host_id", rsd).alias("approx_hosts"),
    )


def parse_review_dates(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """The last-review text of every line as a date, flagging text that is not a real yyyy-MM-dd date."""
    lines = tables.listing_rows(spark, folder)
    text = F.col("last_review")
    parsed = strict_date(text)
    ok = text.isNull() | (text == "") | parsed.isNotNull()
    out = lines.select("delivery_id", "id", "last_review", parsed.alias("last_review_date"), ok.alias("parse_ok"))
    if strict:
        bad = out.filter(~F.col("parse_ok")).limit(1).collect()
        if bad:
            raise ValueError(f"last_review is not a yyyy-MM-dd date: {bad[0]['last_review']!r}")
    return out


PARSE_REVIEW_DATES_SQL = r"""
SELECT delivery_id, id, last_review,
       CASE WHEN regexp_full_match(last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(last_review, '%Y-%m-%d')::DATE END AS last_review_date,
       last_review IS NULL OR last_review = ''
         OR (regexp_full_match(last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(last_review, '%Y-%m-%d') IS NOT NULL) AS parse_ok
FROM listing_rows
"""


def approx_name_term_counts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent title terms over all loaded lines, repeats counted.

    Counts are exact, which meets any error bound: the group-by combines
    counts inside each task before the shuffle, so what moves between tasks is
    one row per (task, distinct term), and a very common term costs no more
    than a rare one. Only the top ``k`` rows reach the driver.
    """
    from ..functions.text import raw_tokens, stop_word_table

    terms = tables.listing_rows(spark, folder).select(F.explode(raw_tokens(F.col("name"))).alias("term"))
    kept = terms.join(F.broadcast(stop_word_table(spark)), "term", "left_anti")
    counts = kept.groupBy("term").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("term").asc()).limit(k)


APPROX_NAME_TERM_COUNTS_SQL = f"""
SELECT term, count(*) AS est_count
FROM (SELECT unnest({tokens_sql("name")}) AS term FROM listing_rows)
GROUP BY term ORDER BY est_count DESC, term LIMIT 20
"""


def host_concentration(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """How much of each delivery the largest hosts hold: the top host and the share of the top ``top``.

    Lines are counted per (delivery, host) with map-side combining. Spark cuts a rank with an upper limit down inside every task,
    so only a few hosts per task meet in one place; totals come from an aggregate of their own.
    """
    per_host = tables.listing_rows(spark, folder).groupBy("delivery_id", "host_id").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("delivery_id").orderBy(F.col("n").desc(), F.col("host_id").asc()))
    first = F.col("rank") == 1
    largest = per_host.withColumn("rank", rank).filter(F.col("rank") <= top).groupBy(F.col("delivery_id").alias("ranked")).agg(
        F.max(F.when(first, F.col("host_id"))).alias("top_host_id"),
        F.max(F.when(first, F.col("n"))).alias("top_host_lines"),
        F.sum("n").alias("top_lines"),
    )
    totals = per_host.groupBy("delivery_id").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("hosts"))
    return totals.join(largest, F.col("delivery_id").eqNullSafe(F.col("ranked"))).select(
        "delivery_id",
        "lines",
        "hosts",
        "top_host_id",
        "top_host_lines",
        (F.col("top_host_lines") / F.col("lines")).alias("top_host_share"),
        (F.col("top_lines") / F.col("lines")).alias("top10_share"),
    )


HOST_CONCENTRATION_SQL = """
WITH h AS (
  SELECT delivery_id, host_id, count(*) AS n,
         row_number() OVER (PARTITION BY delivery_id ORDER BY count(*) DESC, host_id) AS rank
  FROM listing_rows GROUP BY delivery_id, host_id
)
SELECT delivery_id, sum(n) AS lines, count(*) AS hosts,
       max(host_id) FILTER (WHERE rank = 1) AS top_host_id, max(n) FILTER (WHERE rank = 1) AS top_host_lines,
       max(n) FILTER (WHERE rank = 1) / sum(n) AS top_host_share,
       coalesce(sum(n) FILTER (WHERE rank <= 10), 0) / sum(n) AS top10_share
FROM h GROUP BY delivery_id
"""


def price_outliers_by_delivery(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """What the price rule removes, per delivery and borough as written: missing, zero, low and high prices."""
    price = F.col("price")
    return tables.listing_rows(spark, folder).groupBy("delivery_id", "neighbourhood_group").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(price.isNull()).alias("missing_prices"),
        F.count_if(price == 0).alias("zero_prices"),
        F.count_if((price > 0) & (price < settings.min_price)).alias("low_prices"),
        F.count_if(price > settings.max_price).alias("high_prices"),
        F.max("price").alias("max_price"),
    )


PRICE_OUTLIERS_BY_DELIVERY_SQL = """
SELECT delivery_id, neighbourhood_group, count(*) AS lines,
       count(*) FILTER (WHERE price IS NULL) AS missing_prices, count(*) FILTER (WHERE price = 0) AS zero_prices,
       count(*) FILTER (WHERE price > 0 AND price < 10) AS low_prices, count(*) FILTER (WHERE price > 350) AS high_prices,
       max(price) AS max_price
FROM listing_rows GROUP BY delivery_id, neighbourhood_group
"""
