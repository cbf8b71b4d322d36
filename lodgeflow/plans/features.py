"""Feature jobs: each preprocessing branch of the price model, learned on a cleaned delivery
and applied to the price requests (one row per request_id; client retries are identical rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import english_stop_words, tokens
from ..operators import features as fx
from ..operators.models import fit_preprocessing
from ..settings import DEFAULTS, ZERO_FILLED_COLUMNS, Settings
from ..sources import tables
from .common import CLEAN_PREDICATE_SQL, LATEST_DELIVERY_SQL, cleaned_delivery


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return tables.distinct_requests(tables.price_requests(spark, folder))


def _fit_rows(spark: SparkSession, folder: str, delivery_id: int | None, settings: Settings) -> DataFrame:
    return cleaned_delivery(spark, folder, delivery_id, settings)[1]


def constant_fills(settings: Settings = DEFAULTS) -> dict:
    """The fixed fills of the model inputs: zero for counts and coordinates, a date, an empty title."""
    fills: dict = {c: 0 for c in ZERO_FILLED_COLUMNS}
    fills["last_review"] = settings.date_fill
    fills["name"] = ""
    return fills


def impute_constants(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Missing request inputs replaced by constants; nothing is learned."""
    cols = [
        "minimum_nights",
        "number_of_reviews",
        "reviews_per_month",
        "calculated_host_listings_count",
        "availability_365",
        "longitude",
        "latitude",
        "last_review",
        "name",
    ]
    reqs = _requests(spark, folder).select("request_id", *cols)
    return fx.ConstantImputer(fills=constant_fills(settings)).transform(reqs)


IMPUTE_CONSTANTS_SQL = """
SELECT DISTINCT ON (request_id) request_id,
       coalesce(minimum_nights, 0) AS minimum_nights, coalesce(number_of_reviews, 0) AS number_of_reviews,
       CASE WHEN reviews_per_month IS NULL OR isnan(reviews_per_month) THEN 0.0 ELSE reviews_per_month END AS reviews_per_month,
       coalesce(calculated_host_listings_count, 0) AS calculated_host_listings_count,
       coalesce(availability_365, 0) AS availability_365,
       CASE WHEN longitude IS NULL OR isnan(longitude) THEN 0.0 ELSE longitude END AS longitude,
       CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0.0 ELSE latitude END AS latitude,
       coalesce(last_review, '2010-01-01') AS last_review, coalesce(name, '') AS name
FROM price_requests
"""

_FIT_SQL = f"SELECT * FROM listing_rows WHERE delivery_id = {LATEST_DELIVERY_SQL} AND {CLEAN_PREDICATE_SQL}"
_REQUESTS_SQL = "SELECT DISTINCT ON (request_id) * FROM price_requests"
_MODE_SQL = (
    f"(SELECT neighbourhood_group FROM ({_FIT_SQL}) WHERE neighbourhood_group IS NOT NULL "
    "GROUP BY neighbourhood_group ORDER BY count(*) DESC, neighbourhood_group LIMIT 1)"
)


def impute_mode_borough(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Missing request boroughs filled with the most frequent borough of the cleaned delivery."""
    model = fx.ModeImputer(columns=["neighbourhood_group"]).fit(_fit_rows(spark, folder, delivery_id, settings))
    model._set(flag_suffix="__filled")
    reqs = _requests(spark, folder).select("request_id", "neighbourhood_group")
    return model.transform(reqs).select(
        "request_id", "neighbourhood_group", F.col("neighbourhood_group__filled").alias("filled")
    )


IMPUTE_MODE_BOROUGH_SQL = f"""
SELECT request_id, coalesce(neighbourhood_group, {_MODE_SQL}) AS neighbourhood_group,
       neighbourhood_group IS NULL AS filled
FROM ({_REQUESTS_SQL})
"""


def impute_median(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Missing minimum nights and review counts filled with the cleaned delivery's exact medians."""
    cols = ["minimum_nights", "number_of_reviews"]
    model = fx.MedianImputer(columns=cols).fit(_fit_rows(spark, folder, delivery_id, settings))
    return model.transform(_requests(spark, folder).select("request_id", *cols))


IMPUTE_MEDIAN_SQL = f"""
SELECT request_id,
       coalesce(minimum_nights::DOUBLE, (SELECT quantile_cont(minimum_nights, 0.5) FROM ({_FIT_SQL}))) AS minimum_nights,
       coalesce(number_of_reviews::DOUBLE, (SELECT quantile_cont(number_of_reviews, 0.5) FROM ({_FIT_SQL}))) AS number_of_reviews
FROM ({_REQUESTS_SQL})
"""


def ordinal_encode_room_type(
    spark: SparkSession,
    folder: str,
    delivery_id: int | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Room type as its alphabetical rank among the cleaned delivery's room types (null when unseen).

    With ``strict`` a null or unseen room type fails the job instead.
    """
    enc = fx.OrdinalEncoder(input_col="room_type", output_col="room_type_code", handle_invalid="error" if strict else "keep")
    model = enc.fit(_fit_rows(spark, folder, delivery_id, settings))
    return model.transform(_requests(spark, folder).select("request_id", "room_type"))


ORDINAL_ENCODE_ROOM_TYPE_SQL = f"""
WITH cats AS (SELECT list(DISTINCT room_type ORDER BY room_type) AS c FROM ({_FIT_SQL}) WHERE room_type IS NOT NULL)
SELECT request_id, room_type,
       CASE WHEN list_position(c, room_type) > 0 THEN (list_position(c, room_type) - 1)::DOUBLE END AS room_type_code
FROM ({_REQUESTS_SQL}), cats
"""


def one_hot_borough(
    spark: SparkSession,
    folder: str,
    delivery_id: int | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Borough one-hot over the cleaned delivery's boroughs, after filling nulls with the mode.

    An unseen borough gives a null array, or fails the job with ``strict``.
    """
    fit = _fit_rows(spark, folder, delivery_id, settings)
    mode = fx.ModeImputer(columns=["neighbourhood_group"]).fit(fit)
    enc = fx.OneHotEncoder(
        input_col="neighbourhood_group", output_col="borough_onehot", handle_invalid="error" if strict else "keep"
    ).fit(fit)
    reqs = _requests(spark, folder).select("request_id", "neighbourhood_group")
    return enc.transform(mode.transform(reqs))


_ONE_HOT_BOROUGH_CATS = f"(SELECT list(DISTINCT neighbourhood_group ORDER BY neighbourhood_group) FROM ({_FIT_SQL}) WHERE neighbourhood_group IS NOT NULL)"

ONE_HOT_BOROUGH_SQL = f"""
WITH r AS (SELECT request_id, coalesce(neighbourhood_group, {_MODE_SQL}) AS g FROM ({_REQUESTS_SQL})),
cats AS (SELECT {_ONE_HOT_BOROUGH_CATS} AS c)
SELECT request_id, g AS neighbourhood_group,
       CASE WHEN list_contains(c, g) THEN list_transform(c, lambda x: CASE WHEN x = g THEN 1.0 ELSE 0.0 END)::DOUBLE[] END AS borough_onehot
FROM r, cats
"""


def one_hot_lenient(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Borough and room-type one-hot with a null category when training had one; unseen values give zeros."""
    fit = _fit_rows(spark, folder, delivery_id, settings)
    reqs = _requests(spark, folder).select("request_id", "neighbourhood_group", "room_type")
    for col, out in (("neighbourhood_group", "borough_onehot"), ("room_type", "room_onehot")):
        enc = fx.OneHotEncoder(input_col=col, output_col=out, handle_invalid="zeros", null_category=True).fit(fit)
        reqs = enc.transform(reqs)
    return reqs.select("request_id", "borough_onehot", "room_onehot")


def _lenient_sql(col: str) -> str:
    return f"""list_transform(
        (SELECT list(DISTINCT {col} ORDER BY {col}) FROM ({_FIT_SQL}) WHERE {col} IS NOT NULL)
          || CASE WHEN (SELECT count(*) FROM ({_FIT_SQL}) WHERE {col} IS NULL) > 0 THEN [NULL] ELSE [] END,
        lambda x: CASE WHEN x IS NOT DISTINCT FROM {col} THEN 1.0 ELSE 0.0 END)::DOUBLE[]"""


ONE_HOT_LENIENT_SQL = f"""
SELECT request_id, {_lenient_sql("neighbourhood_group")} AS borough_onehot, {_lenient_sql("room_type")} AS room_onehot
FROM ({_REQUESTS_SQL})
"""


def days_since_latest_review(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Days from each request's last review (missing: 2010-01-01) to the newest one among all requests."""
    reqs = _requests(spark, folder).select("request_id", "last_review")
    out = fx.DaysSinceLatest(input_col="last_review", output_col="days_since_latest", fill=settings.date_fill).transform(reqs)
    from ..functions.dates import parse_date

    return out.select(
        "request_id",
        parse_date(F.coalesce(F.col("last_review"), F.lit(settings.date_fill))).alias("review_date"),
        F.col("days_since_latest").cast("bigint").alias("days_since_latest"),
    )


DAYS_SINCE_LATEST_REVIEW_SQL = f"""
WITH r AS (SELECT request_id, CAST(coalesce(last_review, '2010-01-01') AS DATE) AS review_date FROM ({_REQUESTS_SQL}))
SELECT request_id, review_date, datediff('day', review_date, (SELECT max(review_date) FROM r)) AS days_since_latest
FROM r
"""


def tokenize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case title tokens of every request, stop words removed, in text order."""
    reqs = _requests(spark, folder)
    return reqs.select("request_id", tokens(F.col("name")).alias("tokens"))


STOP_WORDS_SQL = "[" + ", ".join(f"'{w}'" for w in english_stop_words()) + "]"


def tokens_sql(text: str) -> str:
    return (
        f"list_filter(regexp_extract_all(lower(coalesce({text}, '')), '[\\p{{L}}\\p{{N}}_]{{2,}}'), "
        f"lambda x: NOT list_contains({STOP_WORDS_SQL}, x))"
    )


TOKENIZE_NAMES_SQL = f"SELECT request_id, {tokens_sql('name')} AS tokens FROM ({_REQUESTS_SQL})"


def top_name_terms(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """The title vocabulary of a cleaned delivery: the k terms with the highest total count."""
    return fx.vocabulary(_fit_rows(spark, folder, delivery_id, settings), "name", settings.max_tfidf_features)


_VOCAB_SQL = f"""
  SELECT term, count(*) AS total_count, count(DISTINCT doc) AS doc_count
  FROM (SELECT doc, unnest(toks) AS term FROM (SELECT row_number() OVER () AS doc, {tokens_sql('name')} AS toks FROM ({_FIT_SQL})))
  GROUP BY term ORDER BY total_count DESC, term LIMIT 5"""

TOP_NAME_TERMS_SQL = f"""
SELECT term, total_count, doc_count, CAST(row_number() OVER (ORDER BY total_count DESC, term) AS INTEGER) AS rank
FROM ({_VOCAB_SQL})
"""


def name_tfidf(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """TF-IDF of each request title over the cleaned delivery's five-term vocabulary, unit length."""
    model = fx.TfidfVectorizer(input_col="name", output_col="tfidf", max_features=settings.max_tfidf_features).fit(
        _fit_rows(spark, folder, delivery_id, settings)
    )
    return model.transform(_requests(spark, folder).select("request_id", "name")).select("request_id", "tfidf")


NAME_TFIDF_SQL = f"""
WITH idf AS (
  SELECT term, ln((1 + (SELECT count(*) FROM ({_FIT_SQL}))) / (1 + doc_count)) + 1 AS idf FROM ({_VOCAB_SQL})
),
r AS (SELECT request_id, {tokens_sql('name')} AS toks FROM ({_REQUESTS_SQL})),
w AS (
  SELECT request_id, list(len(list_filter(toks, lambda x: x = term)) * idf ORDER BY term) AS raw
  FROM r, idf GROUP BY request_id
)
SELECT request_id,
       CASE WHEN list_sum(list_transform(raw, lambda x: x * x)) > 0
            THEN list_transform(raw, lambda x: x / sqrt(list_sum(list_transform(raw, lambda y: y * y))))
            ELSE raw END AS tfidf
FROM w
"""


def assemble_features(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """The price model's feature vector for each request from the five branches, learned on a cleaned delivery.

    Slot order: room-type code, borough one-hot, the seven zero-filled numbers,
    days since the batch's newest review, the title TF-IDF. The vector is null
    when the room type or borough cannot be encoded.
    """
    model = fit_preprocessing(_fit_rows(spark, folder, delivery_id, settings), settings)
    out = model.transform(_requests(spark, folder))
    return out.select("request_id", F.col("features_array").alias("features"))


def feature_slots(model) -> list[tuple[int, str]]:
    """Slot-to-source map of a fitted preprocessing or price model."""
    for stage in model.stages:
        if isinstance(stage, fx.FeatureAssemblerModel):
            return stage.slot_map()
    raise ValueError("the model has no feature assembler")
