"""Small hand-built tables for the cases where Spark's obvious call and the intended answer differ."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions.text import tokens
from lodgeflow.operators import checks, cleaning, features as fx, metrics, profiling, splitting
from lodgeflow.settings import DEFAULTS, LISTING_COLUMNS, LISTING_DDL


def listings(spark, rows):
    """Listing rows made up for the tests from partial dicts; other columns get ordinary in-range values."""
    base = {
        "id": 1,
        "name": "Sunny loft",
        "host_id": 7,
        "host_name": "Ana",
        "neighbourhood_group": "Brooklyn",
        "neighbourhood": "area_1",
        "latitude": 40.7,
        "longitude": -74.0,
        "room_type": "Private room",
        "price": 100,
        "minimum_nights": 1,
        "number_of_reviews": 3,
        "last_review": "2019-01-01",
        "reviews_per_month": 0.5,
        "calculated_host_listings_count": 1,
        "availability_365": 10,
    }
    data = []
    for i, r in enumerate(rows):
        full = {**base, "id": i + 1, **r}
        data.append(tuple(full[c] for c in LISTING_COLUMNS))
    return spark.createDataFrame(data, LISTING_DDL)


def test_price_range_keeps_both_ends_and_drops_null(spark):
    df = listings(spark, [{"price": p} for p in (9, 10, 350, 351, None)])
    kept = sorted(r.price for r in cleaning.filter_range(df, "price", 10, 350).collect())
    assert kept == [10, 350]


def test_box_filter_and_box_check(spark):
    df = listings(spark, [{"latitude": v, "longitude": -74.0} for v in (41.0, 41.1, 41.3, None)])
    assert [r.latitude for r in cleaning.filter_bbox(df, DEFAULTS.clean_box).collect()] == [41.0]
    report = {r.check: r for r in checks.validate(df, None).collect()}
    assert report["bbox"].observed == 2.0 and not report["bbox"].passed


def test_box_filter_needs_both_columns(spark):
    df = listings(spark, [{}]).drop("latitude")
    with pytest.raises(ValueError):
        cleaning.filter_bbox(df, DEFAULTS.clean_box)


def test_strict_clean_order(spark):
    df = listings(spark, [{"price": 0}, {"price": 999}, {"price": 1000}, {"price": 50, "host_name": None}])
    out = cleaning.strict_clean(df)
    assert sorted(r.price for r in out.collect()) == [0, 999]
    assert "host_name" not in out.columns and "name" not in out.columns and "last_review" not in out.columns


def test_strict_clean_counts_nan_as_missing_but_not_empty_text(spark):
    df = listings(spark, [{"reviews_per_month": float("nan")}, {"name": ""}])
    assert cleaning.strict_clean(df).count() == 1


def test_interpolated_quartiles_and_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    row = profiling.describe(df, ["v"]).first()
    assert row.p50 == 2.5 and row.p25 == 1.75 and row["count"] == 4
    model = fx.MedianImputer(columns=["v"]).fit(df)
    filled = [r.v for r in model.transform(df).collect()]
    assert filled[-1] == 2.5


def test_describe_ignores_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "v double")
    row = profiling.describe(df, ["v"]).first()
    assert row["count"] == 2 and row.mean == 2.0


def test_column_names_check_fails_when_label_moved(spark):
    df = listings(spark, [{}])
    moved = cleaning.select_label(df, "price")
    report = {r.check: r for r in checks.validate(moved, None).collect()}
    assert not report["column_names"].passed
    assert {r.check: r for r in checks.validate(df, None).collect()}["column_names"].passed


@pytest.mark.parametrize(
    "boroughs",
    [
        ["Bronx", "Brooklyn", "Manhattan", "Queens"],
        ["Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island", None],
        ["Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island", "Narnia"],
    ],
)
def test_borough_set_must_be_exact(spark, boroughs):
    df = listings(spark, [{"neighbourhood_group": b} for b in boroughs])
    report = {r.check: r for r in checks.validate(df, None).collect()}
    assert not report["borough_set"].passed


def _kl(spark, current, baseline):
    cur = spark.createDataFrame([(k, n) for k, n in current.items()], "neighbourhood_group string, n long")
    base = spark.createDataFrame([(k, n) for k, n in baseline.items()], "neighbourhood_group string, n long")
    return checks.kl_divergence(cur, base, "neighbourhood_group").first().kl_bits


def test_kl_divergence_values(spark):
    assert _kl(spark, {"a": 3, "b": 1}, {"a": 2, "b": 2}) == pytest.approx(0.188722, abs=1e-6)
    assert _kl(spark, {"a": 2, "b": 2}, {"a": 3, "b": 1}) == pytest.approx(0.207519, abs=1e-6)
    assert math.isinf(_kl(spark, {"a": 3, "c": 1}, {"a": 2, "b": 2}))
    assert _kl(spark, {"a": 2}, {"a": 2, "b": 2}) == pytest.approx(1.0)


@pytest.mark.parametrize("n,passed", [(4, False), (5, True), (15, True), (16, False)])
def test_row_count_band(spark, n, passed):
    base = listings(spark, [{}] * 10)
    cur = listings(spark, [{}] * n)
    report = {r.check: r for r in checks.validate(cur, base).collect()}
    assert report["row_count"].passed is passed


def test_stratified_quotas_by_largest_remainder(spark):
    rows = [("a", i) for i in range(6)] + [("b", i) for i in range(3)] + [("c", i) for i in range(2)]
    df = spark.createDataFrame(rows, "g string, k long")
    marked = splitting.mark_test(df, "g", 0.3, 42)
    got = {r.g: r["count"] for r in marked.filter("is_test").groupBy("g").count().collect()}
    assert got == {"a": 2, "b": 1, "c": 1}


def test_split_rejects_tiny_stratum(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "g string, k long")
    with pytest.raises(splitting.SplitError):
        splitting.mark_test(df, "g", 0.3, 42)


def test_integer_test_size_is_a_row_count(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "k long")
    assert splitting.split(df, "none", 3, 42, label=None).filter("split = 'test'").count() == 3


def test_ceil_of_share_uses_float_arithmetic(spark):
    df = spark.createDataFrame([(i,) for i in range(100)], "k long")
    assert splitting.split(df, "NONE", 0.07, 1, label=None).filter("split = 'test'").count() == math.ceil(0.07 * 100)


def test_mode_ties_take_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "g string")
    model = fx.ModeImputer(columns=["g"]).fit(df)
    assert [r.g for r in model.transform(df).collect()][-1] == "a"


def test_encoders_strict_and_lenient(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("b",)], "g string")
    apply = spark.createDataFrame([("a",), ("b",)], "g string")
    unseen = spark.createDataFrame([("z",)], "g string")
    ordinal = fx.OrdinalEncoder(input_col="g", output_col="code", handle_invalid="error").fit(fit)
    assert [r.code for r in ordinal.transform(apply).collect()] == [0.0, 1.0]
    with pytest.raises(Exception):
        ordinal.transform(unseen).collect()
    strict = fx.OneHotEncoder(input_col="g", output_col="v", handle_invalid="error").fit(fit)
    assert [r.v for r in strict.transform(apply).collect()] == [[1.0, 0.0], [0.0, 1.0]]
    with pytest.raises(Exception):
        strict.transform(unseen).collect()
    lenient = fx.OneHotEncoder(input_col="g", output_col="v", handle_invalid="zeros", null_category=True).fit(fit)
    assert [r.v for r in lenient.transform(unseen).collect()] == [[0.0, 0.0]]


def test_lenient_one_hot_keeps_a_seen_null(spark):
    fit = spark.createDataFrame([("b",), (None,)], "g string")
    enc = fx.OneHotEncoder(input_col="g", output_col="v", handle_invalid="zeros", null_category=True).fit(fit)
    out = [r.v for r in enc.transform(spark.createDataFrame([(None,), ("b",)], "g string")).collect()]
    assert out == [[0.0, 1.0], [1.0, 0.0]]


def test_date_fill_and_batch_anchor(spark):
    df = spark.createDataFrame([("2019-01-01",), ("2019-01-11",), (None,)], "last_review string")
    out = [r.d for r in fx.DaysSinceLatest(output_col="d").transform(df).collect()]
    assert out == [10.0, 0.0, 3297.0]
    single = spark.createDataFrame([("2019-01-01",)], "last_review string")
    assert fx.DaysSinceLatest(output_col="d").transform(single).first().d == 0.0


def test_malformed_date_fails(spark):
    df = spark.createDataFrame([("2019/01/01",)], "last_review string")
    with pytest.raises(Exception):
        fx.DaysSinceLatest(output_col="d").transform(df).collect()


def test_tokens_keep_accented_letters_and_digits(spark):
    df = spark.createDataFrame([("The Café a 2BR",), (None,)], "t string")
    assert [r.x for r in df.select(tokens(F.col("t")).alias("x")).collect()] == [["café", "2br"], []]


def test_tfidf_hand_computed(spark):
    fit = spark.createDataFrame([("loft loft park",), ("the loft",), (None,)], "name string")
    model = fx.TfidfVectorizer(input_col="name", output_col="v", max_features=2).fit(fit)
    state = model._get_state()
    assert state["terms"] == ["loft", "park"]
    assert state["idf"] == pytest.approx([1.287682, 1.693147], abs=1e-6)
    rows = [r.v for r in model.transform(fit).collect()]
    assert rows[0] == pytest.approx([0.835592, 0.549351], abs=1e-6)
    assert rows[1] == pytest.approx([1.0, 0.0]) and rows[2] == [0.0, 0.0]


def test_metrics_and_gate(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (300.0, 330.0)], "price double, prediction double")
    row = metrics.regression_metrics(df).first()
    assert row.r2 == pytest.approx(0.945) and row.mae == pytest.approx(16.666667) and row.rmse == pytest.approx(19.148542)
    offset = spark.createDataFrame([(1.0, 11.0), (2.0, 12.0), (3.0, 13.0)], "price double, prediction double")
    assert metrics.regression_metrics(offset).first().r2 == pytest.approx(-149.0)
    constant = spark.createDataFrame([(5.0, 1.0), (5.0, 9.0)], "price double, prediction double")
    assert metrics.regression_metrics(constant).first().r2 == 0.0


def test_gate_equality_passes_and_bad_inputs_fail(spark):
    edge = spark.createDataFrame([(0.0, 40.0), (200.0, 160.0)], "price double, prediction double")
    row = metrics.gate(metrics.regression_metrics(edge)).first()
    assert row.mae == 40.0 and row.r2 == pytest.approx(0.84) and row.passed
    empty = spark.createDataFrame([], "price double, prediction double")
    assert not metrics.gate(metrics.regression_metrics(empty)).first().passed
    nan = spark.createDataFrame([(1.0, float("nan")), (2.0, 2.0)], "price double, prediction double")
    assert not metrics.gate(metrics.regression_metrics(nan)).first().passed
    missing = spark.createDataFrame([(1.0, None), (2.0, 2.0)], "price double, prediction double")
    assert metrics.gate(metrics.regression_metrics(missing)).first().failed_on == "empty"


def test_standalone_checks(spark):
    df = listings(spark, [{"price": 5}, {"latitude": None}, {"neighbourhood_group": "Queens"}])
    assert checks.check_range(df, "price", 10, 350).first().observed == 1.0
    assert checks.check_bbox(df, DEFAULTS.check_box).first().observed == 1.0
    assert not checks.check_categories(df, "neighbourhood_group", DEFAULTS.boroughs).first().passed
    assert checks.check_row_count(df, df).first().passed
    assert checks.check_drift(df, df, "neighbourhood_group").first().observed == 0.0


def test_parse_dates_strict_and_lenient(spark):
    df = spark.createDataFrame([("2019-02-28",), ("2019-02-30",), (None,)], "d string")
    assert [r.d for r in cleaning.parse_dates(df, ["d"], lenient=True).collect()][1:] == [None, None]
    with pytest.raises(Exception):
        cleaning.parse_dates(df, ["d"]).collect()


def test_fixed_date_anchor(spark):
    df = spark.createDataFrame([("2019-01-01",)], "last_review string")
    out = fx.DaysSinceLatest(output_col="d", anchor="2019-01-31").transform(df).first().d
    assert out == 30.0


def test_read_folder_finds_csv_files_and_fails_without(spark):
    import os
    import tempfile

    from lodgeflow.sources import csv as csvio

    folder = tempfile.mkdtemp(prefix="lodgeflow-folder-")
    with pytest.raises(FileNotFoundError):
        csvio.read_folder(spark, folder)
    with open(os.path.join(folder, "listings.csv"), "w", encoding="utf-8") as fh:
        fh.write("id,name\n1,NA\n2,\"a, b\"\n")
    df = csvio.read_folder(spark, folder, columns=["id", "name"], types={"id": "bigint"})
    assert sorted((r.id, r.name) for r in df.collect()) == [(1, None), (2, "a, b")]


def test_quantiles_equal_the_exact_map(spark):
    rows = [(float(i % 997) * 1.5 + (0.25 if i % 3 else 0.0),) for i in range(20_000)] + [(7.0,)] * 9_000 + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "v double")
    clean = F.nanvl(F.col("v"), F.lit(None).cast("double"))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    want = df.agg(F.percentile(clean, probs)).first()[0]
    assert profiling.value_quantiles(df, [clean], [29_000], probs)[0] == pytest.approx(list(want))


def test_quartiles_by_hand_and_of_mostly_distinct_values(spark):
    df = spark.createDataFrame([(v, None) for v in (10.0, 1.0, 3.0, 2.0)], "a double, nothing double")
    a, nothing = profiling.describe(df).collect()
    assert (a.p25, a.p50, a.p75) == (1.75, 2.5, 4.75)
    assert nothing["count"] == 0 and nothing.p50 is None
    ids = profiling.describe(spark.range(100_001).select((F.col("id") * 3).alias("id"))).first()
    assert (ids.p25, ids.p50, ids.p75) == (75_000.0, 150_000.0, 225_000.0)


def test_csv_columns_are_found_by_name(spark):
    import tempfile

    from lodgeflow.sources import csv as csvio

    folder = tempfile.mkdtemp(prefix="lodgeflow-header-")
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as fh:
        fh.write("price,id,name\n5,7,x\n")
    types = {"id": "bigint", "price": "bigint"}
    row = csvio.read_csv(spark, folder, ["id", "name", "price"], types).first()
    assert (row.id, row.name, row.price) == (7, "x", 5)
    with pytest.raises(ValueError):
        csvio.read_csv(spark, folder, ["id", "host_id"], types)
