"""Properties of splits, record parsing, CSV round trips and incremental merges."""

from __future__ import annotations

import csv
import io
import os
import re
import tempfile

from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from lodgeflow.operators import history, splitting
from lodgeflow.plans import listings, splits
from lodgeflow.plans.common import cleaned_delivery
from lodgeflow.settings import LISTING_COLUMNS, LISTING_TYPES
from lodgeflow.sources import csv as csvio
from lodgeflow.sources import records, tables


def _rows(df):
    return sorted(map(str, df.collect()))


def test_three_way_split_is_exact_complete_and_repeatable(spark, sf):
    tvt = splits.train_val_test_split(spark, sf)
    quotas = {(r.neighbourhood_group, r.split): r.rows for r in splits.split_quotas(spark, sf).collect()}
    got = {(r.neighbourhood_group, r.split): r["count"] for r in tvt.groupBy("neighbourhood_group", "split").count().collect()}
    assert got == {k: v for k, v in quotas.items() if v > 0}
    _, clean = cleaned_delivery(spark, sf)
    assert tvt.count() == clean.count()
    again = splits.train_val_test_split(spark, sf)
    assert _rows(tvt.filter("split = 'test'")) == _rows(again.filter("split = 'test'"))


def test_split_does_not_depend_on_partitioning(spark):
    rows = [(f"g{i % 3}", i, float(i % 7)) for i in range(500)] + [("g0", 1, 1.0)] * 5
    df = spark.createDataFrame(rows, "g string, k long, v double")
    a = splitting.split(df, "g", 0.25, 7, label=None)
    b = splitting.split(df.repartition(13), "g", 0.25, 7, label=None)
    assert _rows(a.filter("split = 'test'")) == _rows(b.filter("split = 'test'"))
    assert a.filter("split = 'test'").count() == 127


def test_split_with_many_buckets_matches_one_bucket(spark):
    rows = [(f"g{i % 4}", i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k long")
    one = splitting.mark_test(df, "g", 0.3, 3)
    many = splitting.mark_test(df, "g", 0.3, 3, rows_per_bucket=7)
    assert _rows(one.filter("is_test")) == _rows(many.filter("is_test"))


def test_null_stratum_is_its_own_group(spark):
    rows = [(None, i) for i in range(4)] + [("a", i) for i in range(6)]
    df = spark.createDataFrame(rows, "g string, k long")
    out = splitting.mark_test(df, "g", 0.5, 1).filter("is_test")
    got = {r.g: r["count"] for r in out.groupBy("g").count().collect()}
    assert got == {None: 2, "a": 3}


# Field texts made up for the test, including quotes, commas, line breaks and missing tokens.
field_text = st.one_of(
    st.sampled_from(["", "NA", "N/A", "null", "NaN", "a,b", 'say "hi"', "line\nbreak", " padded ", "Café ñ 🏠", "$85"]),
    st.text(alphabet=st.sampled_from(list('ab ,"\n1.5-')), max_size=8),
)


def _to_record(values):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(values)
    return out.getvalue()


@hsettings(max_examples=40, deadline=None, derandomize=True)
@given(st.lists(st.lists(field_text, min_size=14, max_size=18), min_size=1, max_size=6))
def test_record_parsing_matches_a_csv_reader(spark, rows):
    header = ",".join(LISTING_COLUMNS)
    data = [("f.csv", 1, 28, header)] + [("f.csv", i + 2, 28, _to_record(r)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "file_name string, record_no long, delivery_id long, record string")
    parsed = {r.record_no: r for r in records.parse(df).collect()}
    for i, values in enumerate(rows):
        got = parsed[i + 2]
        fields = next(csv.reader(io.StringIO(_to_record(values), newline="")))
        if len(fields) != 16:
            assert got.reason == "field_count"
            continue
        vals = [None if v in csvio.MISSING_TOKENS else v for v in fields]
        bad = None
        for c, v in zip(LISTING_COLUMNS, vals):
            if v is None or LISTING_TYPES[c] == "string":
                continue
            if LISTING_TYPES[c] == "bigint":
                ok = re.fullmatch(r"\s*[+-]?[0-9]+\s*", v) is not None
            else:
                try:
                    ok = float(v) is not None
                except ValueError:
                    ok = False
            if not ok:
                bad = c
                break
        if bad:
            assert (got.reason, got.bad_column) == ("bad_value", bad)
        else:
            assert got.reason is None
            for c, v in zip(LISTING_COLUMNS, vals):
                if LISTING_TYPES[c] == "string":
                    assert got[c] == v


def test_bad_header_rejects_its_file(spark):
    data = [("f.csv", 1, 28, "ID,name"), ("f.csv", 2, 28, ",".join(["1"] * 16))]
    df = spark.createDataFrame(data, "file_name string, record_no long, delivery_id long, record string")
    assert [r.reason for r in records.parse(df).collect()] == ["bad_header"]


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up text with a quoted newline, a comma, doubled quotes, padding, Unicode and an NA field.
    rows = [(1, 'a "q", b\nsecond line', "  padded  ", "Café 🏠", "NA"), (2, None, "", "x", "y")]
    df = spark.createDataFrame(rows, "id long, name string, host_name string, neighbourhood string, room_type string")
    target = os.path.join(tempfile.mkdtemp(prefix="lodgeflow-test-"), "out.csv")
    csvio.write_csv(df, target)
    types = {"id": "bigint"}
    back = csvio.read_csv(spark, target, df.columns, types, missing=("",))
    assert _rows(back) == _rows(df.withColumn("host_name", F.when(F.col("host_name") != "", F.col("host_name"))))
    strict = csvio.read_csv(spark, target, df.columns, types)
    assert strict.filter("id = 1").first().room_type is None


def test_current_table_merged_one_delivery_at_a_time(spark, tiny):
    lines = tables.listing_rows(spark, tiny)
    dels = tables.deliveries(spark, tiny)
    all_at_once = history.finish_current(history.merge_current(None, lines, dels))
    current = None
    for d in sorted(r[0] for r in lines.select("delivery_id").distinct().collect())[:6]:
        current = history.merge_current(current, lines.filter(F.col("delivery_id") == d), dels)
        current = spark.createDataFrame(current.collect(), current.schema)
    again = history.merge_current(current, lines.filter(F.col("delivery_id") == 3), dels)
    assert _rows(history.finish_current(again)) == _rows(history.finish_current(current))
    first_six = lines.filter(F.col("delivery_id") <= 6)
    assert _rows(history.finish_current(current)) == _rows(history.finish_current(history.merge_current(None, first_six, dels)))
    assert all_at_once.count() == lines.select("id").distinct().count()


def test_price_history_extended_one_delivery_at_a_time(spark, tiny):
    lines = tables.listing_rows(spark, tiny).filter(F.col("delivery_id") <= 8)
    dels = tables.deliveries(spark, tiny)
    reduced = history.dedupe_lines(lines)
    batch = history.price_periods(reduced, dels)
    hist = history.price_periods(reduced.filter(F.col("delivery_id") == 1), dels)
    for d in range(2, 9):
        hist = history.extend_periods(hist, reduced.filter(F.col("delivery_id") == d), dels)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert _rows(hist.select(*batch.columns)) == _rows(batch)


def test_price_history_periods_cover_every_delivery_once(spark, sf):
    hist = listings.listing_price_history(spark, sf)
    pairs = listings.dedupe_delivery_lines(spark, sf).count()
    assert hist.agg(F.sum("deliveries")).first()[0] == pairs
    assert hist.filter("is_current").count() == hist.select("id").distinct().count()


def test_raw_delivery_fails_box_and_price_checks_until_cleaned(spark, sf):
    """Raw lines break the box and price checks; the cleaned delivery passes all six."""
    from lodgeflow.operators import checks
    from lodgeflow.operators.cleaning import basic_clean

    lines = tables.listing_rows(spark, sf)
    newest = tables.latest_delivery_id(lines)
    raw = tables.delivery_lines(lines, newest)
    raw_report = {r.check: r.passed for r in checks.validate(raw, raw).collect()}
    assert not raw_report["bbox"] and not raw_report["price_range"]
    clean_report = {r.check: r.passed for r in checks.validate(basic_clean(raw), raw).collect()}
    assert all(clean_report.values()), clean_report
    defective = {r.check: r.passed for r in checks.validate(basic_clean(tables.delivery_lines(lines, 14)), raw).collect()}
    assert not defective["borough_set"]


def test_tfidf_rows_have_unit_or_zero_length(spark, sf):
    from lodgeflow.plans import features

    norms = features.name_tfidf(spark, sf).select(F.aggregate("tfidf", F.lit(0.0), lambda a, x: a + x * x).alias("n2"))
    bad = norms.filter((F.abs(F.col("n2") - 1.0) > 1e-9) & (F.col("n2") != 0.0)).count()
    assert bad == 0


def test_divergences_are_never_negative(spark, sf):
    from lodgeflow.plans import checks as check_jobs

    assert check_jobs.room_type_drift(spark, sf).filter("kl_bits < 0").count() == 0
    assert check_jobs.request_drift_check(spark, sf).filter("kl_bits < 0").count() == 0


def test_approximate_distinct_counts_within_five_percent(spark, sf):
    approx = {r.delivery_id: r for r in listings.approx_distinct_listings(spark, sf).collect()}
    lines = tables.listing_rows(spark, sf)
    exact = {
        r.delivery_id: r
        for r in lines.rollup("delivery_id").agg(F.count_distinct("id").alias("ids"), F.count_distinct("host_id").alias("hosts")).collect()
    }
    assert set(approx) == set(exact)
    for key, row in exact.items():
        assert abs(approx[key].approx_listings - row.ids) <= 0.05 * row.ids
        assert abs(approx[key].approx_hosts - row.hosts) <= 0.05 * row.hosts


def test_approximate_quartiles_are_prices_of_the_group_within_rank_error(spark, sf):
    from lodgeflow.plans.common import cleaned_lines

    approx = listings.approx_price_quantiles(spark, sf).collect()
    clean = cleaned_lines(tables.listing_rows(spark, sf)).select("delivery_id", "neighbourhood_group", "price")
    groups = {}
    for r in clean.collect():
        groups.setdefault((r.delivery_id, r.neighbourhood_group), []).append(r.price)
    for row in approx:
        prices = sorted(groups[(row.delivery_id, row.neighbourhood_group)])
        n = len(prices)
        assert row.listings == n and row.p25 <= row.p50 <= row.p75
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n)


def test_term_counts_ignore_case(spark, sf):
    terms = [r.term for r in listings.approx_name_term_counts(spark, sf).collect()]
    assert terms == [t.lower() for t in terms] and len(terms) == 20
