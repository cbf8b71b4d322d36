"""Every job with an exact answer equals its SQL statement of that answer, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from rowcheck import assert_same_rows, duck
from lodgeflow.plans import checks, deliveries, evaluation, features, listings, records, splits
from lodgeflow.streaming import requests, upserts

CASES = [
    (deliveries.funnel_per_delivery, deliveries.FUNNEL_PER_DELIVERY_SQL),
    (deliveries.borough_price_summary, deliveries.BOROUGH_PRICE_SUMMARY_SQL),
    (deliveries.price_range_by_delivery, deliveries.PRICE_RANGE_BY_DELIVERY_SQL),
    (deliveries.distinct_boroughs, deliveries.DISTINCT_BOROUGHS_SQL),
    (deliveries.borough_counts, deliveries.BOROUGH_COUNTS_SQL),
    (deliveries.column_info, deliveries.COLUMN_INFO_SQL),
    (deliveries.describe_numeric, deliveries.DESCRIBE_NUMERIC_SQL),
    (deliveries.head_preview, deliveries.HEAD_PREVIEW_SQL),
    (deliveries.basic_cleaning_run, deliveries.BASIC_CLEANING_RUN_SQL),
    (deliveries.strict_clean_run, deliveries.STRICT_CLEAN_RUN_SQL),
    (deliveries.export_clean_csv, deliveries.EXPORT_CLEAN_CSV_SQL),
    (listings.dedupe_delivery_lines, listings.DEDUPE_DELIVERY_LINES_SQL),
    (listings.current_listings, listings.CURRENT_LISTINGS_SQL),
    (listings.listing_price_history, listings.LISTING_PRICE_HISTORY_SQL),
    (listings.late_lines, listings.LATE_LINES_SQL),
    (listings.listing_churn, listings.LISTING_CHURN_SQL),
    (listings.host_listing_counts, listings.HOST_LISTING_COUNTS_SQL),
    (listings.neighbourhood_price_quantiles, listings.NEIGHBOURHOOD_PRICE_QUANTILES_SQL),
    (listings.parse_review_dates, listings.PARSE_REVIEW_DATES_SQL),
    (listings.approx_name_term_counts, listings.APPROX_NAME_TERM_COUNTS_SQL),
    (listings.host_concentration, listings.HOST_CONCENTRATION_SQL),
    (listings.price_outliers_by_delivery, listings.PRICE_OUTLIERS_BY_DELIVERY_SQL),
    (checks.data_check_run, checks.DATA_CHECK_RUN_SQL),
    (checks.delivery_quality_report, checks.DELIVERY_QUALITY_REPORT_SQL),
    (checks.room_type_drift, checks.ROOM_TYPE_DRIFT_SQL),
    (checks.request_drift_check, checks.REQUEST_DRIFT_CHECK_SQL),
    (checks.unseen_request_categories, checks.UNSEEN_REQUEST_CATEGORIES_SQL),
    (splits.split_quotas, splits.SPLIT_QUOTAS_SQL),
    (deliveries.price_drift_by_borough, deliveries.PRICE_DRIFT_BY_BOROUGH_SQL),
    (evaluation.regression_metrics, evaluation.REGRESSION_METRICS_SQL),
    (evaluation.quality_gate, evaluation.QUALITY_GATE_SQL),
    (features.impute_constants, features.IMPUTE_CONSTANTS_SQL),
    (features.impute_mode_borough, features.IMPUTE_MODE_BOROUGH_SQL),
    (features.impute_median, features.IMPUTE_MEDIAN_SQL),
    (features.ordinal_encode_room_type, features.ORDINAL_ENCODE_ROOM_TYPE_SQL),
    (features.one_hot_borough, features.ONE_HOT_BOROUGH_SQL),
    (features.one_hot_lenient, features.ONE_HOT_LENIENT_SQL),
    (features.days_since_latest_review, features.DAYS_SINCE_LATEST_REVIEW_SQL),
    (features.tokenize_names, features.TOKENIZE_NAMES_SQL),
    (features.top_name_terms, features.TOP_NAME_TERMS_SQL),
    (features.name_tfidf, features.NAME_TFIDF_SQL),
    (records.delivery_file_inventory, records.DELIVERY_FILE_INVENTORY_SQL),
    (upserts.stream_listing_upserts, listings.CURRENT_LISTINGS_SQL),
    (requests.stream_request_counts, requests.HOURLY_REQUEST_COUNTS_SQL),
]


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, con, job, sql):
    assert_same_rows(job(spark, sf), con, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_minimum_slice_tiny(spark, tiny):
    """The flagship summary also holds on the smallest tables."""
    assert_same_rows(deliveries.borough_price_summary(spark, tiny), duck(tiny), deliveries.BOROUGH_PRICE_SUMMARY_SQL)
