"""Plans stay in the JVM and read only what they need."""

from __future__ import annotations

import pytest

from lodgeflow.plans import checks, deliveries, evaluation, features, listings, records, splits

JOBS = [
    deliveries.borough_price_summary,
    deliveries.funnel_per_delivery,
    deliveries.describe_numeric,
    listings.current_listings,
    listings.listing_price_history,
    listings.listing_churn,
    listings.host_listing_counts,
    listings.approx_name_term_counts,
    checks.delivery_quality_report,
    checks.unseen_request_categories,
    splits.train_val_test_split,
    evaluation.regression_metrics,
    features.assemble_features,
    features.name_tfidf,
    records.quarantine_bad_records,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_row_path(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_summary_prunes_columns_and_pushes_filters(spark, sf):
    plan = _plan(deliveries.borough_price_summary(spark, sf))
    assert "PushedFilters: [IsNotNull(price)" in plan
    assert "ReadSchema: struct<delivery_id:bigint,neighbourhood_group:string,latitude:double,longitude:double,price:bigint>" in plan


def test_one_delivery_is_read_with_a_pushed_filter(spark, sf):
    plan = _plan(deliveries.head_preview(spark, sf))
    assert "EqualTo(delivery_id," in plan
