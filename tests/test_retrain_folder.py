"""Training that starts from the CSV files of a delivery, and gating a saved model on a file."""

from __future__ import annotations

import tempfile

import pytest

from lodgeflow.__main__ import main
from lodgeflow.operators import models
from lodgeflow.operators.cleaning import basic_clean
from lodgeflow.plans import modeling
from lodgeflow.settings import DEFAULTS, LISTING_COLUMNS
from lodgeflow.sources import tables
from lodgeflow.sources.csv import write_csv

SMALL = DEFAULTS.replace(num_trees=5, max_depth=6, min_r2=-1.0, max_mae=1000.0)


def test_files_and_tables_give_the_same_model_whatever_the_layout(spark, sf):
    root = tempfile.mkdtemp(prefix="lodgeflow-files-")
    lines = tables.delivery_lines(tables.listing_rows(spark, sf), 27).select(*LISTING_COLUMNS)
    write_csv(lines.coalesce(1), f"{root}/one")
    write_csv(lines.select(*reversed(LISTING_COLUMNS)).repartition(3), f"{root}/three")
    one, three = (modeling.retrain_from_files(spark, f"{root}/{d}", 27, SMALL).first() for d in ("one", "three"))
    # Metrics are sums of doubles, whose last digits depend on the order of the rows.
    assert (one.r2, one.mae) == pytest.approx((three.r2, three.mae), rel=1e-12)
    assert (one[:5], one.status) == (three[:5], "passed")
    assert one.rows_read == lines.count() and one.rows_test == -(-one.rows_clean // 5)

    # The published model is gated on a file of its own; thresholds that it can't meet refuse it.
    model = modeling.published_model_dir(spark, f"{root}/one", SMALL)
    write_csv(basic_clean(lines), f"{root}/priced")
    assert modeling.gate_file(spark, model, f"{root}/priced", SMALL).first().passed
    assert not modeling.gate_file(spark, model, f"{root}/priced", SMALL.replace(max_mae=0.0)).first().passed


def test_folders_that_cannot_be_read_are_refused(spark, sf):
    root = tempfile.mkdtemp(prefix="lodgeflow-files-")
    with pytest.raises(FileNotFoundError):
        modeling.retrain_from_files(spark, root, 1, SMALL)
    write_csv(tables.listing_rows(spark, sf).select("id", "price").limit(3), f"{root}/short")
    with pytest.raises(ValueError, match="no column"):
        modeling.retrain_from_files(spark, f"{root}/short", 1, SMALL)


def test_files_need_a_delivery_number():
    with pytest.raises(SystemExit):
        main(["retrain", "tables", "--files", "files"])


def test_the_minimum_split_size_is_applied(spark):
    assert models.forest(10, DEFAULTS).getMinInstancesPerNode() == 3
    assert models.forest(10, DEFAULTS.replace(min_samples_split=21)).getMinInstancesPerNode() == 11
