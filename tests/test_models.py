"""The price model: gate on real splits, failure on a shuffled label, importances, save and load, slots.

These tests exercise the mechanics with a small forest (20 trees of depth 8)
so that they run in minutes; the library's default forest is unchanged.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodgeflow.operators import metrics, models
from lodgeflow.plans import modeling
from lodgeflow.settings import DEFAULTS

SMALL = DEFAULTS.replace(num_trees=20, max_depth=8)


@pytest.fixture(scope="module")
def trained(spark, sf):
    return modeling.trained_model(spark, sf, None, SMALL)


def test_model_passes_the_gate_on_held_out_rows(spark, trained):
    scored = models.predict(trained.model, trained.split(spark, "test"))
    row = metrics.gate(metrics.regression_metrics(scored)).first()
    assert row.passed, (row.r2, row.mae)


def test_shuffled_label_fails_the_gate(spark, trained):
    train = trained.split(spark, "train")
    # Each row takes the price of its neighbour in a hash order, which breaks every link to its features.
    neighbour = Window.orderBy(F.xxhash64("id", "host_id")).rowsBetween(1, 1)
    shuffled = train.withColumn("price", F.first("price").over(neighbour)).na.drop(subset=["price"])
    model = models.fit_price_model(shuffled, SMALL)
    row = metrics.gate(metrics.regression_metrics(models.predict(model, trained.split(spark, "test")))).first()
    assert not row.passed


def test_slots_and_importances(spark, trained):
    slots = models.slot_map(trained.model)
    assert len(slots) == 19
    assert [s for _, s in slots[:1]] == ["room_type"] and {s for _, s in slots[1:6]} == {"neighbourhood_group"}
    assert {s for _, s in slots[14:]} == {"name"} and slots[13][1] == "last_review"
    imp = models.importances_by_source(trained.model)
    assert sum(v for _, _, v in imp) == pytest.approx(1.0)
    assert all(v >= 0 for _, _, v in imp)
    assert max(imp, key=lambda x: x[2])[0] == "room_type"


def test_save_and_load_keep_predictions(spark, trained):
    rows = trained.split(spark, "test")
    before = models.predict(trained.model, rows).select("id", "prediction").collect()
    target = tempfile.mkdtemp(prefix="lodgeflow-model-") + "/m"
    trained.model.write().overwrite().save(target)
    after = models.predict(PipelineModel.load(target), rows).select("id", "prediction").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_unseen_categories_are_withheld(spark, trained):
    # A made-up request with a room type and a borough never seen in training.
    row = trained.split(spark, "test").limit(1)
    odd = row.withColumn("room_type", F.lit("Hotel room")).unionByName(row.withColumn("neighbourhood_group", F.lit("Atlantis")))
    out = modeling.score_requests(trained.model, odd.withColumn("request_id", F.monotonically_increasing_id()))
    assert {r.status for r in out.collect()} == {"unseen_category"}
    assert all(r.prediction is None for r in out.collect())


def test_validation_rows_do_not_change_the_fit(spark, trained):
    train = trained.split(spark, "train")
    val = trained.split(spark, "val")
    probe = trained.split(spark, "test")
    a = models.predict(models.fit_price_model(train, SMALL), probe).select("prediction").collect()
    b = models.predict(models.fit_price_model(train, SMALL), probe).select("prediction").collect()
    assert a == b and val.count() > 0


def test_the_layout_of_the_rows_does_not_change_the_fit(spark, trained):
    train = trained.split(spark, "train")
    probe = trained.split(spark, "test")
    few = SMALL.replace(num_trees=5)
    scores = [
        sorted(r.prediction for r in models.predict(models.fit_price_model(rows, few), probe).select("prediction").collect())
        for rows in (train, train.repartition(13))
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_out_of_bag_trees_do_not_know_their_rows(spark, trained):
    """Prices that nothing explains: a tree that predicted rows of its own bag would seem to explain some of them."""
    train = trained.split(spark, "train").withColumn("price", F.pmod(F.xxhash64("id", "name", "latitude"), F.lit(300)) + 10)
    settings = DEFAULTS.replace(num_trees=12, max_depth=12, min_samples_leaf=1, min_samples_split=2)
    res = models.oob_r2(train, settings)
    fitted = models.predict(models.fit_price_model(train, settings), train)
    assert 0 < res["rows_oob"] <= res["rows_train"]
    assert res["oob_r2"] < 0.05 and metrics.regression_metrics(fitted).first()["r2"] > 0.3


def test_reports_of_a_trained_delivery(spark, sf, trained):
    """Every report of a model names the rows it measured, and its figures agree with the model's own predictions."""
    test = trained.split(spark, "test")
    own = metrics.regression_metrics(models.predict(trained.model, test)).first()
    evaluated = modeling.evaluate_model_run(spark, sf, settings=SMALL).first()
    assert evaluated.rows == test.count() and evaluated.r2 == pytest.approx(own["r2"]) and evaluated.rmse >= evaluated.mae
    gate = modeling.eval_gate_run(spark, sf, settings=SMALL).first()
    assert gate.mae == pytest.approx(own["mae"]) and gate.passed == (gate.r2 >= 0.5 and gate.mae <= 40)
    assert sum(r.importance for r in modeling.feature_importance(spark, sf, settings=SMALL).collect()) == pytest.approx(1)
    baseline = modeling.baseline_model_run(spark, sf, settings=SMALL).first()
    assert baseline.rows_val == trained.rows_val + trained.rows_train + test.count() - baseline.rows_train and baseline.r2 > 0.3


def test_backtest_gates_each_delivery_on_the_next(spark, sf, tmp_path):
    lines = spark.read.parquet(f"{sf}/listing_rows.parquet").filter("delivery_id <= 3")
    # Delivery 2 can't be split: one borough has a single line.
    few = (F.col("delivery_id") != 2) | (F.col("neighbourhood_group") == "Queens")
    single = lines.filter("delivery_id = 2 AND neighbourhood_group = 'Bronx' AND price BETWEEN 20 AND 300 AND latitude IS NOT NULL AND longitude IS NOT NULL").limit(1)
    lines.filter(few).unionByName(single).write.parquet(f"{tmp_path}/listing_rows.parquet")
    out = {r.delivery_id: r for r in modeling.weekly_backtest(spark, str(tmp_path), SMALL).collect()}
    assert {d: r.next_delivery_id for d, r in out.items()} == {1: 2, 2: 3}
    assert out[1].rows_train > 0 and out[1].r2 is not None
    assert (out[2].rows_train, out[2].r2, out[2].passed) == (None, None, False) and out[2].rows_scored > 0


def test_two_pass_preprocessing_equals_the_stagewise_fit(spark, trained):
    train = trained.split(spark, "train")
    staged = models.price_preprocessing(SMALL).fit(train)
    direct = models.fit_preprocessing(train, SMALL)
    rows = trained.split(spark, "test")
    a = staged.transform(rows).select("id", "price", "features_array").collect()
    b = direct.transform(rows).select("id", "price", "features_array").collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    assert models.slot_map(staged) == models.slot_map(direct)


def test_weekly_job_reruns_from_a_named_step(spark, sf):
    out = tempfile.mkdtemp(prefix="lodgeflow-retrain-")
    first = modeling.retrain(spark, sf, None, SMALL, out_dir=out)
    assert first["status"] in ("passed", "gate_failed", "check_failed")
    if first["status"] == "check_failed":
        pytest.skip("the newest delivery fails its checks")
    model_files = sorted(os.listdir(f"{out}/model"))
    again = modeling.retrain(spark, sf, None, SMALL, out_dir=out, start_at="gate")
    assert again == first
    assert sorted(os.listdir(f"{out}/model")) == model_files
    with pytest.raises(ValueError):
        modeling.retrain(spark, sf, None, SMALL, out_dir=out, start_at="nonsense")


def test_gate_fails_without_a_model(spark, trained):
    with pytest.raises(FileNotFoundError):
        modeling.gate_model(spark, f"{trained.folder}/no_such_model", trained.split(spark, "test"))


def test_failed_gate_can_stop_the_run(spark, trained):
    strict = SMALL.replace(min_r2=0.99)
    with pytest.raises(modeling.GateFailed):
        modeling.gate_model(spark, f"{trained.folder}/model", trained.split(spark, "test"), strict, fail=True)
