"""Training, evaluation, gating and scoring jobs of the price model.

A trained model lives in a folder of the shared work area, keyed by the input
tables, the delivery, the recipe and the settings. The folder holds the
three-way split (a written table, which also cuts the lineage of the ranking
windows before the forest's many passes), the saved ``PipelineModel``, its
input example, its settings, importances and validation metrics. Jobs that
need the model of a delivery reuse that folder when it is complete, so a
re-run resumes from the outputs already written.
"""

from __future__ import annotations

import hashlib
import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checks as chk
from ..operators import metrics as mx
from ..operators import models
from ..operators.cleaning import basic_clean
from ..operators.profiling import cleaning_funnel, funnel_bounds
from ..operators.splitting import SplitError, three_way_split
from ..session import new_run_dir, store_dir
from ..settings import DEFAULTS, LISTING_COLUMNS, Settings
from ..sources import tables
from ..sources.csv import read_csv, read_folder, write_csv
from ..sources.records import loaded, parse
from .common import finished, finished_folders, path_exists, read_json, resolve_delivery, write_json
from .listings import next_delivered_prices

_locks: dict[str, threading.Lock] = {}
_locks_guard = threading.Lock()


@dataclass
class Trained:
    """A trained price model and where its outputs are."""

    delivery_id: int
    folder: str
    model: PipelineModel
    rows_train: int
    rows_val: int
    r2: float | None
    mae: float | None

    def split(self, spark: SparkSession, side: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/split.parquet").filter(F.col("split") == side).drop("split")


def _table_fingerprint(spark: SparkSession, folder: str) -> str:
    """Names, sizes and modification times of the listing table's files: a new delivery changes the key."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/listing_rows.parquet")
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return folder
    files = fs.listFiles(jvm_path, True)
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return ";".join(sorted(entries))


def model_key(spark: SparkSession, folder: str, delivery_id: int, settings: Settings, recipe: str) -> str:
    """The store key of a model: input tables, delivery, recipe and settings."""
    text = json.dumps(
        {
            "folder": folder,
            "tables": _table_fingerprint(spark, folder),
            "delivery": delivery_id,
            "recipe": recipe,
            "settings": repr(settings),
        },
        sort_keys=True,
    )
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def _lock(key: str) -> threading.Lock:
    with _locks_guard:
        return _locks.setdefault(key, threading.Lock())


def write_split(spark: SparkSession, folder: str, delivery_id: int, settings: Settings, target: str) -> DataFrame:
    lines = tables.listing_rows(spark, folder)
    clean = basic_clean(tables.delivery_lines(lines, delivery_id), settings).persist()
    try:
        split = three_way_split(clean, settings.stratify_by, settings.test_size, settings.val_size, settings.seed)
        split.write.mode("overwrite").partitionBy("split").parquet(target)
    finally:
        clean.unpersist()
    return spark.read.parquet(target)


def trained_model(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS, recipe: str = "full"
) -> Trained:
    """The model of a delivery: loaded when its folder is complete, else trained, saved and measured."""
    lines = tables.listing_rows(spark, folder)
    d = resolve_delivery(lines, delivery_id)
    key = model_key(spark, folder, d, settings, recipe)
    target = store_dir(spark, "models", key)
    with _lock(key):
        if finished(spark, f"{target}/done.json"):
            info = read_json(spark, f"{target}/done.json")
            return Trained(d, target, PipelineModel.load(f"{target}/model"), info["rows_train"], info["rows_val"], info["r2"], info["mae"])
        if not finished(spark, f"{target}/split.parquet"):
            write_split(spark, folder, d, settings, f"{target}/split.parquet")
        split = spark.read.parquet(f"{target}/split.parquet")
        train = split.filter(F.col("split") == "train").drop("split")
        val = split.filter(F.col("split") == "val").drop("split")
        model = models.fit_price_model(train, settings, recipe)
        model.write().overwrite().save(f"{target}/model")
        # Predictions of the model as fitted, for comparison with copies loaded later.
        held_out = split.filter(F.col("split") == "test").drop("split")
        fresh = models.predict(model, held_out).select(*held_out.columns, F.col("prediction").alias("fresh_prediction"))
        fresh.write.mode("overwrite").parquet(f"{target}/fresh_predictions.parquet")
        train.limit(5).write.mode("overwrite").parquet(f"{target}/input_example.parquet")
        imp = models.importances_by_source(model)
        spark.createDataFrame(imp, "source_column string, slots int, importance double").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{target}/importances.parquet")
        measured = mx.regression_metrics(models.predict(model, val)).first()
        rows_train = train.count()
        info = {
            "delivery_id": d,
            "recipe": recipe,
            "rows_train": rows_train,
            "rows_val": int(measured["rows"]),
            "r2": measured["r2"],
            "mae": measured["mae"],
            "forest": settings.forest_params(),
            "settings": asdict(settings),
        }
        write_json(spark, f"{target}/settings.json", info)
        write_json(spark, f"{target}/done.json", info)
        return Trained(d, target, model, rows_train, info["rows_val"], info["r2"], info["mae"])


def train_random_forest_run(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the price forest on a delivery's training rows; report validation R² and MAE."""
    t = trained_model(spark, folder, delivery_id, settings)
    return spark.createDataFrame(
        [(t.rows_train, t.rows_val, t.r2, t.mae)], "rows_train bigint, rows_val bigint, r2 double, mae double"
    )


def baseline_model_run(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the fallback recipe on 80% of a cleaned delivery; report R² and MAE on the other 20%.

    The whole recipe is saved as one model next to its validation split.
    """
    lines = tables.listing_rows(spark, folder)
    d = resolve_delivery(lines, delivery_id)
    key = model_key(spark, folder, d, settings, "baseline")
    target = store_dir(spark, "models", key)
    with _lock(key):
        if finished(spark, f"{target}/done.json"):
            info = read_json(spark, f"{target}/done.json")
        else:
            from ..operators.splitting import split as two_way

            clean = basic_clean(tables.delivery_lines(lines, d), settings)
            two_way(clean, settings.stratify_by, settings.test_size, settings.seed).write.mode("overwrite").partitionBy(
                "split"
            ).parquet(f"{target}/split.parquet")
            split = spark.read.parquet(f"{target}/split.parquet")
            train = split.filter(F.col("split") == "trainval").drop("split")
            val = split.filter(F.col("split") == "test").drop("split")
            model = models.fit_price_model(train, settings, recipe="baseline")
            model.write().overwrite().save(f"{target}/model")
            measured = mx.regression_metrics(models.predict(model, val)).first()
            info = {"rows_train": train.count(), "rows_val": int(measured["rows"]), "r2": measured["r2"], "mae": measured["mae"]}
            write_json(spark, f"{target}/done.json", info)
    return spark.createDataFrame(
        [(info["rows_train"], info["rows_val"], info["r2"], info["mae"])],
        "rows_train bigint, rows_val bigint, r2 double, mae double",
    )


def _scored_test(spark: SparkSession, t: Trained, model: PipelineModel | None = None) -> DataFrame:
    return models.predict(model or t.model, t.split(spark, "test"))


def evaluate_model_run(
    spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score a delivery's held-out test rows with its saved model; report R², MAE and RMSE."""
    t = trained_model(spark, folder, delivery_id, settings)
    saved = PipelineModel.load(f"{t.folder}/model")
    return mx.regression_metrics(_scored_test(spark, t, saved)).select("rows", "r2", "mae", "rmse")


class GateFailed(RuntimeError):
    """The model did not pass the acceptance gate."""


def gate_model(
    spark: SparkSession,
    model_dir: str,
    test_rows: DataFrame,
    settings: Settings = DEFAULTS,
    metrics_path: str | None = None,
    fail: bool = False,
    predictions_path: str | None = None,
) -> DataFrame:
    """Gate a saved model on test rows; writes the metrics and predictions files and reports each failed threshold."""
    if not path_exists(spark, model_dir):
        raise FileNotFoundError(f"no model at {model_dir}")
    model = PipelineModel.load(model_dir)
    scored = models.predict(model, test_rows).select(*test_rows.columns, "prediction")
    if predictions_path:
        scored.write.mode("overwrite").parquet(predictions_path)
        scored = spark.read.parquet(predictions_path)
    measured = mx.regression_metrics(scored)
    gated = mx.gate(measured, settings.min_r2, settings.max_mae).select(
        "r2", "mae", "min_r2_gate", "max_mae_gate", "passed", "failed_on"
    )
    row = gated.first()
    if metrics_path:
        write_json(
            spark,
            metrics_path,
            {c: row[c] for c in ("r2", "mae", "min_r2_gate", "max_mae_gate", "passed")},
        )
    if fail and not row["passed"]:
        raise GateFailed(f"gate failed on {row['failed_on']}: r2={row['r2']}, mae={row['mae']}")
    return spark.createDataFrame(
        [(row["r2"], row["mae"], row["min_r2_gate"], row["max_mae_gate"], row["passed"])],
        "r2 double, mae double, min_r2_gate double, max_mae_gate double, passed boolean",
    )


def eval_gate_run(spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Gate the delivery's saved model on its test rows: R² ≥ 0.50 and MAE ≤ 40.0, equality passing."""
    t = trained_model(spark, folder, delivery_id, settings)
    out = new_run_dir(spark, "eval_gate")
    return gate_model(spark, f"{t.folder}/model", t.split(spark, "test"), settings, f"{out}/metrics.json")


def model_reload_check(spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Load the saved model in a new session and compare its predictions on the test rows with those made right after the fit."""
    t = trained_model(spark, folder, delivery_id, settings)
    return reload_differences(spark, t.folder)


def reload_differences(spark: SparkSession, model_folder: str) -> DataFrame:
    """Rows, mismatches and largest difference between a stored model's fresh predictions and those of its loaded copy."""
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(f"{model_folder}/model")
    rows = models.predict(reloaded, fresh.read.parquet(f"{model_folder}/fresh_predictions.parquet"))
    before, after = F.col("fresh_prediction"), F.col("prediction")
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~before.eqNullSafe(after)).alias("mismatches"),
        F.coalesce(F.max(F.abs(before - after)), F.lit(0.0)).alias("max_abs_diff"),
    )


def feature_importance(spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Impurity importance of each source column, one-hot and title slots summed into their source."""
    t = trained_model(spark, folder, delivery_id, settings)
    return spark.read.parquet(f"{t.folder}/importances.parquet")


def oob_score(spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Out-of-bag R² of the forest over the training rows of the three-way split."""
    t = trained_model(spark, folder, delivery_id, settings)
    res = models.oob_r2(t.split(spark, "train"), settings)
    return spark.createDataFrame(
        [(res["rows_train"], res["rows_oob"], res["oob_r2"])], "rows_train bigint, rows_oob bigint, oob_r2 double"
    )


def _published_dir(spark: SparkSession, folder: str, settings: Settings) -> str:
    key = hashlib.sha256(f"{folder.rstrip('/')} {settings!r}".encode()).hexdigest()[:24]
    return store_dir(spark, "published", key)


def published_model(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> PipelineModel:
    """The published model, loaded."""
    return PipelineModel.load(published_model_dir(spark, folder, settings))


def published_model_dir(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> str:
    """Where the model lies that the weekly job published last for the newest delivery.

    Before the first publication the weekly job runs here, from the newest delivery back to one whose model passes the gate.
    """
    root = _published_dir(spark, folder, settings)
    if not finished_folders(spark, root):
        lines = tables.listing_rows(spark, folder)
        for row in lines.select("delivery_id").distinct().orderBy(F.col("delivery_id").desc()).collect():
            try:
                if retrain(spark, folder, row[0], settings, out_dir=new_run_dir(spark, "first_publication"))["passed"]:
                    break
            except SplitError:
                continue
        else:
            raise GateFailed("no delivery has a model that passes the gate")
    return read_json(spark, finished_folders(spark, root)[-1])["model"]


def gate_test_file(spark: SparkSession, model_dir: str, test_file: str, out_dir: str, settings: Settings = DEFAULTS) -> tuple:
    """(rows, r2, mae, passed) of a saved model on a written CSV test file; writes predictions and metrics below ``out_dir``."""
    if not path_exists(spark, test_file):
        raise FileNotFoundError(f"no test file at {test_file}")
    rows = read_csv(spark, test_file)
    gated = gate_model(spark, model_dir, rows, settings, f"{out_dir}/metrics.json", predictions_path=f"{out_dir}/predictions.parquet").first()
    return spark.read.parquet(f"{out_dir}/predictions.parquet").count(), gated["r2"], gated["mae"], gated["passed"]


def gate_file(spark: SparkSession, model_dir: str, test_file: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Gate any saved model on any CSV file of priced listings."""
    if not path_exists(spark, test_file):
        raise FileNotFoundError(f"no test file at {test_file}")
    return gate_model(spark, model_dir, read_csv(spark, test_file), settings, f"{new_run_dir(spark, 'gate_file')}/metrics.json")


def gate_new_deliveries(
    spark: SparkSession, folder: str, model_dir: str | None = None, settings: Settings = DEFAULTS, out_dir: str | None = None, fail: bool = False
) -> DataFrame:
    """Gate a saved model (default the published one) on every newly arrived delivery, to see whether it still holds.

    Each delivery's cleaned lines are written as a CSV test file, price last, which is then read and scored as one
    batch. With ``fail``, a delivery that doesn't pass raises ``GateFailed`` once all are measured.
    """
    model_dir = model_dir or published_model_dir(spark, folder, settings)
    out = out_dir or new_run_dir(spark, "gate_new_deliveries")
    records = tables.delivery_records(spark, folder)
    columns = [*(c for c in LISTING_COLUMNS if c != "price"), "price"]
    basic_clean(loaded(parse(records)), settings).select("delivery_id", *columns).write.mode("overwrite").parquet(f"{out}/clean.parquet")
    clean = spark.read.parquet(f"{out}/clean.parquet")
    results = []
    for (d,) in records.select("delivery_id").distinct().orderBy("delivery_id").collect():
        write_csv(clean.filter(F.col("delivery_id") == d).select(*columns), f"{out}/{d}/test_data.csv")
        results.append((d, *gate_test_file(spark, model_dir, f"{out}/{d}/test_data.csv", f"{out}/{d}", settings)))
    refused = [r[0] for r in results if not r[-1]]
    if fail and refused:
        raise GateFailed(f"the model does not hold on deliveries {refused}")
    return spark.createDataFrame(results, "delivery_id bigint, rows bigint, r2 double, mae double, passed boolean")


def suggestion_outcomes(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each suggested price beside the price at which the same listing was next delivered."""
    suggested = score_price_requests(spark, folder, settings).select("request_id", "prediction")
    outcomes = next_delivered_prices(tables.price_requests(spark, folder), tables.listing_rows(spark, folder), tables.deliveries(spark, folder))
    return outcomes.join(suggested, "request_id", "left").select(
        "request_id", "id", "prediction", "outcome_delivery_id", "outcome_price", (F.col("prediction") - F.col("outcome_price")).alias("error")
    )


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """One prediction per distinct request; requests whose categories cannot be encoded are not scored."""
    scored = models.predict(model, tables.distinct_requests(requests))
    return scored.select(
        "request_id",
        "id",
        "prediction",
        F.when(F.col("prediction").isNull(), F.lit("unseen_category")).otherwise(F.lit("scored")).alias("status"),
    )


def score_price_requests(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Suggest a nightly price for every request with the published model; writes the predictions file."""
    model = published_model(spark, folder, settings)
    out = new_run_dir(spark, "score_requests")
    predictions = score_requests(model, tables.price_requests(spark, folder))
    predictions.write.mode("overwrite").parquet(f"{out}/predictions.parquet")
    saved = spark.read.parquet(f"{out}/predictions.parquet")
    write_csv(saved, f"{out}/predictions.csv")
    return saved


def _metrics_row(scored: DataFrame, settings: Settings) -> dict:
    """Metrics over the rows that could be scored, and whether they meet both thresholds; null and NaN do not."""
    row = mx.regression_metrics(scored).first().asDict()
    measured = row["r2"] is not None and row["mae"] is not None
    return {**row, "passed": measured and row["r2"] >= settings.min_r2 and row["mae"] <= settings.max_mae}


def weekly_backtest(spark: SparkSession, folder: str, settings: Settings = DEFAULTS, parallelism: int | None = None) -> DataFrame:
    """Train on each delivery and gate on the next one's cleaned lines, to see how the model ages.

    Deliveries are trained as concurrent Spark jobs. A delivery that cannot be
    split (a borough with fewer than two rows) is reported with no metrics.
    """
    lines = tables.listing_rows(spark, folder)
    ids = sorted(r[0] for r in lines.select("delivery_id").distinct().collect())
    pairs = list(zip(ids[:-1], ids[1:]))

    def run(pair):
        d, nxt = pair
        scored_rows = basic_clean(tables.delivery_lines(lines, nxt), settings)
        clean = basic_clean(tables.delivery_lines(lines, d), settings).persist()
        try:
            split = three_way_split(clean, settings.stratify_by, settings.test_size, settings.val_size, settings.seed)
            train = split.filter(F.col("split") == "train").drop("split").checkpoint()
        except SplitError:
            return (d, nxt, None, scored_rows.count(), None, None, False)
        finally:
            clean.unpersist()
        # The models serve this report only, so none is saved.
        row = _metrics_row(models.predict(models.fit_price_model(train, settings), scored_rows), settings)
        return (d, nxt, train.count(), int(row["rows"]), row["r2"], row["mae"], bool(row["passed"]))

    # Each fit is a chain of small Spark jobs; running several at once keeps the executors busy.
    workers = parallelism or max(2, spark.sparkContext.defaultParallelism)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        results = list(pool.map(run, pairs))
    return spark.createDataFrame(
        results,
        "delivery_id bigint, next_delivery_id bigint, rows_train bigint, rows_scored bigint, r2 double, mae double, passed boolean",
    )


def forest_settings_sweep(
    spark: SparkSession,
    folder: str,
    delivery_id: int | None = None,
    settings: Settings = DEFAULTS,
    trees: tuple[int, ...] = (100, 400),
    depths: tuple[int, ...] = (15, 25),
) -> DataFrame:
    """Refit the forest for every (trees, depth) pair on one split; report validation metrics and the gate.

    The forest of the most trees and levels holds the forests of all other pairs, so one fit gives them all.
    """
    lines = tables.listing_rows(spark, folder)
    d = resolve_delivery(lines, delivery_id)
    base = trained_model(spark, folder, d, settings)
    grid = [(n, depth) for n in trees for depth in depths]
    largest = settings.replace(num_trees=max(trees), max_depth=max(depths))
    model = base.model if largest == settings else models.fit_price_model(base.split(spark, "train"), largest)
    scored = models.predict_by_size(model, base.split(spark, "val"), grid).select(models.LABEL, "predictions").persist()
    results = []
    for i, (n, depth) in enumerate(grid):
        row = _metrics_row(scored.withColumn("prediction", F.col("predictions")[i]), settings)
        results.append((n, depth, base.rows_train, int(row["rows"]), row["r2"], row["mae"], bool(row["passed"])))
    scored.unpersist()
    return spark.createDataFrame(
        results, "num_trees int, max_depth int, rows_train bigint, rows_val bigint, r2 double, mae double, passed boolean"
    )


STEPS = ("clean", "check", "split", "train", "gate", "publish")


def retrain(
    spark: SparkSession,
    folder: str,
    delivery_id: int | None = None,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    start_at: str = "clean",
) -> dict:
    """The weekly job: clean, check, split, train, gate and publish one loaded delivery, stopping at the first failure.

    Every step writes its output under ``out_dir``; ``start_at`` re-runs from a
    named step and reuses what earlier steps wrote.
    """
    lines = tables.listing_rows(spark, folder)
    d = resolve_delivery(lines, delivery_id)
    out = out_dir or store_dir(spark, "retrain", model_key(spark, folder, d, settings, "retrain"))
    return _retrain_lines(spark, tables.delivery_lines(lines, d), d, settings, out, start_at, folder)


def retrain_folder(
    spark: SparkSession,
    path: str,
    delivery_id: int,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    start_at: str = "clean",
    publish_for: str | None = None,
) -> dict:
    """The weekly job for a delivery that lies as CSV files in the folder ``path`` and is in no table yet.

    Fails when the folder holds no CSV file or a file lacks a listing column. The model is published for the scoring jobs
    over the tables in ``publish_for``, by default for ``path`` alone. The result also has ``rows_read``.
    """
    out = out_dir or new_run_dir(spark, "retrain_folder")
    if start_at == "clean" or not finished(spark, f"{out}/lines.parquet"):
        # Typed once: the checks, the funnel and the cleaning read columns of this copy instead of the text.
        read_folder(spark, path).write.mode("overwrite").parquet(f"{out}/lines.parquet")
    lines = spark.read.parquet(f"{out}/lines.parquet")
    return {**_retrain_lines(spark, lines, delivery_id, settings, out, start_at, publish_for or path), "rows_read": lines.count()}


def retrain_from_files(spark: SparkSession, path: str, delivery_id: int, settings: Settings = DEFAULTS) -> DataFrame:
    """From the CSV files of one delivery to a gated and published model, as one status row."""
    r = retrain_folder(spark, path, delivery_id, settings)
    columns = "delivery_id bigint, status string, rows_read bigint, rows_clean bigint, rows_test bigint, r2 double, mae double, passed boolean"
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in columns.split(", "))], columns)


def _retrain_lines(spark: SparkSession, raw: DataFrame, d: int, settings: Settings, out: str, start_at: str, publish_for: str) -> dict:
    """All steps of the weekly job for the lines ``raw`` of delivery ``d``."""
    if start_at not in STEPS:
        raise ValueError(f"unknown step {start_at!r}; steps are {STEPS}")
    first = STEPS.index(start_at)

    def due(step: str) -> bool:
        return STEPS.index(step) >= first or not finished(spark, f"{out}/{step}.done")

    def mark(step: str) -> None:
        write_json(spark, f"{out}/{step}.done", {"step": step})

    if due("clean"):
        basic_clean(raw, settings).write.mode("overwrite").parquet(f"{out}/clean.parquet")
        funnel = cleaning_funnel(raw, settings=settings).first().asDict()
        write_json(spark, f"{out}/funnel.json", {**funnel, **funnel_bounds(settings)})
        mark("clean")
    clean = spark.read.parquet(f"{out}/clean.parquet")
    rows_clean = clean.count()
    result = {"delivery_id": d, "rows_clean": rows_clean, "rows_test": None, "r2": None, "mae": None}

    if due("check"):
        report = chk.validate(clean, raw, settings=settings)
        report.coalesce(1).write.mode("overwrite").parquet(f"{out}/checks.parquet")
        mark("check")
    failed = spark.read.parquet(f"{out}/checks.parquet").filter(~F.col("passed")).count()
    if failed:
        return {**result, "status": "check_failed", "passed": False}

    if due("split"):
        split = three_way_split(clean, settings.stratify_by, settings.test_size, settings.val_size, settings.seed)
        split.write.mode("overwrite").partitionBy("split").parquet(f"{out}/split.parquet")
        mark("split")
    split = spark.read.parquet(f"{out}/split.parquet")
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")

    if due("train"):
        model = models.fit_price_model(train, settings)
        model.write().overwrite().save(f"{out}/model")
        write_json(spark, f"{out}/forest.json", settings.forest_params())
        mark("train")

    if due("gate"):
        gate_model(spark, f"{out}/model", test, settings, f"{out}/metrics.json")
        mark("gate")
    m = read_json(spark, f"{out}/metrics.json")
    rows_test = test.count()
    result.update(rows_test=rows_test, r2=m["r2"], mae=m["mae"])
    if not m["passed"]:
        return {**result, "status": "gate_failed", "passed": False}

    if due("publish"):
        published = new_run_dir(spark, "published_models")
        PipelineModel.load(f"{out}/model").write().save(published)
        # The newest delivery's entry sorts last, and a later run's entry after an earlier one's.
        stamp = f"{d:012d}-{time.time_ns():020d}"
        write_json(spark, f"{_published_dir(spark, publish_for, settings)}/{stamp}", {"delivery_id": d, "model": published})
        mark("publish")
    return {**result, "status": "passed", "passed": True}


def weekly_retrain(spark: SparkSession, folder: str, delivery_id: int | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """One weekly retraining of a delivery (default the newest), as one status row."""
    r = retrain(spark, folder, delivery_id, settings, out_dir=new_run_dir(spark, "weekly_retrain"))
    return spark.createDataFrame(
        [(r["delivery_id"], r["status"], r["rows_clean"], r["rows_test"], r["r2"], r["mae"], r["passed"])],
        "delivery_id bigint, status string, rows_clean bigint, rows_test bigint, r2 double, mae double, passed boolean",
    )
