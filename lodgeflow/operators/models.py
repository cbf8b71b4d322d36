"""The price model: preprocessing branches, the random forest, importances and out-of-bag R².

The fitted model is one ``PipelineModel`` (preprocessing, learned statistics
and forest together), so saving and loading it keeps predictions unchanged.
The forest is the one of ``forest.py``, whose trees never lie in the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import stats
from ..settings import DEFAULTS, ZERO_FILLED_COLUMNS, Settings
from . import features as fx
from .forest import RegressionForest

LABEL = "price"


def _constant_fills(settings: Settings) -> dict:
    fills: dict = {c: 0 for c in ZERO_FILLED_COLUMNS}
    fills["last_review"] = settings.date_fill
    fills["name"] = ""
    return fills


def _preprocessing_parts() -> list[dict]:
    return [
        {"column": "room_type_code", "kind": "scalar", "source": "room_type"},
        {"column": "borough_onehot", "kind": "array", "source": "neighbourhood_group"},
        *[{"column": c, "kind": "scalar", "source": c} for c in ZERO_FILLED_COLUMNS],
        {"column": "days_since_latest", "kind": "scalar", "source": "last_review"},
        {"column": "tfidf", "kind": "array", "source": "name"},
    ]


def price_preprocessing(settings: Settings = DEFAULTS) -> Pipeline:
    """The five branches of the full recipe, ending in the assembled feature vector.

    Slots: room-type code; borough one-hot (mode-filled); seven zero-filled
    numbers; days since the batch's newest review; title TF-IDF.
    """
    parts = _preprocessing_parts()
    return Pipeline(
        stages=[
            fx.ConstantImputer(fills=_constant_fills(settings)),
            fx.ModeImputer(columns=["neighbourhood_group"]),
            fx.OneHotEncoder(input_col="neighbourhood_group", output_col="borough_onehot", handle_invalid="keep"),
            fx.OrdinalEncoder(input_col="room_type", output_col="room_type_code", handle_invalid="keep"),
            fx.DaysSinceLatest(
                input_col="last_review", output_col="days_since_latest", fill=settings.date_fill, lenient=True
            ),
            fx.TfidfVectorizer(input_col="name", output_col="tfidf", max_features=settings.max_tfidf_features),
            fx.FeatureAssembler(parts=parts),
        ]
    )


def baseline_preprocessing(settings: Settings = DEFAULTS) -> Pipeline:
    """The smaller fallback recipe: lenient one-hot borough and room type, median-filled nights and reviews."""
    parts = [
        {"column": "borough_onehot", "kind": "array", "source": "neighbourhood_group"},
        {"column": "room_onehot", "kind": "array", "source": "room_type"},
        {"column": "minimum_nights", "kind": "scalar", "source": "minimum_nights"},
        {"column": "number_of_reviews", "kind": "scalar", "source": "number_of_reviews"},
    ]
    return Pipeline(
        stages=[
            fx.OneHotEncoder(
                input_col="neighbourhood_group", output_col="borough_onehot", handle_invalid="zeros", null_category=True
            ),
            fx.OneHotEncoder(input_col="room_type", output_col="room_onehot", handle_invalid="zeros", null_category=True),
            fx.MedianImputer(columns=["minimum_nights", "number_of_reviews"]),
            fx.FeatureAssembler(parts=parts),
        ]
    )


def fit_preprocessing(train: DataFrame, settings: Settings = DEFAULTS) -> PipelineModel:
    """The fitted full-recipe preprocessing from two passes over the training rows.

    Fitting ``price_preprocessing`` stage by stage reads the rows once per
    estimator. Here one aggregate learns the borough mode, the borough and
    room-type categories and the row count, and one group-by learns the title
    vocabulary; the fitted stages are then built from those values. The result
    equals ``price_preprocessing(settings).fit(train)``.
    """
    stats = train.agg(
        F.mode(F.col("neighbourhood_group"), deterministic=True).alias("mode"),
        F.collect_set("neighbourhood_group").alias("boroughs"),
        F.collect_set("room_type").alias("rooms"),
        F.count(F.lit(1)).alias("n"),
    ).first()  # one row: the mode, two category lists and a count
    vocab = fx.vocabulary(train, "name", settings.max_tfidf_features).collect()  # at most k rows
    boroughs = sorted(stats["boroughs"])
    rooms = sorted(stats["rooms"])
    terms = sorted(r["term"] for r in vocab)
    doc_counts = {r["term"]: r["doc_count"] for r in vocab}
    n = stats["n"]

    mode = fx.ModeImputerModel()
    mode._set(columns=["neighbourhood_group"])
    mode._set_state({"neighbourhood_group": stats["mode"]})
    onehot = fx.OneHotEncoderModel()
    onehot._set(input_col="neighbourhood_group", output_col="borough_onehot", handle_invalid="keep", null_category=False)
    onehot._set_state(boroughs)
    ordinal = fx.OrdinalEncoderModel()
    ordinal._set(input_col="room_type", output_col="room_type_code", handle_invalid="keep")
    ordinal._set_state(rooms)
    tfidf = fx.TfidfModel()
    tfidf._set(input_col="name", output_col="tfidf")
    tfidf._set_state({"terms": terms, "idf": [math.log((1 + n) / (1 + doc_counts[t])) + 1 for t in terms]})
    widths = {"borough_onehot": len(boroughs), "tfidf": len(terms)}
    parts = [dict(p) for p in _preprocessing_parts()]
    for p in parts:
        p["width"] = widths.get(p["column"], 1)
    assembler = fx.FeatureAssemblerModel()
    assembler._set_state(parts)
    return PipelineModel(
        stages=[
            fx.ConstantImputer(fills=_constant_fills(settings)),
            mode,
            onehot,
            ordinal,
            fx.DaysSinceLatest(
                input_col="last_review", output_col="days_since_latest", fill=settings.date_fill, lenient=True
            ),
            tfidf,
            assembler,
        ]
    )


def forest(width: int, settings: Settings = DEFAULTS) -> RegressionForest:
    """The forest settings mapped to its learner: a fraction of the features is tried per split, rounded down, at least one.

    The learner has no minimum-split setting. Leaves of at least half its size keep smaller nodes whole;
    with a minimum leaf of 3 a minimum split of 4 has no effect.
    """
    return RegressionForest(
        LABEL,
        trees=settings.num_trees,
        depth=settings.max_depth,
        min_leaf=max(settings.min_samples_leaf, -(-settings.min_samples_split // 2)),
        tried=max(1, int(math.floor(settings.max_features * width))),
        bins=settings.max_bins,
        seed=settings.forest_seed,
    )


def _assembler(model: PipelineModel) -> fx.FeatureAssemblerModel:
    for stage in model.stages:
        if isinstance(stage, fx.FeatureAssemblerModel):
            return stage
    raise ValueError("no feature assembler in the model")


def slot_map(model: PipelineModel) -> list[tuple[int, str]]:
    return _assembler(model).slot_map()


def fit_price_model(train: DataFrame, settings: Settings = DEFAULTS, recipe: str = "full") -> PipelineModel:
    """Fit preprocessing on the training rows, then the forest on their features.

    The feature width is known only after preprocessing is fitted (it depends on
    the categories seen), so the forest is fitted second and both are joined
    into one ``PipelineModel`` with a last stage that withholds predictions for
    rows whose categories cannot be encoded.
    """
    # A delivery often comes in one file, and its features take longer to compute than to read.
    train = train.repartition(train.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        prep = fit_preprocessing(train, settings) if recipe == "full" else baseline_preprocessing(settings).fit(train)
        width = sum(p["width"] for p in _assembler(prep).parts())
        fitted = forest(width, settings).fit(prep.transform(train).filter("features_ok"))
    finally:
        train.unpersist()
    return PipelineModel(stages=[*prep.stages, fitted, fx.WithholdInvalid()])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score raw listing rows; unused columns are carried along, features are computed inside the model."""
    return model.transform(df)


def predict_by_size(model: PipelineModel, df: DataFrame, sizes: list[tuple[int, int]]) -> DataFrame:
    """Score rows with the forests of several (trees, depth), none larger than the model's own, into ``predictions``."""
    *prep, fitted, _ = model.stages
    scored = fitted.transform_by_size(PipelineModel(stages=prep).transform(df), sizes)
    return scored.withColumn("predictions", F.when(F.col("features_ok"), F.col("predictions")))


def save_model(model: PipelineModel, path: str) -> None:
    """Save preprocessing, learned statistics and forest together, replacing earlier output."""
    model.write().overwrite().save(path)


def predict_saved(path: str, df: DataFrame) -> DataFrame:
    """Load a saved price model and score raw rows with it."""
    return PipelineModel.load(path).transform(df)


def evaluate(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score labelled rows and return rows, R², MAE and RMSE in one row."""
    from .metrics import regression_metrics

    return regression_metrics(model.transform(df)).select("rows", "r2", "mae", "rmse")


def forest_stage(model: PipelineModel):
    for stage in model.stages:
        if hasattr(stage, "featureImportances"):
            return stage
    raise ValueError("no forest in the model")


def importances_by_source(model: PipelineModel) -> list[tuple[str, int, float]]:
    """Impurity importances (normalised to sum 1) summed into each slot's true source column."""
    imp = forest_stage(model).featureImportances.toArray()
    total = float(sum(imp))
    out: dict[str, list] = {}
    for slot, source in slot_map(model):
        entry = out.setdefault(source, [0, 0.0])
        entry[0] += 1
        entry[1] += float(imp[slot]) / total if total > 0 else 0.0
    return [(source, n, value) for source, (n, value) in out.items()]


def oob_r2(train: DataFrame, settings: Settings = DEFAULTS) -> dict:
    """Out-of-bag R² of the forest: each row is predicted by the trees whose bootstrap sample left it out.

    R² is taken over rows with at least one such tree.
    """
    prep = fit_preprocessing(train, settings)
    width = sum(p["width"] for p in _assembler(prep).parts())
    oob = forest(width, settings).out_of_bag(prep.transform(train).filter("features_ok"))
    has = F.col("n_oob") > 0
    row = oob.agg(
        F.count(F.lit(1)).alias("rows_train"),
        F.count_if(has).alias("rows_oob"),
        stats.r2(F.when(has, F.col("label")), F.when(has, F.col("oob"))).alias("oob_r2"),
    ).first()
    return row.asDict()
