"""Feature stages of the price model as pyspark.ml estimators and transformers.

Every statistic is learned on the training rows (one small aggregate each)
and stored in the fitted stage's params, so a saved pipeline reloads with the
same values. ``transform`` only adds column expressions, which Spark compiles
into the scan's whole-stage-codegen span; no stage calls Python per row.

One stage, ``DaysSinceLatest``, looks at the rows it transforms: its anchor is
the newest date of the batch being scored, computed as a scalar subquery.
"""

from __future__ import annotations

import json
import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.text import raw_tokens, stop_word_table, term_count


class _JsonParams(Params):
    """Learned state kept as one JSON text param, which the default writer saves."""

    state = Param(Params._dummy(), "state", "learned values as JSON", typeConverter=TypeConverters.toString)

    def _get_state(self):
        return json.loads(self.getOrDefault(self.state)) if self.isDefined(self.state) else None

    def _set_state(self, value) -> None:
        self._set(state=json.dumps(value))


class _Stage(DefaultParamsReadable, DefaultParamsWritable):
    pass


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value.cast("string"), F.lit("NULL"))))


# ---------------------------------------------------------------- imputation


class ConstantImputer(Transformer, _JsonParams, _Stage):
    """Fills missing values with fixed constants; NaN counts as missing in float columns."""

    @keyword_only
    def __init__(self, fills: dict | None = None):
        super().__init__()
        if fills is not None:
            self._set_state(fills)

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self._get_state() or {}
        out = []
        for field in df.schema.fields:
            c = F.col(f"`{field.name}`")
            if field.name in fills:
                value = F.lit(fills[field.name]).cast(field.dataType)
                if field.dataType.typeName() in ("double", "float"):
                    c = F.coalesce(F.nanvl(c, F.lit(None).cast("double")), value)
                else:
                    c = F.coalesce(c, value)
            out.append(c.alias(field.name))
        return df.select(*out)


class ModeImputer(Estimator, _JsonParams, _Stage):
    """Learns each column's most frequent non-null value (ties: smallest) and fills nulls with it."""

    columns = Param(Params._dummy(), "columns", "columns to fill", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        self._set(columns=list(columns or []))

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        cols = self.getOrDefault(self.columns)
        row = df.agg(*[F.mode(F.col(c), deterministic=True).alias(c) for c in cols]).first()
        model = ModeImputerModel()
        model._set(columns=cols)
        model._set_state({c: row[c] for c in cols})
        return model


class ModeImputerModel(Model, _JsonParams, _Stage):
    columns = ModeImputer.columns
    flag_suffix = Param(Params._dummy(), "flag_suffix", "suffix of the 'was filled' flag columns", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(flag_suffix="")

    def _transform(self, df: DataFrame) -> DataFrame:
        modes = self._get_state() or {}
        suffix = self.getOrDefault(self.flag_suffix)
        for c, m in modes.items():
            if suffix:
                df = df.withColumn(c + suffix, F.col(c).isNull())
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(m).cast(df.schema[c].dataType)))
        return df


class MedianImputer(Estimator, _JsonParams, _Stage):
    """Learns each column's exact median (mean of the two middle values) and fills nulls with it."""

    columns = Param(Params._dummy(), "columns", "columns to fill", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        self._set(columns=list(columns or []))

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        cols = self.getOrDefault(self.columns)
        row = df.agg(
            *[F.median(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))).alias(c) for c in cols]
        ).first()
        model = MedianImputerModel()
        model._set_state({c: row[c] for c in cols})
        return model


class MedianImputerModel(Model, _JsonParams, _Stage):
    def _transform(self, df: DataFrame) -> DataFrame:
        for c, m in (self._get_state() or {}).items():
            v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
            df = df.withColumn(c, F.coalesce(v, F.lit(m).cast("double")))
        return df


# ---------------------------------------------------------------- categories


def _learn_categories(df: DataFrame, column: str, keep_null: bool) -> list:
    """Distinct values in ascending code-point order (null last when kept); one row per value reaches the driver."""
    values = [r[0] for r in df.select(column).distinct().collect()]
    present = sorted(v for v in values if v is not None)
    if keep_null and any(v is None for v in values):
        present.append(None)
    return present


class OrdinalEncoder(Estimator, _JsonParams, _Stage):
    """Category to its 0-based rank among the sorted training values.

    ``handle_invalid`` is 'error' (raise on a null or unseen value) or 'keep'
    (null code, so the row can be reported instead of stopping the job).
    """

    input_col = Param(Params._dummy(), "input_col", "category column", typeConverter=TypeConverters.toString)
    output_col = Param(Params._dummy(), "output_col", "code column", typeConverter=TypeConverters.toString)
    handle_invalid = Param(Params._dummy(), "handle_invalid", "error or keep", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, input_col: str = "room_type", output_col: str = "room_type_code", handle_invalid: str = "keep"):
        super().__init__()
        self._set(input_col=input_col, output_col=output_col, handle_invalid=handle_invalid)

    def _fit(self, df: DataFrame) -> "OrdinalEncoderModel":
        model = OrdinalEncoderModel()
        model._set(**{p.name: self.getOrDefault(p) for p in (self.input_col, self.output_col, self.handle_invalid)})
        model._set_state(_learn_categories(df, self.getOrDefault(self.input_col), keep_null=False))
        return model


class OrdinalEncoderModel(Model, _JsonParams, _Stage):
    input_col = OrdinalEncoder.input_col
    output_col = OrdinalEncoder.output_col
    handle_invalid = OrdinalEncoder.handle_invalid

    def categories(self) -> list:
        return self._get_state() or []

    def _transform(self, df: DataFrame) -> DataFrame:
        src = F.col(self.getOrDefault(self.input_col))
        code = F.lit(None).cast("double")
        for i, value in reversed(list(enumerate(self.categories()))):
            code = F.when(src == F.lit(value), F.lit(float(i))).otherwise(code)
        if self.getOrDefault(self.handle_invalid) == "error":
            code = F.when(code.isNotNull(), code).otherwise(_fail("unseen or missing category: ", src).cast("double"))
        return df.withColumn(self.getOrDefault(self.output_col), code)


class OneHotEncoder(Estimator, _JsonParams, _Stage):
    """One 0/1 slot per sorted training category, none dropped, as ARRAY<DOUBLE>.

    ``handle_invalid``: 'error' raises on an unseen value, 'keep' gives a null
    array, 'zeros' (lenient) gives all zeros. With ``null_category`` a null
    seen in training is its own last slot.
    """

    input_col = Param(Params._dummy(), "input_col", "category column", typeConverter=TypeConverters.toString)
    output_col = Param(Params._dummy(), "output_col", "one-hot column", typeConverter=TypeConverters.toString)
    handle_invalid = Param(Params._dummy(), "handle_invalid", "error, keep or zeros", typeConverter=TypeConverters.toString)
    null_category = Param(Params._dummy(), "null_category", "a null seen in training is a category", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(
        self,
        input_col: str = "neighbourhood_group",
        output_col: str = "borough_onehot",
        handle_invalid: str = "keep",
        null_category: bool = False,
    ):
        super().__init__()
        self._set(input_col=input_col, output_col=output_col, handle_invalid=handle_invalid, null_category=null_category)

    def _fit(self, df: DataFrame) -> "OneHotEncoderModel":
        model = OneHotEncoderModel()
        model._set(**{p.name: self.getOrDefault(p) for p in (self.input_col, self.output_col, self.handle_invalid, self.null_category)})
        cats = _learn_categories(df, self.getOrDefault(self.input_col), keep_null=self.getOrDefault(self.null_category))
        model._set_state(cats)
        return model


class OneHotEncoderModel(Model, _JsonParams, _Stage):
    input_col = OneHotEncoder.input_col
    output_col = OneHotEncoder.output_col
    handle_invalid = OneHotEncoder.handle_invalid
    null_category = OneHotEncoder.null_category

    def categories(self) -> list:
        return self._get_state() or []

    def _transform(self, df: DataFrame) -> DataFrame:
        src = F.col(self.getOrDefault(self.input_col))
        cats = self.categories()
        slots = [
            (src.isNull() if v is None else F.coalesce(src == F.lit(v), F.lit(False))).cast("double") for v in cats
        ]
        known = F.lit(False)
        for v in cats:
            known = known | (src.isNull() if v is None else F.coalesce(src == F.lit(v), F.lit(False)))
        vec = F.array(*slots) if slots else F.array().cast("array<double>")
        mode = self.getOrDefault(self.handle_invalid)
        if mode == "error":
            vec = F.when(known, vec).otherwise(_fail("unseen category: ", src).cast("array<double>"))
        elif mode == "keep":
            vec = F.when(known, vec)
        return df.withColumn(self.getOrDefault(self.output_col), vec)


# ---------------------------------------------------------------- dates


class DaysSinceLatest(Transformer, _JsonParams, _Stage):
    """Whole days from each row's date to the newest date of the batch being transformed.

    Missing dates are filled first (default 2010-01-01), so they look old. A
    text that is not a yyyy-MM-dd date fails the job. The anchor is a scalar
    subquery over the same batch: one aggregate, broadcast as a single value.
    """

    input_col = Param(Params._dummy(), "input_col", "date text column", typeConverter=TypeConverters.toString)
    output_col = Param(Params._dummy(), "output_col", "days column", typeConverter=TypeConverters.toString)
    fill = Param(Params._dummy(), "fill", "date used for a missing value", typeConverter=TypeConverters.toString)

    lenient = Param(
        Params._dummy(),
        "lenient",
        "blank text counts as missing and yyyy/MM/dd is accepted",
        typeConverter=TypeConverters.toBoolean,
    )

    anchor = Param(
        Params._dummy(),
        "anchor",
        "'batch' for the newest date of the rows transformed, or a fixed yyyy-MM-dd date",
        typeConverter=TypeConverters.toString,
    )

    @keyword_only
    def __init__(
        self,
        input_col: str = "last_review",
        output_col: str = "days_since_latest",
        fill: str = "2010-01-01",
        lenient: bool = False,
        anchor: str = "batch",
    ):
        super().__init__()
        self._set(input_col=input_col, output_col=output_col, fill=fill, lenient=lenient, anchor=anchor)

    def _transform(self, df: DataFrame) -> DataFrame:
        src = F.col(self.getOrDefault(self.input_col))
        lenient = self.getOrDefault(self.lenient)
        if lenient:
            src = F.when(F.trim(src) != "", src)
        date = parse_date(F.coalesce(src, F.lit(self.getOrDefault(self.fill))), allow_slashes=lenient)
        dated = df.withColumn("__review_date", date)
        fixed = self.getOrDefault(self.anchor)
        anchor = dated.select(F.max("__review_date")).scalar() if fixed == "batch" else F.to_date(F.lit(fixed))
        return dated.withColumn(
            self.getOrDefault(self.output_col), F.datediff(anchor, F.col("__review_date")).cast("double")
        ).drop("__review_date")


# ---------------------------------------------------------------- text


def vocabulary(df: DataFrame, column: str, k: int, stop_words=None) -> DataFrame:
    """The ``k`` terms with the highest total count (ties: smaller term), with document counts and rank.

    Each row emits (term, 1, 0) per token and (term, 0, 1) per distinct token;
    one group-by with map-side partial sums gives both counts, and only the
    top ``k`` rows leave the cluster.
    """
    t = raw_tokens(F.col(column))
    per_token = F.transform(t, lambda x: F.struct(x.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc")))
    per_doc = F.transform(F.array_distinct(t), lambda x: F.struct(x.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc")))
    exploded = df.select(F.inline(F.concat(per_token, per_doc)))
    # Stop words leave through a hash anti-join on the exploded terms: one lookup per token.
    kept = exploded.join(F.broadcast(stop_word_table(df.sparkSession, stop_words)), "term", "left_anti")
    counts = kept.groupBy("term").agg(
        F.sum("occ").cast("bigint").alias("total_count"), F.sum("doc").cast("bigint").alias("doc_count")
    )
    top = counts.orderBy(F.col("total_count").desc(), F.col("term").asc()).limit(k)
    return top.select(
        "term",
        "total_count",
        "doc_count",
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
    )


def _rank_window():
    from pyspark.sql import Window

    # Ranks the k selected terms only.
    return Window.orderBy(F.col("total_count").desc(), F.col("term").asc())


class TfidfVectorizer(Estimator, _JsonParams, _Stage):
    """TF-IDF of a text column over a learned top-``k`` vocabulary, L2-normalised per row.

    idf(t) = ln((1 + n) / (1 + df(t))) + 1 with n the training rows (empty
    texts included); slots are in ascending term order; an all-zero row stays zero.
    """

    input_col = Param(Params._dummy(), "input_col", "text column", typeConverter=TypeConverters.toString)
    output_col = Param(Params._dummy(), "output_col", "tf-idf column", typeConverter=TypeConverters.toString)
    max_features = Param(Params._dummy(), "max_features", "vocabulary size", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, input_col: str = "name", output_col: str = "tfidf", max_features: int = 5):
        super().__init__()
        self._set(input_col=input_col, output_col=output_col, max_features=max_features)

    def _fit(self, df: DataFrame) -> "TfidfModel":
        col = self.getOrDefault(self.input_col)
        k = self.getOrDefault(self.max_features)
        vocab = vocabulary(df, col, k).collect()  # k rows
        n = df.count()
        terms = sorted(r["term"] for r in vocab)
        dfs = {r["term"]: r["doc_count"] for r in vocab}
        idf = [math.log((1 + n) / (1 + dfs[t])) + 1 for t in terms]
        model = TfidfModel()
        model._set(input_col=col, output_col=self.getOrDefault(self.output_col))
        model._set_state({"terms": terms, "idf": idf})
        return model


class TfidfModel(Model, _JsonParams, _Stage):
    input_col = TfidfVectorizer.input_col
    output_col = TfidfVectorizer.output_col

    def terms(self) -> list[str]:
        return (self._get_state() or {}).get("terms", [])

    def _transform(self, df: DataFrame) -> DataFrame:
        state = self._get_state() or {"terms": [], "idf": []}
        out = self.getOrDefault(self.output_col)
        # Vocabulary terms are never stop words, so counting them needs no stop-word removal.
        toks = raw_tokens(F.col(self.getOrDefault(self.input_col)))
        weights = [(term_count(F.col("__tokens"), t) * F.lit(w)).cast("double") for t, w in zip(state["terms"], state["idf"])]
        if not weights:
            return df.withColumn(out, F.array().cast("array<double>"))
        with_raw = df.withColumn("__tokens", toks).withColumn("__raw", F.array(*weights))
        norm = F.sqrt(F.aggregate(F.col("__raw"), F.lit(0.0), lambda acc, x: acc + x * x))
        with_norm = with_raw.withColumn("__norm", norm)
        scaled = F.when(F.col("__norm") > 0, F.transform(F.col("__raw"), lambda x: x / F.col("__norm"))).otherwise(
            F.col("__raw")
        )
        return with_norm.withColumn(out, scaled).drop("__tokens", "__raw", "__norm")


# ---------------------------------------------------------------- assembly


class FeatureAssembler(Estimator, _JsonParams, _Stage):
    """Concatenates scalar and array columns into one feature array and vector.

    ``parts`` lists ``{"column", "kind" ('scalar' or 'array'), "source"}`` in
    slot order. Fitting only measures the width of each array part, which gives
    the map from every slot to its source column.
    """

    @keyword_only
    def __init__(self, parts: list | None = None):
        super().__init__()
        if parts is not None:
            self._set_state(parts)

    def _fit(self, df: DataFrame) -> "FeatureAssemblerModel":
        parts = [dict(p) for p in (self._get_state() or [])]
        arrays = [p for p in parts if p["kind"] == "array"]
        widths = df.agg(*[F.max(F.size(p["column"])).alias(p["column"]) for p in arrays]).first() if arrays else {}
        for p in parts:
            p["width"] = 1 if p["kind"] == "scalar" else int(widths[p["column"]] or 0)
        model = FeatureAssemblerModel()
        model._set_state(parts)
        return model


class FeatureAssemblerModel(Model, _JsonParams, _Stage):
    """Adds ``features_array`` (null when any part is null, e.g. a category that cannot be
    encoded), ``features`` (a zero vector in that case, so scoring can continue) and
    ``features_ok`` (false in that case, so the prediction can be withheld)."""

    def parts(self) -> list:
        return self._get_state() or []

    def slot_map(self) -> list[tuple[int, str]]:
        slots: list[tuple[int, str]] = []
        for p in self.parts():
            slots += [(len(slots) + i, p["source"]) for i in range(p["width"])]
        return slots

    def _transform(self, df: DataFrame) -> DataFrame:
        pieces = []
        for part in self.parts():
            c = F.col(part["column"])
            # A missing scalar makes the whole vector missing, like a category that cannot be encoded.
            pieces.append(c if part["kind"] == "array" else F.when(c.isNotNull(), F.array(c.cast("double"))))
        width = sum(p["width"] for p in self.parts())
        zeros = F.array_repeat(F.lit(0.0), width)
        return (
            df.withColumn("features_array", F.concat(*pieces))
            .withColumn("features_ok", F.col("features_array").isNotNull())
            .withColumn("features", array_to_vector(F.coalesce(F.col("features_array"), zeros)))
        )


class WithholdInvalid(Transformer, _Stage):
    """Nulls the prediction of rows whose features could not be encoded."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", F.when(F.col("features_ok"), F.col("prediction")))
