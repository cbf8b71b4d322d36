"""Rates at which to repeat or drop documents so that a corpus reaches target weights per domain.

Domains come from labels that cover some documents. A classifier fitted on labelled documents gives every document a posterior
over the domains, so a document may belong to several in part. With n_d tokens and posterior p_d, rates r_d >= 0 are
fitted by least squares so that each domain's expected tokens, the sum of r_d n_d p_d, match its target.

The fit is projected gradient descent from r = 1. A step takes each rate down its gradient and clips it at zero; distances between
rates count by tokens and domain totals are scaled by their spread, which makes the step size 1 right for any corpus. A step's
gradient is one number per domain, from one aggregate over the documents, so the driver sees a few numbers per step and each document's
rate is an expression of the steps so far.

Everything runs as DataFrame and pyspark.ml operations.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import stored, words

# Shares of the corpus's tokens that each domain shall have.
DOMAINS = ("prose", "clutter", "toxic")
WEIGHTS = (0.98, 0.02, 0.0)
# The classifier is fitted on at most this many labelled documents, chosen by a hash of their ids.
MAX_LABELLED = 20_000
# Terms in fewer labelled documents say nothing about a domain.
MIN_LABELLED_USES = 5
MAX_TERMS = 1 << 15
STEPS = 12
TOLERANCE = 1e-3


def domain_of(quality: Column, toxic: Column) -> Column:
    """The number of the domain that a labelled document belongs to; null where a label is missing."""
    return F.when(toxic == 1, 2).when((toxic == 0) & (quality == 0), 1).when((toxic == 0) & (quality == 1), 0)


def _features(documents: DataFrame, text: str) -> DataFrame:
    """``documents`` with ``tokens`` (number of words) and ``terms`` (which words and marks occur)."""
    content = F.lower(F.coalesce(F.col(text), F.lit("")))

    def terms(tokens: Column) -> Column:
        """Distinct words and symbols, and how varied the words are in tenths."""
        different = F.array_distinct(F.transform(tokens, lambda w: F.rtrim(w, F.lit(".,"))))
        symbols = F.array_distinct(F.regexp_extract_all(content, F.lit("([^\\p{L}\\p{N}\\s.,])"), 1))
        variety = F.floor(10 * F.size(F.array_distinct(tokens)) / F.greatest(F.size(tokens), F.lit(1)))
        return F.concat(different, symbols, F.array(F.concat(F.lit(" variety "), variety.cast("string"))))

    marked = documents.select("*", F.explode(F.array(words(content))).alias("words"))
    return marked.select(*documents.columns, F.size("words").cast("long").alias("tokens"), terms(F.col("words")).alias("terms"))


def fit_domains(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", limit: int = MAX_LABELLED) -> PipelineModel:
    """A classifier of domains from at most ``limit`` labelled documents."""
    known = labels.select(doc_id, domain_of(F.col("quality"), F.col("toxic")).alias("label")).filter("label IS NOT NULL").dropDuplicates([doc_id])
    chosen = known.orderBy(F.xxhash64(doc_id), doc_id).limit(limit)
    rows = _features(documents.select(doc_id, text).join(chosen, doc_id), text).select("label", "terms")
    rows = stored(documents.sparkSession, rows, "labelled_terms")
    seen = CountVectorizer(inputCol="terms", outputCol="features", binary=True, vocabSize=MAX_TERMS, minDF=MIN_LABELLED_USES)
    # The penalty on absolute weights keeps the few telling terms and drops the rest.
    classifier = LogisticRegression(regParam=0.0007, elasticNetParam=0.9, maxIter=20, family="multinomial", standardization=False)
    return Pipeline(stages=[seen, classifier]).fit(rows)


def _rate(posterior: Column, steps: list[np.ndarray]) -> Column:
    """A document's rate after the given steps, each a gradient per domain."""
    moves = F.lit([[float(x) for x in g] for g in steps]).cast("array<array<double>>")

    def move(rate: Column, gradient: Column) -> Column:
        slope = F.aggregate(F.zip_with(posterior, gradient, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), rate - slope)

    return F.aggregate(moves, F.lit(1.0), move)


def fit_rates(spread: DataFrame, weights: tuple[float, ...], total: float | None = None) -> Column:
    """The rate as an expression of the column ``posterior`` of ``spread`` (columns tokens and posterior).

    ``total``: the expected tokens wanted in all; by default the domain of the largest weight keeps its size and
    no other domain is repeated to fill its share.
    """
    k = len(weights)
    p = [F.col("posterior")[i] for i in range(k)]
    n = F.col("tokens").cast("double")
    sums = spread.agg(*(F.sum(n * p[i]) for i in range(k)), *(F.sum(n * p[i] * p[j]) for i in range(k) for j in range(k))).first()
    now = np.array([x or 0.0 for x in sums[:k]])
    if not now.sum():
        return F.lit(1.0)
    metric = np.linalg.pinv(np.array([x or 0.0 for x in sums[k:]]).reshape(k, k))
    share = np.array(weights) / sum(weights)
    target = share * total if total else np.minimum(share * now[share.argmax()] / share.max(), now)
    steps: list[np.ndarray] = []
    error = now - target
    while len(steps) < STEPS and np.abs(error).max() > TOLERANCE * target.sum():
        steps.append(metric @ error)
        rate = _rate(F.col("posterior"), steps)
        rated = spread.select("tokens", "posterior", rate.alias("rate"))
        reached = rated.agg(*(F.sum(n * F.col("rate") * p[i]) for i in range(k))).first()
        following = np.array(reached) - target
        if len(steps) > 1 and np.abs(following - error).max() <= 0.1 * TOLERANCE * target.sum():
            break  # zero rates keep the rest of the error
        error = following
    return _rate(F.col("posterior"), steps)


def document_rates(documents: DataFrame, labels: DataFrame, weights: tuple[float, ...] = WEIGHTS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, tokens, posterior, rate) of every document.

    A null or empty text has no tokens and the rate that its posterior gives. Rows that repeat an id are rated each on its own.
    Without a label of every domain or without tokens, all rates are 1.
    """
    spark = documents.sparkSession
    covered = documents.select(doc_id).join(labels, doc_id, "left_semi")
    present = labels.join(covered, doc_id, "left_semi").select(domain_of(F.col("quality"), F.col("toxic")).alias("d")).filter("d IS NOT NULL").distinct().count()
    plain = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    if present < len(weights):
        even = F.array(*(F.lit(1.0 / len(weights)) for _ in weights))
        return plain.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("tokens"), even.alias("posterior"), F.lit(1.0).alias("rate"))
    model = fit_domains(documents, labels, doc_id, text)
    scored = model.transform(_features(plain, "text"))
    spread = stored(spark, scored.select("doc_id", "tokens", vector_to_array("probability").alias("posterior")), "domain_posteriors")
    return spread.withColumn("rate", fit_rates(spread, weights))


def copies(doc_id: Column, rate: Column, posterior: Column, weights: tuple[float, ...] = WEIGHTS) -> Column:
    """How often a document is written.

    A rate's whole part gives sure copies and its fraction the chance of one more, decided by a hash of the id. Documents that belong
    mainly to the domain of the largest weight, which keeps its size, stay at a rate of a half or more, so that none is lost to chance.
    """
    chance = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mix")), 11) / F.lit(float(1 << 53))
    wanted = (rate >= 0.5) & (posterior[int(np.argmax(weights))] > 0.5)
    return F.greatest(F.floor(rate + chance), F.when(wanted, 1).otherwise(0)).cast("int")


def mix(documents: DataFrame, labels: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``documents`` repeated or dropped by their rates. Documents without an id stay once."""
    rates = stored(documents.sparkSession, document_rates(documents, labels, weights), "document_rates")
    times = copies(F.col("doc_id"), F.col("rate"), F.col("posterior"), weights)
    changed = rates.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(times).alias("copies")).filter("copies <> 1")
    joined = documents.join(changed, "doc_id", "left")
    repeated = joined.select("*", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)))))
    return repeated.select(*documents.columns)


def domain_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's domain posteriors and its rate in the training mix."""
    rated = document_rates(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return rated.select("doc_id", "tokens", *(F.col("posterior")[i].alias(f"p_{d}") for i, d in enumerate(DOMAINS)), "rate")
