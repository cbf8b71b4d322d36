"""Whitening of embeddings from an exact covariance.

Entries become whole numbers, ``floor(scale * entry) + offset``, so that sums over any number of vectors and in any order are
exact. The covariance of two dimensions follows from variances alone, by the polarisation identity

    cov(i, j) = (var(i + j) - var(i) - var(j)) / 2

so one pass adds up the squared centred values of every dimension and of every sum of two dimensions. Values are centred on the whole
number nearest to their mean before they are squared, and the fraction left over is taken out exactly at the end. What reaches the
driver is one number per pair of dimensions, however many vectors there are; there the matrix is assembled and decomposed.

Vectors that are null, empty, or hold null or non-finite entries are dropped; all others must have one length. Repeated rows count as
often as they occur, and each gets its result. Directions without variance can't be whitened and are left out, so without two
different vectors there are no components. An entry that fits no 64-bit number once scaled fails the job. Only the id and the vector are read; other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000
ROWS_AT_ONCE = 2048
# Components whose variance is smaller than this share of the largest are rounding noise.
LEAST_VARIANCE = 1e-10
# Whole numbers below this can be squared and summed over ROWS_AT_ONCE rows in 64 bits.
SMALL = 1 << 24


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening; components are the columns of ``directions``, by falling variance."""

    n: int
    centre: np.ndarray  # the whole number nearest to each dimension's mean
    rest: np.ndarray  # what n times the mean has beyond n times the centre
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, away: np.ndarray) -> np.ndarray:
        """Whitened vectors from the distances ``away`` of quantised vectors to ``centre``."""
        return (away - self.rest / self.n) @ (self.directions / np.sqrt(self.variances))


def quantised(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """(vec_id, x) of every usable vector, entries as whole numbers."""
    entries = F.col(f"`{vector}`")
    usable = (F.size(entries) > 0) & F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(entries, lambda c: F.floor(c.cast("double") * scale) + offset)
    return vectors.filter(entries.isNotNull() & usable).select(F.col(f"`{vec_id}`").alias("vec_id"), x.alias("x"))


def _matrices(batch: pa.RecordBatch, column: str = "x") -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of a batch as matrices of bounded height, each with its first row's number."""
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(at, ROWS_AT_ONCE)[column]
        lengths = np.unique(np.diff(part.offsets.to_numpy()))
        if len(lengths) != 1:
            raise ValueError(f"vectors of different lengths: {lengths.tolist()}")
        yield at, part.flatten().to_numpy().reshape(-1, lengths[0])


def _exact(values: np.ndarray, limit: int = SMALL) -> np.ndarray:
    """Large whole numbers as Python's, which don't overflow."""
    return values if np.abs(values).max(initial=0) < limit else values.astype(object)


def _decimals(values) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], pa.decimal128(38))


def _totals(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all vectors of what ``measure`` returns for a matrix of them; empty without vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _matrices(batch):
                part = measure(x).astype(object)
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + part
        for width, total in totals.items():
            cells = [pa.array([width] * len(total), pa.int32()), pa.array(range(len(total)), pa.int64()), _decimals(total)]
            yield pa.RecordBatch.from_arrays(cells, ["width", "cell", "value"])

    summed = rows.select("x").mapInArrow(add, "width int, cell bigint, value decimal(38,0)").groupBy("width", "cell").agg(F.sum("value").alias("value"))
    found = sorted(summed.collect())
    if found and found[0]["width"] != found[-1]["width"]:
        raise ValueError("vectors of different lengths")
    return [int(r["value"]) for r in found]


def _squares(away: np.ndarray) -> np.ndarray:
    """Sums of squares of every column, then of every sum of two columns."""
    columns = np.ascontiguousarray(_exact(away).T)
    sums = [(columns * columns).sum(axis=1)]
    for i in range(len(columns) - 1):
        pairs = columns[i + 1 :] + columns[i]
        pairs *= pairs
        sums.append(pairs.sum(axis=1))
    return np.concatenate(sums)


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the quantised vectors ``rows``; None without vectors."""
    counted = _totals(rows, lambda x: np.append(_exact(x, 1 << 50).sum(axis=0), len(x)))
    if not counted:
        return None
    *sums, n = counted
    d = len(sums)
    nearest = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * m for s, m in zip(sums, nearest)]
    centre = np.array(nearest, np.int64)
    squares = _totals(rows, lambda x: _squares(x - centre))
    # n * n times the variance of each dimension and of each sum of two.
    single = [n * q - r * r for q, r in zip(squares, rest)]
    covariance = np.diag([v / (n * n) for v in single])
    at = d
    for i in range(d):
        for j in range(i + 1, d):
            both = n * squares[at] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / (2 * n * n)
            at += 1
    values, directions = np.linalg.eigh(covariance)
    kept = [k for k in range(d - 1, -1, -1) if values[k] > LEAST_VARIANCE * values[-1]][:components]
    return Whitening(n, centre, np.array(rest, float), directions[:, kept], values[kept], float(np.trace(covariance)))


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    k = len(fitted.variances)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((k, k))
        for batch in batches:
            for _, x in _matrices(batch):
                white = fitted.project(x - fitted.centre)
                products += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(k * k), pa.int64()), pa.array(products.ravel())], ["cell", "value"])

    summed = rows.select("x").mapInArrow(add, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    covariance = np.array([r["value"] for r in sorted(summed.collect())]).reshape(k, k) / fitted.n
    return float(np.abs(covariance - np.eye(k)).max(initial=0))


def whiten(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of every quantised vector.

    ``deviation`` is the squared distance to the mean times n * n, exact; ``whitened`` has one number for each component.
    """
    n, rest = fitted.n, fitted.rest.astype(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _matrices(batch):
                away = x - fitted.centre
                white = fitted.project(away)
                far = int(np.abs(away).max()) * n + n
                scaled = (away if far * far * x.shape[1] < 1 << 63 else away.astype(object)) * n - rest
                offsets = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["vec_id"].slice(at, len(x)),
                        _decimals((scaled * scaled).sum(axis=1)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
                    ],
                    ["vec_id", "deviation", "whitened"],
                )

    id_type = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>")


def component_rows(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, with the fit's quality; ``deviation`` is null beyond 64 bits."""
    rows = quantised(vectors)
    fitted = fit_whitening(rows, components)
    if fitted is None or not len(fitted.variances):
        id_type = rows.schema["vec_id"].dataType.simpleString()
        columns = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], f"vec_id {id_type}, {columns}")
    explained = F.lit([float(v) for v in fitted.variances / fitted.total_variance])
    error = identity_error(rows, fitted)
    return whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every embedding."""
    return component_rows(read_table(spark, folder, "embeddings"))
