"""Whitened embeddings against a direct computation with whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lodgeflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, label int"


def invented(n: int, d: int, seed: int = 3) -> list[list[float]]:
    pick = np.random.default_rng(seed)
    return (pick.normal(size=(n, d)) @ pick.normal(size=(d, d)) * 0.4).astype(np.float32).tolist()


def direct(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The covariance, n times the centred values over n, and deviations, by definition."""
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors], object)
    centred = len(x) * x - x.sum(axis=0)
    covariance = (centred.T @ centred) / len(x) ** 3
    return covariance.astype(float), (centred / len(x)).astype(float), (centred**2).sum(axis=1).tolist()


@pytest.mark.parametrize("d", [1, 5, 40])
def test_components_match_direct_computation(spark, d):
    good = invented(300, d)
    good += good[:20]  # repeated rows count
    bad = [None, [], [None] * d, [math.nan] * d, [math.inf] * d]
    rows = [(None if i == 7 else i, v, "a", None) for i, v in enumerate(good + bad)]
    out = whitening.component_rows(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    covariance, centred, deviations = direct(good)
    values = np.linalg.eigvalsh(covariance)[::-1]
    k = min(d, whitening.COMPONENTS)
    assert len(out) == len(good) * k
    assert {r.n for r in out} == {len(good)} and {r.component for r in out} == set(range(1, k + 1))
    white = np.zeros((len(good), k))
    for r in out:
        i = 7 if r.vec_id is None else r.vec_id
        white[i, r.component - 1] = r.whitened
        assert r.deviation == deviations[i]
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-8
    # Each component is the centred data projected on one unit eigenvector.
    directions = np.linalg.lstsq(centred, white * np.sqrt(values[:k]), rcond=None)[0]
    assert np.allclose((directions**2).sum(axis=0), 1)
    assert np.allclose(covariance @ directions, directions * values[:k], atol=1e-8 * values[0])


def test_large_entries_stay_exact(spark):
    vectors = [[float(1 << 30), 0.5], [-float(1 << 31), 0.25], [3.0, 7.0]]
    rows = whitening.quantised(spark.createDataFrame([(i, v, "a", 1) for i, v in enumerate(vectors)], SCHEMA))
    deviations = dict(whitening.whiten(rows, whitening.fit_whitening(rows)).select("vec_id", "deviation").collect())
    assert [int(deviations[i]) for i in range(3)] == direct(vectors)[2]


def test_without_variance_there_are_no_components(spark):
    for rows in ([], [(1, None, "a", 1)], [(1, [1.0, 2.0], "a", 1), (2, [1.0, 2.0], "a", 1)]):
        assert whitening.component_rows(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_directions_without_variance_are_left_out(spark):
    vectors = [[v[0], v[1], v[0], 5.0] for v in invented(50, 2)]
    out = whitening.component_rows(spark.createDataFrame([(i, v, "a", 1) for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert {r.component for r in out} == {1, 2}
    assert sum({r.component: r.explained for r in out}.values()) == pytest.approx(1)


def test_vectors_of_different_lengths_are_refused(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], "a", 1), (2, [1.0], "a", 1)], SCHEMA)
    with pytest.raises(Exception, match="different lengths"):
        whitening.component_rows(rows)
