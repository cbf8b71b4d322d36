"""Divergences and regression metrics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def kl_term(p: Column, q: Column) -> Column:
    """One term p·log2(p/q) of a KL divergence in bits: 0 when p is 0, +inf when only q is 0."""
    return (
        F.when(p.isNull() | (p == 0), F.lit(0.0))
        .when(q.isNull() | (q == 0), F.lit(INF))
        .otherwise(p * F.log2(p / q))
    )


def r2(label: Column, prediction: Column) -> Column:
    """1 − SS_res/SS_tot as an aggregate; 0.0 when the label is constant."""
    err = label - prediction
    ss_res = F.sum(err * err)
    ss_tot = F.var_pop(label) * F.count(label)
    return F.when(ss_tot == 0, F.lit(0.0)).otherwise(1 - ss_res / ss_tot)


def mae(label: Column, prediction: Column) -> Column:
    return F.avg(F.abs(label - prediction))


def rmse(label: Column, prediction: Column) -> Column:
    err = label - prediction
    return F.sqrt(F.avg(err * err))
