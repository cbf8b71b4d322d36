"""Inputs larger than usual: long quoted fields and row counts beyond a table of test size."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgeflow.operators import splitting
from lodgeflow.sources import records


def test_quotas_of_ten_billion_rows(spark):
    counts = spark.createDataFrame([("a", 5_000_000_000), ("b", 5_000_000_000)], f"{splitting.STRATUM} string, n_g bigint")
    quotas = splitting.quotas(counts, 0.2, 10_000_000_000).collect()
    assert sorted(r.quota for r in quotas) == [1_000_000_000, 1_000_000_000]


def test_long_quoted_field(spark):
    record = '1,"' + 'q""' * 50_000 + '",3'
    found = spark.createDataFrame([(record,)], "r string").select(records.fields(F.col("r")).alias("f")).first().f
    assert [len(x) for x in found] == [1, 150_002, 1]
