"""What several corpus operators share: intermediate tables and expressions evaluated once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir

SPACE = " \t\n\x0b\f\r"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and values such as row
    numbers stay fixed.
    """
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; null has none."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" "))
    # Other white space is rare, and translating every character costs as much as the split itself.
    plain = bind(plain, lambda t: F.when(t.rlike("[\t\x0b-\r]"), F.translate(t, "\t\x0b\f\r", "    ")).otherwise(t))
    return F.array_remove(F.split(plain, " "), "")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The id with a hash of the text, which tells documents apart that share an id."""
    return F.struct(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(f"`{text}`").alias("hash"))


def among(documents: DataFrame, keys: DataFrame, how: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` whose ``row_key`` is (``left_semi``) or is not (``left_anti``) in the column ``key`` of ``keys``."""
    listed = keys.select(F.col("key.id").alias("key_id"), F.col("key.hash").alias("key_hash"))
    same = documents[doc_id].eqNullSafe(listed["key_id"]) & (F.xxhash64(documents[text]) == listed["key_hash"])
    return documents.join(listed, same, how)
