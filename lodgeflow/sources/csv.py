"""CSV and Parquet at the edges of the pipeline.

Deliveries and exported tables are CSV: a header row, comma separators,
double-quote quoting with doubled quotes, text kept exactly. Fields are read as
text first, missing-value tokens are nulled, and only then are columns cast,
so a stray token never silently changes a column's type.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..settings import LISTING_COLUMNS, LISTING_TYPES

# Field values that mean "missing" in a delivered file.
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "null", "NaN")


def _csv_options(multi_line: bool = True) -> dict:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "multiLine": "true" if multi_line else "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def null_tokens(column, tokens: Sequence[str]):
    """The text, or null when it is one of ``tokens``."""
    return F.when(column.isin(*tokens), F.lit(None).cast("string")).otherwise(column)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str] = LISTING_COLUMNS,
    types: dict[str, str] | None = None,
    missing: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = True,
    path_glob: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read delimited files with a header into typed columns, which are found by their names in the header.

    A missing column, or files whose headers differ, are an error.

    ``multi_line`` keeps quoted line breaks inside one record; such files
    cannot be split, so turn it off for large files known to hold none.
    """
    types = types or LISTING_TYPES
    reader = spark.read.options(**_csv_options(multi_line))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    names = reader.csv(path).columns
    absent = [c for c in columns if c not in names]
    if absent:
        raise ValueError(f"no column {', '.join(absent)} in the header of {path}")
    # Spark then compares every file's header with these names and refuses a file that differs.
    raw = reader.option("enforceSchema", "false").schema(", ".join(f"`{c}` string" for c in names)).csv(path)
    return raw.select(
        *[null_tokens(F.col(f"`{c}`"), missing).cast(types.get(c, "string")).alias(c) for c in columns]
    )


def read_folder(spark: SparkSession, folder: str, glob: str = "*.csv", recursive: bool = False, **kw) -> DataFrame:
    """Read every data file of a delivery folder whose name matches ``glob``; fails when there is none.

    Files may order their columns differently: those with the same header are read together.
    """
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        raise FileNotFoundError(folder)
    files = fs.listFiles(root, recursive)
    pattern = jvm.org.apache.hadoop.fs.GlobPattern(glob)
    by_header: dict[str, list[str]] = {}
    while files.hasNext():
        path = files.next().getPath()
        if pattern.matches(path.getName()):
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
            by_header.setdefault(reader.readLine() or "", []).append(path.toString())
            reader.close()
    if not by_header:
        raise FileNotFoundError(f"no file matching {glob} in {folder}")
    parts = [read_csv(spark, paths, **kw) for paths in by_header.values()]
    return reduce(DataFrame.unionByName, parts)


def write_csv(df: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Write with a header, replacing earlier output; nulls become empty fields.

    With ``folder_per``, the rows of each value of that column go to a folder ``column=value`` below ``path``, without the column.
    """
    (
        df.write.mode("overwrite")
        .partitionBy(*[folder_per] if folder_per else [])
        .options(**_csv_options())
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
