"""Parsing raw CSV records of delivered files into typed listing rows.

Each input row holds one CSV record (record 1 of a file is its header). The
record is split into fields by one regular expression evaluated in the JVM:
every field is preceded by a comma (one is prepended to the record), and a
field is either a double-quoted run (doubled quotes inside, commas and line
breaks allowed) that ends at a separator, or any run without a comma. Fields
are unquoted, missing-value tokens become null, and numeric columns are
converted with ``try_cast``; a record with the wrong field count or an
unconvertible number is set aside with its reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import LISTING_COLUMNS, LISTING_TYPES
from .csv import MISSING_TOKENS

# One field: a quoted run ending at a separator or the end, else anything up to the next comma. The runs are
# possessive, so that a long quoted title needs no stack.
FIELD_PATTERN = r'(?s),("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
QUOTED_PATTERN = r'(?s)^"[^"]*+(?:""[^"]*+)*+"$'
HEADER = ",".join(LISTING_COLUMNS)
NUMERIC_COLUMNS = tuple(c for c in LISTING_COLUMNS if LISTING_TYPES[c] in ("bigint", "double"))


def fields(record: Column) -> Column:
    """The raw fields of a record, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """The text of a field: outer quotes removed and doubled quotes collapsed when it was quoted."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(field.rlike(QUOTED_PATTERN), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def value(field: Column, missing=MISSING_TOKENS) -> Column:
    text = unquote(field)
    return F.when(text.isin(*missing), F.lit(None).cast("string")).otherwise(text)


def parse(records: DataFrame, missing=MISSING_TOKENS, check_header: bool = True) -> DataFrame:
    """Split and type the data records (record_no > 1); adds ``reason`` and ``bad_column`` (null when loadable).

    Files whose first record is not the expected header are rejected as a
    whole: their data records get the reason 'bad_header'. Without
    ``check_header`` records are read by the fixed layout alone, which is what
    a stream needs when a header may arrive after its data.
    """
    data = records.filter(F.col("record_no") > 1)
    if check_header:
        # Few files have a bad header, so only those are joined to their records.
        header = (F.col("record_no") == 1) & (F.col("record") == F.lit(HEADER))
        valid = F.max(F.coalesce(header, F.lit(False)))
        bad_files = records.groupBy("file_name").agg(valid.alias("header_ok")).filter("NOT header_ok")
        data = data.join(bad_files, "file_name", "left").withColumn(
            "header_ok", F.col("file_name").isNotNull() & F.coalesce("header_ok", F.lit(True))
        )
    else:
        data = data.withColumn("header_ok", F.lit(True))
    # One lambda unquotes every field, so the per-field logic is generated once, not sixteen times.
    # The split is produced by a generator, so filters on the outcome are not pushed below it and the
    # regular expression runs once per record instead of once per use of its result.
    unquoted = F.transform(fields(F.col("record")), lambda f: value(f, missing))
    split = data.select("*", F.inline(F.array(F.struct(unquoted.alias("__f")))))
    typed = {c: F.get(F.col("__f"), i).try_cast(LISTING_TYPES[c]) for i, c in enumerate(LISTING_COLUMNS)}
    with_text = split
    bad = F.lit(None).cast("string")
    for c in reversed(NUMERIC_COLUMNS):
        i = LISTING_COLUMNS.index(c)
        bad = F.when(F.get(F.col("__f"), i).isNotNull() & typed[c].isNull(), F.lit(c)).otherwise(bad)
    count_ok = F.size("__f") == len(LISTING_COLUMNS)
    reason = (
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("bad_header"))
        .when(~count_ok, F.lit("field_count"))
        .when(bad.isNotNull(), F.lit("bad_value"))
    )
    bad_column = F.when(count_ok & F.coalesce(F.col("header_ok"), F.lit(False)), bad)
    return with_text.select(
        "file_name",
        "record_no",
        "delivery_id",
        "record",
        reason.alias("reason"),
        bad_column.alias("bad_column"),
        *[F.when(count_ok, typed[c]).alias(c) for c in LISTING_COLUMNS],
    )


def loaded(parsed: DataFrame) -> DataFrame:
    """The loadable rows: file, record number, delivery and the 16 typed columns."""
    return parsed.filter(F.col("reason").isNull()).select("file_name", "record_no", "delivery_id", *LISTING_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """The records that cannot be loaded, with the reason and the first offending column."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "record_no", "delivery_id", "reason", "bad_column", "record"
    )
