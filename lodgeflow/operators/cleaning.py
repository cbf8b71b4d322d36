"""Row filters and column pruning used to clean a delivery.

All operators are narrow ``DataFrame -> DataFrame`` transforms: they fuse into
the scan's whole-stage-codegen span and their predicates reach the Parquet
reader as pushed filters. A null never satisfies a rule, as in SQL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import DEFAULTS, Box, Settings


def in_range(column: str, lo, hi) -> Column:
    """Inclusive range test that is false, not null, for a missing value."""
    return F.coalesce(F.col(column).between(F.lit(lo), F.lit(hi)), F.lit(False))


def in_box(box: Box, lon: str = "longitude", lat: str = "latitude") -> Column:
    return in_range(lon, box.min_lon, box.max_lon) & in_range(lat, box.min_lat, box.max_lat)


def filter_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Keep rows whose value lies in [lo, hi]; missing values are dropped."""
    return df.filter(F.col(column).between(F.lit(lo), F.lit(hi)))


def filter_bbox(df: DataFrame, box: Box, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Keep points inside an inclusive rectangle; fails when a coordinate column is absent."""
    missing = [c for c in (lon, lat) if c not in df.columns]
    if missing:
        raise ValueError(f"missing coordinate columns: {missing}")
    return df.filter(
        F.col(lon).between(F.lit(box.min_lon), F.lit(box.max_lon))
        & F.col(lat).between(F.lit(box.min_lat), F.lit(box.max_lat))
    )


def filter_below(df: DataFrame, column: str, limit) -> DataFrame:
    """Strict upper bound with no lower bound."""
    return df.filter(F.col(column) < F.lit(limit))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop every row missing any value; a float NaN counts as missing, '' does not."""
    checks = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            checks.append(c.isNotNull() & ~F.isnan(c))
        else:
            checks.append(c.isNotNull())
    if not checks:
        return df
    cond = checks[0]
    for more in checks[1:]:
        cond = cond & more
    return df.filter(cond)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns; absent ones are ignored."""
    return df.drop(*columns)


def parse_dates(df: DataFrame, columns: Iterable[str], lenient: bool = False) -> DataFrame:
    """Turn yyyy-MM-dd text columns into dates; a missing value stays missing.

    Malformed text fails the job, unless ``lenient``, which gives null instead.
    """
    from ..functions.dates import parse_date, strict_date

    out = df
    for c in columns:
        out = out.withColumn(c, strict_date(F.col(c)) if lenient else parse_date(F.col(c)))
    return out


def select_label(df: DataFrame, label: str = "price") -> DataFrame:
    """Move the label to the last position, keeping the other columns in order."""
    return df.select(*[c for c in df.columns if c != label], label)


def basic_clean(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The main cleaner: the price rule, then the location box. Other values stay as delivered."""
    priced = filter_range(df, "price", settings.min_price, settings.max_price)
    return filter_bbox(priced, settings.clean_box)


def strict_clean(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop incomplete rows, then the personal and free-text columns, then prices at or above the cap.

    The order matters: a null in a column about to be dropped still removes its row.
    """
    complete = drop_incomplete(df)
    pruned = drop_columns(complete, settings.strict_drop)
    return filter_below(pruned, "price", settings.strict_price_limit)


def cleaning_flags(settings: Settings = DEFAULTS) -> tuple[Column, Column]:
    """The two cleaning rules as boolean columns (price rule, both rules)."""
    price_ok = in_range("price", settings.min_price, settings.max_price)
    return price_ok, price_ok & in_box(settings.clean_box)
