"""Title tokens as JVM-side column expressions (no Python in the row path)."""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    text = resources.files(__package__).joinpath("english_stop_words.txt").read_text(encoding="utf-8")
    return tuple(w for line in text.splitlines() if not line.startswith("#") for w in line.split())


def tokens(text: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Lower-cased tokens of ``text`` in order, repeats kept, stop words removed; [] for null."""
    stop = english_stop_words() if stop_words is None else tuple(stop_words)
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    if not stop:
        return found
    stop_array = F.array(*[F.lit(w) for w in stop])
    return F.filter(found, lambda t: ~F.array_contains(stop_array, t))


def raw_tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` before stop-word removal; [] for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def stop_word_table(spark, stop_words: tuple[str, ...] | None = None):
    """The stop words as a one-column DataFrame, for a broadcast anti-join after an explode."""
    stop = english_stop_words() if stop_words is None else tuple(stop_words)
    return spark.createDataFrame([(w,) for w in stop], "term string")


def term_count(token_array: Column, term: str) -> Column:
    """Occurrences of one term in a token array."""
    return F.size(F.filter(token_array, lambda t: t == F.lit(term)))
