"""Line-first cleaning: judge every line, drop the bad ones, then reject documents that lost too much.

A line is dropped when it looks like

- navigation: at least three separators (``|``, ``»``, ``›``, ``•``, ``·``) standing alone between its words,
  making up a quarter of them or more;
- symbol noise: more than a tenth of its visible characters are ``# * $ % & | < >``;
- unpunctuated text: twelve words or more without a single punctuation mark;
- boilerplate: a phrase of web furniture such as a cookie notice.

A document is kept if it passes the base figures (20 words or more, and at most 30% of its words in
eight-word windows that occur twice or more in it) and no more than half of its visible characters
stood in dropped lines. Everything is a column expression over one row, so nothing is shuffled.

A null text counts as empty, and an empty text is rejected. Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import SPACE, bind, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST_SHARE = 0.5

SYMBOLS = r"[#*$%&|<>]"
SEPARATORS = r"(?:^|\s)[|»›•·](?=\s|$)"
# Phrases that belong to a web page's furniture rather than its text, in lower case.
BOILERPLATE = (
    "accept cookies",
    "accept all cookies",
    "uses cookies",
    "use cookies",
    "cookie policy",
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "our newsletter",
    "skip to content",
    "skip to main content",
    "lorem ipsum",
)


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of eight words that occurs twice or more in the list."""
    window = WINDOW

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(s: Column) -> Column:
            def repeated(x: Column, k: Column) -> Column:
                before = F.get(s, k - 1)["h"]
                after = F.get(s, k + 1)["h"]
                return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

            return F.sort_array(F.transform(F.filter(s, repeated), lambda x: x["i"]))

        def union_length(starts: Column) -> Column:
            lengths = F.transform(
                starts, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - p, F.lit(window)))
            )
            return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)

        return bind(bind(ordered, twins), union_length)

    def joined(hashes: Column, gap: int) -> Column:
        """Hashes of twice the length, from those of ``gap`` words each."""
        return bind(
            hashes,
            lambda h: F.zip_with(F.slice(h, 1, F.size(h) - gap), F.slice(h, gap + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)),
        )

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    for gap in (1, 2, 4):
        hashes = joined(hashes, gap)
    hashes = F.when(F.size(tokens) > window, hashes).otherwise(F.array().cast("array<bigint>"))
    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)).cast("long")


def bad_line(line: Column) -> Column:
    """Whether a line fails one of the line rules; a line without words never does."""
    tokens = F.regexp_count(line, F.lit(r"\S+"))
    separated = F.lit(False)
    for sign in "|»›•·":
        separated = separated | F.contains(line, F.lit(sign))

    def furniture(lowered: Column) -> Column:
        found = F.lit(False)
        for phrase in BOILERPLATE:
            found = found | F.contains(lowered, F.lit(phrase))
        return found

    # The cheap test of each rule comes first, so that few lines are counted.
    return (
        (separated & bind(F.regexp_count(line, F.lit(SEPARATORS)), lambda n: (n >= 3) & (4 * n >= tokens)))
        | bind(
            F.regexp_count(line, F.lit(SYMBOLS)),
            lambda n: (n > 0) & (10 * n > F.length(F.regexp_replace(line, r"\s+", ""))),
        )
        | (~line.rlike(r"\p{P}") & (tokens >= 12))
        | bind(F.lower(line), furniture)
    )


def line_figures(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a struct column ``line_quality`` of all figures, the verdict and the cleaned text."""
    content = F.coalesce(F.col(text), F.lit(""))

    def judged(tokens: Column) -> Column:
        n_words = F.size(tokens).cast("long")
        chars = F.length(F.array_join(tokens, "")).cast("long")
        repeats = repeated_words(tokens)

        def verdict(base: Column) -> Column:
            def with_lines(lines: Column) -> Column:
                spoken = F.filter(lines, lambda x: x.rlike(f"[^{SPACE}]"))
                good = F.filter(lines, lambda x: ~bad_line(x))
                cleaned = F.array_join(good, "\n")

                def outcome(clean: Column) -> Column:
                    left = F.length(F.translate(clean, SPACE, ""))
                    return F.struct(
                        *(base[c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words", "base_failed")),
                        F.regexp_count(content, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                        (F.size(spoken) - F.size(F.array_distinct(spoken))).cast("long").alias("n_dup_lines"),
                        (~base["base_failed"] & (left >= (1 - MAX_LOST_SHARE) * base["word_chars"])).alias("kept"),
                        clean.alias("cleaned"),
                    )

                return bind(cleaned, outcome)

            return bind(F.split(content, "\n"), with_lines)

        figures = bind(
            repeats,
            lambda r: F.struct(
                n_words.alias("n_words"),
                chars.alias("word_chars"),
                r.alias("n_repeat_words"),
                ((n_words < MIN_WORDS) | (100 * r > MAX_REPEATED_PERCENT * n_words)).alias("base_failed"),
            ),
        )
        return bind(figures, verdict)

    # A generator evaluates the struct once per row; a plain column would be repeated for each field read from it.
    return documents.select("*", F.explode(F.array(bind(words(content), judged))).alias("line_quality"))


def clean_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """The kept documents in their own columns, with failed lines removed and ``n_chars`` brought up to date."""
    judged = line_figures(documents, text).filter("line_quality.kept")
    out = judged.withColumn(text, F.col("line_quality.cleaned"))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length(text).cast(documents.schema["n_chars"].dataType))
    return out.select(*(F.col(f"`{c}`") for c in documents.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document: which to keep for training, and why not."""
    q = F.col("line_quality")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_figures(documents).select("doc_id", *(q[c].alias(c) for c in names))
