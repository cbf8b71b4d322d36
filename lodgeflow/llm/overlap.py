"""Benchmark passages in documents, found by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words. A window occurs in a document only if all its
five-word shingles do, so any one of them is a necessary prefix, and the rarest one yields the fewest candidates:

1. Count in all documents how often each benchmark shingle occurs.
2. Order each window's shingles by rarity and keep the first as its probe.
3. Join the probes with the places where they occur in documents. The place of the probe in its window bounds where the window
   can begin and end in the document.
4. Verify the window's words.

A fixed-size bit filter of the benchmark's shingles keeps other places inside the scan, so what is joined follows the
number of overlaps and not the size of the corpus. The benchmark itself is never collected or broadcast whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import among, row_key, stored
from .wordhash import LETTERS, split_words, whole_windows, window_hashes

WINDOW_WORDS = 10
SHINGLE = 5
FILTER_BITS = 22
BATCH_TEXTS = 512


def _windows(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """Distinct windows: words, n, shingles (place, token) and the items that hold them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch[1], LETTERS, lower=True)
            tokens = {k: window_hashes(words, k).astype(np.int64) for k in range(1, SHINGLE + 1)}
            out: list[tuple] = []
            for item, lo, hi in zip(batch[0].to_pylist(), words.first.tolist(), words.first[1:].tolist()):
                n = min(WINDOW_WORDS, hi - lo)
                k = min(SHINGLE, n)
                for at in range(lo, hi - n + 1) if n else ():
                    out.append((item, words.text(at, at + n).lower().decode(), n, k, tokens[k][at : at + n - k + 1].tolist()))
            types = (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
            columns = [pa.array([row[i] for row in out], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "words", "n", "k", "tokens"])

    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("item"), text)
    rows = items.mapInArrow(cut, "item string, words string, n int, k int, tokens array<bigint>")
    return rows.groupBy("words").agg(
        F.first("n").alias("n"), F.first("k").alias("k"), F.first("tokens").alias("tokens"), F.collect_set("item").alias("items")
    )


def _token_filter(tokens: DataFrame) -> np.ndarray:
    """A bit for every value that a token's lowest bits take; at most ``2**FILTER_BITS / 64`` rows reach the driver."""
    low = F.col("token").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), low.bitwiseAND(F.lit(63)).cast("int"))
    rows = tokens.groupBy(F.shiftright(low, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).collect()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for at, bits in rows:
        table[at] = bits
    return np.unpackbits(table.astype("<i8").view(np.uint8), bitorder="little").astype(bool)


def _places(words, lengths: list[int], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, token) wherever a shingle of one of the lengths passes the filter."""
    at, token = [], []
    for k in lengths:
        tokens = window_hashes(words, k)
        hit = np.flatnonzero(table[tokens & np.uint64(len(table) - 1)])
        hit = hit[np.searchsorted(words.first, hit, "right") == np.searchsorted(words.first, hit + k - 1, "right")]
        at.append(hit)
        token.append(tokens[hit].astype(np.int64))
    return np.concatenate(at or [np.zeros(0, np.int64)]), np.concatenate(token or [np.zeros(0, np.int64)])


def find_overlap(
    documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of every document: its words, those inside a benchmark window, and the items met.

    Words are runs of ASCII letters and digits and of all other scripts, in lower case for A-Z. An item of fewer words than a window, but
    not none, is one window. A null text has no words; an item with a null id is called ``null``. Repeated rows of
    either table are treated each on its own.
    """
    spark = documents.sparkSession
    windows = stored(spark, _windows(benchmark, item_id, item_text), "benchmark_windows")
    lengths = [k for (k,) in windows.select("k").distinct().collect()]
    listed = windows.select(F.explode("tokens").alias("token")).distinct()
    every = spark.sparkContext.broadcast(_token_filter(listed))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                words = split_words(batch.slice(at, BATCH_TEXTS)[0], LETTERS, lower=True)
                tokens, n = np.unique(_places(words, lengths, every.value)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(n)], ["token", "n"])

    seen = documents.select(text).mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("seen"))
    shingles = windows.select("words", F.posexplode("tokens").alias("place", "token")).join(seen, "token", "left")
    rarest = F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "token", "place"))
    chosen = shingles.groupBy("words").agg(rarest.alias("probe"))
    probes = stored(
        spark, windows.join(chosen, "words").filter("probe.seen > 0").select("words", "n", "items", "probe.token", "probe.place"), "benchmark_probes"
    )
    wanted = spark.sparkContext.broadcast(_token_filter(probes.select("token")))
    hit_type = pa.struct([("token", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("around", pa.string())])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                rows = batch.slice(start, BATCH_TEXTS)
                words = split_words(rows[1], LETTERS, lower=True)
                hits: list[list[dict]] = [[] for _ in range(rows.num_rows)]
                places, tokens = _places(words, lengths, wanted.value)
                texts = np.searchsorted(words.first, places, "right") - 1
                for at, token, i in zip(places.tolist(), tokens.tolist(), texts.tolist()):
                    lo, hi = int(words.first[i]), int(words.first[i + 1])
                    first = max(lo, at - WINDOW_WORDS + 1)
                    around = words.text(first, min(hi, at + WINDOW_WORDS)).lower().decode()
                    hits[i].append({"token": token, "at": at - lo, "first": first - lo, "around": around})
                columns = [rows[0], pa.array(np.diff(words.first), pa.int64()), pa.array(hits, pa.list_(hit_type))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "hits"])

    id_type = documents.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words bigint, hits array<struct<token:bigint,at:int,first:int,around:string>>"
    located = documents.select(doc_id, text).mapInArrow(locate, schema).withColumn("row", F.monotonically_increasing_id())
    located = stored(spark, located, "benchmark_hits")
    start = F.col("hit.at") - F.col("place")
    shown = F.array_join(F.slice(F.split("hit.around", " "), start - F.col("hit.first") + 1, F.col("n")), " ")
    met = (
        located.select("row", "n_words", F.explode("hits").alias("hit"))
        .join(probes, F.col("hit.token") == F.col("token"))
        .filter((start >= 0) & (start + F.col("n") <= F.col("n_words")))
        .filter(F.when((start >= F.col("hit.first")), shown == F.col("words")))
        .select("row", start.alias("start"), (start + F.col("n")).alias("end"), "items")
    )
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))))
    per_row = (
        met.withColumn("fresh", fresh)
        .groupBy("row")
        .agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    return located.join(per_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark window; of rows that share an id, only those with such a text go."""
    keyed = documents.select(row_key().alias("key"), "text")
    found = find_overlap(keyed, benchmark, doc_id="key").filter("n_hit > 0").select(F.col("doc_id").alias("key")).distinct()
    return among(documents, found, "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages and how much of them, to keep evaluation honest."""
    found = find_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
