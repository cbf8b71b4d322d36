"""Near-duplicate documents by the similarity of their word shingles, found with a multi-index Hamming join.

A document is the set of its distinct shingles; two are linked if their sets' intersection has at least ``similarity`` of their union.
Documents with one and the same set form a class, which is one row from there on. Then

1. every class gets a signature of 50 minimum hashes, cut to 12 bits each. Two sets differ in a value with the probability of
   their dissimilarity, so linked sets differ in ``DISTANCE`` values or fewer, but for about one pair in 50,000 that just meets the
   similarity, and far fewer above it;
2. signatures are split into ten chunks of five values. By the pigeonhole principle two signatures within the distance differ in at
   most one value of some chunk. Each chunk is filed under its values with one left out, for every one of the five, so all
   pairs within the distance meet in a bucket;
3. in every bucket the class that shares most buckets with others is the centre, and all members are compared with it. That
   alone joins most groups of near copies, at a cost in proportion to their size;
4. members of a bucket that are still in different groups are compared with each other, if their signatures are within the distance
   and they share one of their rarest shingles, as similar sets must. Most copies too far from all others drop out here, so a large
   group of them doesn't yield all its pairs.

Every comparison counts the common shingles of the full sets. A null or empty text has no shingles and no links; fewer words than a
shingle has are one shingle. Rows that repeat an id are documents of their own. A null id is never a group's id, unless all its ids
are null. Only the id and the text are read; other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import stored
from .components import components
from .wordhash import VISIBLE, split_words, whole_windows, window_hashes

SHINGLE = 3
SIMILARITY = 85
CHUNKS, VALUES, BITS = 10, 5, 12
# One value may differ in every chunk, and one more in none but one.
DISTANCE = 2 * CHUNKS - 1
CHUNK_COLUMNS = [f"chunk{i}" for i in range(CHUNKS)]
TEXT_BYTES = 1 << 20
# Up to so many classes, of 24 bytes each, their list is sent to the tables of sets and not the other way round.
FEW_CLASSES = 1_000_000

# Members of buckets from this size on are told apart by their rarest shingles before they are compared.
CROWDED = 50

_seeds = np.random.default_rng(7).integers(1, 1 << 63, (2, CHUNKS * VALUES), np.uint64) * np.uint64(2) + np.uint64(1)
_FIELD = (1 << BITS) - 1
_HIGH_BITS = sum(1 << BITS * i + BITS - 1 for i in range(VALUES))
_LOW_BITS = (1 << BITS * VALUES) - 1 - _HIGH_BITS


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, one text after the other, and how many each has."""
    words = split_words(texts, VISIBLE, lower=True)
    hashes = window_hashes(words, length)[whole_windows(words, length)]
    counts = np.diff(words.first)
    sets, at = [], 0
    for first, n in zip(words.first.tolist(), counts.tolist()):
        if n >= length:
            sets.append(np.unique(hashes[at : at + n - length + 1]))
            at += n - length + 1
        else:
            few = words._replace(hash=words.hash[first : first + n])
            sets.append(window_hashes(few, n) if n else few.hash)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array([len(s) for s in sets], np.int64)


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each set its chunks, every one a whole number of ``VALUES`` fields; sets without shingles have zeros."""
    out = np.zeros((len(counts), CHUNKS), np.uint64)
    some = counts > 0
    if some.any():
        begin = (np.cumsum(counts) - counts)[some]
        for k, (flip, factor) in enumerate(_seeds.T):
            least = np.minimum.reduceat((hashes ^ flip) * factor, begin)
            out[some, k // VALUES] |= (least & np.uint64(_FIELD)) << np.uint64(BITS * (k % VALUES))
    return out


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of about ``TEXT_BYTES`` bytes of text."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
    cuts = [0, *(np.flatnonzero(np.diff(sizes // TEXT_BYTES)) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:]) if lo < hi)


def document_sets(documents: DataFrame, shingle: int = SHINGLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, high, low, chunks, shingles) of every document; high and low number its set, as a 128-bit hash."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in _slices(batch)):
            hashes, counts = shingle_sets(part["text"], shingle)
            ends = np.append(0, np.cumsum(counts))
            marks = [xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(ends.tolist(), ends[1:].tolist())]
            number = np.frombuffer(b"".join(marks), np.int64).reshape(-1, 2)
            chunks = signatures(hashes, counts).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array(counts),
                    pa.array(number[:, 0]),
                    pa.array(number[:, 1]),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * CHUNKS), pa.array(chunks)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes.view(np.int64))),
                ],
                ["doc_id", "n_shingles", "high", "low", "chunks", "shingles"],
            )

    rows = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns = "n_shingles bigint, high bigint, low bigint, chunks array<bigint>, shingles array<bigint>"
    return rows.mapInArrow(describe, f"doc_id {id_type}, {columns}")


def _differing(a: Column, b: Column) -> Column:
    """In how many values two chunks differ."""
    x = a.bitwiseXOR(b)
    # A field's highest bit comes out set if any of its bits is.
    return F.bit_count((x.bitwiseAND(F.lit(_LOW_BITS)) + F.lit(_LOW_BITS)).bitwiseOR(x).bitwiseAND(F.lit(_HIGH_BITS)))


def _near(a: str, b: str) -> Column:
    """Whether the signatures in the chunk columns with the endings ``a`` and ``b`` are within the distance."""
    return reduce(Column.__add__, (_differing(F.col(c + a), F.col(c + b)) for c in CHUNK_COLUMNS)) <= DISTANCE


def _first_meeting(a: str, b: str) -> Column:
    """Whether ``way`` is the first of the ways in which two signatures meet, so that a pair counts in one bucket only."""
    counts = F.lit(False)
    for i, c in reversed(list(enumerate(CHUNK_COLUMNS))):
        x, y, way = F.col(c + a), F.col(c + b), F.col("way")
        # Equal chunks meet whatever value is left out.
        counts = F.when(x == y, way == i * VALUES).when(_differing(x, y) == 1, way.between(i * VALUES, (i + 1) * VALUES - 1)).otherwise(counts)
    return counts


def _buckets(classes: DataFrame) -> DataFrame:
    """(way, key, node, n) of every class in every bucket of two or more; ``way`` tells the chunk and the value left out."""
    keep = [(1 << BITS * VALUES) - 1 - (_FIELD << BITS * i) for i in range(VALUES)]
    ways = [
        F.struct(F.lit(i * VALUES + j).alias("way"), F.col(c).bitwiseAND(F.lit(m)).alias("key"))
        for i, c in enumerate(CHUNK_COLUMNS)
        for j, m in enumerate(keep)
    ]
    filed = classes.select("node", F.inline(F.array(*ways)))
    sizes = filed.groupBy("way", "key").agg(F.count("*").alias("n")).filter("n > 1")
    return filed.join(sizes, ["way", "key"])


def _class_sets(spark: SparkSession, nodes: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, shingles) of the classes in ``nodes``."""
    wanted = stored(spark, classes.join(nodes.distinct(), "node").select("node", "high", "low"), "compared_classes")
    if wanted.count() <= FEW_CLASSES:
        wanted = F.broadcast(wanted)
    found = sets.select("high", "low", "shingles").join(wanted, ["high", "low"]).dropDuplicates(["node"])
    return stored(spark, found.select("node", "shingles"), "compared_sets")


def _similar(common: Column, total: Column, similarity: int) -> Column:
    """Whether sets of ``total`` shingles together, ``common`` of them in both, are similar enough."""
    return 100 * common >= similarity * (total - common)


def _linked(spark: SparkSession, pairs: DataFrame, found: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough."""
    both = pairs.join(found.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(found.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    counted = both.select("a", "b", F.size(F.array_intersect("x", "y")).cast("bigint").alias("common"), (F.size("x") + F.size("y")).alias("total"))
    return stored(spark, counted.filter(_similar(F.col("common"), F.col("total"), similarity)).select("a", "b"), "similar_sets")


def _rarest(found: DataFrame, similarity: int) -> DataFrame:
    """(node, size, rarest) of every set: the number of its shingles, and the rarest of them in an order that all sets share.

    Sets that are similar enough have one in common among these, see ``_share_rare``.
    """
    rows = found.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    # A set has a shingle once, so no shingle holds more than a small share of the rows.
    counted = rows.withColumn("uses", F.count("*").over(Window.partitionBy("shingle")))
    ordered = counted.groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("all"))
    longest = F.col("size") - F.ceil(similarity * F.col("size") / 100) + 1
    return ordered.select("node", "size", F.slice("all.shingle", 1, longest.cast("int")).alias("rarest"))


def _share_rare(a: str, b: str, similarity: int) -> Column:
    """Whether the sets ``a`` and ``b`` can be similar enough.

    If they need n shingles in common, the first of these in the shared order has n - 1 after it, in either set. Sets whose
    rarest shingles aren't known may always be similar.
    """
    needed = F.ceil(similarity * (F.col(f"size{a}") + F.col(f"size{b}")) / (100 + similarity))
    first = [F.slice(f"rarest{x}", 1, F.greatest(F.col(f"size{x}") - needed + 1, F.lit(0)).cast("int")) for x in (a, b)]
    return F.coalesce(F.arrays_overlap(*first), F.lit(True))


def class_links(spark: SparkSession, classes: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between classes that connect all those connected by similar sets."""
    buckets = stored(spark, _buckets(classes), "signature_buckets")
    met = buckets.groupBy("node").agg(F.sum("n").alias("met"))
    known = buckets.join(met, "node").join(classes.select("node", *CHUNK_COLUMNS), "node")
    centres = known.groupBy("way", "key").agg(F.max(F.struct("met", "node", *CHUNK_COLUMNS)).alias("centre"))
    centres = centres.select("way", "key", F.col("centre.node").alias("b"), *(F.col(f"centre.{c}").alias(f"{c}_b") for c in CHUNK_COLUMNS))
    centres = stored(spark, centres, "bucket_centres")
    around = known.join(centres, ["way", "key"]).filter((F.col("node") != F.col("b")) & _near("", "_b"))
    stars = stored(spark, around.select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")).distinct(), "centre_pairs")
    compared = _class_sets(spark, stars.select(F.col("a").alias("node")).union(stars.select("b")), classes, sets)
    links = _linked(spark, stars, compared, similarity)

    groups = components(spark, links)
    placed = known.join(groups, "node", "left").select("way", "key", "n", "node", *CHUNK_COLUMNS, F.coalesce("root", "node").alias("root"))
    centre_roots = centres.join(groups, F.col("b") == F.col("node"), "left").select("way", "key", F.coalesce("root", "b").alias("main"))
    placed = stored(spark, placed.join(centre_roots, ["way", "key"]), "bucket_groups")
    split = stored(spark, placed.join(placed.filter("root <> main").select("way", "key").distinct(), ["way", "key"]), "split_buckets")
    compared = _class_sets(spark, split.select("node"), classes, sets)
    crowd = compared.join(split.filter(F.col("n") >= CROWDED).select("node").distinct(), "node")
    members = split.join(_rarest(crowd, similarity), "node", "left")
    own = ("node", "root", *CHUNK_COLUMNS, "size", "rarest")
    sides = [members.select("way", "key", "main", *(F.col(c).alias(f"{c}_{x}") for c in own)) for x in "ab"]
    once = (F.col("root_b") == F.col("main")) | (F.col("node_a") < F.col("node_b"))
    possible = _first_meeting("_a", "_b") & _near("_a", "_b") & _share_rare("_a", "_b", similarity)
    pairs = sides[0].filter("root_a <> main").join(sides[1].drop("main"), ["way", "key"]).filter((F.col("root_a") != F.col("root_b")) & once & possible)
    pairs = stored(spark, pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), "group_pairs")
    return links.unionByName(_linked(spark, pairs, compared, similarity))


def similar_documents(
    documents: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; component_id is the smallest id reachable by links.

    ``similarity`` is a percentage; signatures are laid out for 85 and more.
    """
    spark = documents.sparkSession
    sets = stored(spark, document_sets(documents, shingle, doc_id, text), "shingle_sets")
    same = sets.filter("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.any_value("chunks").alias("chunks"))
    chunks = (F.col("chunks")[i].alias(c) for i, c in enumerate(CHUNK_COLUMNS))
    classes = stored(spark, same.select("high", "low", "first", *chunks, F.monotonically_increasing_id().alias("node")), "set_classes")
    roots = components(spark, class_links(spark, classes, sets, similarity))
    rooted = classes.join(roots, "node", "left").select("high", "low", "first", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("high", "low", "component_id")
    joined = sets.select("doc_id", "n_shingles", "high", "low").join(named, ["high", "low"], "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document, and which document of each group to keep."""
    groups = similar_documents(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
