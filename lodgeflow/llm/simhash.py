"""Near-duplicate documents by 64-bit SimHash fingerprints a few bits apart.

Equal fingerprints are one value from the start, so a group of copies costs one row. Among different ones, links are
found by the generalised pigeonhole principle: cut the bits into partitions and give partition i a
threshold t_i, with the thresholds' sum at ``distance - partitions + 1``; two fingerprints within the distance agree
up to t_i bits in at least one partition i. Correlated bits share a partition. A dynamic programme gives each partition its
threshold, by the number of candidates it is expected to yield on this corpus; every partition can also be
skipped (-1). Fingerprints are then probed per partition and candidates verified.

A partition value shared by very many fingerprints would yield all their pairs. Those fingerprints are linked through
their one-bit neighbours instead: two fingerprints within two bits share one, at most 65 share any, and the cost
stays in proportion to their number.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import among, row_key, stored
from .components import components

BITS = 64
SHINGLE = 3
DISTANCE = 2
# From this size on, pairs within a bucket cost more than the 65 neighbours of each member.
CROWDED = 130
SHINGLES_AT_ONCE = 1 << 15

_lower = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def text_fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A bit is set if it is set in over half of
    the shingles' XXH64 hashes (seed 42), repeated shingles counting each time. Fewer words than ``shingle`` are one shingle.
    """
    words = text.encode().translate(_lower).split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    set_bits, n = np.zeros(BITS, np.int64), len(words) - shingle + 1
    shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(shingle))))
    while part := list(itertools.islice(shingles, SHINGLES_AT_ONCE)):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, itertools.repeat(42)), ">u8", len(part))
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), signed=True)


def fingerprints(documents: DataFrame, shingle: int = SHINGLE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(t.as_py() or "", shingle) for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    id_type = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).mapInArrow(hashed, f"doc_id {id_type}, fingerprint bigint")


def _bit_statistics(values: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set (64 by 64 sums reach the driver)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 14):
                column = batch.slice(at, 1 << 14)[0].to_numpy(zero_copy_only=False).astype(">i8")
                bits = np.unpackbits(column.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
                both += bits.T @ bits
                n += len(bits)
        cells = [pa.array(np.arange(BITS * BITS + 1), pa.int64()), pa.array(np.append(both.ravel(), n).astype(np.int64))]
        yield pa.RecordBatch.from_arrays(cells, ["cell", "n"])

    sums = dict(values.select("fingerprint").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect())
    return sums.get(BITS * BITS, 0), np.array([sums.get(i, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS)


def group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of about equal size, each grown from correlated bits."""
    share = both / max(n, 1)
    p = np.diag(share)
    spread = np.sqrt(p * (1 - p)) + 1e-9
    related = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for i in range(parts):
        size = len(free) // (parts - i)
        rest = sorted(free)
        group = [max(rest, key=lambda b: related[b, rest].sum())]
        free.remove(group[0])
        while len(group) < size:
            nearest = max(sorted(free), key=lambda b: related[b, group].sum())
            free.remove(nearest)
            group.append(nearest)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds with the given sum; ``costs[i][t + 1]`` is the cost of threshold t, from -1, in partition i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for t, c in enumerate(cost, -1):
                if used + t not in following or spent + c < following[used + t][0]:
                    following[used + t] = (spent + c, [*chosen, t])
        best = following
    return best[total]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _plan(values: DataFrame, distance: int) -> list[tuple[int, list[int]]]:
    """(bit mask, flips to probe) of each partition in use."""
    n, both = _bit_statistics(values)
    p = np.diag(both) / max(n, 1)
    differ = 2 * p * (1 - p)
    options = {m: group_bits(both, n, m) for m in range(2, distance + 2)}
    masks = {(m, i): _signed(sum(1 << b for b in g)) for m, groups in options.items() for i, g in enumerate(groups)}
    keys = F.explode(
        F.array(*(F.struct(F.lit(m).alias("m"), F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(x)).alias("key")) for (m, i), x in masks.items()))
    )
    sizes = values.select(keys.alias("k")).groupBy("k").count()
    equal = {(m, i): float(x) for m, i, x in sizes.groupBy("k.m", "k.i").agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)).collect()}
    plans = []
    for m, groups in options.items():
        costs = []
        for i, group in enumerate(groups):
            ways = [1.0] + [0.0] * distance  # expected pairs that differ in s bits, against pairs that agree
            odds = [1.0] + [0.0] * distance  # number of probes that flip s bits
            for b in group:
                for s in range(distance, 0, -1):
                    ways[s] += ways[s - 1] * differ[b] / (1 - differ[b])
                    odds[s] += odds[s - 1]
            costs.append([0.0] + [n * sum(odds[: t + 1]) + equal.get((m, i), 0.0) * sum(ways[: t + 1]) for t in range(distance + 1)])
        cost, thresholds = allocate(costs, distance - m + 1)
        plans.append((cost, m, thresholds))
    _, m, thresholds = min(plans)
    used = []
    for i, (group, t) in enumerate(zip(options[m], thresholds)):
        if t >= 0:
            flips = [sum(1 << b for b in bits) for s in range(t + 1) for bits in itertools.combinations(group, s)]
            used.append((masks[m, i], [_signed(x) for x in flips]))
    return used


def _longs(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")


def fingerprint_links(values: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that join every two distinct fingerprints of ``values`` up to ``distance`` bits apart.

    Fingerprints within the distance of each other are linked directly or through others that are. Crowded buckets are linked through
    neighbours one bit away, which join fingerprints up to two bits apart; for larger distances all pairs of a bucket are compared.
    """
    members = None
    for i, (mask, flips) in enumerate(_plan(values, distance)):
        probes = values.select("fingerprint", F.explode(_longs(flips)).alias("flip")).select(
            F.lit(i).alias("part"),
            F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseAND(F.lit(mask)).alias("key"),
            "fingerprint",
            (F.col("flip") != 0).alias("probe"),
        )
        members = probes if members is None else members.unionByName(probes)
    sizes = members.groupBy("part", "key").agg(F.count("*").alias("n"), F.bool_or(~F.col("probe")).alias("met")).filter("n > 1 AND met")
    shared = stored(values.sparkSession, members.join(sizes.drop("met"), ["part", "key"]), "buckets")
    few = (shared.filter(F.col("n") < CROWDED) if distance <= 2 else shared).drop("n")
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance
    pairs = (
        few.filter("NOT probe")
        .select("part", "key", F.col("fingerprint").alias("a"))
        .join(few.select("part", "key", F.col("fingerprint").alias("b"), "probe"), ["part", "key"])
        .filter((F.col("probe") | (F.col("a") < F.col("b"))) & (F.col("a") != F.col("b")) & near("a", "b"))
        .select("a", "b")
    )
    if distance > 2:
        return pairs
    flips = _longs([0, *(_signed(1 << b) for b in range(BITS))]) if distance > 1 else _longs([0])
    crowd = shared.filter(F.col("n") >= CROWDED).select("fingerprint").distinct()
    if distance == 1:  # a pair one bit apart has that bit's cleared form in common
        keys = F.array_distinct(F.transform(_longs([_signed(1 << b) for b in range(BITS)]), lambda x: F.struct(x.alias("bit"), F.col("fingerprint").bitwiseAND(F.bitwise_not(x)).alias("rest"))))
    else:
        keys = F.transform(flips, lambda x: F.struct(F.lit(0).cast("long").alias("bit"), F.col("fingerprint").bitwiseXOR(x).alias("rest")))
    around = crowd.select("fingerprint", F.explode(keys).alias("key")).groupBy("key").agg(F.sort_array(F.collect_set("fingerprint")).alias("all"))
    stars = around.filter(F.size("all") > 1).select(F.explode(F.slice("all", 2, BITS + 1)).alias("a"), F.col("all")[0].alias("b"))
    return pairs.unionByName(stars)


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document; component_id is the smallest id reachable by links.

    A null text counts as empty. Documents without words have fingerprint 0 and are linked like any other. Rows that repeat an id
    are in one group if their texts are alike. A null id is never a component's id, unless all its ids are null.
    """
    spark = documents.sparkSession
    marked = stored(spark, fingerprints(documents, shingle, doc_id, text), "fingerprints")
    values = stored(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = components(spark, fingerprint_links(values, distance))
    rooted = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``documents`` with one row of each group: the text of the smallest id, once if the row is repeated.

    Different texts that share an id are told apart. Documents without an id stay.
    """
    keyed = documents.select(F.when(F.col("doc_id").isNotNull(), row_key()).alias("key"), "text")
    groups = near_duplicates(keyed, shingle, distance, doc_id="key").filter("doc_id IS NOT NULL")
    first = F.col("key") == F.col("component_id")
    # Keys of rows to drop, and of chosen rows that are repeated.
    marked = groups.groupBy(F.col("doc_id").alias("key"), "component_id").count().filter(~first | (F.col("count") > 1))
    marked = stored(documents.sparkSession, marked.select("key", first.alias("first")), "copies")
    once = among(documents, marked.filter("first"), "left_semi").dropDuplicates(["doc_id", "text"])
    return among(documents, marked, "left_anti").unionByName(once)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id")
