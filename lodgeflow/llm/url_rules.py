"""Allow and block rules for page addresses, looked up by exact join behind a Bloom filter.

A rule names a host and a path. It fits an address if the address's host is that host or one of its
subdomains and the address's path starts with the rule's path. The longest fitting rule decides (equal
lengths: the longer host, then block before allow); an address that no rule fits is allowed.

Every address has few possible rule keys: the suffixes of its host with the path's prefixes of the
lengths that rules have. A blocked Bloom filter of the listed rules (each key sets three bits of one
64-bit word) discards nearly all keys of unlisted addresses inside the scan; the rest meet the list in
an exact join, which removes false positives. The filter has a fixed size, whatever the length of the list.

An address that is null or has no ``://`` has an empty host and path. Repeated rows are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import bind

FILTER_WORDS = 1 << 12

# The production rules: verdict, host, path.
HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _word(key: Column) -> Column:
    """Which word of the filter a key's hash belongs to."""
    return key.bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int")


def _bits(key: Column) -> Column:
    """The three bits that a key's hash sets in its word."""
    one = F.lit(1).cast("long")
    bit = [F.shiftrightunsigned(key, at).bitwiseAND(F.lit(63)).cast("int") for at in (20, 30, 40)]
    by = [F.call_function("shiftleft", one, b) for b in bit]
    return by[0].bitwiseOR(by[1]).bitwiseOR(by[2])


def bloom_filter(keys: DataFrame, host: str, path: str) -> Column:
    """The filter as a constant array of ``FILTER_WORDS`` words; no more than that many rows reach the driver."""
    key = F.xxhash64(host, path)
    used = keys.select(_word(key).alias("at"), _bits(key).alias("bits")).groupBy("at").agg(F.bit_or("bits"))
    words = [0] * FILTER_WORDS
    for at, bits in used.collect():
        words[at] = bits
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")


def judge_urls(pages: DataFrame, rules: DataFrame, keep: list[str], url: str = "url") -> DataFrame:
    """``keep`` columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``.
    """
    listed = rules.groupBy(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path")).agg(
        F.max("verdict").alias("rule_verdict")
    )
    words = bloom_filter(listed, "rule_host", "rule_path")
    lengths = F.lit([n for (n,) in listed.select(F.length("rule_path")).distinct().collect()]).cast("array<int>")

    def keys(host: Column, path: Column) -> Column:
        def suffixes(labels: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
            )

        prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length(path)), lambda n: F.substr(path, F.lit(1), n))
        pairs = F.flatten(
            F.transform(
                bind(F.split(host, r"\."), suffixes),
                lambda h: F.transform(prefixes, lambda p: F.struct(h.alias("host"), p.alias("path"))),
            )
        )

        def listed_perhaps(pair: Column) -> Column:
            return bind(
                F.xxhash64(pair["host"], pair["path"]), lambda k: F.get(words, _word(k)).bitwiseAND(_bits(k)) == _bits(k)
            )

        return F.filter(pairs, listed_perhaps)

    row = [F.col(c).alias(f"k{i}") for i, c in enumerate(keep)]
    addresses = pages.select(*row, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    found = addresses.select("*", keys(F.col("host"), F.col("path")).alias("keys"))
    none = found.filter(F.size("keys") == 0).select(
        *addresses.columns, F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict")
    )
    possible = found.filter(F.size("keys") > 0).withColumn("row", F.monotonically_increasing_id())
    checked = possible.select("row", *addresses.columns, F.explode("keys").alias("key")).join(
        listed, (F.col("key.host") == F.col("rule_host")) & (F.col("key.path") == F.col("rule_path")), "left"
    )
    rule = F.concat("rule_host", "rule_path")
    best = F.max(
        F.when(
            F.col("rule_host").isNotNull(),
            F.struct(F.length(rule), F.length("rule_host"), rule.alias("rule"), F.col("rule_verdict").alias("verdict")),
        )
    )
    judged = (
        checked.groupBy("row", *addresses.columns)
        .agg(best.alias("best"))
        .select(*addresses.columns, F.col("best.rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
    )
    return none.unionByName(judged).select(
        *(F.col(f"k{i}").alias(c) for i, c in enumerate(keep)), "host", "path", "rule", "verdict"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be fetched for the corpus under the production host rules."""
    rules = spark.createDataFrame(HOST_RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules, ["page_id"])
