"""Near-duplicates by shingle sets against a comparison of all pairs, on invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lodgeflow.llm import minhash

SCHEMA = "doc_id long, text string, chunks string, node int"


def edited(pick: random.Random, words: list[str], edits: int) -> str:
    out = list(words)
    for _ in range(edits):
        out[pick.randrange(len(out))] = pick.choice("abcdefgh") * 3
    return pick.choice(" \n").join(out)


def invented() -> list[str | None]:
    """Groups of near copies around the limit, exact and re-spaced copies, short, null and long texts."""
    pick = random.Random(11)
    prose = lambda n: ["".join(pick.choices("abcdeéÜ", k=pick.randint(2, 7))) for _ in range(n)]
    texts: list[str | None] = [" ".join(prose(pick.randint(1, 60))) for _ in range(60)]
    for size, edits in ((80, 7), (30, 3), (25, 2)):
        base = prose(120)
        texts += [edited(pick, base, pick.randint(0, edits)) for _ in range(size)]
    texts += [texts[3], texts[3].upper(), texts[5].replace(" ", "\n\t"), None, None, "", "  ", "one", "One", "one two", "two one", "one one one one"]
    texts.append(" ".join(prose(20_000)))
    return texts


def expected(texts: list[str | None], length: int = 3, similarity: int = 85) -> list[tuple[int, int]]:
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= similarity * len(x | y) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_groups_match_comparison_of_all_pairs(spark):
    texts = invented()
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.similar_documents(documents).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "x y z"), (9, "x y z"), (None, "lone text here"), (7, None), (7, None)]
    out = minhash.similar_documents(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()
    assert sorted(map(tuple, out), key=str) == sorted([(None, 2, 5), (5, 2, 5), (5, 1, 5), (9, 1, 5), (None, 1, None), (7, 0, 7), (7, 0, 7)], key=str)
    assert minhash.similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_signatures_within_the_distance_always_meet(spark):
    """Any way of changing 19 of the 50 values leaves a bucket in common, and exactly one that counts."""
    pick = np.random.default_rng(2)
    base = pick.integers(0, 1 << minhash.BITS, 50)
    rows = []
    for node in range(200):
        values = base.copy()
        at = pick.choice(50, minhash.DISTANCE if node else 0, replace=False)
        values[at] = (values[at] + 1 + pick.integers(0, 4000, len(at))) % (1 << minhash.BITS)
        rows.append((node, [sum(int(v) << 12 * i for i, v in enumerate(c)) for c in values.reshape(10, 5)]))
    rows = spark.createDataFrame(rows, "node long, chunks array<long>")
    classes = rows.select("node", *(F.col("chunks")[i].alias(c) for i, c in enumerate(minhash.CHUNK_COLUMNS)))
    filed = minhash._buckets(classes).join(classes, "node")
    base = filed.filter("node = 0").select("way", "key", *(F.col(c).alias(f"{c}_base") for c in minhash.CHUNK_COLUMNS))
    met = filed.filter("node > 0").join(base, ["way", "key"]).filter(minhash._near("", "_base") & minhash._first_meeting("", "_base"))
    assert sorted(r.node for r in met.collect()) == list(range(1, 200))


def test_short_texts_are_one_shingle():
    hashes, counts = minhash.shingle_sets(pa.array(["a b", "b a", None, "a b c", "A  B"]), 3)
    assert counts.tolist() == [1, 1, 0, 1, 1]
    assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 3
