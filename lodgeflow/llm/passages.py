"""Removal of passages that an earlier document already holds, with automata of the repeated phrases.

A phrase is 13 consecutive words. Each word of a document that lies in a phrase which also starts in a document of a smaller id
is removed. Documents are written once as blocks of about a megabyte to the shared work folder; then

1. every phrase is represented by its anchor, the five-word shingle of least hash inside it. Neighbouring phrases mostly share
   one, so a fifth of the words yields an anchor. Anchors met in one document only are out;
2. the phrases around the other anchors are gathered by their own hash, which confirms those that recur and finds the first
   document of each;
3. each block joins its confirmed phrases to passages, compiles every distinct one to an Aho-Corasick automaton over words and streams
   its documents through it, which locates every occurrence.

Only hashes are shuffled. A phrase common to very many documents costs one entry per block, also when each document has other words
around it, and no automaton outgrows its block. Block files have names of their own per attempt, so a repeated task leaves an unused file at worst.

A null text has no words. Documents without an id count as last of all, and rows that repeat an id as one document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import compress, islice
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table
from .common import stored
from .wordhash import VISIBLE, Words, split_words, whole_windows, window_hashes

PHRASE = 13
ANCHOR = 5
BLOCK_BYTES = 1 << 20
SHARD_BYTES = 32 << 20
PASSAGE_PHRASES = 32
HITS = 100_000
LAST = (1 << 63) - 1


class Passages(NamedTuple):
    start: np.ndarray  # first word of each passage
    phrases: np.ndarray  # how many phrases it has
    first: np.ndarray  # the first document of every phrase of every passage


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each phrase its anchor, and whether it lies in one text."""
    shingles, inside = window_hashes(words, ANCHOR), whole_windows(words, PHRASE)
    least = shingles[: len(inside)].copy()
    for k in range(1, PHRASE - ANCHOR + 1):
        np.minimum(least, shingles[k : k + len(least)], out=least)
    return least, inside


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, the first key above all, and where each group of the first begins in it."""
    order = np.lexsort(keys[::-1])
    first = keys[0][order]
    return order, np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(first) else np.zeros(0, np.int64)


def _longs(rows: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int64) for x in rows.to_pylist()]


def _read(store: str, block: str) -> pa.Table:
    system, folder = fs.FileSystem.from_uri(store)
    with system.open_input_file(f"{folder}/{block}") as file:
        return pa.ipc.open_file(file).read_all().combine_chunks()


def _words(table: pa.Table) -> Words:
    texts = table["text"]
    return split_words(texts.chunk(0) if texts.num_chunks else pa.array([], pa.string()), VISIBLE)


def _by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shards, kind="stable")
    cuts = np.flatnonzero(np.diff(shards[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(shards[part[0]]), part


def _block(table: pa.Table) -> tuple[Words, np.ndarray]:
    """The words of a block's documents, and the document of each word."""
    words = _words(table)
    return words, np.repeat(table["doc_id"].fill_null(LAST).to_numpy(), np.diff(words.first))


def _recurring_passages(hashes: np.ndarray, inside: np.ndarray, ids: np.ndarray, phrase: np.ndarray, first: np.ndarray) -> Passages:
    """Stretches of phrases that an earlier document holds; long ones are cut, which bounds how often passages overlap."""
    order = np.argsort(phrase)
    found = order[np.minimum(np.searchsorted(phrase, hashes, sorter=order), len(order) - 1)]
    at = np.flatnonzero(inside & (phrase[found] == hashes) & (first[found] < ids[: len(hashes)]))
    if not len(at):
        return Passages(at, at, at)
    begin = np.flatnonzero(np.append(True, (np.diff(at) != 1) | ~inside[at[1:] - 1]))
    length = np.diff(np.append(begin, len(at)))
    pieces = -(-length // PASSAGE_PHRASES)
    begin = np.repeat(begin, pieces) + PASSAGE_PHRASES * _count_up(pieces)
    return Passages(at[begin], np.diff(np.append(begin, len(at))), first[found[at]])


def _count_up(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each length, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _locate(words: Words, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where the phrases of the passages occur in the block, each with its first document.

    Every distinct word is a letter of the automaton, and every distinct passage is added once.
    """
    if not len(passages.start):
        return
    letters = np.unique(words.hash, return_inverse=True)[1].tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for i, (start, n) in enumerate(zip(passages.start.tolist(), passages.phrases.tolist())):
        automaton.add_word(tuple(letters[start : start + n + PHRASE - 1]), i)
    automaton.make_automaton()
    offset = np.cumsum(passages.phrases) - passages.phrases
    matches = automaton.iter(tuple(letters))
    while hits := list(islice(matches, HITS)):
        end, which = np.array(hits, np.int64).T
        n = passages.phrases[which]
        step = _count_up(n)
        yield np.repeat(end - n - PHRASE + 2, n) + step, passages.first[np.repeat(offset[which], n) + step]


def drop_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document; ``kept`` is what is left, joined by single spaces."""
    spark = documents.sparkSession
    store = new_run_dir(spark, "document_blocks")
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 8 + size // SHARD_BYTES

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = fs.FileSystem.from_uri(store)
        system.create_dir(folder, recursive=True)
        for batch in batches:
            sizes = np.cumsum([len(t or "") + 1 for t in batch["text"].to_pylist()])
            cuts = [0, *(np.flatnonzero(np.diff(sizes // BLOCK_BYTES)) + 1).tolist(), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:]):
                if lo < hi:
                    yield block(system, folder, pa.Table.from_batches([batch.slice(lo, hi - lo)]))

    def block(system: fs.FileSystem, folder: str, table: pa.Table) -> pa.RecordBatch:
        name = f"{uuid.uuid4().hex}.arrow"
        with system.open_output_stream(f"{folder}/{name}") as out:
            with pa.ipc.new_file(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
                file.write_table(table)
        words, ids = _block(table)
        anchor, inside = _anchors(words)
        fresh = inside.copy()
        fresh[1:] &= (anchor[1:] != anchor[:-1]) | (ids[1 : len(anchor)] != ids[: len(anchor) - 1]) | ~inside[:-1]
        at = np.flatnonzero(fresh)
        order, begin = _groups(anchor[at], ids[at])
        docs, anchors = ids[at][order], anchor[at][order][begin]
        low, high = docs[begin], docs[np.append(begin[1:], len(docs)) - 1] if len(docs) else docs
        # The first row names the block even if it has no phrase.
        out = [(-1, name, b"", b"", b"")]
        for shard, part in _by_shard(anchors % np.uint64(shards)):
            out.append((shard, name, anchors[part].tobytes(), low[part].tobytes(), high[part].tobytes()))
        types = (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.binary())
        columns = [pa.array([r[i] for r in out], t) for i, t in enumerate(types)]
        return pa.RecordBatch.from_arrays(columns, ["shard", "block", "anchors", "low", "high"])

    def recurring(table: pa.Table) -> pa.Table:
        """Per block, its anchors that two documents or more have."""
        parts = _longs(table["anchors"])
        anchors, low, high = np.concatenate(parts), np.concatenate(_longs(table["low"])), np.concatenate(_longs(table["high"]))
        order, begin = _groups(anchors)
        shared = np.minimum.reduceat(low[order], begin) < np.maximum.reduceat(high[order], begin)
        flag = np.empty(len(anchors), bool)
        flag[order] = np.repeat(shared, np.diff(np.append(begin, len(anchors))))
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        found = [p[f].tobytes() for p, f in zip(parts, np.split(flag, cuts))]
        return pa.table({"block": table["block"], "anchors": pa.array(found, pa.binary())})

    def phrases(table: pa.Table) -> pa.Table:
        """A block's distinct phrases around recurring anchors, by hash, with the first document of each.

        ``places`` marks in one row where in the block they were taken, so that the answers need no hashes.
        """
        name = table["block"][0].as_py()
        wanted = np.sort(np.concatenate(_longs(table["anchors"])).view(np.uint64))
        words, ids = _block(_read(store, name))
        anchor, inside = _anchors(words)
        inside &= wanted[np.minimum(np.searchsorted(wanted, anchor), len(wanted) - 1)] == anchor
        at = np.flatnonzero(inside)
        phrase = window_hashes(words, PHRASE)[at]
        order, begin = _groups(phrase, ids[at])
        taken = np.sort(order[begin])
        marks = np.zeros(len(inside), bool)
        marks[at[taken]] = True
        places, out = np.packbits(marks).tobytes(), []
        phrase, low = phrase[taken], ids[at[taken]]
        for shard, part in _by_shard(phrase % np.uint64(shards)):
            out.append((shard, name, phrase[part].tobytes(), low[part].tobytes(), places))
            places = b""
        types = (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], ["shard", "block", "phrases", "low", "places"])

    def confirmed(table: pa.Table) -> pa.Table:
        """For every phrase of every block the first document of all that hold it."""
        parts = _longs(table["phrases"])
        phrase, low = np.concatenate(parts), np.concatenate(_longs(table["low"]))
        order, begin = _groups(phrase)
        first = np.empty(len(phrase), np.int64)
        first[order] = np.repeat(np.minimum.reduceat(low[order], begin), np.diff(np.append(begin, len(phrase))))
        firsts = [f.tobytes() for f in np.split(first, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.table({"shard": table["shard"], "block": table["block"], "firsts": pa.array(firsts, pa.binary()), "places": table["places"]})

    def removed(table: pa.Table) -> pa.Table:
        """A block's documents after removal, found by the automaton of the passages that recur in it."""
        documents = _read(store, table["block"][0].as_py())
        words, ids = _block(documents)
        gone = np.zeros(len(words.hash) + 1, np.int64)
        answers = table.filter(pc.greater_equal(table["shard"], 0)).sort_by("shard")
        if len(answers):
            hashes, inside = window_hashes(words, PHRASE), whole_windows(words, PHRASE)
            at = np.flatnonzero(np.unpackbits(np.frombuffer(b"".join(answers["places"].to_pylist()), np.uint8), count=len(hashes)))
            first = np.empty(len(at), np.int64)
            first[np.argsort(hashes[at] % np.uint64(shards), kind="stable")] = np.concatenate(_longs(answers["firsts"]))
            places = _locate(words, _recurring_passages(hashes, inside, ids, hashes[at], first))
            for start, known in places:
                start = start[inside[start] & (known < ids[start])]
                gone[: len(words.hash)] += np.bincount(start, minlength=len(words.hash))
                np.subtract.at(gone, start + PHRASE, 1)
        kept = np.cumsum(gone[:-1]) == 0
        out = []
        for doc, text, lo, hi in zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), words.first.tolist(), words.first[1:].tolist()):
            left = compress((text or "").encode().split(), kept[lo:hi].tolist())
            out.append((doc, hi - lo, hi - lo - int(kept[lo:hi].sum()), b" ".join(left).decode()))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], ["doc_id", "n_words", "n_removed", "kept"])

    marked = stored(spark, rows.mapInArrow(blocks, "shard bigint, block string, anchors binary, low binary, high binary"), "anchors")
    shared = marked.filter("shard >= 0").groupBy("shard").applyInArrow(recurring, "block string, anchors binary")
    around = shared.filter(F.length("anchors") > 0).groupBy("block")
    gathered = around.applyInArrow(phrases, "shard bigint, block string, phrases binary, low binary, places binary")
    known = gathered.groupBy("shard").applyInArrow(confirmed, "shard bigint, block string, firsts binary, places binary")
    every = marked.filter("shard < 0").select("shard", "block", F.col("anchors").alias("firsts"), F.col("anchors").alias("places"))
    return every.unionByName(known).groupBy("block").applyInArrow(removed, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of what is left."""
    left = drop_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
