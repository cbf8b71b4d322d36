"""How the tokens of two vocabularies line up over a corpus.

Both vocabularies cut a text into runs of bytes. Where both end a token at the same byte, the tokens so far form a group, and the two tokens
that end there are linked. How often every pair of ids is linked tells which token of one vocabulary stands for which of the other.

The corpus is read twice. The first pass links tokens and keeps every task's pair counts. From the distinct pairs, dealt to shards by their
hash, minimal perfect hash functions are built; the tasks' counts become dense vectors in the order of the hash, which are summed in a
tree. The second pass aligns the documents again and looks each link's count up by its hash, comparing the stored pair. A shard is
one file in the shared folder, and workers hold a few at a time, so memory does not grow with the number of pairs. Only the highest count per
id of the second vocabulary is sent to all tasks, which is bounded by the size of that vocabulary.

A text is cut at single spaces between visible characters, where both vocabularies begin a new token and so a new group. Pieces repeat far more
than texts do, and each is aligned once for every few megabytes of text.

Null and empty texts have no tokens, nor have texts that one of the vocabularies does not give back byte by byte. Repeated rows count as
often as they occur. Only the id and the text are read; other columns may have any name.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ..session import new_run_dir
from ..sources.tables import read_table
from . import perfect_hash
from .common import stored
from .wordhash import mixed

SHARDS = 64
BRANCHES = 16
# The more text at once, the fewer pieces are aligned again; a worker needs some twenty times this memory.
TEXT_BYTES = 1 << 24
PIECES_AT_ONCE = 10_000
# Pieces that are encoded as one text; if one of them isn't given back, these are encoded again one by one.
PIECES_IN_RUN = 200

_cut = re.compile(r" (?=\S)(?<=\S )").split


class Aligned(NamedTuple):
    """The distinct pieces of some texts under both vocabularies; pairs are one number, the second id above the first."""

    tokens: np.ndarray  # for each piece its tokens under the first and the second vocabulary
    first: np.ndarray  # where each piece's links begin, and the number of links
    links: np.ndarray
    groups: list[str]  # those of each piece, joined
    used: np.ndarray  # the texts' pieces, one text after the other; texts that aren't given back have none
    sizes: np.ndarray  # how many pieces each text has


def _byte_letters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Aligns pieces of text under a byte-level vocabulary (first) and a piece vocabulary (second)."""

    def __init__(self, first: str, second: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = SentencePieceProcessor(model_file=second)
        letters = _byte_letters()
        size = self.first.get_vocab_size()
        self.bytes_a = [bytes(letters.get(c, 0) for c in self.first.id_to_token(i)) for i in range(size)]
        self.bytes_b = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        self.names = list(map(str, range(max(len(self.bytes_a), len(self.bytes_b)))))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str], groups: bool) -> Aligned:
        """The pieces of ``texts`` and how they are linked; without ``groups`` these are left out."""
        cuts = [_cut(t) if t else [] for t in texts]
        sizes = np.array(list(map(len, cuts)), np.int64)
        number = {p: i for i, p in enumerate(dict.fromkeys(chain.from_iterable(cuts)))}
        used = np.fromiter(map(number.__getitem__, chain.from_iterable(cuts)), np.int64, int(sizes.sum()))
        pieces = list(number)
        # The words of all texts take several times the memory of the texts.
        del cuts, number
        encoded = [self._encode(pieces[i : i + PIECES_AT_ONCE], i) for i in range(0, len(pieces), PIECES_AT_ONCE)] or [self._encode([], 0)]
        flat_a, flat_b, n_a, n_b, lost = map(np.concatenate, zip(*encoded))
        if len(lost):
            owner = np.repeat(np.arange(len(texts)), sizes)
            whole = np.bincount(owner, np.isin(used, lost), len(texts)) == 0
            used, sizes = used[whole[owner]], sizes * whole
        return Aligned(np.stack([n_a, n_b], axis=1), *self._links(flat_a, flat_b, n_a, groups), used, sizes)

    def _encode(self, pieces: list[str], number: int) -> tuple[np.ndarray, ...]:
        """The ids of ``pieces``, each with a space before it, under both vocabularies, and how many each has.

        Also the numbers, from ``number`` on, of pieces that are not given back byte by byte; they get no ids.
        """
        runs = [pieces[i : i + PIECES_IN_RUN] for i in range(0, len(pieces), PIECES_IN_RUN)]
        encoded, at = [], number
        for run, a, b in zip(runs, *self._ids([" ".join(run) for run in runs])):
            encoded.append(self._run(run, a, b) or self._one_by_one(run, at))
            at += len(run)
        return tuple(map(np.concatenate, zip(*encoded or [self._one_by_one([], number)])))

    def _ids(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        a = [e.ids for e in self.first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        return a, self.second.encode(texts, num_threads=1)

    def _given_back(self, text: str, a: list[int], b: list[int]) -> bool:
        return b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == b" " + text.encode()

    def _run(self, run: list[str], a: list[int], b: list[int]) -> tuple[np.ndarray, ...] | None:
        """The pieces of a run that was encoded as one text; None if it isn't given back or a token lies in two pieces."""
        if not self._given_back(" ".join(run), a, b):
            return None
        ends = np.cumsum(pc.binary_length(pa.array(run, pa.string())).to_numpy() + 1)
        ids, counts = (np.array(a, np.int64), np.array(b, np.int64)), []
        for flat, sizes in zip(ids, (self.sizes_a, self.sizes_b)):
            token_ends = np.cumsum(sizes[flat])
            through = np.searchsorted(token_ends, ends, side="right")
            if (token_ends[through - 1] != ends).any():
                return None
            counts.append(np.diff(through, prepend=0))
        return *ids, *counts, np.zeros(0, np.int64)

    def _one_by_one(self, pieces: list[str], number: int) -> tuple[np.ndarray, ...]:
        a, b = self._ids(pieces)
        lost = [i for i, p in enumerate(pieces) if not self._given_back(p, a[i], b[i])]
        for i in lost:
            a[i], b[i] = [], []
        arrays = (chain.from_iterable(a), chain.from_iterable(b), map(len, a), map(len, b), (number + i for i in lost))
        return tuple(np.fromiter(x, np.int64) for x in arrays)

    def _links(self, flat_a: np.ndarray, flat_b: np.ndarray, n_a: np.ndarray, groups: bool) -> tuple[np.ndarray, np.ndarray, list[str]]:
        ends_a, ends_b = np.cumsum(self.sizes_a[flat_a]), np.cumsum(self.sizes_b[flat_b])
        # Both rows of tokens cover the same bytes.
        last_a = np.flatnonzero(np.isin(ends_a, ends_b, assume_unique=True))
        last_b = np.searchsorted(ends_b, ends_a[last_a])
        first = np.searchsorted(last_a, np.append(0, np.cumsum(n_a)))
        names: list[str] = []
        # Some pieces at a time, as every token and group is an object of its own until a piece's groups are joined.
        for lo in range(0, len(n_a) if groups else 0, PIECES_AT_ONCE):
            begin = first[lo : lo + PIECES_AT_ONCE + 1]
            start_a, start_b = (int(last[begin[0] - 1]) + 1 if begin[0] else 0 for last in (last_a, last_b))
            stop_a, stop_b = ((last[begin[0] : begin[-1]] + 1).tolist() for last in (last_a, last_b))
            named_a, named_b = (
                list(map(self.names.__getitem__, flat[start : stop[-1] if stop else start].tolist()))
                for flat, start, stop in ((flat_a, start_a, stop_a), (flat_b, start_b, stop_b))
            )
            i = j = 0
            found = []
            for x, y in zip(stop_a, stop_b):
                found.append(f"{','.join(named_a[i : x - start_a])}|{','.join(named_b[j : y - start_b])}")
                i, j = x - start_a, y - start_b
            ends = (begin - begin[0]).tolist()
            names += [";".join(found[i:j]) for i, j in zip(ends, ends[1:])]
        return first, flat_b[last_b] << 32 | flat_a[last_a], names


@lru_cache(maxsize=2)
def _aligner(first: str, second: str) -> Aligner:
    """The aligner of this worker process, kept from task to task."""
    return Aligner(first, second)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts in parts of about ``TEXT_BYTES`` bytes."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        cuts = [0, *(np.flatnonzero(np.diff(sizes // TEXT_BYTES)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            if lo < hi:
                yield batch["doc_id"].slice(lo, hi - lo), batch["text"].slice(lo, hi - lo).to_pylist()


def _shard(pairs: np.ndarray) -> np.ndarray:
    return (mixed(pairs.astype(np.uint64)) % np.uint64(SHARDS)).astype(np.int64)


class PairTable(NamedTuple):
    """The pairs of one shard in the order of their hash, with their counts."""

    rows: list[np.ndarray]
    pairs: np.ndarray
    counts: np.ndarray

    def places(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each pair; -1 for those not in the table."""
        at = perfect_hash.places(self.rows, pairs.astype(np.uint64))
        return np.where(self.pairs[at] == pairs, at, -1)


def _save(store: str, table: PairTable) -> str:
    """Write a table to a file of its own; returns the name. A repeated task leaves an unused file at worst."""
    system, folder = fs.FileSystem.from_uri(store)
    system.create_dir(folder, recursive=True)
    name = f"{uuid.uuid4().hex}.arrow"
    columns = [pa.array([[len(r) for r in table.rows]]), pa.array([[np.packbits(r).tobytes() for r in table.rows]], pa.list_(pa.binary()))]
    batch = pa.record_batch([*columns, pa.array([table.pairs.tobytes()]), pa.array([table.counts.tobytes()])], ["sizes", "rows", "pairs", "counts"])
    with system.open_output_stream(f"{folder}/{name}") as out, pa.ipc.new_file(out, batch.schema) as file:
        file.write_batch(batch)
    return name


@lru_cache(maxsize=SHARDS // 4)
def _load(store: str, name: str) -> PairTable:
    system, folder = fs.FileSystem.from_uri(store)
    with system.open_input_file(f"{folder}/{name}") as file:
        row = pa.ipc.open_file(file).read_all().to_pylist()[0]
    rows = [np.unpackbits(np.frombuffer(r, np.uint8), count=n).astype(bool) for n, r in zip(row["sizes"], row["rows"])]
    return PairTable(rows, np.frombuffer(row["pairs"], np.int64), np.frombuffer(row["counts"], np.int64))


def _by_shard(pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of ``pairs`` in each shard."""
    shard = _shard(pairs)
    order = np.argsort(shard, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        if len(part):
            yield int(shard[part[0]]), part


def task_pairs(documents: DataFrame, first: str, second: str) -> DataFrame:
    """(branch, shard, pairs, counts): how often each task links each pair."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, branch = _aligner(first, second), TaskContext.get().partitionId()
        for _, texts in _parts(batches):
            found = aligner.align(texts, groups=False)
            uses = np.bincount(found.used, minlength=len(found.tokens))
            pairs, at = np.unique(found.links, return_inverse=True)
            counts = np.zeros(len(pairs), np.int64)
            np.add.at(counts, at, np.repeat(uses, np.diff(found.first)))
            pairs, counts = pairs[counts > 0], counts[counts > 0]
            for shard, part in _by_shard(pairs):
                columns = [pa.array([branch]), pa.array([shard]), pa.array([pairs[part]]), pa.array([counts[part]])]
                yield pa.RecordBatch.from_arrays(columns, ["branch", "shard", "pairs", "counts"])

    return documents.select("doc_id", "text").mapInArrow(count, "branch long, shard long, pairs array<bigint>, counts array<bigint>")


def count_pairs(documents: DataFrame, first: str, second: str) -> tuple[str, dict[int, str], dict[int, int]]:
    """The folder of pair tables, each shard's file in it, and the highest count of each id of the second vocabulary."""
    spark = documents.sparkSession
    store = new_run_dir(spark, "pair_tables")
    counted = stored(spark, task_pairs(documents, first, second), "task_pairs")

    def hashed(table: pa.Table) -> pa.Table:
        keys = table["pair"].to_numpy()
        rows = perfect_hash.build(keys.astype(np.uint64))
        pairs = np.empty(len(keys), np.int64)
        pairs[perfect_hash.places(rows, keys.astype(np.uint64))] = keys
        return pa.table({"shard": table["shard"][:1], "file": [_save(store, PairTable(rows, pairs, np.zeros(0, np.int64)))]})

    distinct = counted.select("shard", F.explode("pairs").alias("pair")).distinct()
    files = dict(stored(spark, distinct.groupBy("shard").applyInArrow(hashed, "shard long, file string"), "pair_hashes").collect())

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's counts of a shard as a vector in the order of the hash."""
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            table = _load(store, files[row["shard"][0].as_py()])
            dense = np.zeros(len(table.pairs), np.int64)
            dense[table.places(row["pairs"].flatten().to_numpy())] = row["counts"].flatten().to_numpy()
            yield pa.RecordBatch.from_arrays([row["branch"], row["shard"], pa.array([dense.tobytes()])], ["branch", "shard", "vector"])

    def summed(table: pa.Table) -> pa.Table:
        total = np.frombuffer(table["vector"][0].as_py(), np.int64).copy()
        for vector in table["vector"][1:]:
            total += np.frombuffer(vector.as_py(), np.int64)
        return pa.table({"branch": table["branch"][:1], "shard": table["shard"][:1], "vector": [total.tobytes()]})

    schema = "branch long, shard long, vector binary"
    sums = counted.mapInArrow(vectors, schema)
    width = (counted.agg(F.max("branch")).first()[0] or 0) + 1
    while width:
        width //= BRANCHES
        sums = sums.withColumn("branch", F.floor(F.col("branch") / BRANCHES)).groupBy("shard", "branch").applyInArrow(summed, schema)

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Saves a shard's counts; returns its file and the highest count of each second id in it."""
        for row in (r for batch in batches for r in batch.to_pylist()):
            table = _load(store, files[row["shard"]])._replace(counts=np.frombuffer(row["vector"], np.int64))
            ids, at = np.unique(table.pairs >> 32, return_inverse=True)
            highest = np.zeros(len(ids), np.int64)
            np.maximum.at(highest, at, table.counts)
            columns = [pa.array([row["shard"]] * len(ids)), pa.array([_save(store, table)] * len(ids)), pa.array(ids), pa.array(highest)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "file", "id", "highest"])

    done = stored(spark, sums.mapInArrow(finished, "shard long, file string, id long, highest long"), "pair_counts")
    return store, dict(done.select("shard", "file").distinct().collect()), dict(done.groupBy("id").agg(F.max("highest")).collect())


def align_corpus(documents: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document.

    ``first`` is the file of a byte-level vocabulary, ``second`` that of a piece vocabulary which puts a space before a text. ``n_best``
    counts links that are the most frequent of their second id, ``count_sum`` adds up the corpus-wide counts of the document's links, and
    ``groups_sha256`` digests the groups, written like ``a1,a2|b1;a3|b2,b3``; it is empty without tokens.
    """
    rows = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    store, files, highest = count_pairs(rows, first, second)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(first, second)
        for ids, texts in _parts(batches):
            found = aligner.align(texts, groups=True)
            links, begin = found.links, found.first
            counts = np.zeros(len(links), np.int64)
            for shard, part in _by_shard(links):
                if shard in files:
                    table = _load(store, files[shard])
                    at = table.places(links[part])
                    counts[part] = np.where(at < 0, 0, table.counts[at])
            best = counts == np.array([highest.get(b, 0) for b in (links >> 32).tolist()], np.int64)
            # Sums over the links of each piece, then over the pieces of each text.
            sums = [np.diff(np.append(0, np.cumsum(x))[begin]) for x in (best, counts)]
            n_links = np.diff(begin)
            ends = np.append(0, np.cumsum(found.sizes))
            per_text = [np.diff(np.append(0, np.cumsum(x[found.used]))[ends]) for x in (*found.tokens.T, n_links, n_links, *sums)]
            joined = lambda i, j: ";".join(map(found.groups.__getitem__, found.used[i:j].tolist()))
            digests = [hashlib.sha256(joined(i, j).encode()).hexdigest() if i < j else "" for i, j in zip(ends.tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, per_text), pa.array(digests)], ["doc_id", *names])

    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {id_type}, {', '.join(f'{n} bigint' for n in names[:-1])}, groups_sha256 string")


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level and the piece vocabulary line up in every document. ``tokenizers``: the folder of their files, by default ``TOKENIZER_DIR``."""
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_corpus(read_table(spark, folder, "documents"), *files)
