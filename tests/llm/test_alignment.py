"""Aligned vocabularies against encoding whole texts with both libraries, on invented texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lodgeflow.llm import alignment, perfect_hash

SCHEMA = "doc_id long, text string, n_a string, shard int"


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def invented() -> list[str | None]:
    pick = random.Random(4)
    letters = "aaeeinrst" * 3 + "bcdéüßøЖ中😀'’.,-123́"
    spaces = [" "] * 30 + ["  ", "\n", "\t", " \n ", " ", "　", "\x1c"]
    words = ["".join(pick.choices(letters, k=pick.randint(1, 9))) for _ in range(200)] + ["don't", "the", "<|endoftext|>", "<s>", "<0x41>", "A\x00b"]
    texts: list[str | None] = ["".join(pick.choice(words) + pick.choice(spaces) for _ in range(pick.randint(1, 60))) for _ in range(150)]
    # The mark that the second vocabulary writes for spaces is not given back.
    texts += [None, "", " ", "  \n", " lead", "trail ", texts[3], "a▁b only here: qzxqzx", "one " * 3000, "x" * 5000]
    return texts


def expected(texts: list[str | None], first: str, second: str) -> list[tuple]:
    """(n_a, n_b, links, groups) of every whole text, from the libraries' own tokens."""
    a, b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    letters = alignment._byte_letters()
    out = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            out.append((0, 0, [], None))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        links, groups, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(",".join(map(str, ids_a[i:x])) + "|" + ",".join(map(str, ids_b[j:y])))
            links.append((ids_a[x - 1], ids_b[y - 1]))
            i, j = x, y
        out.append((len(ids_a), len(ids_b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return out


def test_alignment_matches_whole_texts(spark, files):
    texts = invented()
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_corpus(rows, *files).collect()}
    want = expected(texts, *files)
    counts = Counter(link for w in want for link in w[2])
    highest: dict[int, int] = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, (n_a, n_b, links, digest) in enumerate(want):
        best = sum(counts[x] == highest[x[1]] for x in links)
        assert found[i] == (n_a, n_b, len(links), len(links), best, sum(counts[x] for x in links), digest or ""), texts[i]


def test_empty_table_and_null_ids(spark, files):
    assert alignment.align_corpus(spark.createDataFrame([], SCHEMA), *files).collect() == []
    out = alignment.align_corpus(spark.createDataFrame([(None, None, "x", 1), (None, "a a", "x", 1)], SCHEMA), *files)
    assert sorted(r.n_links for r in out.collect()) == [0, 2]


def test_perfect_hash_gives_every_key_its_own_place():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n, np.uint64))
        rows = perfect_hash.build(keys)
        assert sorted(perfect_hash.places(rows, keys).tolist()) == list(range(len(keys)))


def test_groups_are_kept_by_piece(files):
    """One string for each distinct piece, not for each of its tokens, also where pieces are named in several steps."""
    words = [f"{i}unlikely{i * 7}words" for i in range(alignment.PIECES_AT_ONCE + 500)]
    found = alignment.Aligner(*files).align([" ".join(words), None, words[0]], groups=True)
    assert len(found.groups) == len(found.tokens) == len(words)
    assert [g.count("|") for g in found.groups] == np.diff(found.first).tolist()
    tokens = [[sum(len(x.split("|")[i].split(",")) for x in g.split(";")) for i in (0, 1)] for g in found.groups]
    assert tokens == found.tokens.tolist()


def test_pieces_are_encoded_in_runs_with_the_tokens_they_have_alone(files, monkeypatch):
    aligner = alignment.Aligner(*files)
    pieces = list({p: 0 for t in invented() if t and "▁" not in t for p in alignment._cut(t)})
    encoded = []
    ids = aligner._ids
    monkeypatch.setattr(aligner, "_ids", lambda texts: encoded.append(len(texts)) or ids(texts))
    together = aligner._encode(pieces, 0)
    assert encoded[0] == -(-len(pieces) // alignment.PIECES_IN_RUN)
    lost = ["a▁b", *pieces]
    for found, alone in ((together, aligner._one_by_one(pieces, 0)), (aligner._encode(lost, 7), aligner._one_by_one(lost, 7))):
        assert all(np.array_equal(x, y) for x, y in zip(found, alone, strict=True))
