"""Token ids of whole texts from a tokenizer file, with every distinct piece of text encoded once.

Texts are cut at single spaces between visible characters. No token of the supported vocabularies
spans such a place, so the tokens of a text are those of its pieces in order, and a text of any length
is encoded in small parts. Pieces repeat far more than texts do: a bounded table remembers them.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CAPACITY = 1_000_000
BATCH_BYTES = 1 << 18

_cut = re.compile(r"(?<=\S) (?=\S)").split
# İ is left out: in lower case it ends in a combining mark, which joins the full stop.
_spoken = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ſ]+[.,]")
_ready: dict[tuple[str, bool], TextEncoder] = {}


class TextEncoder:
    """Token ids of texts, or only their number.

    ``lead``: whether a word is encoded together with the space before it, as byte-level vocabularies do.
    """

    def __init__(self, path: str, lead: bool, lengths_only: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.space = " " if lead else ""
        self.counts = lengths_only
        self.value = len if lengths_only else (lambda encoded: struct.pack(f"<{len(encoded)}I", *encoded.ids))
        self.known: dict[str, int | bytes] = {}

    def _encode(self, texts: list[str]) -> list:
        """Values of texts, handed to the library in batches of about equal bytes."""
        out, batch, size = [], [], 0
        for text in texts:
            batch.append(text)
            size += len(text)
            if size >= BATCH_BYTES:
                out += map(self.value, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))
                batch, size = [], 0
        return out + [self.value(e) for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]

    def learn(self, new: set[str], needed: Iterable[str]) -> None:
        """Add ``new`` pieces that follow a space to the table; when it is full, it starts again from the ``needed`` ones."""
        if len(self.known) + len(new) > CAPACITY:
            new |= self.known.keys() & set(needed)
            self.known = {}
        # A word and the full stop or comma after it are separate tokens, and the word alone is more common.
        ended = {p for p in new if _spoken.fullmatch(p)}
        plain = list((new - ended) | {p[:-1] for p in ended if p[:-1] not in self.known})
        self.known.update(zip(plain, self._encode([self.space + p for p in plain])))
        if ended:
            mark = dict(zip(".,", self._encode([".", ","])))
            self.known.update((p, self.known[p[:-1]] + mark[p[-1]]) for p in ended)

    def values(self, texts: list[str]) -> list[list]:
        """For each text the values of its pieces in order: counts, or ids as little-endian 32-bit integers."""
        # Arrow splits the texts and numbers the distinct pieces, so Python handles each of these once per batch.
        parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        cuts = parts.offsets.to_numpy().tolist()
        coded = parts.flatten().dictionary_encode()
        pieces, order = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().tolist()
        firsts = self._encode([pieces[order[at]] for at in cuts[:-1]]) if self.space else None
        known = list(map(self.known.get, pieces))
        new = {q for q, v in zip(pieces, known) if v is None and q and not (q[0].isspace() or q[-1].isspace())}
        if new:
            self.learn(new, pieces)
            known = list(map(self.known.get, pieces))
        if firsts is None:
            known = [v if q else 0 if self.counts else b"" for q, v in zip(pieces, known)]
        out = []
        for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
            found = list(map(known.__getitem__, order[lo:hi]))
            if firsts is not None:
                first = pieces[order[lo]]
                found[0] = firsts[i] if first and not first[-1].isspace() else None
            if None in found:  # white space beside a space: cut only where it is safe
                first, *rest = _cut(texts[i])
                found = self._encode([first, *(self.space + q for q in rest)])
            out.append(found)
        return out


def text_encoder(path: str, lead: bool, lengths_only: bool) -> TextEncoder:
    """The encoder of this worker process, kept from task to task."""
    key = (path, lengths_only)
    if key not in _ready:
        _ready[key] = TextEncoder(path, lead, lengths_only)
    return _ready[key]
