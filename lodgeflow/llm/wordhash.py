"""Words of many texts at once, as arrays of places and 64-bit hashes.

Works on UTF-8 bytes in pieces of bounded size, so that the memory needed follows the number of words and not
a multiple of the text. Equal words have equal hashes; callers verify words where that matters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 17
_step = np.uint64(0x9E3779B97F4A7C15)
_back = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_letters = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

# Which bytes belong to words: all but ASCII white space, or ASCII letters and digits with all other scripts.
VISIBLE = np.ones(256, bool)
VISIBLE[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


class Words(NamedTuple):
    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray
    first: np.ndarray  # first word of each text, and the number of words

    def text(self, lo: int, hi: int) -> bytes:
        """Words ``lo`` to ``hi`` as written, joined by one space."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.start[lo:hi].tolist(), self.end[lo:hi].tolist()))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * PIECE)
        for k, base in enumerate((_step, _back)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _pieces(data: np.ndarray, cuts: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about ``PIECE`` bytes that no word crosses."""
    lo, stop = int(cuts[0]), int(cuts[-1])
    while lo < stop:
        hi = min(lo + PIECE, stop)
        border = int(cuts[np.searchsorted(cuts, hi)])
        while hi < border:
            gaps = np.flatnonzero(~inside[data[hi : min(hi + 4096, border)]])
            if len(gaps):
                hi += int(gaps[0])
                break
            hi = min(hi + 4096, border)
        yield lo, hi
        lo = hi


def split_words(column: pa.Array, inside: np.ndarray, lower: bool = False) -> Words:
    """The words of a string column; null has none. ``lower``: A-Z hash like a-z."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, values = column.buffers()
    cuts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    letters = np.where(inside, _letters, 0).astype(np.uint64)
    if lower:
        letters[65:91] = letters[97:123]
    starts, ends, hashes = [], [], []
    for lo, hi in _pieces(data, cuts, inside):
        part = data[lo:hi]
        within = inside[part]
        borders = cuts[np.searchsorted(cuts, lo, "right") : np.searchsorted(cuts, hi)] - lo
        begins, finishes = within.copy(), within.copy()
        begins[1:] &= ~within[:-1]
        begins[borders] = within[borders]
        finishes[:-1] &= ~within[1:]
        finishes[borders - 1] = within[borders - 1]
        start = np.flatnonzero(begins)
        if len(start):
            power, back = _power_tables(hi - lo)
            hashes.append(mixed(np.add.reduceat(letters[part] * power[: hi - lo], start) * back[start]))
            starts.append(start + lo)
            ends.append(np.flatnonzero(finishes) + 1 + lo)
    joined = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((starts, np.int64), (ends, np.int64), (hashes, np.uint64))]
    return Words(data, *joined, np.searchsorted(joined[0], cuts))


def window_hashes(words: Words, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each word on; windows that cross texts are included."""
    n = max(0, len(words.hash) - length + 1)
    total = np.full(n, length, np.uint64)
    for k in range(length):
        total = total * _step + words.hash[k : k + n]
    return mixed(total)


def whole_windows(words: Words, length: int) -> np.ndarray:
    """Whether the ``length`` words from each word on lie in one text."""
    n = max(0, len(words.hash) - length + 1)
    inside = np.ones(n, bool)
    for end in np.unique(words.first[1:]).tolist():
        inside[max(0, end - length + 1) : end] = False
    return inside
