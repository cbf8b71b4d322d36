"""Minimal perfect hashing: n distinct 64-bit keys get the places 0 to n - 1, with about three bits of memory for each.

Keys are thrown into a row of twice as many cells. Those alone in their cell are placed; the others go on to another row. A key's place is
the number of occupied cells before its own. Keys that were not in the set get some place or none, so callers keep the keys by place and
compare.
"""

from __future__ import annotations

import numpy as np

from .wordhash import mixed

_STEP = 0xD6E8FEB86659FD93


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys + np.uint64((level + 1) * _STEP % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The rows of occupied cells for distinct unsigned ``keys``."""
    rows = []
    while len(keys):
        cells = _cells(keys, len(rows), 2 * len(keys))
        occupied = np.bincount(cells, minlength=2 * len(keys)) == 1
        rows.append(occupied)
        keys = keys[~occupied[cells]]
    return rows


def places(rows: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The place of each key; -1 for some keys that were not in the set."""
    out = np.full(len(keys), -1, np.int64)
    left, before = np.arange(len(keys)), 0
    for level, occupied in enumerate(rows):
        cells = _cells(keys[left], level, len(occupied))
        found = occupied[cells]
        rank = np.cumsum(occupied)
        out[left[found]] = before + rank[cells[found]] - 1
        left, before = left[~found], before + int(rank[-1])
    return out
