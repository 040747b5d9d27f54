"""Which character n-grams occur in each text, for whole batches at once.

N-grams are taken over the UTF-8 bytes with A-Z lower-cased and white space as
single bytes. Each is hashed to one of ``SLOTS`` numbers; short ones are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starwright.llm.text import FOLD, IS_SPACE, buffer_of

SLOT_BITS = 22
SLOTS = 1 << SLOT_BITS

_TIDY = FOLD.copy()
_TIDY[IS_SPACE] = 0x20


def codes(texts: pa.Array, sizes: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size: the slot of every n-gram, and the row of ``texts`` it lies in."""
    raw, offsets = buffer_of(texts)
    data = _TIDY[raw].astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    out = []
    for size in sizes:
        n = len(data) - size + 1
        if n <= 0:
            continue
        slot = np.zeros(n, np.uint32)
        for i in range(size):
            slot *= np.uint32(0x01000193)
            slot += data[i : n + i] + np.uint32(size)
        slot *= np.uint32(0x9E3779B1)
        slot >>= np.uint32(32 - SLOT_BITS)
        inside = row[:n] == row[size - 1 :]
        out.append((slot[inside], row[:n][inside]) if not inside.all() else (slot, row[:n]))
    return out


class Presence:
    """Marks which n-grams of a fixed vocabulary occur in each text."""

    def __init__(self, slots: np.ndarray, sizes: tuple[int, ...]) -> None:
        self.sizes = sizes
        self.width = len(slots)
        self._column = np.full(SLOTS, self.width, np.int32)
        self._column[slots] = np.arange(self.width)

    def matrix(self, texts: pa.Array) -> np.ndarray:
        """One row per text and one column per slot: 1 where the n-gram occurs, else 0."""
        out = np.zeros((len(texts), self.width + 1), np.float32)  # the last column takes all other n-grams
        for slot, row in codes(texts, self.sizes):
            out[row, self._column[slot]] = 1
        return out[:, : self.width]


def document_counts(texts: pa.Array, sizes: tuple[int, ...], groups: np.ndarray, n_groups: int) -> np.ndarray:
    """In how many texts of each group every slot occurs."""
    out = np.zeros((n_groups, SLOTS), np.int32)
    found = codes(texts, sizes)
    if found:
        both = np.unique(np.concatenate([(row.astype(np.int64) << SLOT_BITS) | slot for slot, row in found]))
        np.add.at(out, (groups[both >> SLOT_BITS], both & (SLOTS - 1)), 1)
    return out
