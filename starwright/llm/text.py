"""Vectorised text kernels: whole Arrow batches of documents at a time, with numpy.

A batch's texts lie in one UTF-8 buffer. Word boundaries, word hashes and hashes
of word sequences are computed over that buffer at once, so no Python code runs
per word. A word is a run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; one longer text is handled alone.
CHUNK_BYTES = 1 << 19

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Lower-cases A-Z and leaves every other byte as it is.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each piece holds about ``limit`` bytes of ``text``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's start (one more for the end)."""
    empty = b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else ""
    texts = pc.fill_null(texts, empty)
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    bytes_ = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return bytes_, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit values, so that near values end far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, x)])) for x in (_BASE, inverse))


class Words(NamedTuple):
    """Words of a batch: byte range of each, and each document's first word (one more for the end)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Splits every document into words; a document's edge also ends a word."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~inside))
    return Words(start, end, np.searchsorted(start, offsets))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from differences of one running sum over the buffer."""
    size = 1 << max(CHUNK_BYTES.bit_length(), len(data).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=total[1:])
    return mix((total[words.end] - total[words.start]) * inverse[words.start])


def hash_sequences(hashes: np.ndarray, words: Words, length: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one document, and each run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    factor = np.uint64(int(_BASE) * (2 * salt + 1) & ((1 << 64) - 1))
    out = hashes[:n].copy()
    for i in range(1, length):
        out *= factor
        out += hashes[i : n + i]
    fits = np.ones(n, dtype=bool)
    for i in range(1, length):  # a run must not cross into the next document
        at = words.first[1:-1] - i
        fits[at[(at >= 0) & (at < n)]] = False
    at = np.flatnonzero(fits)
    return mix(out[at]), at
