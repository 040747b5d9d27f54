"""Bit maps of hashes, of one fixed size, that let tasks leave out rows nobody asks for.

A map has 2**27 bits (16 MB) however large the corpus, so it can go to every task. It
knows every hash that it was made from, and others by chance: where it fills up, tasks
pass on more rows, and the joins behind them still decide.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27
_PARTS = 64
_PART_SIZE = (1 << BITS) // _PARTS


class Bitmap:
    """The marks of one map; on its way to the tasks it is compressed, as most maps are nearly empty."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks

    def __reduce__(self):
        return _unpack, (zlib.compress(self.marks.tobytes(), 1),)


def _unpack(packed: bytes) -> Bitmap:
    return Bitmap(np.frombuffer(zlib.decompress(packed), np.uint8))


def mark(hashes: DataFrame) -> Bitmap:
    """The bit map of the 64-bit hashes in the only column of ``hashes``."""
    bits = hashes.select(F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - BITS).alias("bit")).distinct()

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(_PART_SIZE, np.uint8)
        marks[rows["bit"].to_numpy() % _PART_SIZE] = 1
        return pd.DataFrame({"part": [int(rows["bit"].iloc[0]) // _PART_SIZE], "marks": [np.packbits(marks).tobytes()]})

    out = np.zeros((_PARTS, _PART_SIZE // 8), np.uint8)
    packed = bits.groupBy(F.floor(F.col("bit") / _PART_SIZE).alias("group")).applyInPandas(pack, "part int, marks binary")
    for part in packed.collect():  # _PARTS rows at most
        out[part["part"]] = np.frombuffer(part["marks"], np.uint8)
    return Bitmap(out.ravel())


def marked(bitmap: Bitmap, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash is in the map."""
    bit = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return (bitmap.marks[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1


def is_marked(bitmap: Bitmap, hashes: Column) -> Column:
    """``marked`` as a column over 64-bit hashes that aren't null."""

    @F.pandas_udf("boolean")
    def look_up(values: pd.Series) -> pd.Series:
        return pd.Series(marked(bitmap, values.to_numpy(np.int64).view(np.uint64)))

    return look_up(hashes)
