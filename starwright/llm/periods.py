"""Finds stretches of words that repeat periodically, such as looped output or pasted lists.

A run is a stretch in which words ``period`` apart are equal and which no neighbouring word
extends. In a run, the text from its first word and the text from one period later start
alike: they are a maximal pair, equal for as long as the run lasts and preceded by
different words. Conversely, a maximal pair that is equal over several times its distance
is a run as it stands.

Maximal pairs are enumerated bottom-up over the LCP intervals of a suffix array. Each
interval holds the places where its words begin, in order and with the word to their left.
Where two intervals join, only neighbouring places can be one period apart, so each place of
the smaller interval meets the next ones of the larger. All texts of a batch share one
suffix array, built by whole-array sorts; words are numbered per document, so that equal
stretches never cross documents.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starwright.llm.text import buffer_of, chunks, find_words, hash_words, mix

LEAST_REPEATS = 4
LEAST_WORDS = 6


def _suffixes(ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and classes of places: places of one class in the n-th array start with the same 2**n words."""
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    new = np.ones(n, dtype=bool)  # where a class begins in ``order``
    new[1:] = ids[order[1:]] != ids[order[:-1]]
    number = np.empty(n, np.int32)
    number[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    classes, width = [number], 1
    while True:
        shared = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(shared):
            return order, classes
        at = order[shared]
        second = np.where(at + width < n, number[np.minimum(at + width, n - 1)], -1)
        by = np.lexsort((second, number[at]))
        at, first, second = at[by], number[at[by]], second[by]
        order[shared] = at
        new[shared[1:]] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        number = number.copy()
        number[at] = shared[np.maximum.accumulate(np.where(new[shared], np.arange(len(shared)), 0))]
        classes.append(number)
        width *= 2


def _common(classes: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the texts from each place in ``a`` and in ``b`` have in common."""
    n, length = len(classes[0]), np.zeros(len(a), np.int64)
    for power in reversed(range(len(classes))):
        x, y = a + length, b + length
        inside = (x < n) & (y < n)
        same = inside & (classes[power][np.where(inside, x, 0)] == classes[power][np.where(inside, y, 0)])
        length += same.astype(np.int64) << power
    return length


def find_runs(ids: np.ndarray, repeats: int = LEAST_REPEATS, words: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and smallest period of every run in a sequence of numbers, ordered by start and period.

    Runs have at least ``words`` members and ``repeats`` periods (2 at least).
    """
    if len(ids) < words:
        return np.zeros((0, 3), np.int64)
    order, classes = _suffixes(ids)
    least = min(max(words - period, (repeats - 1) * period) for period in range(1, words + 1))
    coarse = classes[min(least.bit_length(), len(classes)) - 1]
    near = np.flatnonzero(coarse[order[1:]] == coarse[order[:-1]])
    common = _common(classes, order[near], order[near + 1])
    near, common = near[common >= least], common[common >= least]
    left = np.concatenate([[-1], ids[:-1]]).tolist()
    periods: dict[tuple[int, int], int] = {}

    def join(a: list[int], b: list[int], length: int) -> list[int]:
        """Joins two intervals whose texts have ``length`` words in common, and notes the runs that begin in one of them."""
        if len(a) < len(b):
            a, b = b, a
        for place in b:
            k = bisect(a, place)
            for other in a[max(k - 1, 0) : k + 1]:
                period = abs(place - other)
                if length + period >= max(words, repeats * period) and left[place] != left[other]:
                    run = min(place, other), length + period
                    periods[run] = min(period, periods.get(run, period))  # two periods apart are a pair, too
        for place in b:
            insort(a, place)
        return a

    held: list[list[int]] = []  # open intervals, each with the next one's words in common
    bounds: list[int] = []
    last = -2
    for at, length, place, following in zip(near.tolist(), common.tolist(), order[near].tolist(), order[near + 1].tolist()):
        if at != last + 1:
            while bounds:
                top = held.pop()
                held[-1] = join(held[-1], top, bounds.pop())
            held = [[place]]
        while bounds and bounds[-1] >= length:
            top = held.pop()
            held[-1] = join(held[-1], top, bounds.pop())
        bounds.append(length)
        held.append([following])
        last = at
    while bounds:
        top = held.pop()
        held[-1] = join(held[-1], top, bounds.pop())
    runs = np.array([(start, length, period) for (start, length), period in periods.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every whole text, one row per row of ``docs``.

    Words end at ASCII white space and are compared unchanged. ``runs`` lists start (the
    word's number from 0), length and smallest period of every run of at least
    ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods, by start and period. ``collapsed``
    keeps the first period of each run and all words outside runs, joined by one space. A
    null or blank text has no words, no runs and an empty ``collapsed``. Repeated rows and
    rows without an id are treated like all others, and other columns are ignored.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", run_type), ("collapsed", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = buffer_of(batch.column("text"))
            words = find_words(data, offsets)
            row = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), words.counts)
            _, ids = np.unique(hash_words(data, words) + mix(row + np.uint64(1)), return_inverse=True)
            runs = find_runs(ids)
            of = np.searchsorted(words.first, runs[:, 0], side="right") - 1
            change = np.zeros(len(ids) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            raw, spans = data.tobytes(), list(zip(words.start[kept].tolist(), words.end[kept].tolist()))
            bounds = np.concatenate([[0], np.cumsum(kept)])[words.first].tolist()
            texts = [b" ".join([raw[x:y] for x, y in spans[a:b]]) for a, b in zip(bounds, bounds[1:])]
            listed = pa.StructArray.from_arrays([pa.array(c) for c in (runs[:, 0] - words.first[of], runs[:, 1], runs[:, 2])], fields=list(run_type.value_type))
            ends = pa.array(np.searchsorted(of, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(ends, listed, type=run_type),
                                              pa.array(texts, pa.binary()).cast(pa.string())], schema=schema)

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
