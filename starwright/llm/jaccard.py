"""Exact Jaccard join of documents on word n-grams, by T-occurrence search.

Two documents whose n-gram sets are alike enough share at least T of them. As in
DivideSkip, a document's inverted lists are divided: the T - k longest are set aside,
and any partner must then turn up in at least k of the short ones. The short lists are merged
(here by joins on the n-gram) to find candidates; the long ones are only probed, by
binary search, for the overlap that a candidate still lacks.

Documents with equal sets are one node. Nodes that are known to be connected need no
further comparison. So each node first meets one other that shares one of its smallest
n-gram hashes, which near copies mostly do. Lists that still hold several groups are then
compared with a few of their own members, and only nodes that remain apart meet all
others. A large group of near copies thus costs a few comparisons per member, while no
link between groups is lost.

Nodes that meet in a list are also compared by parity: ``PARITY_BITS`` bits, of which every
n-gram of a set flips one. Sets differ in at least as many n-grams as bits, so nodes with too
many differing bits can't be linked, and the join leaves them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.bitmaps import mark, marked
from starwright.llm.links import stars
from starwright.llm.text import FOLD, buffer_of, chunks, find_words, hash_sequences, hash_words, mix
from starwright.session import Staged

NGRAM = 4
LEAST_PERCENT = 85
_COUNTERS = 1 << 20
_COUNTER_PARTS = 256
#: How many of a document's short lists a partner must turn up in; fewer only where the sets are smaller.
OCCURRENCES = 8
#: All remaining pairs are compared at once when they are at most this many times the rows of the short lists.
_FEW_PAIRS = 4
#: How many of its smallest n-gram hashes a node looks for its first partners by.
_SKETCH = 3
#: About how many members of each open list all its others meet first; every further pass takes this many times more.
_HUBS = 64
PARITY_BITS = 512
_PARITY = [f"parity{i}" for i in range(PARITY_BITS // 64)]


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text: row, hash (both sorted), and where each row begins (one more for the end)."""
    data, offsets = buffer_of(texts)
    data = FOLD[data]
    words = find_words(data, offsets)
    hashes = hash_words(data, words)
    grams, at = hash_sequences(hashes, words, size)
    row = np.searchsorted(words.first, at, side="right") - 1
    for length in range(1, size):  # a shorter text is one n-gram as a whole
        short, begin = hash_sequences(hashes, words, length, salt=length)
        of = np.searchsorted(words.first, begin, side="right") - 1
        whole = words.counts[of] == length
        grams, row = np.concatenate([grams, short[whole]]), np.concatenate([row, of[whole]])
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return row[new], grams[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _nodes(grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size of each set, and a hash of the whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)))])
    size = np.diff(bounds)
    return size, mix(total[bounds[1:]] - total[bounds[:-1]] + size.astype(np.uint64))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(44)).astype(np.int64)


def _list_lengths(docs: DataFrame, size: int) -> np.ndarray:
    """Counts of all n-grams in a table of fixed size, which tell long inverted lists from short ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for batch in chunks(batches):
            total += np.bincount(_slot(ngram_sets(batch.column("text"), size)[1]), minlength=_COUNTERS)
        yield _parts(range(_COUNTER_PARTS), total.reshape(_COUNTER_PARTS, -1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        if sums:
            yield _parts(sums, np.array(list(sums.values())))

    def _parts(numbers, counts: np.ndarray) -> pa.RecordBatch:
        rows = np.minimum(counts, 0xFFFFFFFF).astype(np.uint32)
        return pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())],
                                          names=["part", "counts"])

    schema = "part int, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    out = np.zeros((_COUNTER_PARTS, _COUNTERS // _COUNTER_PARTS), np.uint32)
    for row in summed.collect():  # one row per part
        out[row["part"]] = np.frombuffer(row["counts"], np.uint32)
    return out.ravel()


class _ShortLists(NamedTuple):
    """The short lists of a batch: row, n-gram and place (shortest list first); node, size, smallest n-grams and parity of each row."""

    row: np.ndarray
    grams: np.ndarray
    place: np.ndarray
    node: np.ndarray
    size: np.ndarray
    sketch: np.ndarray
    parity: np.ndarray


def _parity(row: np.ndarray, grams: np.ndarray, rows: int) -> np.ndarray:
    """Per row, ``PARITY_BITS`` bits in 64-bit numbers: whether an odd number of its n-grams flips each bit."""
    bit = (mix(grams) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(row * PARITY_BITS + bit, minlength=rows * PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(rows, PARITY_BITS), axis=1).view(np.int64)


def _short_lists(batch: pa.RecordBatch, size: int, percent: int, lengths: np.ndarray) -> _ShortLists:
    """All but the T - ``OCCURRENCES`` longest lists of each document, T being the least overlap with any partner."""
    row, grams, bounds = ngram_sets(batch.column("text"), size)
    count, node = _nodes(grams, bounds)
    short = count - np.maximum((percent * count + 99) // 100 - OCCURRENCES, 0)
    order = np.lexsort((lengths[_slot(grams)], row))  # ties stay in the order of the hashes
    place = np.arange(len(row)) - bounds[row]
    keep = place < short[row]
    smallest = np.minimum(bounds[:-1, None] + np.arange(_SKETCH), np.maximum(bounds[1:, None] - 1, 0))
    sketch = grams[smallest] if len(grams) else np.zeros((len(count), _SKETCH), np.uint64)
    return _ShortLists(row[keep], grams[order[keep]], place[keep], node, count, sketch, _parity(row, grams, len(count)))


def _overlaps(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, dtype=bool)
            for i, (x, y) in enumerate(zip(batch.column("grams_a"), batch.column("grams_b"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(x) > len(y):
                    x, y = y, x
                at = np.searchsorted(y, x)
                both = np.count_nonzero(y[np.minimum(at, len(y) - 1)] == x)
                linked[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(linked)), batch.column("b").filter(pa.array(linked))], names=["a", "b"])

    return run


def _reach(size: Column, other: Column, percent: int) -> Column:
    """How many of a set's short lists hold ``OCCURRENCES`` common n-grams, if it links with a set of the other size."""
    return size - F.ceil(percent * (size + other) / (100 + percent)) + OCCURRENCES


def _sets_of(docs: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """``node`` and ``grams``, its sorted n-gram hashes, of every node in ``pairs``."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = mark(nodes)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            _, grams, bounds = ngram_sets(batch.column("text"), size)
            count, node = _nodes(grams, bounds)
            pick = np.flatnonzero(marked(wanted, node) & (count > 0))
            _, first = np.unique(node[pick], return_index=True)
            pick = pick[first]
            yield pa.RecordBatch.from_arrays([pa.array(node[pick].view(np.int64)), pa.array([grams[bounds[i] : bounds[i + 1]].tobytes() for i in pick], pa.binary())],
                                             names=["node", "grams"])

    return docs.select("text").mapInArrow(sets, "node long, grams binary").groupBy("node").agg(F.first("grams").alias("grams"))


def _nodes_with_lists(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``node``, ``size``, ``sketch``, ``lists`` (n-gram and place) and parity of every node that shares a short list with another."""
    lengths = _list_lengths(docs, size)

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = _short_lists(batch, size, percent, lengths)
            yield pa.RecordBatch.from_arrays([pa.array(found.grams.view(np.int64)), pa.array(found.node[found.row].view(np.int64))], names=["gram", "node"])

    ends = docs.select("text").mapInArrow(members, "gram long, node long").groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    shared = mark(ends.where("low < high").select("gram"))

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = _short_lists(batch, size, percent, lengths)
            pick = marked(shared, found.grams)
            held, count = np.unique(found.row[pick], return_counts=True)
            entries = pa.StructArray.from_arrays([pa.array(found.grams[pick].view(np.int64)), pa.array(found.place[pick], pa.int32())], names=["gram", "place"])
            yield pa.RecordBatch.from_arrays([
                pa.array(found.node[held].view(np.int64)), pa.array(found.size[held], pa.int32()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(held) + 1) * _SKETCH, pa.int32()), pa.array(found.sketch[held].ravel().view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), entries), *[pa.array(column) for column in np.ascontiguousarray(found.parity[held].T)]], names=["node", "size", "sketch", "lists", *_PARITY])

    schema = "node long, size int, sketch array<long>, lists array<struct<gram: long, place: int>>, " + ", ".join(f"{name} long" for name in _PARITY)
    return docs.select("text").mapInArrow(lists, schema).dropDuplicates(["node"])


def _first_partners(nodes: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of each node and the smallest node that has one of its smallest n-grams among its own."""
    sketches = nodes.select("node", F.explode(F.array_distinct("sketch")).alias("gram"))
    lowest = sketches.groupBy("gram").agg(F.min("node").alias("a"), F.max("node").alias("high")).where("a < high").select("gram", "a")
    return sketches.join(lowest, "gram").where("a < node").select("a", F.col("node").alias("b")).distinct()


def _partners(members: DataFrame, hubs: int | None, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of different groups that meet in enough short lists: all pairs, or those with about ``hubs`` members of each list."""
    chance = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) * F.col("all")
    a, b = (members if hubs is None else members.where(chance < hubs * (1 << 30))).alias("a"), members.alias("b")
    fits = ((F.col("a.gram") == F.col("b.gram")) & (F.col("a.group") != F.col("b.group"))
            & (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
            & (F.col("a.place") < _reach(F.col("a.size"), F.col("b.size"), percent))
            & (F.col("b.place") < _reach(F.col("b.size"), F.col("a.size"), percent)))
    differing = sum((F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}"))) for name in _PARITY), F.lit(0))
    fits &= (100 + percent) * differing <= (100 - percent) * (F.col("a.size") + F.col("b.size"))
    if hubs is None:
        fits &= F.col("a.node") < F.col("b.node")
    met = a.join(b, fits).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"),
                                 F.least("a.size", "b.size").alias("smaller"))
    return (met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("lists"), F.first("smaller").alias("smaller"))
            .where(F.col("lists") >= F.least(F.lit(OCCURRENCES), F.ceil(F.col("smaller") * percent / 100))).select("a", "b"))


def _confirm(docs: DataFrame, partners: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are alike enough."""
    pairs = Staged(partners, "pairs")
    held = _sets_of(docs, pairs.df, size)
    checked = (pairs.df.join(held.select(F.col("node").alias("b"), F.col("grams").alias("grams_b")), "b")
               .join(held.select(F.col("node").alias("a"), F.col("grams").alias("grams_a")), "a").select("a", "b", "grams_a", "grams_b"))
    links = Staged(checked.mapInArrow(_overlaps(percent), "a long, b long"), "links").df
    pairs.remove()
    return links


def _grouped(links: DataFrame) -> DataFrame:
    return stars(links).df.toDF("node", "group")


def _link_nodes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``group``, the smallest node reachable by links, of all nodes (set hashes) that link with a smaller one."""
    nodes = Staged(_nodes_with_lists(docs, size, percent), "lists")
    groups = _grouped(_confirm(docs, _first_partners(nodes.df), size, percent))
    hubs = _HUBS
    while True:
        named = nodes.df.join(groups, "node", "left").select("node", "size", F.coalesce("group", "node").alias("group"), *_PARITY, F.inline("lists"))
        early = F.col("place") < _reach(F.col("size"), F.col("size"), percent)
        inside = named.groupBy("gram", "group").agg(F.count(F.lit(1)).alias("n"), F.sum(early.cast("long")).alias("early"))
        apart = inside.groupBy("gram").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("groups"), F.sum("early").alias("early"),
                                           F.sum(F.col("early") * F.col("early")).alias("within"))
        still_open = Staged(apart.where("groups > 1"), "open")
        pairs_left, rows, longest = still_open.df.agg(F.sum(F.expr("(early * early - within) / 2")), F.sum("all"), F.max("all")).first()
        if not rows:
            break
        last = hubs >= longest or pairs_left <= _FEW_PAIRS * rows
        members = Staged(named.join(still_open.df.select("gram", "all"), "gram"), "members")
        links = _confirm(docs, _partners(members.df, None if last else hubs, percent), size, percent)
        groups = _grouped(links.unionByName(groups.toDF("a", "b")))
        still_open.remove()
        members.remove()
        if last:
            break
        hubs *= _HUBS
    nodes.remove()
    return groups


def join_similar(docs: DataFrame, size: int = NGRAM, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document, one row per row of ``docs``.

    A document's set holds its distinct runs of ``size`` words, with A-Z lower-cased, or the
    whole text as one run if it is shorter. Documents link when the intersection of their
    sets is at least ``percent`` percent of the union. ``component_id`` is the smallest id
    reachable by links. A null or blank text has an empty set and links with nothing; a row
    without an id is judged, but never gives its component a name. Other columns are ignored.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            _, grams, bounds = ngram_sets(batch.column("text"), size)
            count, node = _nodes(grams, bounds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(node.view(np.int64))], names=["doc_id", "n_shingles", "node"])

    described = Staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, node long"), "documents").df
    groups = _link_nodes(docs, size, percent)
    filled = described.where("n_shingles > 0")
    first = filled.groupBy("node").agg(F.min("doc_id").alias("first")).join(groups, "node", "left")
    first = first.select("node", "first", F.coalesce("group", "node").alias("group"))
    names = first.groupBy("group").agg(F.min("first").alias("component_id"))
    by_node = first.join(names, "group").select("node", "component_id")
    linked = filled.join(by_node, "node").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def group_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return join_similar(spark.read.parquet(f"{source_dir}/documents.parquet"))
