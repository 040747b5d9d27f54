"""Removes word sequences that repeat from earlier documents.

Every run of ``WINDOW`` words is an edge of a de Bruijn graph over the corpus, and a
document is a path through it. Only edges that documents share matter, so three
passes narrow the graph down:

1. Each edge is led by its smallest inner run of ``ANCHOR`` words. Anchors found in one
   document only are out; the others are marked in a bit map of fixed size.
2. Consecutive edges with one anchor are grouped within their text into a path of up to
   ``PATH_EDGES`` edges. Copies of a whole path are represented by the one in the smallest
   document. As texts can share an anchor and then differ, different paths can have edges in
   common, so joins of the paths' single edges show which ones a still smaller document has.
3. The results return to their source coordinates, document and first word, where the
   words are hashed again and must agree before they are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.bitmaps import Bitmap, is_marked, mark, marked
from starwright.llm.text import Words, buffer_of, chunks, find_words, hash_sequences, hash_words
from starwright.session import Staged

WINDOW = 13
ANCHOR = 6
PATH_EDGES = 8  # at most WINDOW, so that a path's first and last edge hold all its words


def _paths(data: np.ndarray, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Edges of a batch and their paths: edge hashes, then each path's first edge, its first word, anchor, key and length."""
    edges, at = hash_sequences(hashes, words, WINDOW)
    if not len(edges):
        none = np.zeros(0, np.int64)
        return edges, none, none, edges, edges, none
    inner, inner_at = hash_sequences(hashes, words, ANCHOR, salt=1)
    everywhere = np.full(len(hashes) + WINDOW, ~np.uint64(0))
    everywhere[inner_at] = inner
    reach = WINDOW - ANCHOR + 1
    anchor = np.minimum.reduce([everywhere[i : i + len(hashes)] for i in range(reach)])[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (anchor[1:] != anchor[:-1])
    begin = np.flatnonzero(new)
    order = np.arange(len(at))
    first = np.flatnonzero((order - begin[np.cumsum(new) - 1]) % PATH_EDGES == 0)
    length = np.diff(np.append(first, len(at)))
    key = edges[first] * np.uint64(0x9E3779B97F4A7C15) + edges[first + length - 1] + length.astype(np.uint64)
    return edges, first, at[first], anchor[first], key, length


def _batch_paths(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    data, offsets = buffer_of(batch.column("text"))
    words = find_words(data, offsets)
    found = _paths(data, words, hash_words(data, words))
    row = np.searchsorted(words.first, found[2], side="right") - 1
    return (words, row, *found)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        _, row, _, _, _, anchor, _, _ = _batch_paths(batch)
        yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), batch.column("doc_id").take(pa.array(row))], names=["anchor", "doc_id"])


def _path_rows(shared: Bitmap, with_edges: bool):
    """A function for ``mapInArrow``: the paths whose anchor is shared, with coordinates or with the hashes of their edges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, row, edges, first, word, anchor, key, length = _batch_paths(batch)
            pick = np.flatnonzero(marked(shared, anchor))
            columns = [pa.array(key[pick].view(np.int64)), batch.column("doc_id").take(pa.array(row[pick]))]
            if with_edges:
                ends = np.concatenate([[0], np.cumsum(length[pick])])
                of = np.repeat(first[pick] - ends[:-1], length[pick]) + np.arange(ends[-1])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(edges[of].view(np.int64))))
            else:
                columns.append(pa.array((word - words.first[row])[pick], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=["path", "doc_id", "edges" if with_edges else "word"])

    return run


def find_repeats(docs: DataFrame) -> DataFrame:
    """Paths with words to remove: ``doc_id``, ``word`` (the path's first), ``path`` (its key) and ``edges`` (a bit per edge).

    An edge is marked if its words also occur, as an edge, in a document with a smaller id.
    """
    named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    anchors = named.mapInArrow(_anchors, "anchor long, doc_id long").groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = mark(anchors.where("low < high").select("anchor"))
    paths = Staged(named.mapInArrow(_path_rows(shared, True), "path long, doc_id long, edges array<long>")
                   .groupBy("path").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.first("edges").alias("edges")), "paths").df
    edges = paths.select("path", "first_doc", F.posexplode("edges").alias("place", "edge"))
    earliest = edges.groupBy("edge").agg(F.min("first_doc").alias("low"), F.max("first_doc").alias("high")).where("low < high")
    earliest = Staged(earliest.select("edge", "low"), "edges").df
    later = edges.where(is_marked(mark(earliest.select("edge")), F.col("edge"))).join(earliest, "edge").where("low < first_doc")
    marks = later.groupBy("path").agg(F.bit_or(F.element_at(F.array(*[F.lit(1 << i) for i in range(PATH_EDGES)]), F.col("place") + 1)).alias("marks"))
    known = paths.select("path", "first_doc", "last_doc").join(marks, "path", "left").where("first_doc < last_doc OR marks IS NOT NULL")
    found = named.mapInArrow(_path_rows(shared, False), "path long, doc_id long, word long").join(known, "path")
    every = (1 << PATH_EDGES) - 1
    removed = F.when(F.col("doc_id") > F.col("first_doc"), every).otherwise(F.coalesce("marks", F.lit(0)))
    return found.select("doc_id", "word", "path", removed.alias("edges")).where("edges > 0")


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops the marked words of each text, after comparing every mark with the words at its coordinates."""
    for batch in chunks(batches):
        data, offsets = buffer_of(batch.column("text"))
        words = find_words(data, offsets)
        _, first, word, _, key, length = _paths(data, words, hash_words(data, words))
        marks = batch.column("marks")
        sizes = marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        told = marks.flatten()
        start = told.field("word").to_numpy() + np.repeat(words.first[:-1], sizes)
        at = np.minimum(np.searchsorted(word, start), max(len(word) - 1, 0))
        true = (word[at] == start) & (key[at].view(np.int64) == told.field("path").to_numpy()) if len(word) else np.zeros(len(start), bool)
        at, bits = at[true], told.field("edges").to_numpy()[true]
        change = np.zeros(len(words.start) + WINDOW + PATH_EDGES, np.int64)
        for place in range(PATH_EDGES):
            begins = word[at[(bits >> place & 1 == 1) & (length[at] > place)]] + place
            np.add.at(change, begins, 1)
            np.add.at(change, begins + WINDOW, -1)
        kept = np.cumsum(change)[: len(words.start)] == 0
        raw, texts = data.tobytes(), []
        spans = list(zip(words.start[kept].tolist(), words.end[kept].tolist()))
        bounds = np.concatenate([[0], np.cumsum(kept)])[words.first]
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            texts.append(b" ".join([raw[x:y] for x, y in spans[a:b]]))
        removed = words.counts - np.diff(bounds)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined by one space) of every document.

    A word is removed if it lies in a run of ``WINDOW`` words that also occurs in a document
    with a smaller ``doc_id``; all runs are judged on the input. Words are compared unchanged.
    Null and short texts lose nothing, and neither do rows without an id. Rows that share an
    id don't count as smaller than each other. Other columns are ignored.
    """
    marks = find_repeats(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("word", "path", "edges"))).alias("marks"))
    marks = Staged(marks, "marks").df
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.xxhash64("doc_id"), F.lit(0)).alias("key"))
    texts = texts.withColumn("told", is_marked(mark(marks.select(F.xxhash64("doc_id").alias("key"))), F.col("key")))
    # Only texts that may lose words travel to their marks.
    told = texts.where("told").select("doc_id", "text").join(marks, "doc_id", "left")
    untold = texts.where("NOT told").select("doc_id", "text", F.lit(None).cast(marks.schema["marks"].dataType).alias("marks"))
    return told.unionByName(untold).mapInArrow(_keep_rest, "doc_id long, n_words long, n_removed long, kept string")


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words every document keeps, and a digest of them."""
    rest = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
