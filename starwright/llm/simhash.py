"""Near duplicates by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; each says how most of a text's word sequences vote. Similar
texts differ in few bits, so documents link when at most ``MOST_BITS`` bits differ.

The bits form a ring of ``SEGMENTS`` segments. If two fingerprints differ in few bits,
then from some segment on, every chain of consecutive segments keeps within its share of
the differences: none in the first segment, one at most in the first two, and so on. Pairs
are therefore looked up by the value of two neighbouring segments, one bit of the second
being free, and must pass the longer chains before all bits are compared.

Links only matter between documents that aren't connected yet. So equal fingerprints
are one node, and nodes up to two bits apart are connected first: they meet at values one
bit from both, which 65 nodes at most can share. The pairs left to look up then don't
grow with the square of a large group of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.links import stars
from starwright.operators.dimensional import Lookup, resolve_keys
from starwright.session import Staged

NGRAM = 4
SEED = 42
BITS = 64
MOST_BITS = 4
SEGMENTS = MOST_BITS + 1
_VOTES_AT_A_TIME = 1 << 16
#: Nodes of one segment value that a task compares at a time; more are split over tasks.
_PART_ROWS = 2000


def fingerprint_text(text: str | None, size: int = NGRAM) -> int:
    """The SimHash of a text's runs of ``size`` words, repeats included; 0 without words.

    A-Z are lower-cased, and words end at ASCII white space. A shorter text is one run.
    A bit is set if it is set in more than half of the runs' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    ends = ends[size - 1 :] or ends[-1:]
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(ends), _VOTES_AT_A_TIME):
        spans = zip(starts[k : k + _VOTES_AT_A_TIME], ends[k : k + _VOTES_AT_A_TIME])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``node``, the fingerprint as a signed 64-bit number, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint_text(t.as_py()) for t in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], names=["doc_id", "node"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, node long")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _chain(start: int, length: int) -> int:
    """A mask of ``length`` segments of the ring from segment ``start`` on."""
    border = [BITS * i // SEGMENTS for i in range(SEGMENTS + 1)]
    return sum((1 << border[i + 1]) - (1 << border[i]) for i in ((start + k) % SEGMENTS for k in range(length)))


def _close(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes up to two bits apart."""
    near = F.array(F.col("node"), *[F.col("node").bitwiseXOR(F.lit(_signed(1 << b))) for b in range(BITS)])
    met = nodes.select("node", F.explode(near).alias("value")).groupBy("value").agg(F.min("node").alias("a"), F.collect_set("node").alias("all"))
    return met.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a <> b")


def _entries(nodes: DataFrame) -> DataFrame:
    """Every node under the values it is looked up by: two segments as they are, or with one set bit of the second cleared.

    Of two values that differ in one bit, one has it set; clearing it makes them equal.
    """
    ways = []
    for start in range(SEGMENTS):
        pair = _chain(start, 2)
        free = [1 << b for b in range(BITS) if pair & ~_chain(start, 1) & (1 << b)]
        ways += [F.struct(F.lit(start).alias("start"), F.lit(_signed(pair & ~bit)).alias("mask"), F.lit(_signed(bit)).alias("cleared")) for bit in (0, *free)]
    listed = nodes.select("node", "group", F.inline(F.array(*ways))).where(F.col("node").bitwiseAND(F.col("cleared")) == F.col("cleared"))
    return listed.select("node", "group", "start", F.col("node").bitwiseAND(F.col("mask")).alias("value"), (F.col("cleared") == 0).alias("whole"))


def _within_budgets(a: Column, b: Column, start: Column) -> Column:
    """Whether every chain from segment ``start`` on keeps within its share of ``MOST_BITS`` differing bits."""
    differing = a.bitwiseXOR(b)
    tests = [F.bit_count(differing.bitwiseAND(F.element_at(F.array(*[F.lit(_signed(_chain(s, length))) for s in range(SEGMENTS)]), start + 1)))
             <= length * MOST_BITS // SEGMENTS for length in range(1, SEGMENTS)]
    out = F.bit_count(differing) <= MOST_BITS
    for test in reversed(tests):
        out = test & out
    return out


def _between_groups(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` of nodes (``node``, ``group``) in different groups that differ in at most ``MOST_BITS`` bits."""
    entries = _entries(nodes)
    several = entries.groupBy("start", "value").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    members = Staged(entries.join(several.select("start", "value"), ["start", "value"]), "members")
    sizes = members.df.groupBy("start", "value", "group").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.groupBy("start", "value").agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.ceil(F.sum("n") / _PART_ROWS).cast("int").alias("parts"))
    sized = members.df.join(sizes, ["start", "value"])
    # Of two nodes in different groups, one at least is outside the largest group. It meets all parts of the others.
    a = sized.where("group <> largest").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("a")
    b = sized.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).alias("b")
    same = (F.col("a.start") == F.col("b.start")) & (F.col("a.value") == F.col("b.value")) & (F.col("a.part") == F.col("b.part"))
    fits = (F.col("a.whole") | F.col("b.whole")) & (F.col("a.group") != F.col("b.group"))
    met = a.join(b, same & fits & _within_budgets(F.col("a.node"), F.col("b.node"), F.col("a.start")))
    links = Staged(met.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), "links").df
    members.remove()
    return links


def _with_groups(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return nodes.join(groups.toDF("node", "found"), "node", "left").select("node", F.coalesce("found", "node").alias("group"))


def link_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document, one row per row of ``docs``.

    Documents link when their fingerprints differ in at most ``MOST_BITS`` bits, and
    ``component_id`` is the smallest id reachable by links. Null and blank texts have
    fingerprint 0 and link like all others. A row without an id is linked too, but gives its
    component no name: a component of such rows alone has a null ``component_id``. Other
    columns are ignored.
    """
    prints = Staged(fingerprint(docs), "fingerprints").df
    named = Staged(prints.groupBy("node").agg(F.min("doc_id").alias("first")), "nodes").df
    nodes = named.select("node")
    close = stars(_close(nodes)).df
    groups = stars(_between_groups(_with_groups(nodes, close)).unionByName(close.toDF("a", "b"))).df
    members = _with_groups(nodes, groups)
    names = members.join(named, "node").groupBy("group").agg(F.min("first").alias("component_id"))
    found = Staged(resolve_keys(members, [Lookup(names.withColumnRenamed("group", "named"), None, "group", "named")]).select("node", "component_id"), "components").df
    linked = resolve_keys(prints, [Lookup(found.withColumnRenamed("node", "of"), None, "node", "of")])
    return linked.select("doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id")


def find_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and the component of near copies it belongs to."""
    return link_near_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
