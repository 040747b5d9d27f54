"""Document fingerprints by randomised edit embedding.

All documents take the same random walk: at every step the walk writes the current
character, and a random bit, shared by all documents and drawn for that step and
character, says whether it moves on to the next one. Texts that differ by few edits
fall back into step after each edit, so their embeddings agree at most steps: edit
distance becomes Hamming distance. A fingerprint keeps 128 steps of the embedding,
sampled evenly over its whole length, as one hexadecimal digit each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.links import components
from starwright.llm.text import chunks
from starwright.session import Staged

SLOTS = 128
#: Two texts that agree in 80 % of their slots share a band with probability 0.99, unrelated ones hardly ever.
BANDS = 24
BAND_SLOTS = 8
_HUBS = 64  # about how many members of a band all its others meet before those of all other groups do
_PART_ROWS = 2000  # members of a band that a task compares at a time
_PERIOD = 1 << 14  # steps after which the random bits repeat
_KINDS = 16  # characters are told apart by a hash of this many values
_CHUNK_BYTES = 16 << 20


@lru_cache(maxsize=1)
def _moves() -> np.ndarray:
    """For each character kind and step: the number of steps until the walk has left the character."""
    bits = np.random.default_rng(23).integers(0, 2, (_KINDS, _PERIOD), dtype=np.int8)
    bits[:, -1] = 1
    step = np.where(bits == 1, np.arange(_PERIOD), _PERIOD)
    return (np.minimum.accumulate(step[:, ::-1], axis=1)[:, ::-1] - np.arange(_PERIOD) + 1).astype(np.int32).ravel()


@lru_cache(maxsize=1)
def _sampled_steps() -> tuple[np.ndarray, np.ndarray]:
    """Per slot, the steps it samples as embeddings grow, one after the other; and where each slot's list starts.

    A slot samples the last listed step below the embedding's length. Every step is then
    equally likely, and embeddings of similar length mostly share their steps.
    """
    draw, steps, starts = np.random.default_rng(29), [], [0]
    for _ in range(SLOTS):
        at = 0
        while at < 1 << 40:
            steps.append(at)
            at = int((at + 1) / max(draw.random(), 1e-9))
            at += at == steps[-1]
        starts.append(len(steps))
    return np.array(steps, np.int64), np.array(starts)


def kinds_of(text: str) -> np.ndarray:
    """The kind of each character, 0 to 15."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return ((points * np.uint32(0x9E3779B1)) >> np.uint32(28)).astype(np.uint8)


def walk(kinds: list[np.ndarray], begin: np.ndarray | None = None) -> list[np.ndarray]:
    """Per text, the steps taken when the walk has left each character.

    The walks of all texts advance together, one character at a time. ``begin`` says how
    many steps each walk has taken already; 0 by default.
    """
    length = np.array([len(k) for k in kinds], np.int64)
    order = np.argsort(-length, kind="stable")
    start = np.concatenate([[0], np.cumsum(length)])
    flat = np.concatenate([*kinds, np.zeros(1, np.uint8)]).astype(np.int32) * _PERIOD
    left = np.zeros(start[-1] + 1, np.int32)
    moves = _moves()
    at = start[:-1][order].copy()
    step = np.zeros(len(kinds), np.int32) if begin is None else begin[order].astype(np.int32)
    active = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
    for n in active.tolist():
        if n < len(at):
            at, step = at[:n], step[:n]
        step += moves[flat[at] + (step & (_PERIOD - 1))]
        left[at] = step
        at += 1
    return [left[a:b] for a, b in zip(start, start[1:])]


def sample(kinds: list[np.ndarray], left: list[np.ndarray]) -> np.ndarray:
    """Fingerprints: the character kinds at the sampled steps, one row of ``SLOTS`` values per text.

    A text without characters gets zeros.
    """
    out = np.zeros((len(kinds), SLOTS), np.uint8)
    for i, (kind, steps) in enumerate(zip(kinds, left)):
        if len(kind):
            where = np.searchsorted(steps, _chosen_steps(2 * len(kind)), side="right")
            out[i] = kind[np.minimum(where, len(kind) - 1)]
    return out


@lru_cache(maxsize=4096)
def _chosen_steps(size: int) -> np.ndarray:
    steps, lists = _sampled_steps()
    return np.array([steps[a + np.searchsorted(steps[a:b], size) - 1] for a, b in zip(lists, lists[1:])])


_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _strings(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().decode() for row in _HEX[prints]], pa.string())


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` (code points) and ``fingerprint`` of every whole text, one row per row of ``docs``.

    Equal texts have equal fingerprints. Null counts as empty, whose fingerprint is all zeros.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=_CHUNK_BYTES):
            kinds = [kinds_of(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(k) for k in kinds], pa.int64()),
                                              _strings(sample(kinds, walk(kinds)))], names=["doc_id", "n_chars", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_chars long, fingerprint string")


def _bands(fingerprint: Column) -> Column:
    """A hash of each band's slots, different for equal values in different bands."""
    draw = np.random.default_rng(31)
    return F.array(*[F.xxhash64(F.lit(b), *[F.substring(fingerprint, int(i) + 1, 1) for i in draw.choice(SLOTS, BAND_SLOTS, False)])
                     for b in range(BANDS)])


_WORD = 16  # slots in a 64-bit number
_WORDS = [f"slots{i}" for i in range(SLOTS // _WORD)]


def _packed(fingerprint: Column) -> list[Column]:
    """A fingerprint as 64-bit numbers, four bits per slot."""
    return [F.conv(F.substring(fingerprint, i * _WORD + 1, _WORD), 16, -10).cast("long").alias(name) for i, name in enumerate(_WORDS)]


def _packed_likeness(a: str, b: str) -> Column:
    """``likeness`` of the packed fingerprints of two aliased sides of a join."""
    differing = F.lit(0)
    for name in _WORDS:
        bits = F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        differing += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return (SLOTS - differing) / SLOTS


def _alike(pairs: DataFrame, named: DataFrame, least: float) -> DataFrame:
    """The different pairs of nodes ``a`` and ``b`` whose fingerprints agree in a share of at least ``least``."""
    sides = [named.select(F.col("node").alias(side), F.col("fingerprint").alias(f"print_{side}")) for side in "ab"]
    met = pairs.select("a", "b").distinct().join(sides[0], "a").join(sides[1], "b")
    return met.where(likeness(F.col("print_a"), F.col("print_b")) >= least).select("a", "b")


def _link_bands(prints: DataFrame, least: float) -> DataFrame:
    """``doc_id`` and ``component_id`` of all documents linked with another.

    Documents known to be connected need no further comparison. So each first meets the
    smallest id in its bands, then about ``_HUBS`` members of every band that still holds
    several groups, and at last all members of other groups. In these bands fingerprints are
    compared where they meet, so only links leave the join, and large bands are dealt to
    several tasks.
    """
    named = Staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "named")
    equal = prints.join(named.df, "fingerprint").where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    keyed = named.df.select("node", F.explode(_bands(F.col("fingerprint"))).alias("band"))
    # Most bands hold one fingerprint, which meets none there: only the others are stored and shuffled again.
    several = keyed.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").drop("last")
    keyed = Staged(keyed.join(several, "band"), "bands")
    met = keyed.df.where("first < node").select(F.col("first").alias("a"), F.col("node").alias("b"))
    groups = components(equal.unionByName(_alike(met, named.df, least)))
    for hubs in (_HUBS, None):
        grouped = keyed.df.join(groups.withColumnRenamed("doc_id", "node"), "node", "left").select(
            "node", "band", F.coalesce("component_id", "node").alias("group"))
        sizes = grouped.groupBy("band", "group").agg(F.count(F.lit(1)).alias("n"))
        several = sizes.groupBy("band").agg(F.sum("n").alias("all"), F.max(F.struct("n", "group"))["group"].alias("largest"),
                                            F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups")
        members = Staged(grouped.join(several, "band").join(named.df.select("node", *_packed(F.col("fingerprint"))), "node"), "members")
        # Of two members of different groups, one at least is outside the band's largest group.
        chosen = F.col("group") != F.col("largest")
        if hubs is not None:
            chosen = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) * F.col("all") < hubs * (1 << 30)
        else:  # smaller bands have been compared in full
            chosen &= F.col("all") > _HUBS
        parts = F.ceil(F.col("all") / _PART_ROWS).cast("int")
        a = members.df.where(chosen).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).alias("a")
        b = members.df.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).alias("b")
        other = (F.col("a.band") == F.col("b.band")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.group") != F.col("b.group"))
        links = a.join(b, other & (_packed_likeness("a", "b") >= least)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        groups = components(links.unionByName(groups.toDF("a", "b")))
        members.remove()
    keyed.remove()
    named.remove()
    return groups


def group_alike(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Adds ``group_id`` to fingerprinted documents (``doc_id``, ``n_chars``, ``fingerprint``): those alike share a group.

    Fingerprints meet in ``BANDS`` bands of ``BAND_SLOTS`` sampled slots each. Documents that have
    the same values in a band are linked if at least ``least`` of all slots agree. ``group_id`` is
    the smallest id reachable by links. Texts without characters, and rows with a null id, are
    alone in their group.
    """
    groups = _link_bands(prints.where("n_chars > 0 AND doc_id IS NOT NULL").select("doc_id", "fingerprint"), least)
    return prints.join(groups, "doc_id", "left").withColumn("group_id", F.coalesce("component_id", "doc_id")).drop("component_id")


def near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``group_id`` of every document, as in ``group_alike``."""
    return group_alike(Staged(fingerprint(docs), "prints").df, least).select("doc_id", "group_id")


def likeness(a: Column, b: Column) -> Column:
    """The share of slots in which two fingerprints agree."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.length(a)


def _in_blocks(docs: DataFrame) -> DataFrame:
    """Deals documents by descending id into one partition per block, each followed by the next block's first.

    Block borders are approximate quantiles of the ids. Rows without an id come last.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.select(F.col("doc_id").cast("long"), "text", (-F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62)))).alias("place"))
    borders = placed.agg(F.percentile_approx("place", [i / n for i in range(1, n)] or [1.0], 10_000)).first()[0] or []
    borders = np.unique(np.array(borders, np.int64))

    @F.pandas_udf("int")
    def block(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, place.to_numpy(np.int64), side="right").astype(np.int32))

    # One row per block: at most as many as there are shuffle partitions.
    heads = sorted((r["head"], r["block"]) for r in placed.select("place", block("place").alias("block"))
                   .groupBy("block").agg(F.min("place").alias("head")).collect())
    follows = {head: heads[i - 1][1] for i, (head, _) in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def blocks(place: pd.Series) -> pd.Series:
        own = np.searchsorted(borders, place.to_numpy(np.int64), side="right").tolist()
        return pd.Series([[b, follows[p]] if p in follows else [b] for b, p in zip(own, place.tolist())])

    dealt = placed.select("doc_id", "text", "place", F.posexplode(blocks("place")).alias("guest", "block"))
    return dealt.repartitionById(max(n, 1), F.col("block")).sortWithinPartitions("guest", "place", "text").select("doc_id", "text", "guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every document and an edited version of it, and compares it with both the edit and the next document.

    Documents follow each other by descending ``doc_id``, and the first follows the last. The
    edit replaces the last half of the characters, rounded down, by as many from the start of
    the next document, or by all of them. Null texts count as empty. One row per row of
    ``docs``: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (shares of agreeing slots).
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the last row waits for its successor
        for batch in chunks(batches, limit=_CHUNK_BYTES):
            rows = held + list(zip(*(column.to_pylist() for column in batch.columns)))
            held = rows[-1:]
            n = sum(not guest for _, _, guest in rows[:-1])
            if not n:
                continue
            texts = [text or "" for _, text, _ in rows[: n + 1]]
            kinds = [kinds_of(text) for text in texts]
            left = walk(kinds)
            keep = [len(k) - len(k) // 2 for k in kinds[:n]]
            tails = [b[: len(a) // 2] for a, b in zip(kinds, kinds[1:])]
            onward = walk(tails, np.array([steps[at - 1] if at else 0 for steps, at in zip(left, keep)]))
            prints = sample(kinds, left)
            edited = sample([np.concatenate([k[:at], tail]) for k, at, tail in zip(kinds, keep, tails)],
                            [np.concatenate([steps[:at], more]) for steps, at, more in zip(left, keep, onward)])
            digests = [hashlib.sha256((a[:at] + b[: len(a) - at]).encode()).hexdigest() for a, b, at in zip(texts, texts[1:], keep)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id for doc_id, _, _ in rows[:n]], pa.int64()), pa.array([len(k) for k in kinds[:n]], pa.int64()),
                 pa.array(digests), _strings(prints[:n]), _strings(edited), pa.array((prints[:n] == edited).mean(axis=1)),
                 pa.array((prints[:n] == prints[1:]).mean(axis=1))], schema=arrow_schema)

    arrow_schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                              ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return _in_blocks(docs).mapInArrow(run, schema)


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited version and of the next document, and its group of near copies."""
    compared = compare_with_edits(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return group_alike(Staged(compared, "fingerprints").df)
