"""Repeatable samples of labelled documents, bounded in rows and bytes, for fitting classifiers on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts of more bytes are left out of samples, which so have a known largest size.
LONGEST_TEXT = 1 << 16
#: Most labels that a sample tells apart; of more, the most frequent ones count.
MOST_LABELS = 200


def remainder(doc_id: Column, parts: int) -> Column:
    """The CRC-32 of the id's decimal text modulo ``parts``, which assigns documents to folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def _drawn(share: float | Column) -> Column:
    """Whether a hash of the id falls into ``share`` of all hashes."""
    return F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) < share * F.lit(1 << 30)


def _fetch(rows: DataFrame, size: int) -> pa.Table:
    """At most ``size`` of the drawn rows, ordered by id; an id that occurs on several rows counts once."""
    once = rows.where(F.octet_length("text") <= LONGEST_TEXT).groupBy("doc_id").agg(F.min(F.struct("text", "label")).alias("row"))
    return once.orderBy(F.xxhash64("doc_id", F.lit(12))).limit(size).select("doc_id", "row.*").orderBy("doc_id").toArrow()


def sample_per_label(rows: DataFrame, size: int) -> pa.Table:
    """About ``size`` rows of ``doc_id``, ``text`` and ``label``, equally many of each label as far as there are.

    Rows with a null don't count, nor do texts of more than ``LONGEST_TEXT`` bytes.
    """
    known = rows.where("doc_id IS NOT NULL AND label IS NOT NULL")
    counts = known.groupBy("label").count().orderBy(F.desc("count"), "label").limit(MOST_LABELS).collect()
    if not counts:
        return _fetch(known.select("doc_id", "text", "label"), 0)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["label"], min(1.0, size / len(counts) / r["count"]))])
    return _fetch(known.where(_drawn(F.element_at(share, F.col("label")))).select("doc_id", "text", "label"), size)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> pa.Table:
    """At most ``size`` texts and labels of labelled documents, spread evenly by a hash of the id.

    ``labels`` has ``doc_id`` and ``label``; rows with a null don't count, nor do texts of
    more than ``LONGEST_TEXT`` bytes. All labelled rows are returned where there are fewer
    than ``size``. An id with several labels has the smallest one.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    drawn = _drawn(min(1.0, size / max(1, known.count())))
    label = known.where(drawn).groupBy("doc_id").agg(F.min("label").alias("label"))
    return _fetch(docs.where(drawn).select("doc_id", "text").join(label, "doc_id"), size)
