"""Mixes sources to target weights by systematic sampling of whole documents.

Each source gets a target number of words. A document's expected copies are its
source's target over its source's words. The expected copies are summed along each
source in a fixed order, an offset is added, and a document is taken once for every
whole number that the running sum crosses. As the order follows document size, every
size contributes its share and the words taken come close to the target.

The running sum never needs a source in one place: a source is cut into cells of
bounded size, rows are numbered inside their cell, and the small table of cells
supplies what comes before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.session import Staged

ROWS_PER_CELL = 4000
OFFSETS = 32


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Per source (null is one too): ``source_size``, ``target`` in words, and ``rate``, the expected copies.

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` times all words by weight. No target exceeds ``cap`` times its source's
    size; what is cut off goes to the others by weight. With the sources sorted by how
    soon they reach their cap, the level at which the rest share is a running sum.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    turn = (F.row_number().over(named) - 1) % len(weights)
    weighed = per_source.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    weighed = weighed.withColumns({"most": cap * F.col("source_size"), "full_at": cap * F.col("source_size") / F.col("weight")})
    soonest = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onwards = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onwards))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    target = F.least("most", F.coalesce(F.col("weight") * level, F.col("most")))
    return levels.select("source", "source_size", target.alias("target"),
                         F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))


def _numbered(sizes: DataFrame, seed: int) -> DataFrame:
    """Adds ``place``, each row's number within its source, from small to large documents."""
    banded = sizes.withColumns({"band": F.floor(4 * F.log2(F.col("size") + 1)).cast("int"),
                                "draw": F.xxhash64(F.lit(seed), "doc_id", "size")})
    same_band = F.col("s.source").eqNullSafe(F.col("b.source")) & (F.col("s.band") == F.col("b.band"))
    parts = banded.groupBy("source", "band").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_CELL).alias("parts"))
    celled = banded.alias("s").join(parts.alias("b"), same_band).select(
        "s.*", F.pmod("s.draw", "b.parts").cast("int").alias("part"))
    cells = celled.groupBy("source", "band", "part").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("source").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    inside = Window.partitionBy("source", "band", "part").orderBy("size", "draw", "doc_id")
    same_cell = (F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.band") == F.col("c.band"))
                 & (F.col("r.part") == F.col("c.part")))
    return (celled.withColumn("inside", F.row_number().over(inside)).alias("r").join(cells.alias("c"), same_cell)
            .select("r.doc_id", "r.source", "r.size", (F.col("c.before") + F.col("r.inside")).alias("place")))


def _copies(rate: Column, place: Column, offset: Column) -> Column:
    """Whole numbers crossed between the running sums before and after the row."""
    return F.least(F.floor(offset + rate * place) - F.floor(offset + rate * (place - 1)), F.ceil(rate)).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.

    One row per row of ``docs`` (``doc_id``, ``text``, ``source``); sizes are in words and
    ``taken`` is ``copies`` times ``size``. A null source is a source of its own, and a null
    or empty text has size 0. Of ``OFFSETS`` random offsets each source uses the one whose
    words come closest to its target. The result depends on the rows and ``seed`` alone.
    """
    sizes = Staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes").df
    targets = source_targets(sizes, weights, share, cap)
    numbered = _numbered(sizes, seed).alias("n").join(
        targets.alias("t"), F.col("n.source").eqNullSafe(F.col("t.source"))).select("n.*", "t.source_size", "t.target", "t.rate")
    numbered = Staged(numbered, "numbered").df
    offsets = [F.lit((k + 0.5) / OFFSETS) + (F.pmod(F.xxhash64(F.lit(seed), F.lit(k)), F.lit(1000)) - 500) / (1000.0 * OFFSETS)
               for k in range(OFFSETS)]
    missed = [F.struct(F.abs(F.sum(F.col("size") * _copies(F.col("rate"), F.col("place"), u)) - F.first("target")).alias("by"),
                       F.lit(k).alias("k"), F.first(u).alias("offset")) for k, u in enumerate(offsets)]
    chosen = numbered.groupBy("source").agg(F.least(*missed)["offset"].alias("offset"))
    copies = _copies(F.col("n.rate"), F.col("n.place"), F.col("o.offset"))
    return (numbered.alias("n").join(chosen.alias("o"), F.col("n.source").eqNullSafe(F.col("o.source")))
            .select("n.doc_id", "n.size", "n.source_size", "n.target", (F.col("n.size") * copies).alias("taken"),
                    copies.alias("copies")))


def take(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` takes it.

    ``mixed`` has the same ids as the column ``key`` of ``docs``. Ids must tell rows apart:
    rows that share one are taken equally often, by the largest of their copies.
    """
    per_id = mixed.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies")).alias("m")
    repeated = docs.alias("d").join(per_id, F.col(f"d.{key}").eqNullSafe(F.col("m.doc_id")))
    return repeated.select("d.*", F.explode(F.sequence(F.lit(1), F.col("m.copies").cast("int"))).alias("__copy")).drop("__copy")


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 5, 2 and 1 in turn, and share one and a half times all words."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
