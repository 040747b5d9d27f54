"""Exact deduplication as a stateful stream.

Digests of arriving documents are grouped by a streaming aggregation whose state
lies on disk (RocksDB) and never expires. Per digest it retains the smallest
document id, where that document's content lies (file and row), and how many documents
had the digest. An index kept in a lasting folder goes on where it stopped, so later
deliveries are compared with everything seen before.

A shared digest is only a hint. On a hit, the full bytes of the arriving texts are compared
with those of the document that stays, which its locator finds again in the delivery it came
with. Digests whose texts differ are grouped by text instead.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.bitmaps import is_marked, mark
from starwright.session import Folder, Staged

#: Digests with more than one in so many of all documents are hot; so there are fewer than twice this number of them.
_HOT = 1000

#: State lies in RocksDB. A commit stores only a partition's changes in shared storage, in one file; then its local copy is closed.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def _disk_backed_state(spark: SparkSession):
    """Streams started inside keep their state on disk; the session's own settings return afterwards."""
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _first() -> Column:
    """The document with the smallest id, and its location; one without an id only if there is no other."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "location"))


def update_index(arrivals: DataFrame, state: str) -> DataFrame:
    """Adds all digests that have arrived to the state, and returns the whole index.

    ``arrivals`` is a streaming DataFrame of ``digest``, ``doc_id`` and ``location``, and
    ``state`` the stream's folder in shared storage. The index has one row per digest seen
    so far: ``digest``, ``keep_id``, ``keep_location`` and ``group_size``.
    """
    spark = arrivals.sparkSession
    grouped = arrivals.groupBy("digest").agg(_first().alias("first"), F.count(F.lit(1)).alias("documents"))
    with _disk_backed_state(spark):
        query = (grouped.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    kept = spark.read.format("statestore").load(state)
    first, documents = kept.schema["value"].dataType.names
    return kept.select("key.digest", F.col("value")[first]["doc_id"].alias("keep_id"),
                       F.col("value")[first]["location"].alias("keep_location"), F.col("value")[documents].alias("group_size"))


def _located(docs: DataFrame, name: Column) -> DataFrame:
    """``doc_id``, ``body`` (normalised text) and ``location`` (file and row) of every document in Parquet files."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(name.alias("doc_id"), normalised(F.col("text")).alias("body"), place.alias("location"))


def _placed(docs: DataFrame, name: Column) -> DataFrame:
    """``_located``; documents that aren't read straight from Parquet files are written to some first."""
    try:
        return _located(docs, name)
    except AnalysisException:
        return _located(Staged(docs.select(name.alias("doc_id"), "text"), "texts").df, F.col("doc_id"))


def _fetch(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` at the locations in ``wanted``, with its ``digest``; hardly any others leave their scan."""
    spot = F.xxhash64("location")
    asked = is_marked(mark(wanted.select(spot.alias("spot"))), F.col("spot"))
    return texts.withColumn("spot", spot).where(asked).drop("spot").join(wanted.select("digest", "location"), "location")


def _add_arrivals(own: DataFrame, arrivals: str) -> None:
    """Appends a delivery's digests to those of earlier ones, except for files that have been added before."""
    own.limit(0).write.mode("append").parquet(arrivals)
    known = own.sparkSession.read.schema(own.schema).parquet(arrivals).select("location.file").distinct()
    own.join(known, own["location.file"] == known["file"], "left_anti").write.mode("append").parquet(arrivals)


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, name: Column | None = None,
                index: str | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``keep_location``.

    Texts are copies when equal after normalising white space; null counts as empty. The
    smallest ``doc_id`` of a group is kept; a null one only if the group has no other. Rows
    that share both id and text are one document: they are kept or dropped together, and
    each counts in ``group_size``. Other columns are ignored. ``name`` identifies documents,
    ``doc_id`` by default. ``keep_location`` is the file and row of the text that stays.

    To compare a delivery with all before it, name one ``index`` folder in shared storage for
    all of them, and pass the earlier deliveries, read in one go from their Parquet files, as
    ``earlier``. Adding a delivery again changes nothing. A document kept by an earlier call
    loses its place if a copy with a smaller id arrives later.
    """
    spark, name = docs.sparkSession, F.col("doc_id") if name is None else name
    texts = (_placed if index is None else _located)(docs, name).withColumn("digest", digest(F.col("body")))
    own = Staged(texts.select("digest", "doc_id", "location"), "digests")
    if index is None:
        state = Folder(spark, "digest-state")
        arrivals, seen = own.path, Staged(update_index(spark.readStream.schema(own.df.schema).parquet(own.path), state.path), "seen").df
        state.remove()
    else:
        arrivals = f"{index.rstrip('/')}/arrivals"
        _add_arrivals(own.df, arrivals)
        stream = spark.readStream.schema(own.df.schema).parquet(arrivals)
        seen = Staged(update_index(stream, f"{index.rstrip('/')}/state"), "seen").df

    # Only texts of hits are compared. Equal smallest and largest text mean that all are equal; copies combine before the shuffle.
    hits = seen.where("group_size > 1")
    hit = is_marked(mark(hits.select(F.xxhash64("digest").alias("key"))), F.col("key"))
    bodies = texts.withColumn("key", F.xxhash64("digest")).where(hit).select("digest", "body")
    if earlier is not None:
        before = _located(earlier, name)
        kept = hits.select("digest", F.col("keep_location").alias("location")).join(own.df, "digest", "left_semi")
        bodies = bodies.unionByName(_fetch(before, kept).select("digest", "body"))
    extremes = bodies.groupBy("digest").agg(F.min("body").alias("low"), F.max("body").alias("high"))
    clashing = Staged(extremes.where("low <> high").select("digest"), "clashes").df

    # Rows of a digest that very many documents share stay where they are.
    documents = seen.agg(F.sum("group_size")).first()[0] or 0
    hot = F.broadcast(seen.where(F.col("group_size") > max(documents // _HOT, 1)))
    mine = own.df.select("doc_id", "digest")
    found = mine.join(hot, "digest").unionByName(mine.join(hot, "digest", "left_anti").join(seen, "digest"))
    if not clashing.isEmpty():
        members = spark.read.schema(own.df.schema).parquet(arrivals).join(clashing, "digest", "left_semi")
        everything = texts.drop("digest") if earlier is None else texts.drop("digest").unionByName(before)
        different = _fetch(everything, members)
        by_text = different.groupBy("digest", "body").agg(_first().alias("first"), F.count(F.lit(1)).alias("group_size"))
        resolved = different.join(own.df.select("location"), "location", "left_semi").join(by_text, ["digest", "body"]).select(
            "doc_id", "digest", F.col("first.doc_id").alias("keep_id"), F.col("first.location").alias("keep_location"), "group_size")
        found = found.join(clashing, "digest", "left_anti").unionByName(resolved)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest", "keep_location")


def deduplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the copy that stays, the size of its group and the digest of its normalised text."""
    found = find_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.drop("keep_location").withColumnRenamed("digest", "text_sha256")
