"""Turns raw documents into token ids for training, in five stages.

Texts in no known language go first, then exact copies and near copies; the rest is
mixed to the sources' target weights and encoded. Every stage is written as Parquet in
the session's shared checkpoint folder and read again by the next, so a lost executor
costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import bpe, exact_dedup, jaccard, language, mixing
from starwright.session import Staged

#: Documents are near copies if they share at least so many percent of their runs of so many words.
NEAR_COPY_WORDS = 5
NEAR_COPY_PERCENT = 80


def _with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a key per row in ``__row``, written once so that every later read sees the same keys."""
    return Staged(docs.withColumn("__row", F.monotonically_increasing_id()), "rows").df


def _ranked() -> Column:
    """Orders rows by id, those without one last, and tells apart rows that share an id."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("__row").alias("row"))


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows whose key is in ``kept``."""
    return rows.join(kept, "__row", "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    return language.keep_known(docs, language.fit_on_documents(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of equal texts, that with the smallest id."""
    rows = _with_rows(docs)
    found = exact_dedup.find_copies(rows, name=_ranked())
    return _only(rows, found.where("kept").select(F.col("doc_id.row").alias("__row"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of documents linked by similar word n-grams, that with the smallest id."""
    rows = _with_rows(docs)
    groups = jaccard.join_similar(rows.select(F.col("__row").alias("doc_id"), "text"), size=NEAR_COPY_WORDS, percent=NEAR_COPY_PERCENT)
    grouped = groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row")
    first = grouped.groupBy("component_id").agg(F.min(_ranked()).alias("first"))
    return _only(rows, first.select(F.col("first.row").alias("__row"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each row as often as the mix of sources asks for.

    A null source is a source of its own, and null texts count as empty.
    """
    rows = _with_rows(docs)
    mixed = mixing.mix_sources(rows.select(F.col("__row").alias("doc_id"), "text", "source"))
    return mixing.take(rows, mixed, "__row").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and their number."""
    return bpe.encode(docs).withColumn("n_tokens", bpe.token_count(F.col("token_ids")))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``sf_dir``.

    An empty table stays empty, and rows with nulls go through all stages but the first,
    which drops null texts as being in no language.
    """
    docs, earlier = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        written = Staged(stage(spark, docs, sf_dir), name)
        if earlier:
            earlier.remove()
        docs, earlier = written.df, written
    return docs
