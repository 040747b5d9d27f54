"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

For every n-gram, the labelled sample gives the log ratio of its frequency in
toxic and in other texts. The n-grams whose ratio stands out most from chance
become features, each worth its ratio where it occurs; a logistic regression over
them gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.ngrams import Presence, document_counts
from starwright.llm.samples import labelled_sample, remainder
from starwright.llm.text import chunks

NGRAM_SIZES = (4, 5, 6)
THRESHOLD = 0.7


class ToxicityModel(NamedTuple):
    """N-gram slots, their weights (log-count ratio times regression weight) and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, features: int = 1500,
        ridge: float = 1.0) -> ToxicityModel:
    """Learns from about ``sample_rows`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1) and their texts.

    With labels of one kind only, or none, every text gets the smoothed share of toxic labels.
    """
    sample = labelled_sample(docs, labels, sample_rows)
    label = np.array(sample["label"].to_pylist(), dtype=int)
    prior = float(np.log((label.sum() + 0.5) / ((1 - label).sum() + 0.5))) if len(label) else -3.0
    if not 0 < label.sum() < len(label):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), prior)
    parts, at = list(chunks(sample.select(["text"]).combine_chunks().to_batches())), 0
    counts = np.zeros((2, 1), np.int32)
    for part in parts:
        counts = counts + document_counts(part.column("text"), NGRAM_SIZES, label[at : at + part.num_rows], 2)
        at += part.num_rows
    smooth = counts + 0.5
    ratio = np.log(smooth[1] / (label.sum() + 1)) - np.log(smooth[0] / ((1 - label).sum() + 1))
    strength = np.abs(ratio) / np.sqrt(1 / smooth[1] + 1 / smooth[0])
    slots = np.sort(np.argsort(-strength, kind="stable")[:features])
    presence = Presence(slots, NGRAM_SIZES)
    x = np.vstack([presence.matrix(p.column("text")) for p in parts]) * ratio[slots].astype(np.float32)
    weights, intercept = _logistic(x, label, ridge)
    return ToxicityModel(slots, (weights * ratio[slots]).astype(np.float32), intercept)


def _logistic(x: np.ndarray, label: np.ndarray, ridge: float, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression by Newton's method; the intercept is not penalised."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * np.maximum(p * (1 - p), 1e-5)[:, None].astype(np.float32)).T @ x
        step = np.linalg.solve(curve + np.diag(penalty), x.T @ (label - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every whole text.

    One row per row of ``docs``. A null or empty text has no n-gram and gets the
    score of the intercept alone. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presence = Presence(model.slots, NGRAM_SIZES)
        for batch in chunks(batches):
            raw = presence.matrix(batch.column("text")) @ model.weights + model.intercept
            made = 1 / (1 + np.exp(-np.clip(raw.astype(np.float64), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made)], names=["doc_id", "score"])

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """One document in three, by a hash of its id, is never learned from."""
    return remainder(doc_id, 3) == 1


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of documents that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score(docs, fit(docs, labels.select("doc_id", F.col("toxic").alias("label"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
