"""Language identification with string kernels.

Two texts are as alike as the share of character n-grams of several lengths that
occur in both (the blended-spectrum presence kernel, normalised). A sample of
labelled texts supplies landmarks; the kernel between all sampled texts and the
landmarks is factored by Nyström's method, and one ridge regression per language
separates it from the rest. Whole batches of texts are scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.ngrams import Presence, document_counts
from starwright.llm.samples import remainder, sample_per_label
from starwright.llm.text import chunks

NGRAM_SIZES = (1, 2, 3)
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages, the n-gram slots of the landmarks, and the weight of each slot for each language."""

    languages: list[str]
    slots: np.ndarray
    weights: np.ndarray


def fit(rows: DataFrame, sample_rows: int = 3000, landmarks: int = 300, vocabulary: int = 8000, ridge: float = 1e-3) -> LanguageModel:
    """Learns from about ``sample_rows`` of ``rows`` (``doc_id``, ``text`` and ``label``, the language), of all languages alike.

    The ``vocabulary`` n-grams found in most sampled texts make up the kernel.
    Without labelled texts the model knows no language and answers ``und``.
    """
    sample = sample_per_label(rows, sample_rows)
    if not sample.num_rows:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
    languages, target = np.unique(np.array(sample["label"].to_pylist(), dtype=str), return_inverse=True)
    texts = sample.select(["text"]).combine_chunks()
    parts = list(chunks(texts.to_batches()))
    counts = sum(document_counts(p.column("text"), NGRAM_SIZES, np.zeros(p.num_rows, int), 1)[0] for p in parts)
    slots = np.argsort(-counts, kind="stable")[:vocabulary]
    slots = np.sort(slots[counts[slots] > 0])
    presence = Presence(slots, NGRAM_SIZES)
    # Landmarks are drawn evenly from all languages.
    order = np.lexsort((np.arange(len(target)), target))
    turn = np.empty(len(target), int)
    turn[order] = np.arange(len(target)) - np.searchsorted(target[order], target[order])
    chosen = texts.take(pa.array(np.argsort(turn, kind="stable")[:landmarks]))
    marks = np.vstack([_unit(presence.matrix(p.column("text"))) for p in chunks(chosen.combine_chunks().to_batches())])
    value, vector = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = value > 1e-6 * value[-1]
    project = marks.T @ (vector[:, keep] / np.sqrt(value[keep]))
    # Each part is reduced to one column per landmark at once, so the wide matrix never exists as a whole.
    features = np.vstack([_unit(presence.matrix(p.column("text"))) @ project for p in parts])
    weigh = 1 / np.bincount(target)[target]  # languages count alike, however rare
    wanted = np.where(target[:, None] == np.arange(len(languages)), 1.0, 0.0)
    gram = features.T @ (features * weigh[:, None]) + ridge * np.eye(features.shape[1])
    weights = project @ np.linalg.solve(gram, features.T @ (wanted * weigh[:, None]))
    return LanguageModel(languages.tolist(), slots, weights.astype(np.float32))


def _unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.sqrt(matrix.sum(axis=1, keepdims=True)), 1)


def _classify(texts: pa.Array, model: LanguageModel, presence: Presence) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's language, or the number of languages if unknown; and a score from 0 to 1."""
    lettered = np.array([bool(t) and (t.isalpha() or any(map(str.isalpha, t))) for t in texts.to_pylist()], dtype=bool)
    best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
    if model.languages:
        raw = 6 * (_unit(presence.matrix(texts)) @ model.weights)
        share = np.exp(raw - raw.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best[lettered] = share.argmax(axis=1)[lettered]
        score[lettered] = share.max(axis=1)[lettered]
    return best, score


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text, one row per row of ``docs``.

    A null text, or one without any letter, gets ``und`` and 0. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presence = Presence(model.slots, NGRAM_SIZES)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in chunks(batches):
            best, score = _classify(batch.column("text"), model, presence)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()),
                                              pa.array(score, pa.float64())], names=["doc_id", "lang_pred", "score"])

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def keep_known(docs: DataFrame, model: LanguageModel, least_score: float = 0.35) -> DataFrame:
    """The rows of ``docs``, with all columns, whose language the model can tell with at least ``least_score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presence = Presence(model.slots, NGRAM_SIZES)
        for batch in chunks(batches):
            best, score = _classify(batch.column("text"), model, presence)
            yield batch.filter(pa.array((best < len(model.languages)) & (score >= least_score)))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """One document in five, by a hash of its id, is never learned from."""
    return remainder(doc_id, 5) == 0


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """Learns from the ``lang`` of documents that are not held out."""
    return fit(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", F.col("lang").alias("label")))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = predict(docs, fit_on_documents(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
