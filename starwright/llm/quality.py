"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of about a hundred words. Every passage is encoded as
a vector; gated attention, learned from labels of whole documents only, decides how
much each passage counts, and the weighted sum of the vectors gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.samples import labelled_sample, remainder
from starwright.llm.text import FOLD, buffer_of, chunks, find_words, hash_words

PASSAGE_WORDS = 100
THRESHOLD = 0.3

#: Byte classes whose shares describe a passage: each printable ASCII mark alone, and letters, digits and others by kind.
_CLASS = np.full(256, 0, np.int64)
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum()]] = np.arange(5, 5 + 32)
_CLASS[ord("a") : ord("z") + 1] = 1
_CLASS[ord("A") : ord("Z") + 1] = 2
_CLASS[ord("0") : ord("9") + 1] = 3
_CLASS[128:] = 4
_N_CLASSES = 37
WIDTH = _N_CLASSES + 5


class QualityModel(NamedTuple):
    """Scaling of the passage vectors, then the layers of the network."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray  # passage vector to representation
    look: np.ndarray  # representation to attention, through tanh
    gate: np.ndarray  # the same, through a sigmoid
    attention: np.ndarray
    output: np.ndarray  # representation and a constant to the score


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One vector per passage, and the first passage of each text (one more for the end).

    The vector holds the shares of byte classes, word length, words per line, the share
    of words repeated within the passage, how many words repeat from anywhere in the
    text, and the passage's length. A text without words is one passage of zeros.
    """
    data, offsets = buffer_of(texts)
    words = find_words(data, offsets)
    counts = words.counts
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bag = np.concatenate([[0], np.cumsum(passages)])
    out = np.zeros((bag[-1], WIDTH), np.float32)
    if not len(words.start):
        return out, bag
    doc = np.repeat(np.arange(len(texts)), counts)
    in_doc = np.arange(len(doc)) - words.first[doc]
    passage = bag[doc] + in_doc // PASSAGE_WORDS
    first = np.flatnonzero(np.diff(passage, prepend=-1))
    full = passage[first]
    size = np.bincount(passage, minlength=bag[-1])[full]
    # A passage lasts until the next one's first word or the end of its text; the first one starts with the text.
    begin = np.empty(bag[-1], np.int64)
    begin[full] = words.start[first]
    begin[bag[:-1]] = offsets[:-1]
    length = np.diff(np.append(begin, len(data)))
    where = np.repeat(np.arange(bag[-1]), length)
    classes = np.bincount(where * _N_CLASSES + _CLASS[data], minlength=bag[-1] * _N_CLASSES).reshape(-1, _N_CLASSES)
    share = classes[full] / length[full, None]
    lines = np.bincount(where, weights=data == 0x0A, minlength=bag[-1])[full]
    hashes = hash_words(FOLD[data], words)
    by_text = np.lexsort((in_doc, hashes, doc))
    same = (np.diff(hashes[by_text], prepend=np.uint64(0)) == 0) & (np.diff(doc[by_text], prepend=-1) == 0)
    near = same & (np.diff(passage[by_text], prepend=-1) == 0)
    again = [np.bincount(passage[by_text], weights=x, minlength=bag[-1])[full] / size for x in (same, near)]
    mean_length = np.bincount(passage, weights=words.end - words.start, minlength=bag[-1])[full] / size
    out[full] = np.column_stack([np.sqrt(share), np.log1p(mean_length), np.log1p(size / (1 + lines)), *again, np.log1p(size)])
    return out, bag


def _forward(model: QualityModel, x: np.ndarray, bag: np.ndarray) -> tuple:
    h = np.tanh(((x - model.mean) * model.scale) @ model.hidden)
    look, gate = np.tanh(h @ model.look), 1 / (1 + np.exp(-np.clip(h @ model.gate, -30, 30)))
    raw = (look * gate) @ model.attention
    raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, bag[:-1]), np.diff(bag)))
    weight = raw / np.repeat(np.add.reduceat(raw, bag[:-1]), np.diff(bag))
    z = np.add.reduceat(weight[:, None] * h, bag[:-1])
    p = 1 / (1 + np.exp(-np.clip(z @ model.output[:-1] + model.output[-1], -30, 30)))
    return h, look, gate, weight, z, p


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, units: int = 16, rounds: int = 300,
        rate: float = 0.02, decay: float = 1e-3) -> QualityModel:
    """Learns from about ``sample_rows`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1) and their texts.

    Full-batch Adam from a fixed start, so a repeated fit gives the same model.
    Without labels every text scores one half.
    """
    sample = labelled_sample(docs, labels, sample_rows)
    label = np.array(sample["label"].to_pylist(), dtype=float)
    draw = np.random.default_rng(5)
    layers = {"hidden": draw.normal(0, WIDTH**-0.5, (WIDTH, units)), "look": draw.normal(0, units**-0.5, (units, units)),
              "gate": draw.normal(0, units**-0.5, (units, units)), "attention": np.zeros(units), "output": np.zeros(units + 1)}
    if not len(label):
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), **layers)
    parts = [encode(p.column("text")) for p in chunks(sample.select(["text"]).combine_chunks().to_batches())]
    x = np.vstack([p[0] for p in parts])
    bag = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
    mean, scale = x.mean(axis=0), 1 / np.maximum(x.std(axis=0), 0.02)
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in layers.items()}
    scaled = (x - mean) * scale
    for t in range(1, rounds + 1):
        m = QualityModel(mean, scale, **layers)
        h, look, gate, weight, z, p = _forward(m, x, bag)
        wrong = (p - label) / len(label)
        d_output = np.append(z.T @ wrong, wrong.sum())
        each = np.repeat(wrong, np.diff(bag))
        toward = each * (h @ m.output[:-1])
        d_raw = weight * (toward - np.repeat(np.add.reduceat(weight * toward, bag[:-1]), np.diff(bag)))
        d_both = d_raw[:, None] * m.attention
        d_look, d_gate = d_both * gate * (1 - look**2), d_both * look * gate * (1 - gate)
        d_h = (each * weight)[:, None] * m.output[:-1] + d_look @ m.look.T + d_gate @ m.gate.T
        slope = {"output": d_output, "attention": (look * gate).T @ d_raw, "look": h.T @ d_look, "gate": h.T @ d_gate,
                 "hidden": scaled.T @ (d_h * (1 - h**2))}
        for k, g in slope.items():
            g = g + decay * layers[k] / 10
            first, second = moment[k]
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            layers[k] = layers[k] - rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return QualityModel(mean, scale, **layers)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every whole text, one row per row of ``docs``.

    A null or empty text is scored as one passage without content. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            made = _forward(model, *encode(batch.column("text")))[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made, pa.float64())], names=["doc_id", "score"])

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """One document in five, by a hash of its id, is never learned from."""
    return remainder(doc_id, 5) == 0


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of documents that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score(docs, fit(docs, labels.select("doc_id", F.col("quality").alias("label"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
