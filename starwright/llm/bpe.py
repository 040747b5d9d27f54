"""Byte-level BPE encoding and decoding of whole documents.

Each text is cut by the tokenizer's split pattern, and each different piece is
encoded once per worker. New pieces are encoded together: they are grouped by
length into padded matrices of token ids, and in every round each row merges its
leftmost lowest-ranked adjacent pair, found through a hash table of all mergeable
pairs, and further places of the same pair where that gives the same result.
Merged cells are then squeezed out, and rows without a mergeable pair leave.

Ranks come from a ``.tiktoken`` file (base64 token and rank per line) whose path
is an argument. Only its content is sent to the executors, as one compact table.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.text import chunks

RANKS_FILE = "byte_bpe_50k.tiktoken"

#: The split pattern of the vocabulary, as published with it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode's white space. The regex module's own class also takes the separators U+001C to U+001F.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPLIT = regex.compile(PATTERN.replace(r"[^\s", "[^" + _WHITE_SPACE).replace(r"\s", f"[{_WHITE_SPACE}]")
                       .replace(r"\S", f"[^{_WHITE_SPACE}]"))

#: Pieces that a worker remembers before it starts afresh; bounds memory, not results.
REMEMBERED_PIECES = 500_000

_NONE = np.iinfo(np.int32).max  # the rank of a pair that does not merge
_OPEN = -1  # the rank of a pair not looked up yet


def read_ranks(path: str | None = None) -> list[bytes]:
    """Tokens in rank order; ``path`` defaults to the vocabulary in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks are not 0..n-1")
    return [ranked[i] for i in range(len(ranked))]


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their concatenation."""

    def __init__(self, tokens: list[bytes]) -> None:
        rank = {token: i for i, token in enumerate(tokens)}
        left, right, merged = [], [], []
        for i, token in enumerate(tokens):
            for cut in range(1, len(token)):
                a, b = rank.get(token[:cut]), rank.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    merged.append(i)
        keys = self._key(np.array(left, np.int64), np.array(right, np.int64))
        values = np.array(merged, np.int32)
        self._bits = max(4, int(len(keys) * 4).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._values = np.full(1 << self._bits, _NONE, np.int32)
        slot, todo, self._probes = self._slot(keys), np.arange(len(keys)), 0
        while len(todo):
            free = todo[self._keys[slot[todo]] < 0]
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self._keys[slot[put]], self._values[slot[put]] = keys[put], values[put]
            todo = np.setdiff1d(todo, put, assume_unique=True)
            slot[todo] = (slot[todo] + 1) & (len(self._keys) - 1)
            self._probes += 1
        #: Tokens that take part in a token ranked below themselves: after such a merge a lower rank can appear.
        self.unsettled = np.zeros(len(tokens), dtype=bool)
        for part in (left, right):
            part = np.array(part, np.int64)
            self.unsettled[part[values < part]] = True

    @staticmethod
    def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.int64) << 31) | b

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ids of the merged tokens; the largest 32-bit integer where a pair does not merge."""
        keys = self._key(a, b)
        slot = self._slot(keys)
        out = np.full(keys.shape, _NONE, np.int32)
        open_ = np.arange(keys.size)
        flat, slot, found = keys.ravel(), slot.ravel(), out.ravel()
        for _ in range(self._probes):
            held = self._keys[slot[open_]]
            hit = held == flat[open_]
            found[open_[hit]] = self._values[slot[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & (len(self._keys) - 1)
        return out


class Codec:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        self._tokens = tokens
        self._rank = {token: i for i, token in enumerate(tokens)}
        self._byte_ids = np.array([self._rank[bytes([b])] for b in range(256)], np.int32)
        self._pairs = PairTable(tokens)
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}  # each with the space before it
        self._loose: set[str] = set()  # words that are empty or have white space at an end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers.

        The split pattern always cuts before a space that starts or ends a run of
        white space. So a text without longer runs is cut at its spaces first, and
        the pattern sees each different word of the batch once, with its space.
        """
        cut = [text.split(" ") for text in texts]
        heads = [words[0] for words in cut]
        new = set().union(*cut).difference(self._words)
        if len(self._words) + len(new) > REMEMBERED_PIECES:
            self._words.clear()
            self._loose.clear()
            new = set().union(*cut)
        self._loose.update(w for w in new if not w or w[0].isspace() or w[-1].isspace())
        whole = [not self._loose.isdisjoint(words) for words in cut]
        heads = [text if w else head for text, head, w in zip(texts, heads, whole)]
        new = list(new)
        encoded = self._encode_split([_SPLIT.findall(text) for text in heads] + [_SPLIT.findall(" " + w) for w in new])
        self._words.update(zip(new, encoded[len(texts):]))
        return [first if w else first + b"".join(map(self._words.__getitem__, words[1:]))
                for first, words, w in zip(encoded, cut, whole)]

    def _encode_split(self, split: list[list[str]]) -> list[bytes]:
        known = self._pieces
        new = set(itertools.chain.from_iterable(split)).difference(known)
        if len(known) + len(new) > REMEMBERED_PIECES:
            known.clear()
            new = set(itertools.chain.from_iterable(split))
        self._learn(list(new))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def decode(self, values: list[bytes]) -> list[bytes]:
        """The bytes that each value's ids stand for."""
        return [b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in values]

    def _learn(self, pieces: list[str]) -> None:
        raw = [piece.encode() for piece in pieces]
        hard = []
        for i, piece in enumerate(raw):
            whole = self._rank.get(piece)
            if whole is None:
                hard.append(i)
            else:
                self._pieces[pieces[i]] = whole.to_bytes(4, "little")
        hard.sort(key=lambda i: len(raw[i]))
        # Rows of a matrix differ in length by less than a factor of two.
        for _, bucket in itertools.groupby(hard, key=lambda i: len(raw[i]).bit_length()):
            bucket = list(bucket)
            rows = max(1, (1 << 17) // len(raw[bucket[-1]]))
            for at in range(0, len(bucket), rows):
                part = bucket[at : at + rows]
                for i, ids in zip(part, self._merge([raw[i] for i in part])):
                    self._pieces[pieces[i]] = ids

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(p) for p in pieces])
        cell = np.arange(lengths.max())
        ids = np.full((len(pieces), len(cell)), -1, np.int32)
        ids[cell < lengths[:, None]] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full(ids.shape, _OPEN, np.int32)  # of the pair that starts in a cell
        row, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(row):
            r, c = np.nonzero(rank == _OPEN)
            after = ids[r, np.minimum(c + 1, ids.shape[1] - 1)]
            pair = (ids[r, c] >= 0) & (after >= 0) & (c + 1 < ids.shape[1])
            rank[r, c] = _NONE
            rank[r[pair], c[pair]] = self._pairs.find(ids[r[pair], c[pair]], after[pair])
            lowest = rank.min(axis=1)
            going = lowest != _NONE
            if not going.all():
                done = ids[~going]
                flat = done[done >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((done >= 0).sum(axis=1))).tolist()
                for i, start, end in zip(row[~going].tolist(), [0, *ends], ends):
                    out[i] = flat[start:end]
                ids, rank, row, lowest = ids[going], rank[going], row[going], lowest[going]
                if not len(row):
                    break
            # All places of the lowest pair merge in one round, from the left and without overlap.
            same = rank == lowest[:, None]
            if (same[:, 1:] & same[:, :-1]).any():
                place = np.arange(same.shape[1])
                last_other = np.maximum.accumulate(np.where(same, -1, place), axis=1)
                same &= (place - last_other) % 2 == 1
            self._stop_early(ids, same, lowest)
            r, c = np.nonzero(same)
            ids[r, c] = lowest[r]
            rank[r, c] = _OPEN
            rank[r, np.maximum(c - 2, 0)] = _OPEN  # the cell before may itself have been merged away
            rank[r, np.maximum(c - 1, 0)] = _OPEN
            ids[r, c + 1] = -1
            # Squeeze out the merged cells, keeping the order of the rest.
            kept = ids >= 0
            width = kept.sum(axis=1)
            filled = np.arange(width.max()) < width[:, None]
            for_all = np.full((2, *filled.shape), -1, np.int32)
            for_all[1] = _NONE
            for_all[0][filled], for_all[1][filled] = ids[kept], rank[kept]
            ids, rank = for_all
        return out

    def _stop_early(self, ids: np.ndarray, same: np.ndarray, lowest: np.ndarray) -> None:
        """Clears the places in ``same`` behind one whose merged token forms a still lower-ranked pair.

        That pair has to merge first, in the next round.
        """
        row, at = np.nonzero(same & self._pairs.unsettled[lowest][:, None])
        if not len(row):
            return
        wide = np.pad(ids, ((0, 0), (2, 2)), constant_values=-1)
        merged = lowest[row]
        before = np.where((at > 1) & same[row, at - 2], merged, wide[row, at + 1])
        lower = np.zeros(len(row), dtype=bool)
        for a, b in ((before, merged), (merged, wide[row, at + 4])):
            there = (a >= 0) & (b >= 0)
            lower[there] |= self._pairs.find(a[there], b[there]) < merged[there]
        stop = np.full(len(ids), same.shape[1])
        np.minimum.at(stop, row[lower], at[lower])
        same &= np.arange(same.shape[1]) <= stop[:, None]


def _each_text(tokens: list[bytes], column: str, result: str, how: str, kind: pa.DataType):
    """A function for ``mapInArrow`` that adds ``result`` to the columns before ``column``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = getattr(Codec(tokens), how)
        empty = "" if how == "encode" else b""
        for batch in chunks(batches, column, 2 << 20):
            made = pa.array(call([x or empty for x in batch.column(column).to_pylist()]), kind)
            at = batch.schema.names.index(column)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], made, *batch.columns[at + 1 :]],
                                             names=[*batch.schema.names[:at], result, *batch.schema.names[at + 1 :]])

    return run


def encode(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document, one row per row of ``docs``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, in one
    binary value. Special tokens are not recognised: their text is ordinary text.
    A null or empty text has no ids. Other columns are ignored, repeated rows are
    encoded as often as they occur, and a null ``doc_id`` stays null.
    """
    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _each_text(read_ranks(ranks), "text", "token_ids", "encode", pa.binary()), f"doc_id {kind}, token_ids binary")


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for; null ids decode to no bytes."""
    kind = encoded.select("doc_id").schema["doc_id"].dataType.simpleString()
    run = _each_text(read_ranks(ranks), "ids_in", "decoded", "decode", pa.binary())
    return encoded.select("doc_id", "token_ids", F.col("token_ids").alias("ids_in")).mapInArrow(
        run, f"doc_id {kind}, token_ids binary, decoded binary")


def token_count(ids: Column) -> Column:
    """Number of ids in a binary value of 32-bit integers."""
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encodes and decodes every document: token count, and digests of the ids and of the decoded bytes."""
    both = decode(encode(spark.read.parquet(f"{source_dir}/documents.parquet")))
    return both.select("doc_id", token_count(F.col("token_ids")).alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
