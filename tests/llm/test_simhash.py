"""Fingerprints and near copies against a comparison of all pairs, on made-up texts and fingerprints."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from starwright.llm import simhash
from tests.llm.conftest import ODD, rows, words


def votes(text):
    own = [w.lower() if w.isascii() else w for w in words(text)]
    runs = [" ".join(own[k : k + 4]) for k in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    """The first of all (id, fingerprint) pairs that each one reaches by links of at most 4 bits."""
    root = list(range(len(prints)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and top(i) != top(j):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return [(own, prints[top(i)][0]) for i, (own, _) in enumerate(prints)]


def test_fingerprints_and_groups(odd, empty):
    prints = [(i, votes(text)) for i, text, _, _ in ODD]
    found = simhash.link_near_copies(odd)
    expected = [(i, f"{p:016x}", group) for (i, p), (_, group) in zip(prints, groups_of(prints))]
    assert rows(found, "doc_id", "fingerprint", "component_id") == sorted(expected, key=str)
    assert simhash.link_near_copies(empty).count() == 0


def test_dense_groups_of_near_copies_are_linked_in_full(spark, monkeypatch):
    draw, prints = np.random.default_rng(2), []
    for centre in draw.integers(0, 2**63, 4).tolist():  # made-up fingerprints that differ from one of four in a few of 24 bits
        loose = draw.choice(64, 24, replace=False).tolist()
        prints += [centre ^ sum(1 << b for b in loose if draw.random() < 0.25) for _ in range(150)]
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    made = spark.createDataFrame(signed, "doc_id long, node long")
    monkeypatch.setattr(simhash, "fingerprint", lambda docs: docs)
    monkeypatch.setattr(simhash, "_PART_ROWS", 10)  # values with many nodes are split
    expected = groups_of(list(enumerate(prints)))
    assert rows(simhash.link_near_copies(made), "doc_id", "component_id") == sorted(expected, key=str)
    assert 4 < len({group for _, group in expected}) < 200


def test_rows_without_an_id_link_but_name_nothing(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (5, "A b\tc"), (5, "A b\tc"), (None, "d e f g")], "doc_id long, text string")
    found = simhash.link_near_copies(docs.withColumns({"node": F.lit(1), "group": F.lit("x")}))
    assert rows(found, "doc_id", "component_id") == sorted([(None, 5), (None, 5), (5, 5), (5, 5), (None, None)], key=str)
