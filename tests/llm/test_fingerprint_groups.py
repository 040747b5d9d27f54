"""Grouping of fingerprints: all links of the bands are found, and only links are handed on."""

from __future__ import annotations

import numpy as np

from starwright.llm import fingerprints


def _varied(texts, change, seed):
    """Made-up fingerprints that each differ from one common one in a share of about ``change`` of their slots."""
    draw = np.random.default_rng(seed)
    common = draw.integers(0, 16, fingerprints.SLOTS)
    slots = np.where(draw.random((texts, fingerprints.SLOTS)) < change, draw.integers(0, 16, (texts, fingerprints.SLOTS)), common)
    return [(i, 100, "".join(f"{s:x}" for s in row)) for i, row in enumerate(slots)]


def test_a_large_band_of_unlinked_texts_hands_on_few_pairs(spark, monkeypatch):
    prints = spark.createDataFrame(_varied(200, 0.18, seed=5), "doc_id long, n_chars long, fingerprint string")
    handed, compare = [], fingerprints._alike

    def counted(pairs, *rest):
        handed.append(pairs.distinct().count())
        return compare(pairs, *rest)

    monkeypatch.setattr(fingerprints, "_alike", counted)
    monkeypatch.setattr(fingerprints, "_PART_ROWS", 50, raising=False)
    got = {r["doc_id"]: r["group_id"] for r in fingerprints.group_alike(prints).collect()}
    assert sum(handed) <= fingerprints.BANDS * 200

    # All pairs that share a band, by plain comparison.
    rows = prints.select("doc_id", "fingerprint", fingerprints._bands(prints["fingerprint"]).alias("bands")).collect()
    group = {r["doc_id"]: r["doc_id"] for r in rows}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            same = sum(x == y for x, y in zip(a["fingerprint"], b["fingerprint"]))
            if same >= 0.8 * fingerprints.SLOTS and set(a["bands"]) & set(b["bands"]):
                low, high = sorted((group[a["doc_id"]], group[b["doc_id"]]))
                group = {d: low if g == high else g for d, g in group.items()}
    assert got == group
    assert 1 < len(set(group.values())) < 200


def test_bands_of_a_single_text_are_not_stored(spark, monkeypatch):
    unlike = _varied(300, 1.0, seed=7)
    twins = [(1000 + i, n, ("0" if text[0] != "0" else "1") + text[1:]) for i, n, text in unlike[:5]]
    stored = {}

    class Counted(fingerprints.Staged):
        def __init__(self, df, label):
            super().__init__(df, label)
            stored[label] = self.df.count()

    monkeypatch.setattr(fingerprints, "Staged", Counted)
    prints = spark.createDataFrame(unlike + twins, "doc_id long, n_chars long, fingerprint string")
    groups = {r["doc_id"]: r["group_id"] for r in fingerprints.group_alike(prints).collect()}
    assert groups == {i: i for i in range(300)} | {1000 + i: i for i in range(5)}
    assert stored["bands"] <= 2 * 5 * fingerprints.BANDS + 50  # the twins' bands, and a few shared by chance
