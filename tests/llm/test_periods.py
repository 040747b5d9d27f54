"""Periodic runs against a search over all periods, on made-up sequences and texts."""

from __future__ import annotations

import random

import numpy as np

from starwright.llm import periods
from tests.llm.conftest import ODD, words


def runs_of(own):
    found = {}
    for period in range(1, len(own) // periods.LEAST_REPEATS + 1):
        begin = None
        for k in range(len(own) - period + 1):
            same = k + period < len(own) and own[k] == own[k + period]
            if same and begin is None:
                begin = k
            elif not same and begin is not None:
                length, begin, start = k - begin + period, None, begin
                if length >= max(periods.LEAST_WORDS, periods.LEAST_REPEATS * period):
                    found.setdefault((start, length), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_random_sequences():
    draw, total = random.Random(3), 0
    for _ in range(1500):
        own = [draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(0, 50))]
        for _ in range(draw.randint(0, 2)):  # loops of various periods, some inside others
            start, period = draw.randint(0, 30), draw.randint(1, 7)
            for k in range(start + period, min(len(own), start + period * draw.randint(2, 9))):
                own[k] = own[k - period]
        expected = runs_of(own)
        total += len(expected)
        assert [tuple(r) for r in periods.find_runs(np.array(own, np.int64)).tolist()] == expected, own
    assert total > 500


def test_runs_are_collapsed_to_one_period(spark, odd, empty):
    made = [(1, "a b a b a b a b c"), (2, "x " * 50_000), (3, None), (4, "one\n" * 5), (5, "one\n" * 6 + "two"), (5, "one\n" * 6 + "two"), (None, " " + "p q r " * 4)]
    found = periods.collapse_runs(spark.createDataFrame(made, "doc_id long, text string"))
    got = sorted(((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()), key=str)
    assert got == sorted([(1, 9, [(0, 8, 2)], "a b c"), (2, 50_000, [(0, 50_000, 1)], "x"), (3, 0, [], ""), (4, 5, [], "one one one one one"),
                          (5, 7, [(0, 6, 1)], "one two"), (5, 7, [(0, 6, 1)], "one two"), (None, 12, [(0, 12, 3)], "p q r")], key=str)
    whole = {r["doc_id"]: r["collapsed"] for r in periods.collapse_runs(odd).collect()}
    assert whole == {i: " ".join(words(text)) for i, text, _, _ in ODD}
    assert periods.collapse_runs(empty).count() == 0
