"""Rows that all operators are tried on, and helpers to compare results.

The texts are invented for these tests. ``ODD`` holds what real tables hold too: null and
empty texts, copies, a very long word, repeated rows, and columns named like results.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i}" for i in range(60))
ODD = [
    (1, LONG, "en", "a"), (2, None, "en", "a"), (3, "", None, None), (4, LONG + " tail", "en", "b"), (5, "  \t\n", "en", "b"),
    (6, LONG.replace(" ", "\n"), "fr", None), (7, "a b", "fr", "c"), (8, "A b", "fr", "c"), (9, "x" * 20_000, "en", "a"),
    (10, "head " + LONG, "en", "a"), (11, "1 2 3 !", "en", "a"), (12, "\u00e9t\u00e9 \u4e2d\u6587 \U0001f600", "fr", "a"),
]
SCHEMA = "doc_id long, text string, lang string, source string"
#: Columns of the same names as results; operators must not trip over them.
CLASHING = ["score", "size", "copies", "token_ids", "fingerprint", "digest", "node", "marks", "path", "kept", "place", "key"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).withColumns({name: F.lit("other") for name in CLASHING})


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, *names):
    return sorted((tuple(r[n] for n in names) for r in df.collect()), key=str)


def words(text):
    return WORD.findall(text or "")
