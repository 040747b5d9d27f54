"""Cleansing expressions against plain-Python statements of the same rules, on generated values."""

from __future__ import annotations

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.functions import cleanse

INTS = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1),
                 st.integers(min_value=10000000, max_value=99999999),
                 st.builds(lambda y, m, d: y * 10000 + m * 100 + d, st.integers(1000, 9999), st.integers(0, 13),
                           st.integers(0, 32)))
SMALL = st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000))


def py_int_to_date(v):
    if v is None or not 10000000 <= v <= 99999999:
        return None
    try:
        return datetime.date(v // 10000, v // 100 % 100, v % 100)
    except ValueError:
        return None


def py_repair(a, q, p):
    e = None if q is None or p is None else q * abs(p)
    bad = a is None or a <= 0 or (e is not None and a != e)
    return e if bad else a


def py_price(a, q, p):
    if p is not None and p > 0:
        return p
    if a is None or q is None or q == 0:
        return None
    quotient = abs(a) // abs(q)
    return quotient if (a >= 0) == (q >= 0) else -quotient


@settings(max_examples=5, deadline=None)
@given(st.lists(INTS, min_size=1, max_size=300))
def test_int_to_date_matches_calendar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d INT")
    got = [r[0] for r in df.select(cleanse.int_to_date("d")).collect()]
    assert got == [py_int_to_date(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(SMALL, SMALL, SMALL), min_size=1, max_size=300))
def test_amount_and_price_rules(spark, rows):
    df = spark.createDataFrame(rows, "a BIGINT, q BIGINT, p BIGINT")
    got = df.select(cleanse.repair_amount("a", "q", "p"), cleanse.derive_price("a", "q", "p")).collect()
    assert [tuple(r) for r in got] == [(py_repair(*r), py_price(*r)) for r in rows]


TEXT = st.one_of(st.none(), st.text(alphabet=" -abNASnas\t xDEUS", max_size=8))


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_text_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = df.select(cleanse.strip_prefix("v", "NAS"), cleanse.remove_separator("v"), cleanse.fold_key("v"),
                    cleanse.trim_spaces("v")).collect()
    for v, (stripped, no_sep, folded, trimmed) in zip(values, got):
        if v is None:
            assert (stripped, no_sep, folded, trimmed) == (None, None, None, None)
            continue
        assert stripped == (v[3:] if v[:3].upper() == "NAS" else v)
        assert no_sep == v.replace("-", "")
        assert folded == v.rstrip(" ").upper()
        assert trimmed == v.strip(" ")
