"""Salted joins split hot keys yet return exactly the rows of a plain left join."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

import starwright.operators.dimensional as dimensional
from starwright.operators import quality
from starwright.operators.dimensional import hot_keys, salted_left_join, valid_versions
from starwright.operators.quality import check_orphans
from starwright.plans.warehouse import Warehouse
from tests.conftest import data_dir


def _skewed(spark):
    # A third of the rows on one key, a tenth on null, the rest spread; some keys unmatched.
    rows = [("HOT" if i % 3 == 0 else (None if i % 10 == 1 else f"K{i % 50}"), i % 4, i) for i in range(6000)]
    fact = spark.createDataFrame(rows, "k STRING, c INT, v INT")
    dim = spark.createDataFrame([("HOT", "a"), ("HOT", "b"), ("K1", "c"), ("K2", "d"), ("K2", "e"), ("ZZ", "f")],
                                "dk STRING, attr STRING")
    return fact, dim


def test_hot_keys_of_all_columns_found_in_one_sample(spark):
    fact, _ = _skewed(spark)
    found = hot_keys(fact, ["k", "c"], 0.05, fraction=0.5)
    assert set(found["k"]) == {"HOT", None} and set(found["c"]) == {0, 1, 2, 3}
    assert 0.25 < found["k"]["HOT"] < 0.42 and 0.05 < found["k"][None] < 0.16
    assert hot_keys(fact.limit(0), ["k", "c"], 0.05) == {"k": {}, "c": {}}


def test_salted_join_equals_plain_left_join(spark):
    fact, dim = _skewed(spark)
    salted = salted_left_join(fact, dim, "k", "dk", hot_keys(fact, ["k"], 0.05)["k"], partitions=16)
    plain = fact.join(dim, F.col("k") == F.col("dk"), "left")
    assert salted.columns == plain.columns
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_fact_without_broadcast_equals_broadcast_build(spark, monkeypatch):
    source = str(data_dir() / "odd")
    expected = sorted(Warehouse.from_dir(spark, source).fact_sales.collect(), key=repr)
    monkeypatch.setattr(dimensional, "BROADCAST_MAX_BYTES", 0)
    passes = []

    def counted(df, keys, *rest):
        # The whole table instead of a sample, so that the best seller is surely found.
        passes.append(hot_keys(df, keys, *rest, fraction=1.0))
        return passes[-1]

    monkeypatch.setattr(dimensional, "hot_keys", counted)
    # 64 tasks: keys above 2/64 of the lines (the best seller) are salted.
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        salted = Warehouse.from_dir(spark, source).fact_sales
        assert sorted(salted.collect(), key=repr) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(passes) == 1, "one pass over the lines serves both dimensions"
    assert passes[0]["__s_pkey"], "expected a hot product"


def test_orphans_with_null_keys(spark):
    fact = spark.createDataFrame([("a", 1), ("b", None), ("c", None), ("d", 7), ("e", 2)], "line STRING, key BIGINT")
    dim = spark.createDataFrame([(1, "x"), (2, None)], "key BIGINT, name STRING")
    found = check_orphans(fact, [(dim, "key", "name", "dim_name")]).collect()
    assert sorted(r["line"] for r in found) == ["b", "c", "d"]
    assert {r["key"] for r in found} == {None, 7}


def test_rows_with_known_keys_are_left_out_before_any_shuffle(spark, monkeypatch):
    keys = [1, 2, 63, 64, 65, 127, 128, 1000, 70_000, 5_000_000_000]
    fact = spark.createDataFrame([(k, c) for k in [*keys, None, 0, 3, 62, 66, 129, 69_999] for c in (1, 64, 99, None)], "a BIGINT, b BIGINT")
    dims = [(spark.createDataFrame([(k,) for k in [*keys, 1, None]], "a BIGINT"), "a"), (spark.createDataFrame([(1,), (64,)], "b BIGINT"), "b")]
    left = quality.without_known_keys(fact, dims)
    assert sorted(map(repr, left.collect())) == sorted(repr(r) for r in fact.collect() if r["a"] not in keys or r["b"] not in (1, 64))
    assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(quality, "BROADCAST_MAX_BYTES", 0)
    assert quality.without_known_keys(fact, dims).count() == fact.count()


def test_sources_meet_a_master_with_many_missing_keys(spark):
    rows = [(None if i % 3 else f"k{i % 40} ", i) for i in range(3000)] + [("", -1)]
    master = spark.createDataFrame(rows, "key STRING, n INT")
    a = spark.createDataFrame([("K1", 1), ("k3", 2), ("K3 ", 3), (None, 4), ("", 5)], "id STRING, x INT")
    b = spark.createDataFrame([("k6", "u"), (None, "v")], "id STRING, y STRING")
    got = dimensional.integrate_sources(master, "key", [(a, "id", ["x"]), (b, "id", ["y"])])
    expected = []
    for k, n in rows:
        found = {"K3": [2, 3], "K1": [1], "": [5]}.get(None if k is None else k.strip().upper(), [None])
        expected += [(k, n, x, "u" if k == "k6 " else None) for x in found]
    assert got.columns == ["key", "n", "x", "y"] and sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_versions_valid_on_a_date_spread_over_months(spark):
    day = datetime.date(2020, 1, 1)
    lines = [(n, None if n % 11 == 0 else "hot" if n % 3 else f"k{n % 7}", None if n % 13 == 0 else day + datetime.timedelta(days=n % 900)) for n in range(3000)]
    versions = [("hot", v, day + datetime.timedelta(days=90 * v), day + datetime.timedelta(days=90 * v + 100)) for v in range(8)]
    versions += [("k1", 20, day, None), ("k2", 21, datetime.date(2022, 1, 1), datetime.date(2021, 1, 1)), (None, 22, day, None), ("k3", 23, None, None)]
    a, b = spark.createDataFrame(lines, "n int, sold string, d date"), spark.createDataFrame(versions, "listed string, v int, s date, e date")
    got = valid_versions(a, b, ("sold", "listed"), "d", ("s", "e"))
    assert got.columns == [*a.columns, *b.columns]
    expected = []
    for n, k, d in lines:
        found = [v for key, v, s, e in versions if k and d and key == k and s and s <= d and (e is None or d <= e)]
        expected += [(n, v) for v in found or [-1]]
    assert sorted((r["n"], -1 if r["v"] is None else r["v"]) for r in got.collect()) == sorted(expected)
    assert valid_versions(a.limit(0), b, ("sold", "listed"), "d", ("s", "e")).isEmpty()
