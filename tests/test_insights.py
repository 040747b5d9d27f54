"""Product pairs, exact thirds and the revenue reconciliation on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from starwright.operators import pairs
from starwright.operators.pairs import frequent_pairs
from starwright.operators.ranks import share_borders, share_score
from starwright.plans import reports
from starwright.plans.warehouse import Warehouse, read_sources
from tests.conftest import data_dir


def test_pairs_equal_brute_force_with_a_very_large_group(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ITEMS_PER_PART", 7)  # groups are split into many parts
    draw = random.Random(2)
    groups = {g: {f"i{min(draw.randrange(60), draw.randrange(60))}" for _ in range(draw.randint(1, 6))} for g in range(400)}
    groups[None] = {f"i{k}" for k in range(60)} | {f"rare{k}" for k in range(40)}
    rows = [(g, i) for g, items in groups.items() for i in items for _ in range(draw.randint(1, 2))] + [(1000, None), (1, None)]
    found = frequent_pairs(spark.createDataFrame(rows, "g long, i string"), "g", "i", 5)
    held = Counter(i for items in groups.values() for i in items)
    both = Counter(p for items in groups.values() for p in combinations(sorted(items), 2))
    expected = {(a, b, n, held[a], held[b], len(groups)) for (a, b), n in both.items() if n >= 5}
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 50


def test_scores_by_exact_shares_with_ties_and_nulls(spark):
    draw = random.Random(4)
    values = [(draw.choice([None, 1, 1, 1, 2, draw.randrange(50)]), draw.randrange(3), None) for _ in range(997)]
    df = spark.createDataFrame(values, "a long, b long, c long")
    borders = share_borders(df, ["a", "b", "c"], 3)
    got = sorted(map(tuple, df.select(*[x for c in "abc" for x in (F.col(c), share_score(F.col(c), borders[c]))]).collect()), key=str)

    def score(column, value):
        low = [-1 if v[column] is None else v[column] for v in values]
        return 1 + 3 * sum(x < (-1 if value is None else value) for x in low) // len(values)

    known = {(c, v): score(c, v) for c in range(3) for v in {row[c] for row in values}}
    assert got == sorted((tuple(x for c in range(3) for x in (row[c], known[c, row[c]])) for row in values), key=str)
    assert share_borders(df.limit(0), ["a"], 3) == {"a": [None, None]}


def test_a_fact_that_lost_rows_is_not_reconciled(spark):
    w = Warehouse(read_sources(spark, str(data_dir() / "sf0.001")))
    assert reports.reconcile_sales_revenue(w).where("unexplained <> 0").isEmpty()
    broken = Warehouse(w.raw, published={"dim_customers": w.dim_customers, "dim_products": w.dim_products, "fact_sales": w.fact_sales.where("quantity < 3")})
    assert not reports.reconcile_sales_revenue(broken).where("unexplained <> 0").isEmpty()
