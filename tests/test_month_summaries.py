"""Distinct customers of any period from stored monthly summaries."""

from __future__ import annotations

import datetime
from pathlib import Path

from pyspark.sql import functions as F

from starwright.plans import month_summaries, runs
from starwright.plans.warehouse import Warehouse
from starwright.sources.tables import Catalog
from tests.conftest import data_dir


def _exact(rows, month, length):
    """Lines and distinct customers of the ``length`` months that end with ``month``."""
    last = month.year * 12 + month.month
    inside = [r for r in rows if r[0] and last - length < r[0].year * 12 + r[0].month <= last]
    return len(inside), len({r[1] for r in inside} - {None})


def test_periods_are_near_the_exact_counts(spark):
    source = str(data_dir() / "sf0.01")
    rows = [tuple(r) for r in Warehouse.from_dir(spark, source).sales_rows.select("order_date", "customer_id").collect()]
    got = runs.active_customers_rolling(spark, source).collect()
    assert {(r["order_month"], r["months_covered"]) for r in got} == {(d.replace(day=1), n) for d, _ in rows if d for n in (3, 12)}
    off = []
    for r in got:
        lines, customers = _exact(rows, r["order_month"], r["months_covered"])
        assert r["line_count"] == lines
        off.append(abs(r["approx_customers"] - customers) / max(customers, 1))
    assert max(off) <= 0.15 and sum(x <= 0.05 for x in off) >= 0.95 * len(off)


def test_changed_lines_renew_only_their_months(spark, scratch):
    def day(month, d=5):
        return datetime.date(2024, month, d)

    def star(rows):
        return spark.createDataFrame(rows, "order_date date, customer_id long")

    def files():
        return set(Path(scratch).rglob("*.parquet"))

    catalog = Catalog(spark, str(scratch), prefix="months_")
    rows = [(day(1), 1), (day(1), 1), (day(2), 2), (day(3), None), (day(5), 1), (None, 9)]
    month_summaries.renew_months(catalog, star(rows))
    before = files()
    later = [r for r in rows if r[0] != day(2)] + [(day(5), 3), (day(5), 4)]
    changes = star([(day(2), 2), (day(5), 3), (None, 9)])
    for _ in range(2):  # renewing again changes nothing
        month_summaries.renew_months(catalog, star(later), changes)
        got = {(r[0].month, r[1]): (r[2], r[3]) for r in month_summaries.active_customers(month_summaries.stored_months(catalog), [1, 3]).collect()}
        assert got == {(1, 1): (2, 1), (1, 3): (2, 1), (3, 1): (1, 0), (3, 3): (3, 1), (5, 1): (3, 3), (5, 3): (4, 3)}
    assert {f.parent.name for f in before & files()} == {"order_month=2024-01-01", "order_month=2024-03-01"}
    whole = month_summaries.stored_months(catalog).agg(month_summaries.estimated_customers().alias("n")).first()["n"]
    assert whole == 3
    assert month_summaries.active_customers(month_summaries.summarise_months(star([]).where(F.lit(True))), [3]).collect() == []
