"""Reports without exact reference SQL: approximate aggregates and customer segments."""

from __future__ import annotations

import pandas as pd

from starwright.plans import reports
from starwright.plans.warehouse import Warehouse
from tests.conftest import data_dir


def test_approx_customers_within_error_bounds(spark):
    w = Warehouse.from_dir(spark, str(data_dir() / "sf0.01"))
    approx = {r["order_month"]: r for r in reports.approx_customers_by_month(w).collect()}
    exact = {r["order_month"]: r["customer_count"] for r in reports.monthly_sales_trend(w).collect()}
    assert set(approx) == set(exact)
    errors = []
    for month, r in approx.items():
        e = exact[month]
        if e == 0:
            assert r["approx_customers"] == 0
            continue
        errors.append(abs(r["approx_customers"] - e) / e)
    assert max(errors) <= 0.15
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)
    lines = w.star.groupBy().count().first()[0]
    assert sum(r["line_count"] for r in approx.values()) == lines


def test_approx_order_value_quantiles_rank_within_one_percent(spark):
    w = Warehouse.from_dir(spark, str(data_dir() / "sf0.01"))
    orders = reports.order_summary(w).toPandas()
    orders = orders[orders.order_date.notna() & orders.total_amount.notna()]
    orders["order_year"] = pd.to_datetime(orders.order_date).dt.year
    for r in reports.approx_order_value_quantiles(w).collect():
        totals = sorted(orders[orders.order_year == r["order_year"]].total_amount.astype(int))
        n = len(totals)
        assert r["order_count"] == n
        for value, q in ((r["p50"], 0.5), (r["p90"], 0.9)):
            assert value in totals
            lo = sum(t < value for t in totals)
            hi = sum(t <= value for t in totals)
            # Some rank held by this value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_customer_segments_cover_every_customer_once(spark):
    w = Warehouse.from_dir(spark, str(data_dir() / "sf0.01"))
    seg = reports.customer_segments(w).toPandas()
    ids = {r[0] for r in w.dim_customers.select("customer_id").distinct().collect()}
    assert set(seg.customer_id) == ids and len(seg) == len(ids)
    summary = reports.customer_sales_summary(w).toPandas().set_index("customer_id")
    with_orders = seg[seg.segment != "no_orders"]
    assert set(with_orders.customer_id) == set(summary.index)
    # Brute force: scores follow the tertile cuts of the order counts.
    counts = summary.order_count
    lo, hi = counts.quantile(1 / 3, interpolation="lower"), counts.quantile(2 / 3, interpolation="lower")
    for row in with_orders.itertuples():
        c = summary.loc[row.customer_id, "order_count"]
        want = 3 if c > hi else (2 if c > lo else 1)
        assert row.f_score == want
    assert set(seg.segment) <= {"champions", "loyal", "new", "at_risk", "lost", "occasional", "no_orders"}
