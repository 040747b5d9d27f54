"""Physical plans: no Python evaluation, filters and columns pushed into scans, no table-sized single partition."""

from __future__ import annotations

import re

import pytest

from starwright.plans import gold, runs
from tests.conftest import data_dir

LAZY_QUERIES = [
    "silver_customers", "silver_products", "silver_sales", "silver_locations", "fact_sales",
    "revenue_by_category_year", "monthly_sales_trend", "customer_sales_summary", "product_performance",
    "top_products_by_category", "top_customers_by_country", "sales_by_country_year", "order_summary",
    "fact_sales_point_in_time", "check_fact_orphans", "check_sales_amounts", "check_erp_orphans",
    "customer_retention_cohort", "number_sales_lines",
]

# Windows over small aggregates (one row per category) may use a single partition.
SMALL_SINGLE_PARTITION = {"category_revenue_share"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_and_no_single_partition(spark, name):
    df = getattr(runs, name)(spark, str(data_dir() / "sf0.001"))
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if name not in SMALL_SINGLE_PARTITION:
        assert "SinglePartition" not in plan


def test_sales_scan_prunes_columns(spark):
    df = runs.order_summary(spark, str(data_dir() / "sf0.001"))
    plan = _plan(df)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "sls_prd_key" not in schema and "sls_cust_id" not in schema


def test_filter_pushed_into_scan(spark):
    df = runs.check_product_costs(spark, str(data_dir() / "sf0.001"))
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost,0))]" in _plan(df)


def test_top_one_per_customer_limited_before_shuffle(spark):
    df = runs.silver_customers(spark, str(data_dir() / "sf0.001"))
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\(\S+|SinglePartition|rangepartitioning\(\S+)", plan)


def test_shuffle_joins_when_dimensions_are_too_large_to_broadcast(spark, monkeypatch):
    import starwright.operators.dimensional as dimensional
    from starwright.plans.warehouse import Warehouse

    monkeypatch.setattr(dimensional, "BROADCAST_MAX_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        w = Warehouse.from_dir(spark, str(data_dir() / "sf0.001"))
        fact = _exchanges(_plan(w.fact_sales))
        # Two sort-merge joins: each side shuffled once, on its join key.
        assert len(fact) == 4, fact
        customers = _exchanges(_plan(w.customer_rows))
        # The master side is shuffled once on the folded key and reused by both joins.
        assert sum("__integrate_key" in e for e in customers) == 1, customers
        assert "BroadcastHashJoin" not in _plan(w.fact_sales)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stored_fact_date_filter_reaches_the_scan(spark, scratch):
    import datetime

    from pyspark.sql import functions as F

    from starwright.plans import jobs
    from starwright.plans.warehouse import read_sources
    from starwright.sources.tables import Catalog

    cat = Catalog(spark, str(scratch / "wh"), prefix="scan_")
    jobs.load_silver(spark, read_sources(spark, str(data_dir() / "sf0.001")), cat).collect()
    jobs.build_gold(spark, cat).collect()
    fact = cat.scan_table("gold", "fact_sales").filter(F.col("order_date") >= F.lit(datetime.date(2025, 1, 1)))
    plan = _plan(fact.select("order_number", "sales_amount"))
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "price" not in schema and "customer_key" not in schema


@pytest.mark.parametrize("name", ["monthly_sales_trend", "sales_by_country_year", "approx_customers_by_month"])
def test_reports_without_surrogate_keys_number_no_dimension(spark, monkeypatch, name):
    monkeypatch.setattr(gold, "surrogate_key", None)
    assert getattr(runs, name)(spark, str(data_dir() / "sf0.001")).count()
