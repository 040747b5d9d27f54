"""Lasting views: another session reads them by name, they equal a build, and they follow reloads."""

from __future__ import annotations

from pyspark.sql import functions as F

from starwright.plans import jobs, reports
from starwright.plans.live_views import publish_live_views
from starwright.plans.warehouse import Warehouse, read_sources
from starwright.sources.tables import Catalog
from tests.conftest import data_dir


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_views_follow_reloads_in_another_session(spark, scratch):
    catalog = Catalog(spark, str(scratch / "wh"), prefix="live_views_")
    raw = read_sources(spark, str(data_dir() / "sf0.001"))
    part = {**raw, "crm_sales_details": raw["crm_sales_details"].where("sls_quantity = 1"), "crm_cust_info": raw["crm_cust_info"].where("cust_id % 2 = 0")}
    jobs.load_silver(spark, part, catalog)
    names = publish_live_views(catalog)
    assert publish_live_views(catalog) == names  # publishing again replaces them
    reader = spark.newSession()
    for tables in (part, raw):
        jobs.load_silver(spark, tables, catalog)
        for name in names:  # this session has read them before
            reader.sql(f"REFRESH TABLE {name}")
        customers, products, fact = [spark.createDataFrame(reader.table(name).collect(), reader.table(name).schema) for name in names]
        built = Warehouse(tables)
        for found, expected, keys in ((customers, built.dim_customers, ["customer_key"]), (products, built.dim_products, ["product_key"]),
                                      (fact, built.fact_sales, ["customer_key", "product_key"])):
            assert found.columns == expected.columns and _same(found.drop(*keys), expected.drop(*keys))
        for dimension, key in ((customers, "customer_key"), (products, "product_key")):
            assert fact.where(F.col(key).isNotNull()).join(dimension, key, "left_anti").isEmpty()
            assert fact.where(F.col(key).isNull()).count() == built.fact_sales.where(F.col(key).isNull()).count()


def test_reports_read_the_published_tables_alone(spark, scratch):
    catalog = Catalog(spark, str(scratch / "wh"), prefix="star_reports_")
    raw = read_sources(spark, str(data_dir() / "sf0.001"))
    jobs.load_silver(spark, raw, catalog)
    jobs.build_gold(spark, catalog)
    spark.sql(f"DROP NAMESPACE {catalog.namespace('silver')} CASCADE")
    found = reports.stored_star_reports(jobs.published_star(catalog))
    w = Warehouse(raw)
    for name, report in (("monthly_sales_trend", reports.monthly_sales_trend(w)), ("customer_sales_summary", reports.customer_sales_summary(w))):
        assert _same(found.where(F.col("report") == name).select(report.columns), report)
