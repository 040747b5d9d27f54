"""Reports that count each sale once, and table swaps that happen whole or not at all, on hand-built rows."""

from __future__ import annotations

import datetime

import pytest

from starwright.plans import checks, jobs, reports
from starwright.plans.warehouse import Warehouse
from starwright.sources.tables import Catalog, RefreshError
from tests.test_checks import _warehouse

D = datetime.date


@pytest.fixture()
def fanned_out(spark):
    """Customer 1 has two countries in the ERP, so a join with the dimension doubles their lines."""
    base = _warehouse(spark)
    sales = spark.createDataFrame([
        ("SO1", "P-1", 1, D(2024, 3, 1), 10, 2, 5), ("SO1", "p-1 ", 1, D(2024, 3, 1), 7, 1, 7),
        ("SO2", "P-3", 2, D(2025, 4, 1), 4, 1, 4), ("SO3", "P-9", 9, D(2025, 4, 1), 99, 1, 99), ("SO4", "P-3", None, None, 5, 1, 5),
    ], "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, sls_sales BIGINT, sls_quantity BIGINT, sls_price BIGINT")
    return Warehouse.from_cleaned({
        "crm_cust_info": base.silver_customers, "erp_cust_az12": base.silver_demographics, "erp_loc_a101": base.silver_locations,
        "crm_prd_info": base.silver_products, "erp_px_cat_g1v2": base.silver_categories, "crm_sales_details": sales})


def test_segments_and_lifetime_value_use_true_revenue(fanned_out):
    segments = {r["customer_id"]: (r["order_count"], r["revenue"]) for r in reports.customer_segments(fanned_out).collect()}
    assert segments == {1: (1, 17), 2: (1, 4)}
    value = {r["cohort_year"]: (r["customers"], r["revenue"], r["avg_order_value"])
             for r in reports.customer_lifetime_value(fanned_out).collect()}
    assert value == {2024: (1, 17, 17.0), 2025: (1, 4, 4.0)}


def test_price_history_counts_each_line_once(fanned_out):
    prices = {(r["product_number"], r["order_month"]): (r["line_count"], r["min_price"], r["max_price"], r["weighted_price"])
              for r in reports.product_price_history(fanned_out).collect()}
    assert prices == {("P-1", D(2024, 3, 1)): (2, 5, 7, 17 / 3), ("P-3", D(2025, 4, 1)): (1, 4, 4, 4.0)}


def test_a_failed_swap_keeps_all_previous_tables(spark, scratch, monkeypatch):
    catalog = Catalog(spark, str(scratch), prefix="swap_")
    for name in ("a", "b"):
        catalog.full_refresh(spark.range(3), "gold", name)
    staged = {name: catalog.write_staging(spark.range(9), "gold", name)[0] for name in ("a", "b")}
    rename = Catalog._rename

    def breaks(self, old, new):
        if old == staged["b"]:
            raise OSError("storage went away")
        rename(self, old, new)

    monkeypatch.setattr(Catalog, "_rename", breaks)
    with pytest.raises(RefreshError, match="gold.b"):
        catalog.swap_in(staged, "gold")
    assert [catalog.scan_table("gold", name).count() for name in ("a", "b")] == [3, 3]
    assert {t.name for t in spark.catalog.listTables("swap_gold")} >= {"a", "b"}
    assert not [t.name for t in spark.catalog.listTables("swap_gold") if "__" in t.name]


def test_a_failed_dimension_is_named(spark, scratch, monkeypatch):
    def unreadable(self):
        raise OSError("unreadable")

    monkeypatch.setattr(Warehouse, "dim_products", property(unreadable))
    monkeypatch.setattr(Warehouse, "dim_customers", property(lambda self: spark.range(1)))
    monkeypatch.setattr(jobs, "stored_tables", lambda catalog, layer: {})
    with pytest.raises(RefreshError, match="gold.dim_products"):
        jobs.build_gold(spark, Catalog(spark, str(scratch), prefix="broken_"))


def test_implausible_due_dates(spark):
    due = [20240105, 0, -5, 99, 202401011, 20510101, 18991231, 19000101, 20500101, None]
    raw = Warehouse({"crm_sales_details": spark.createDataFrame([(d,) for d in due], "sls_due_dt INT")})
    found = [r["sls_due_dt"] for r in checks.check_raw_due_dates(raw).collect()]
    assert sorted(found, key=lambda d: d or 0) == [-5, None, 99, 18991231, 20510101, 202401011]
