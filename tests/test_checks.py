"""Checks on hand-built rows: folded key matching, exact reporting, null handling."""

from __future__ import annotations

import datetime

from starwright.plans import checks
from starwright.plans.warehouse import Warehouse

D = datetime.date


def _warehouse(spark):
    customers = spark.createDataFrame([
        (1, "CS1", "A", "B", "SINGLE", "MALE", D(2020, 1, 1)),
        (2, "cs2 ", "C", "D", "N/A", "N/A", D(2020, 1, 1)),
    ], "cust_id BIGINT, cust_key STRING, cust_firstname STRING, cust_lastname STRING, "
       "cust_marital_status STRING, cust_gndr STRING, cust_create_date DATE")
    demographics = spark.createDataFrame([("cs1", None, "Male"), ("CS2", None, "n/a"), ("CS9", None, "n/a"),
                                          ("CS9", None, "Male"), ("", None, "n/a")], "cid STRING, bdate DATE, gen STRING")
    locations = spark.createDataFrame([("CS1 ", "Germany"), ("cs1", "France"), ("CS7", "n/a")],
                                      "cid STRING, cntry STRING")
    products = spark.createDataFrame([
        (1, "AA_01", "P-1", "n", 5, "Roads", D(2024, 1, 1), None),
        (2, "aa_01 ", "P-2", "n", 5, "Roads", D(2024, 1, 1), D(2024, 5, 1)),
        (3, "ZZ_99", "P-3", "n", 5, "Roads", D(2024, 1, 1), None),
        (4, None, "P-4", "n", 5, "Roads", D(2024, 1, 1), None),
    ], "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost BIGINT, prd_line STRING, "
       "prd_start_dt DATE, prd_end_dt DATE")
    categories = spark.createDataFrame([("AA_01", "Camping", "Tents", "Yes")],
                                       "id STRING, cat STRING, subcat STRING, maintenance STRING")
    return Warehouse.from_cleaned({"crm_cust_info": customers, "erp_cust_az12": demographics,
                                   "erp_loc_a101": locations, "crm_prd_info": products,
                                   "erp_px_cat_g1v2": categories})


def test_erp_orphans_match_keys_ignoring_case_and_trailing_spaces(spark):
    got = sorted(tuple(r) for r in checks.check_erp_orphans(_warehouse(spark)).collect())
    assert got == [("demographics", "", 1), ("demographics", "CS9", 2), ("locations", "CS7", 1)]


def test_product_categories_report_unknown_and_null_ids(spark):
    got = {r["cat_id"]: (r["versions"], r["current_versions"])
           for r in checks.check_product_categories(_warehouse(spark)).collect()}
    assert got == {"ZZ_99": (1, 1), None: (1, 1)}


def test_repeated_keys_report_smallest_spelling(spark):
    w = _warehouse(spark)
    assert [tuple(r) for r in checks.check_customer_countries(w).collect()] == [("CS1 ", 2)]
    assert sorted(tuple(r) for r in checks.check_demographic_ids(w).collect()) == [("CS9", 2)]
