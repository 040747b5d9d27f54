"""Table builds on hand-built rows: versions, deduplication, key integration and surrogate keys."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from starwright.operators.surrogate import surrogate_key
from starwright.plans import gold, silver
from starwright.plans.warehouse import Warehouse

D = datetime.date
T = datetime.datetime


def test_product_versions_end_per_full_raw_key(spark):
    raw = spark.createDataFrame([
        (1, "AA-01-P-1", "a", 10, "M ", T(2023, 3, 1), None),
        (2, "AA-01-P-1", "a", 11, "r", T(2024, 3, 1), T(2000, 1, 1)),
        (3, "BB-02-P-1", "b", 12, None, T(2025, 1, 1), None),
        (4, "AA-01-P-2", "c", None, "X", T(2024, 1, 1), None),
        (5, "AA-01-P-2", "c", -1, "t", T(2024, 1, 1, 9, 30), None),
    ], "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost BIGINT, prd_line STRING, "
       "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ")
    out = {r["prd_id"]: r for r in silver.silver_products(raw).collect()}
    assert out[1]["cat_id"] == "AA_01" and out[1]["prd_key"] == "P-1" and out[1]["prd_end_dt"] == D(2024, 2, 29)
    assert out[2]["prd_end_dt"] is None and out[2]["prd_line"] == "Roads"
    assert out[3]["prd_end_dt"] is None and out[3]["prd_line"] == "N/A"
    assert out[4]["prd_end_dt"] == D(2023, 12, 31) and out[5]["prd_end_dt"] is None
    assert out[5]["prd_start_dt"] == D(2024, 1, 1) and out[4]["prd_cost"] is None


def test_customers_keep_newest_version(spark):
    raw = spark.createDataFrame([
        (1, "CS1", " Ann ", "Lee", "S", "F", D(2024, 1, 1)),
        (1, "CS1", "Ann", "Lee2", "M", "F", D(2024, 2, 1)),
        (1, "CS1", "Ann", "Lee3", "M", "F", None),
        (2, "CS2", "Bo", "Ng ", None, "Female", None),
        (None, "CS3", "X", "Y", "S", "M", D(2024, 1, 1)),
        (2, "CS2", "Bo", "Ng ", None, "Female", None),
    ], "cust_id BIGINT, cust_key STRING, cust_firstname STRING, cust_lastname STRING, "
       "cust_marital_status STRING, cust_gndr STRING, cust_create_date DATE")
    out = {r["cust_id"]: r for r in silver.silver_customers(raw).collect()}
    assert set(out) == {1, 2}
    assert out[1]["cust_lastname"] == "Lee2" and out[1]["cust_marital_status"] == "MARRIED"
    assert out[2]["cust_lastname"] == "Ng" and out[2]["cust_gndr"] == "N/A"


def test_locations_fold_duplicates(spark):
    raw = spark.createDataFrame([("CU-1", "US"), ("CU1", "USA"), ("cu1", "us"), ("CU2", "DE"), ("CU2", "France")],
                                "cid STRING, cntry STRING")
    got = sorted(tuple(r) for r in silver.silver_locations(raw).collect())
    assert got == [("CU1", "United States"), ("CU2", "France"), ("CU2", "Germany")]


def _customer_inputs(spark):
    customers = spark.createDataFrame([
        (1, "CU1", "A", "B", "SINGLE", "FEMALE", D(2020, 1, 1)),
        (2, "CU2", "C", "D", "N/A", "N/A", D(2020, 1, 1)),
        (3, "CU3", "E", "F", "MARRIED", "N/A", D(2020, 1, 1)),
        (4, "cu4 ", "G", "H", "MARRIED", "MALE", D(2020, 1, 1)),
    ], "cust_id BIGINT, cust_key STRING, cust_firstname STRING, cust_lastname STRING, "
       "cust_marital_status STRING, cust_gndr STRING, cust_create_date DATE")
    locations = spark.createDataFrame([("CU1", "Germany"), ("CU4", "France"), ("CU4", "Germany")],
                                      "cid STRING, cntry STRING")
    demographics = spark.createDataFrame([("CU1", D(1980, 1, 1), "Male"), ("CU2", None, "Male")],
                                         "cid STRING, bdate DATE, gen STRING")
    return customers, locations, demographics


def test_customer_dimension_gender_fallback_and_fanout(spark):
    dim = gold.dim_customers(*_customer_inputs(spark))
    rows = sorted(dim.frame.collect(), key=lambda r: r["customer_key"])
    assert dim.rows == 5 and [r["customer_key"] for r in rows] == [1, 2, 3, 4, 5]
    by_id = {}
    for r in rows:
        by_id.setdefault(r["customer_id"], []).append(r)
    assert by_id[1][0]["gender"] == "Female" and by_id[1][0]["country"] == "Germany"
    assert by_id[2][0]["gender"] == "Male" and by_id[2][0]["marital_status"] == "N/a"
    assert by_id[3][0]["gender"] == "n/a" and by_id[3][0]["country"] is None
    assert [r["country"] for r in by_id[4]] == ["France", "Germany"]


def test_surrogate_key_matches_global_row_number(spark):
    # More buckets than rows per bucket, with repeated sort keys and nulls.
    rows = [(i % 37 if i % 11 else None, f"k{i % 5}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a INT, b STRING, c INT").repartition(5)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    numbered, n = surrogate_key(df, order, "sk", num_buckets=13)
    assert n == 3000
    got = [(r["sk"], r["a"], r["b"], r["c"]) for r in numbered.orderBy("sk").collect()]
    assert [g[0] for g in got] == list(range(1, 3001))
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    assert [g[1:] for g in got] == expected


def test_fact_keeps_unmatched_lines_and_fans_out(spark):
    customers, locations, demographics = _customer_inputs(spark)
    products = spark.createDataFrame([
        (1, "AA_01", "P-1", "n1", 5, "Roads", D(2024, 3, 1), None),
        (2, "BB_02", "P-1", "n2", 6, "Roads", D(2025, 1, 1), None),
        (3, "AA_01", "P-2", "n3", 7, "Roads", D(2024, 1, 1), None),
    ], "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost BIGINT, prd_line STRING, "
       "prd_start_dt DATE, prd_end_dt DATE")
    cats = spark.createDataFrame([("aa_01", "Camping", "Tents", "Yes")], "id STRING, cat STRING, subcat STRING, "
                                 "maintenance STRING")
    sales = spark.createDataFrame([
        ("SO1", "p-1 ", 1, 20240105, 20240110, 20240115, 10, 1, 10),
        ("SO2", "P-2", 99, 20240105, 20240110, 20240115, 10, 1, 10),
        ("SO3", "P-9", None, 0, None, None, 10, 1, 10),
    ], "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, sls_ship_dt INT, "
       "sls_due_dt INT, sls_sales BIGINT, sls_quantity BIGINT, sls_price BIGINT")
    w = Warehouse.from_cleaned({
        "crm_cust_info": customers, "erp_loc_a101": locations, "erp_cust_az12": demographics,
        "crm_prd_info": products, "erp_px_cat_g1v2": cats,
        "crm_sales_details": silver.silver_sales(sales),
    })
    fact = w.fact_sales.collect()
    assert len(fact) == 4
    so1 = [r for r in fact if r["order_number"] == "SO1"]
    assert len(so1) == 2 and all(r["customer_key"] is not None for r in so1)
    so3 = [r for r in fact if r["order_number"] == "SO3"][0]
    assert so3["product_key"] is None and so3["customer_key"] is None and so3["order_date"] is None
    dims = {r["product_id"]: r for r in w.dim_products.collect()}
    assert dims[1]["category"] == "Camping" and dims[2]["category"] is None
