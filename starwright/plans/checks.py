"""The warehouse's data-quality checks and value profiles, one function per check.

Checks 1-19 (``QUALITY_CHECKS``) are the warehouse's standing suite; the rest
look for the fan-out and orphan problems the standing suite cannot see.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.cleanse import fold_key
from starwright.operators import quality as q
from starwright.plans.warehouse import Warehouse

EARLIEST_BIRTH_DATE = datetime.date(1924, 1, 1)


def check_customer_ids(w: Warehouse) -> DataFrame:
    """Customer ids that repeat in the cleaned customers, plus the null id; empty on a correct table."""
    return q.check_primary_key(w.silver_customers, ["cust_id"])


def check_customer_key_padding(w: Warehouse) -> DataFrame:
    """Cleaned customers whose customer number has leading or trailing spaces."""
    return q.check_whitespace(w.silver_customers, ["cust_key"]).select("cust_id", "cust_key")


def profile_marital_status(w: Warehouse) -> DataFrame:
    """Distinct marital status labels of the cleaned customers, for review."""
    return q.profile_domain(w.silver_customers, "cust_marital_status")


def check_product_ids(w: Warehouse) -> DataFrame:
    """Product version ids that repeat, plus the null id."""
    return q.check_primary_key(w.silver_products, ["prd_id"])


def check_product_name_padding(w: Warehouse) -> DataFrame:
    """Product versions whose name has leading or trailing spaces."""
    return q.check_whitespace(w.silver_products, ["prd_nm"]).select("prd_id", "prd_nm")


def check_product_costs(w: Warehouse) -> DataFrame:
    """Product versions whose cost is missing or negative (zero passes)."""
    return q.check_non_negative(w.silver_products, "prd_cost").select("prd_id", "prd_cost")


def profile_product_lines(w: Warehouse) -> DataFrame:
    """Distinct product line labels, for review."""
    return q.profile_domain(w.silver_products, "prd_line")


def check_product_date_order(w: Warehouse) -> DataFrame:
    """Product versions that end before they start (versions sharing a start date)."""
    return q.check_date_order(w.silver_products, "prd_start_dt", ["prd_end_dt"])


def check_raw_due_dates(w: Warehouse) -> DataFrame:
    """Reads the raw lines: parsing would already have turned bad dates into nulls."""
    return q.check_int_dates(w.raw["crm_sales_details"], "sls_due_dt")


def check_sales_date_order(w: Warehouse) -> DataFrame:
    """Cleaned order lines ordered after their ship or due date."""
    return q.check_date_order(w.silver_sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def check_sales_amounts(w: Warehouse) -> DataFrame:
    """Distinct amount, quantity and price triples that are inconsistent or not positive, sorted."""
    return q.check_amounts(w.silver_sales, "sls_sales", "sls_quantity", "sls_price")


def check_birth_dates(w: Warehouse) -> DataFrame:
    """Distinct birth dates before 1924 or after the as-of date."""
    return q.check_date_range(w.silver_demographics, "bdate", EARLIEST_BIRTH_DATE, w.as_of)


def profile_genders(w: Warehouse) -> DataFrame:
    """Distinct ERP gender labels, for review."""
    return q.profile_domain(w.silver_demographics, "gen")


def profile_countries(w: Warehouse) -> DataFrame:
    """Distinct country names, sorted, for review."""
    return q.profile_domain(w.silver_locations, "cntry", sort=True)


def check_category_padding(w: Warehouse) -> DataFrame:
    """Category rows with padding in category, subcategory or maintenance."""
    return q.check_whitespace(w.silver_categories, ["cat", "subcat", "maintenance"])


def profile_maintenance(w: Warehouse) -> DataFrame:
    """Distinct maintenance flags, for review."""
    return q.profile_domain(w.silver_categories, "maintenance")


def check_dim_customer_keys(w: Warehouse) -> DataFrame:
    """Customer surrogate keys occurring more than once (never, if numbering is right)."""
    return q.check_unique(w.dim_customers, ["customer_key"])


def check_dim_product_keys(w: Warehouse) -> DataFrame:
    """Product surrogate keys occurring more than once."""
    return q.check_unique(w.dim_products, ["product_key"])


def check_fact_orphans(w: Warehouse) -> DataFrame:
    """Fact rows lacking a customer or product dimension row, with both dimensions' attributes."""
    return q.check_orphans(w.fact_sales, [
        (w.dim_customers, "customer_key", "customer_id", "c_customer_id"),
        (w.dim_products, "product_key", "product_number", "p_product_number"),
    ])


def check_dim_customer_ids(w: Warehouse) -> DataFrame:
    """Customer ids repeated in the dimension: the fan-out that inflates their sales."""
    return q.check_unique(w.dim_customers, ["customer_id"])


def check_dim_product_numbers(w: Warehouse) -> DataFrame:
    """Product numbers repeated in the dimension: the fan-out that doubles their sales."""
    return q.check_unique(w.dim_products, ["product_number"])


def check_demographic_ids(w: Warehouse) -> DataFrame:
    """Customer numbers repeated in the demographics (compared as joins compare them)."""
    return q.check_unique_folded(w.silver_demographics, "cid", "duplicate_count")


def check_customer_countries(w: Warehouse) -> DataFrame:
    """Customers with more than one country in the cleaned locations."""
    return q.check_unique_folded(w.silver_locations, "cid", "countries")


def check_erp_orphans(w: Warehouse) -> DataFrame:
    """ERP rows whose customer number matches no cleaned CRM customer key.

    Each ERP table is first counted per exact customer number (a partial and
    final aggregate), then anti-joined on the folded key to the distinct
    folded CRM keys.
    """
    crm = w.silver_customers.select(fold_key("cust_key").alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    parts = []
    for source, frame in (("demographics", w.silver_demographics), ("locations", w.silver_locations)):
        counted = frame.groupBy("cid").agg(F.count(F.lit(1)).alias("rows"))
        orphans = counted.join(crm, fold_key("cid") == F.col("__k"), "left_anti")
        parts.append(orphans.select(F.lit(source).alias("source"), "cid", "rows"))
    return parts[0].unionByName(parts[1])


def check_product_categories(w: Warehouse) -> DataFrame:
    """Category ids of product versions that no category id matches (ignoring case and trailing spaces)."""
    cats = w.silver_categories.select(fold_key("id").alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    counted = w.silver_products.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("prd_end_dt").isNull()).alias("current_versions"),
    )
    return counted.join(cats, fold_key("cat_id") == F.col("__k"), "left_anti")


def check_repeated_sales_lines(w: Warehouse) -> DataFrame:
    """Raw order lines occurring more than once, identical in every column (nulls equal)."""
    raw = w.raw["crm_sales_details"]
    return (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


# The warehouse's standing suite, in order: (name, check, is_profile).
QUALITY_CHECKS = [
    ("check_customer_ids", check_customer_ids, False),
    ("check_customer_key_padding", check_customer_key_padding, False),
    ("profile_marital_status", profile_marital_status, True),
    ("check_product_ids", check_product_ids, False),
    ("check_product_name_padding", check_product_name_padding, False),
    ("check_product_costs", check_product_costs, False),
    ("profile_product_lines", profile_product_lines, True),
    ("check_product_date_order", check_product_date_order, False),
    ("check_raw_due_dates", check_raw_due_dates, False),
    ("check_sales_date_order", check_sales_date_order, False),
    ("check_sales_amounts", check_sales_amounts, False),
    ("check_birth_dates", check_birth_dates, False),
    ("profile_genders", profile_genders, True),
    ("profile_countries", profile_countries, True),
    ("check_category_padding", check_category_padding, False),
    ("profile_maintenance", profile_maintenance, True),
    ("check_dim_customer_keys", check_dim_customer_keys, False),
    ("check_dim_product_keys", check_dim_product_keys, False),
    ("check_fact_orphans", check_fact_orphans, False),
]


def shared_scans(w: Warehouse) -> dict[str, tuple[DataFrame, list[q.Rule]]]:
    """The standing checks of every cleaned table that has several, as rules that share one scan of it."""
    return {
        "customers": (w.silver_customers, [
            q.Rule("check_customer_ids", ["cust_id"], repeated="row_count"),
            q.Rule("check_customer_key_padding", ["cust_id", "cust_key"], q.any_padded(["cust_key"])),
            q.Rule("profile_marital_status", ["cust_marital_status"], distinct=True)]),
        "products": (w.silver_products, [
            q.Rule("check_product_ids", ["prd_id"], repeated="row_count"),
            q.Rule("check_product_name_padding", ["prd_id", "prd_nm"], q.any_padded(["prd_nm"])),
            q.Rule("check_product_costs", ["prd_id", "prd_cost"], q.negative("prd_cost")),
            q.Rule("profile_product_lines", ["prd_line"], distinct=True),
            q.Rule("check_product_date_order", w.silver_products.columns, q.out_of_order("prd_start_dt", ["prd_end_dt"]))]),
        "sales": (w.silver_sales, [
            q.Rule("check_sales_date_order", w.silver_sales.columns, q.out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])),
            q.Rule("check_sales_amounts", ["sls_sales", "sls_quantity", "sls_price"], q.bad_amounts("sls_sales", "sls_quantity", "sls_price"), distinct=True)]),
        "demographics": (w.silver_demographics, [
            q.Rule("check_birth_dates", ["bdate"], q.outside("bdate", EARLIEST_BIRTH_DATE, w.as_of), distinct=True),
            q.Rule("profile_genders", ["gen"], distinct=True)]),
        "categories": (w.silver_categories, [
            q.Rule("check_category_padding", w.silver_categories.columns, q.any_padded(["cat", "subcat", "maintenance"])),
            q.Rule("profile_maintenance", ["maintenance"], distinct=True)]),
    }
