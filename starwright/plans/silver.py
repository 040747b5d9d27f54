"""Cleaned (silver) tables: one pure ``DataFrame -> DataFrame`` build per raw table.

All of a table's rules sit in one projection, so every rule sees the raw row
(a repaired amount and a derived price never see each other's result).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.cleanse import (
    decode_codes,
    derive_price,
    int_to_date,
    normalize_values,
    null_future_dates,
    remove_separator,
    repair_amount,
    split_key_category,
    split_key_rest,
    strip_prefix,
    trim_columns,
    truncate_to_date,
)
from starwright.operators.dimensional import validity_ranges
from starwright.operators.rows import distinct_rows, drop_null_keys, latest_per_key

# Customer marital status codes and their labels.
MARITAL_STATUS_LABELS = {"S": "SINGLE", "M": "MARRIED"}
# Customer gender codes in the CRM and their labels.
CRM_GENDER_LABELS = {"F": "FEMALE", "M": "MALE"}
# Product line codes and their labels.
PRODUCT_LINE_LABELS = {"T": "Touring", "M": "Mountains", "R": "Roads", "S": "Other Sales"}
# ERP gender spellings and their labels.
ERP_GENDER_LABELS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country codes and their names; blank and null become the missing label.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

CRM_MISSING = "N/A"
ERP_MISSING = "n/a"
ERP_KEY_PREFIX = "NAS"


def value_rules(as_of: datetime.date) -> dict[str, dict[str, Column]]:
    """Per raw table, the rules that can leave a column without its value, by column.

    The cleaned tables are built from these rules; reports can compare their results with the raw values.
    """
    return {
        "crm_cust_info": {
            "cust_marital_status": decode_codes("cust_marital_status", MARITAL_STATUS_LABELS, CRM_MISSING),
            "cust_gndr": decode_codes("cust_gndr", CRM_GENDER_LABELS, CRM_MISSING),
        },
        "crm_prd_info": {"prd_line": decode_codes("prd_line", PRODUCT_LINE_LABELS, CRM_MISSING)},
        "crm_sales_details": {
            "sls_order_dt": int_to_date("sls_order_dt"),
            "sls_ship_dt": int_to_date("sls_ship_dt"),
            "sls_due_dt": int_to_date("sls_due_dt"),
            "sls_sales": repair_amount("sls_sales", "sls_quantity", "sls_price"),
            "sls_price": derive_price("sls_sales", "sls_quantity", "sls_price"),
        },
        "erp_cust_az12": {
            "bdate": null_future_dates("bdate", as_of),
            "gen": decode_codes("gen", ERP_GENDER_LABELS, ERP_MISSING),
        },
    }


def _rules(table: str, as_of: datetime.date = datetime.date.max) -> dict[str, Column]:
    return {name: rule.alias(name) for name, rule in value_rules(as_of)[table].items()}


def silver_customers(raw: DataFrame) -> DataFrame:
    """Newest row per customer id, names trimmed, marital status and gender decoded.

    Rows without an id are dropped. A null creation date loses to any date; ties
    are broken on the remaining raw columns so the result is reproducible.
    """
    kept = latest_per_key(drop_null_keys(raw, ["cust_id"]), ["cust_id"], newest_customer_first())
    return clean_customer_rows(kept)


def newest_customer_first() -> list:
    """Order of a customer's versions: newest creation date first (null last), then the other columns."""
    return [F.col("cust_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("cust_key", "cust_firstname", "cust_lastname", "cust_marital_status",
                                             "cust_gndr")]


def clean_customer_rows(rows: DataFrame) -> DataFrame:
    """Row-level customer cleansing (names and codes), without deduplication."""
    rules = _rules("crm_cust_info")
    return trim_columns(rows, ["cust_firstname", "cust_lastname"]).select(
        "cust_id",
        "cust_key",
        "cust_firstname",
        "cust_lastname",
        rules["cust_marital_status"],
        rules["cust_gndr"],
        "cust_create_date",
    )


def silver_products(raw: DataFrame) -> DataFrame:
    """Splits the raw key, decodes the product line and rebuilds end dates per full raw key.

    Every row is kept. Versions of one raw key are ordered by raw start, then
    ``prd_id``; each ends the day before the next one starts. The raw end date
    is ignored.
    """
    return raw.select(
        "prd_id",
        split_key_category("prd_key").alias("cat_id"),
        split_key_rest("prd_key").alias("prd_key"),
        "prd_nm",
        "prd_cost",
        _rules("crm_prd_info")["prd_line"],
        truncate_to_date("prd_start_dt").alias("prd_start_dt"),
        validity_ranges(raw, [raw["prd_key"]], raw["prd_start_dt"].cast("date"),
                        [raw["prd_start_dt"], raw["prd_id"].asc_nulls_first()], "prd_end_dt"),
    )


def silver_sales(raw: DataFrame) -> DataFrame:
    """Parses the three integer dates and repairs amount and price from each other's raw values.

    A pure projection: no row is dropped, no shuffle is planned.
    """
    rules = _rules("crm_sales_details")
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        rules["sls_order_dt"],
        rules["sls_ship_dt"],
        rules["sls_due_dt"],
        rules["sls_sales"],
        "sls_quantity",
        rules["sls_price"],
    )


def silver_demographics(raw: DataFrame, as_of: datetime.date) -> DataFrame:
    """Strips the ERP key prefix, clears birth dates after ``as_of`` and decodes gender.

    Repeated customer numbers are kept.
    """
    rules = _rules("erp_cust_az12", as_of)
    return raw.select(
        strip_prefix("cid", ERP_KEY_PREFIX).alias("cid"),
        rules["bdate"],
        rules["gen"],
    )


def silver_locations(raw: DataFrame) -> DataFrame:
    """Removes hyphens from the key, normalises country names and drops repeated pairs.

    Pairs equal ignoring letter case and trailing spaces count as one.
    """
    cleaned = raw.select(
        remove_separator("cid", "-").alias("cid"),
        normalize_values("cntry", COUNTRY_ALIASES, ERP_MISSING).alias("cntry"),
    )
    return distinct_rows(cleaned, fold=True)


def silver_categories(raw: DataFrame) -> DataFrame:
    """Copies the category lookup unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance")
