"""Business (gold) layer: customer and product dimensions and the sales fact.

Dimensions carry dense surrogate keys numbered without a single-partition
window (see ``operators.surrogate``). The fact resolves natural keys to those
surrogate keys with left joins; the joined dimension attributes are kept on a
wider "star" frame so reports read each dimension once instead of re-joining.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.cleanse import capitalize, fold_key, prefer_source
from starwright.operators.dimensional import Lookup, integrate_sources, left_lookup, resolve_keys
from starwright.operators.rows import current_rows, project_rename
from starwright.operators.surrogate import PublishedKeys, keep_surrogate_keys, surrogate_key
from starwright.plans.silver import ERP_MISSING

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
                        "marital_status", "gender", "birthdate", "create_date"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_number", "product_name", "category_id", "category",
                       "sub_category", "maintenance", "product_cost", "product_line", "start_date"]
GOLD_OBJECTS = ["dim_customers", "dim_products", "fact_sales"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
                "sales_amount", "quantity", "price"]


@dataclass
class Dimension:
    """A numbered dimension, its row count (at most ``rows``, where known from the numbering) and the highest key given so far."""

    frame: DataFrame
    rows: int | None
    highest_key: int | None = None


def _numbered(rows: DataFrame, entity: list[str], order: list[str], key: str, columns: list[str], published: PublishedKeys | None) -> Dimension:
    """Numbers a dimension's rows in the given order, keeping the keys of entities that are published already."""
    by = [F.col(c).asc_nulls_first() for c in order]
    if published is None:
        numbered, highest = surrogate_key(rows, by, key)
    else:
        numbered, highest = keep_surrogate_keys(rows, entity, by, key, published)
    return Dimension(numbered.select(*columns), highest, highest)


def customer_rows(customers: DataFrame, locations: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers widened with ERP country, birth date and gender, before numbering.

    Also carries ``crm_gender`` (the cleaned CRM code) and ``erp_matched``
    (whether a demographic row joined), which say where the gender came from.
    """
    demo = demographics.select("cid", "bdate", "gen", F.lit(True).alias("erp_matched"))
    wide = integrate_sources(customers, "cust_key", [
        (locations, "cid", ["cntry"]),
        (demo, "cid", ["bdate", "gen", "erp_matched"]),
    ])
    # The CRM value wins unless it is the missing label; then the ERP value, then the label.
    gender = prefer_source(capitalize("cust_gndr"), "gen", ERP_MISSING)
    return wide.select(
        F.col("cust_id").alias("customer_id"),
        F.col("cust_key").alias("customer_number"),
        F.col("cust_firstname").alias("first_name"),
        F.col("cust_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        capitalize("cust_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cust_create_date").alias("create_date"),
        F.col("cust_gndr").alias("crm_gender"),
        F.coalesce(F.col("erp_matched"), F.lit(False)).alias("erp_matched"),
    )


def dim_customers(customers: DataFrame, locations: DataFrame, demographics: DataFrame, published: PublishedKeys | None = None) -> Dimension:
    """Customer dimension numbered 1..N by customer id; customers in ``published`` keep their keys.

    Rows of one id (a customer with two countries or two demographic rows) are
    ordered by country, birth date and gender so numbering is reproducible.
    """
    rows = customer_rows(customers, locations, demographics).drop("crm_gender", "erp_matched")
    order = ["customer_id", "country", "birthdate", "gender", "customer_number", "first_name", "last_name", "marital_status", "create_date"]
    return _numbered(rows, ["customer_id"], order, "customer_key", DIM_CUSTOMER_COLUMNS, published)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, before numbering."""
    cur = current_rows(products, "prd_end_dt")
    wide = left_lookup(cur, categories, ("cat_id", "id"), ["cat", "subcat", "maintenance"])
    return project_rename(wide, {
        "product_id": "prd_id", "product_number": "prd_key", "product_name": "prd_nm", "category_id": "cat_id", "category": "cat",
        "sub_category": "subcat", "maintenance": "maintenance", "product_cost": "prd_cost", "product_line": "prd_line", "start_date": "prd_start_dt"})


def dim_products(products: DataFrame, categories: DataFrame, published: PublishedKeys | None = None) -> Dimension:
    """Product dimension numbered 1..N by product number (binary order), then start date.

    Products in ``published`` (one number in one category) keep their keys.
    """
    rows = product_rows(products, categories)
    order = ["product_number", "start_date", "product_id", "category_id", "category", "sub_category", "maintenance"]
    return _numbered(rows, ["category_id", "product_number"], order, "product_key", DIM_PRODUCT_COLUMNS, published)


STAR_PRODUCT_ATTRS = ["product_number", "product_name", "category_id", "category", "sub_category", "product_line"]
STAR_CUSTOMER_ATTRS = ["customer_id", "customer_number", "country", "gender", "marital_status", "birthdate"]


def star_rows(sales: DataFrame, products: Dimension, customers: Dimension) -> DataFrame:
    """Fact rows with the attributes of the dimension rows they matched.

    Each cleaned line joins every product row whose number equals its product
    key (ignoring case and trailing spaces) and every customer row with its
    customer id; no match keeps the line with nulls. Dimensions within the
    broadcast bound are broadcast; larger ones are shuffle-joined with hot keys
    (a best seller, a placeholder customer, null ids) salted across tasks. A
    dimension that isn't numbered gives no surrogate key.
    """
    def with_key(dimension: DataFrame, key: str, attributes: list[str]) -> list[str]:
        return [key, *attributes] if key in dimension.columns else attributes

    p = products.frame.select(fold_key("product_number").alias("__p_key"), *with_key(products.frame, "product_key", STAR_PRODUCT_ATTRS))
    s = sales.select(
        F.col("sls_ord_num").alias("order_number"),
        fold_key("sls_prd_key").alias("__s_pkey"),
        F.col("sls_cust_id").alias("__s_cid"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
    c = customers.frame.select(F.col("customer_id").alias("__c_id"), *with_key(customers.frame, "customer_key", STAR_CUSTOMER_ATTRS))
    joined = resolve_keys(s, [Lookup(p, products.rows, "__s_pkey", "__p_key"), Lookup(c, customers.rows, "__s_cid", "__c_id")])
    return joined.select(*[x for x in FACT_COLUMNS if x in joined.columns], *STAR_PRODUCT_ATTRS, *STAR_CUSTOMER_ATTRS)


def star_from_fact(fact: DataFrame, products: Dimension, customers: Dimension) -> DataFrame:
    """Star rows from a stored fact: each row with the dimension rows of its surrogate keys."""
    p = products.frame.select(F.col("product_key").alias("__p_key"), *STAR_PRODUCT_ATTRS)
    c = customers.frame.select(F.col("customer_key").alias("__c_key"), *STAR_CUSTOMER_ATTRS)
    joined = resolve_keys(fact, [Lookup(p, products.rows, "product_key", "__p_key"), Lookup(c, customers.rows, "customer_key", "__c_key")])
    return joined.select(*FACT_COLUMNS, *STAR_PRODUCT_ATTRS, *STAR_CUSTOMER_ATTRS)


def fact_sales(star: DataFrame) -> DataFrame:
    """The sales fact: nine columns per line and match pair."""
    return star.select(*FACT_COLUMNS)
