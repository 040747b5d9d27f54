"""Runnable entry points: each builds a warehouse over raw Parquet tables and returns one result.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds the six
raw tables as ``<name>.parquet``, and returns a lazy DataFrame. Clock-dependent
rules use the default as-of date of ``Warehouse``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starwright.plans import checks, jobs, month_summaries, reports
from starwright.plans.gold import GOLD_OBJECTS
from starwright.plans.warehouse import DEFAULT_AS_OF, Warehouse, read_sources
from starwright.session import scratch_path
from starwright.sources.tables import Catalog

Run = Callable[[SparkSession, str], DataFrame]


def _over_dir(build: Callable[[Warehouse], DataFrame], name: str | None = None, doc: str | None = None) -> Run:
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return build(Warehouse.from_dir(spark, source_dir))

    run.__name__ = run.__qualname__ = name or build.__name__
    run.__doc__ = doc or build.__doc__
    return run


def _table(name: str, doc: str) -> Run:
    """Entry point returning one of the warehouse's tables (a ``Warehouse`` attribute)."""
    return _over_dir(lambda w: getattr(w, name), name, doc)


# cleaned tables
silver_customers = _table("silver_customers", "Newest CRM row per customer id, names trimmed, codes decoded.")
silver_products = _table("silver_products", "Product versions with split keys, decoded lines and rebuilt end dates.")
silver_sales = _table("silver_sales", "Order lines with parsed dates and repaired amount and price.")
silver_demographics = _table("silver_demographics", "ERP demographics: prefix stripped, future births cleared.")
silver_locations = _table("silver_locations", "ERP locations: hyphens removed, countries normalised, pairs distinct.")
silver_categories = _table("silver_categories", "The category lookup, unchanged.")

# business tables
dim_customers = _table("dim_customers", "Customer dimension with ERP attributes and a dense surrogate key.")
dim_products = _table("dim_products", "Current products with category attributes and a dense surrogate key.")
fact_sales = _table("fact_sales", "Sales fact: each cleaned line with its surrogate keys, dates and measures.")

# reports
revenue_by_category_year = _over_dir(reports.revenue_by_category_year)
monthly_sales_trend = _over_dir(reports.monthly_sales_trend)
running_revenue_by_month = _over_dir(reports.running_revenue_by_month)
customer_sales_summary = _over_dir(reports.customer_sales_summary)
product_performance = _over_dir(reports.product_performance)
top_products_by_category = _over_dir(reports.top_products_by_category)
top_customers_by_country = _over_dir(reports.top_customers_by_country)
category_revenue_share = _over_dir(reports.category_revenue_share)
yearly_category_growth = _over_dir(reports.yearly_category_growth)
order_summary = _over_dir(reports.order_summary)
sales_by_country_year = _over_dir(reports.sales_by_country_year)
sales_by_product_line_year = _over_dir(reports.sales_by_product_line_year)
new_customers_by_year = _over_dir(reports.new_customers_by_year)
customer_retention_cohort = _over_dir(reports.customer_retention_cohort)
sales_by_age_band = _over_dir(reports.sales_by_age_band)
sales_by_gender_marital = _over_dir(reports.sales_by_gender_marital)
shipping_lead_times = _over_dir(reports.shipping_lead_times)
revenue_rollup_country_category = _over_dir(reports.revenue_rollup_country_category)
product_cost_changes = _over_dir(reports.product_cost_changes)
approx_customers_by_month = _over_dir(reports.approx_customers_by_month)
approx_order_value_quantiles = _over_dir(reports.approx_order_value_quantiles)
gender_source_counts = _over_dir(reports.gender_source_counts)
unsold_products = _over_dir(reports.unsold_products)
customers_without_orders = _over_dir(reports.customers_without_orders)
fact_sales_point_in_time = _over_dir(reports.fact_sales_point_in_time)
customer_segments = _over_dir(reports.customer_segments)
number_sales_lines = _over_dir(reports.number_sales_lines)
product_price_history = _over_dir(reports.product_price_history)
customer_lifetime_value = _over_dir(reports.customer_lifetime_value)
products_bought_together = _over_dir(reports.products_bought_together)
recommend_products = _over_dir(reports.recommend_products)
product_margin_by_year = _over_dir(reports.product_margin_by_year)
values_lost_in_cleansing = _over_dir(reports.values_lost_in_cleansing)
customer_segments_fixed = _over_dir(reports.customer_segments_fixed)
reconcile_sales_revenue = _over_dir(reports.reconcile_sales_revenue)

# checks and profiles
check_customer_ids = _over_dir(checks.check_customer_ids)
check_customer_key_padding = _over_dir(checks.check_customer_key_padding)
profile_marital_status = _over_dir(checks.profile_marital_status)
check_product_ids = _over_dir(checks.check_product_ids)
check_product_name_padding = _over_dir(checks.check_product_name_padding)
check_product_costs = _over_dir(checks.check_product_costs)
profile_product_lines = _over_dir(checks.profile_product_lines)
check_product_date_order = _over_dir(checks.check_product_date_order)
check_raw_due_dates = _over_dir(checks.check_raw_due_dates)
check_sales_date_order = _over_dir(checks.check_sales_date_order)
check_sales_amounts = _over_dir(checks.check_sales_amounts)
check_birth_dates = _over_dir(checks.check_birth_dates)
profile_genders = _over_dir(checks.profile_genders)
profile_countries = _over_dir(checks.profile_countries)
check_category_padding = _over_dir(checks.check_category_padding)
profile_maintenance = _over_dir(checks.profile_maintenance)
check_dim_customer_keys = _over_dir(checks.check_dim_customer_keys)
check_dim_product_keys = _over_dir(checks.check_dim_product_keys)
check_fact_orphans = _over_dir(checks.check_fact_orphans)
check_dim_customer_ids = _over_dir(checks.check_dim_customer_ids)
check_dim_product_numbers = _over_dir(checks.check_dim_product_numbers)
check_demographic_ids = _over_dir(checks.check_demographic_ids)
check_customer_countries = _over_dir(checks.check_customer_countries)
check_erp_orphans = _over_dir(checks.check_erp_orphans)
check_product_categories = _over_dir(checks.check_product_categories)
check_repeated_sales_lines = _over_dir(checks.check_repeated_sales_lines)


# jobs that store tables: they write into a fresh catalog under the shared checkpoint folder
def scratch_catalog(spark: SparkSession, label: str) -> Catalog:
    """A new, empty set of layer namespaces under the session's shared checkpoint folder."""
    root = scratch_path(spark, label)
    return Catalog(spark, root, prefix=f"{label}_{root.rsplit('-', 1)[-1]}_")


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuilds the six cleaned tables from the raw tables under ``source_dir`` and reports rows written."""
    catalog = scratch_catalog(spark, "warehouse")
    return jobs.load_silver(spark, read_sources(spark, source_dir), catalog, DEFAULT_AS_OF)


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the cleaned tables, then publishes the star schema from them and reports row counts."""
    catalog = scratch_catalog(spark, "warehouse")
    jobs.load_silver(spark, read_sources(spark, source_dir), catalog, DEFAULT_AS_OF).collect()
    report = jobs.build_gold(spark, catalog, DEFAULT_AS_OF)
    for name in GOLD_OBJECTS:
        catalog.publish_view(catalog.scan_table("gold", name), name)
    return report


def describe_gold_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the star schema, then lists its columns with types and descriptions."""
    catalog = scratch_catalog(spark, "warehouse")
    jobs.load_silver(spark, read_sources(spark, source_dir), catalog, DEFAULT_AS_OF).collect()
    jobs.build_gold(spark, catalog, DEFAULT_AS_OF).collect()
    return jobs.describe_gold_catalog(spark, catalog)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the nineteen standing checks over the raw tables under ``source_dir``, keeping their rows."""
    catalog = scratch_catalog(spark, "quality")
    return jobs.quality_report(Warehouse.from_dir(spark, source_dir), catalog)


def active_customers_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores a summary of the customers of each month, then estimates from them the active customers of 3 and 12 months."""
    catalog = scratch_catalog(spark, "summaries")
    month_summaries.renew_months(catalog, Warehouse.from_dir(spark, source_dir).sales_rows)
    return month_summaries.active_customers(month_summaries.stored_months(catalog), [3, 12])
