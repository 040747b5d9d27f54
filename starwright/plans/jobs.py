"""Warehouse jobs: load raw files, rebuild cleaned tables, publish the star schema, check quality.

Each job replaces whole tables through ``Catalog.full_refresh`` and returns a
small report DataFrame (one row per table). Row counts are observed while the
rows are written, so no table is computed twice for its report.
"""

from __future__ import annotations

import datetime
import time
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.operators.quality import find_all
from starwright.operators.rows import latest_per_key
from starwright.operators.surrogate import PublishedKeys
from starwright.plans import checks, gold
from starwright.plans.silver import clean_customer_rows, newest_customer_first, silver_customers, silver_sales
from starwright.plans.warehouse import DEFAULT_AS_OF, Warehouse
from starwright.sources.csv import REJECTED, read_csv
from starwright.sources.tables import Catalog, RefreshError

MAX_REJECTED_LINES = 10
#: Table beside the published dimensions that remembers the highest surrogate key each of them ever had.
HIGHEST_KEYS = "highest_keys"
#: Extracts that each delivery continues; the others arrive whole every time.
CONTINUED_SOURCES = ("crm_cust_info", "crm_prd_info", "crm_sales_details")


class TooManyRejectedLines(RuntimeError):
    def __init__(self, table: str, rejected: int, limit: int):
        super().__init__(f"{table}: {rejected} rejected lines, more than {limit}")
        self.table = table
        self.rejected = rejected


def load_bronze(spark: SparkSession, source_paths: Mapping[str, str], catalog: Catalog,
                max_errors: int = MAX_REJECTED_LINES) -> DataFrame:
    """Loads each source's delimited files into its raw (bronze) table, CRM first.

    ``source_paths`` maps each source table name to its file or folder of
    parts. Every line is parsed and written once, to a table of its own that
    is partitioned by whether the line was rejected. ``<table>`` and
    ``<table>__rejected`` are views of its two parts, so a load takes effect when
    the views turn to the new lines; the lines of the load before are then
    dropped (assumes one writer). More than ``max_errors`` rejected lines
    fail the table, leaving its previous contents. Stops at the first failure.
    """
    catalog.ensure_namespaces(["bronze"])
    report = []
    for table, schema in schemas.SOURCES.items():
        started, staging = time.monotonic(), None
        try:
            parsed = read_csv(spark, source_paths[table], schema)
            staging, lines = catalog.write_staging(parsed.frame, "bronze", f"{table}__lines", part=REJECTED)
            rejected = spark.table(staging).where(REJECTED).count()
            if rejected > max_errors:
                raise TooManyRejectedLines(table, rejected, max_errors)
            catalog.replace_view("bronze", table, parsed.good_rows(staging))
            stored, staging = staging, None
            catalog.replace_view("bronze", f"{table}__rejected", parsed.rejected_rows(stored))
            for earlier in spark.sql(f"SHOW TABLES IN {catalog.namespace('bronze')} LIKE '{table}__lines__*'").collect():
                if catalog.qualified("bronze", earlier["tableName"]) != stored:
                    spark.sql(f"DROP TABLE {catalog.qualified('bronze', earlier['tableName'])}")
        except RefreshError:
            raise
        except Exception as exc:
            raise RefreshError("bronze", table, exc) from exc
        finally:
            if staging:
                spark.sql(f"DROP TABLE IF EXISTS {staging}")
        report.append((table, lines - rejected, rejected, time.monotonic() - started))
    return spark.createDataFrame(report, "table_name STRING, rows_loaded BIGINT, rows_rejected BIGINT, seconds DOUBLE")


def load_silver(spark: SparkSession, raw: Mapping[str, DataFrame], catalog: Catalog,
                as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Rebuilds the six cleaned tables from the raw ones, in load order, with one as-of date.

    Each table is replaced whole; a failed write keeps its previous contents
    and stops the job, naming the table.
    """
    w = Warehouse(dict(raw), as_of)
    catalog.ensure_namespaces(["silver"])
    report = []
    for table, df in w.silver_tables().items():
        started = time.monotonic()
        rows = catalog.full_refresh(df, "silver", table)
        report.append((table, rows, time.monotonic() - started))
    return spark.createDataFrame(report, "table_name STRING, rows_written BIGINT, seconds DOUBLE")


def stored_tables(catalog: Catalog, layer: str) -> dict[str, DataFrame]:
    """The six tables of a stored layer, by source name."""
    return {name: catalog.scan_table(layer, name) for name in schemas.SOURCES}


def published_star(catalog: Catalog, as_of: datetime.date = DEFAULT_AS_OF) -> Warehouse:
    """A warehouse that knows the published business tables only."""
    return Warehouse(None, as_of, published={name: catalog.scan_table("gold", name) for name in gold.GOLD_OBJECTS})


def stored_warehouse(catalog: Catalog, as_of: datetime.date = DEFAULT_AS_OF) -> Warehouse:
    """A warehouse over the stored layers: raw, cleaned and published tables, nothing rebuilt."""
    published = {name: catalog.scan_table("gold", name) for name in gold.GOLD_OBJECTS}
    return Warehouse(stored_tables(catalog, "bronze"), as_of, stored_tables(catalog, "silver"), published)


def published_keys(catalog: Catalog) -> dict[str, PublishedKeys]:
    """The published dimensions, each with the highest surrogate key it ever had; none before the first build."""
    if not catalog.exists("gold", HIGHEST_KEYS):
        return {}
    return {r["dimension"]: PublishedKeys(catalog.scan_table("gold", r["dimension"]), r["highest_key"])
            for r in catalog.scan_table("gold", HIGHEST_KEYS).collect()}


def build_gold(spark: SparkSession, catalog: Catalog, as_of: datetime.date = DEFAULT_AS_OF, keep_keys: bool = False) -> DataFrame:
    """Publishes both dimensions and the fact from the stored cleaned tables, as one build.

    All three are written to staging tables first and swapped in together, so
    every surrogate key in the fact is a key of the published dimensions. With
    ``keep_keys``, customers and products keep the keys they were last published with.
    """
    w = Warehouse.from_cleaned(stored_tables(catalog, "silver"), as_of, published_keys(catalog) if keep_keys else None)
    catalog.ensure_namespaces(["gold"])
    # Files of the fact are sorted by order date (a per-task sort, no shuffle), so Parquet
    # min/max statistics let date-filtered reads skip row groups.
    plans = {"dim_customers": lambda: w.dim_customers, "dim_products": lambda: w.dim_products,
             "fact_sales": lambda: w.fact_sales.sortWithinPartitions(F.col("order_date").asc_nulls_first())}
    objects = {}
    for name, plan in plans.items():  # numbering the dimensions runs jobs already
        try:
            objects[name] = plan()
        except Exception as exc:
            raise RefreshError("gold", name, exc) from exc
    highest = [("dim_customers", w.customers.highest_key), ("dim_products", w.products.highest_key)]
    objects[HIGHEST_KEYS] = spark.createDataFrame(highest, "dimension STRING, highest_key BIGINT").coalesce(1)
    # The writes are independent (the fact reads the already numbered dimensions),
    # so they run as concurrent jobs; the swap happens only once all of them succeeded.
    with ThreadPoolExecutor(max_workers=len(objects)) as pool:
        futures = {name: pool.submit(catalog.write_staging, df, "gold", name) for name, df in objects.items()}
    staged, failed = {}, None
    for name, future in futures.items():
        try:
            staged[name] = future.result()
        except Exception as exc:
            failed = failed or RefreshError("gold", name, exc)
    if failed is not None:
        for staging, _ in staged.values():
            spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise failed
    catalog.swap_in({name: staging for name, (staging, _) in staged.items()}, "gold")
    report = [(name, rows) for name, (_, rows) in staged.items() if name in plans]
    return spark.createDataFrame(report, "object_name STRING, row_count BIGINT")


def apply_delivery(catalog: Catalog, delivery: Mapping[str, DataFrame], name: str, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Brings the stored warehouse up to date with a delivery of raw extracts, and reports the published row counts.

    ``delivery`` holds new rows of ``CONTINUED_SOURCES`` and whole copies of other sources; a
    source that it lacks stays as it is. Each delivery's rows are stored under its ``name``:
    applying it again replaces them and so changes nothing. Only new order lines are
    cleaned; customers and products are cleaned anew from all stored versions, as a new
    version may end an earlier one. Then the star schema is published again from the cleaned
    tables. Customers and products keep their surrogate keys, and earlier order lines find
    those that arrived late. Stops at the first failure; applying the delivery again completes it.
    """
    catalog.ensure_namespaces()
    for table, rows in delivery.items():
        if table in CONTINUED_SOURCES:
            catalog.replace_part(rows, "bronze", table, "delivery", name)
        else:
            catalog.full_refresh(rows, "bronze", table)
    w = Warehouse({table: catalog.scan_table("bronze", table) for table in delivery}, as_of)
    builds = {"crm_cust_info": lambda: w.silver_customers, "crm_prd_info": lambda: w.silver_products, "erp_cust_az12": lambda: w.silver_demographics,
              "erp_loc_a101": lambda: w.silver_locations, "erp_px_cat_g1v2": lambda: w.silver_categories}
    for table in delivery:
        if table in builds:
            catalog.full_refresh(builds[table](), "silver", table)
        else:
            lines = w.raw[table].where(F.col("delivery") == name).drop("delivery")
            catalog.replace_part(silver_sales(lines), "silver", table, "delivery", name)
    return build_gold(catalog.spark, catalog, as_of, keep_keys=True)


def refresh_warehouse(spark: SparkSession, source_paths: Mapping[str, str], catalog: Catalog,
                      as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Runs raw, cleaned and business layers in order from the source files.

    Creates the namespaces if absent and stops at the first failure with a
    ``RefreshError`` naming layer and table; tables not yet replaced keep their
    contents. A rerun starts again from the files.
    """
    catalog.ensure_namespaces()
    bronze = load_bronze(spark, source_paths, catalog).collect()
    silver = load_silver(spark, stored_tables(catalog, "bronze"), catalog, as_of).collect()
    gold_report = build_gold(spark, catalog, as_of).collect()
    rows = ([("bronze", r["table_name"], r["rows_loaded"]) for r in bronze]
            + [("silver", r["table_name"], r["rows_written"]) for r in silver]
            + [("gold", r["object_name"], r["row_count"]) for r in gold_report])
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, row_count BIGINT")


def quality_report(w: Warehouse, catalog: Catalog, layer: str = "quality", parallel_scans: int = 4) -> DataFrame:
    """Runs the nineteen standing checks, keeps each check's rows under its name, and summarises them.

    ``status`` is 'review' for value profiles, else 'pass' when the check
    returned no rows and 'fail' otherwise. Checks of one cleaned table share a single scan
    of it: their rows lie in one table, ``found_in_<table>``, and each check is a view of
    its own ones. The other checks store a table each. Up to ``parallel_scans`` scans run
    as concurrent Spark jobs.
    """
    spark = w.spark
    catalog.ensure_namespaces([layer])
    # Build shared inputs (numbered dimensions) once, before the checks fan out.
    w.customers, w.products
    scans = checks.shared_scans(w)
    shared = {rule.name for _, rules in scans.values() for rule in rules}

    def scan(table: str) -> dict[str, int]:
        rows, rules = scans[table]
        stored = f"found_in_{table}"
        # Sorted by check, so that reading one check's view skips the others' row groups.
        catalog.full_refresh(find_all(rows, rules).sortWithinPartitions("check_name"), layer, stored)
        for rule in rules:
            count = [f"found_rows AS {rule.repeated}"] if rule.repeated else []
            catalog.replace_view(layer, rule.name, f"SELECT {', '.join([*rule.columns, *count])} FROM {catalog.qualified(layer, stored)} "
                                                   f"WHERE check_name = '{rule.name}'")
        counted = catalog.scan_table(layer, stored).groupBy("check_name").count().collect()  # one row per check
        return {rule.name: 0 for rule in rules} | {r["check_name"]: r["count"] for r in counted}

    with ThreadPoolExecutor(max_workers=max(1, parallel_scans)) as pool:
        single = {name: pool.submit(catalog.full_refresh, check(w), layer, name) for name, check, _ in checks.QUALITY_CHECKS if name not in shared}
        found = {name: n for counts in pool.map(scan, scans) for name, n in counts.items()}
        found |= {name: rows.result() for name, rows in single.items()}
    rows = [(number, name, found[name], "review" if is_profile else "fail" if found[name] else "pass")
            for number, (name, _, is_profile) in enumerate(checks.QUALITY_CHECKS, start=1)]
    return spark.createDataFrame(rows, "check_no INT, check_name STRING, result_rows BIGINT, status STRING")


def merge_customer_extract(catalog: Catalog, extract: DataFrame, layer: str = "silver",
                           table: str = "crm_cust_info") -> int:
    """Merges a raw CRM customer extract into the stored cleaned customer table.

    The extract is cleaned row by row, unioned with the stored rows, and the
    newest version per id is kept (null dates lose; ties break on the other
    columns, so re-applying an extract changes nothing). The table is replaced
    whole through a staging table; returns its new row count.
    """
    incoming = clean_customer_rows(extract.filter(F.col("cust_id").isNotNull()))
    current = catalog.scan_table(layer, table)
    merged = latest_per_key(current.unionByName(incoming), ["cust_id"], newest_customer_first())
    return catalog.full_refresh(merged, layer, table)


def build_cleaned_customers(catalog: Catalog, extract: DataFrame, layer: str = "silver",
                            table: str = "crm_cust_info") -> int:
    """Builds the stored cleaned customer table from a first raw extract."""
    return catalog.full_refresh(silver_customers(extract), layer, table)


# Descriptions of the published business objects' columns (the data catalog).
GOLD_COLUMN_DESCRIPTIONS = {
    "dim_customers": {
        "customer_key": "Surrogate key numbering customer rows 1..N by customer id.",
        "customer_id": "CRM customer id.",
        "customer_number": "CRM customer number, as delivered.",
        "first_name": "First name, trimmed.",
        "last_name": "Last name, trimmed.",
        "country": "Country from the ERP location, null without a location.",
        "marital_status": "Single, Married or N/a.",
        "gender": "Female or Male from the CRM, else the ERP value, else n/a.",
        "birthdate": "Birth date from the ERP; future dates cleared.",
        "create_date": "Date the CRM customer version was created.",
    },
    "dim_products": {
        "product_key": "Surrogate key numbering current products 1..N by product number and start date.",
        "product_id": "CRM product version id.",
        "product_number": "Product number (raw key from its seventh character).",
        "product_name": "Product name, as delivered.",
        "category_id": "Category id from the first five characters of the raw key.",
        "category": "Category from the ERP lookup.",
        "sub_category": "Subcategory from the ERP lookup.",
        "maintenance": "Whether the product needs maintenance (Yes or No).",
        "product_cost": "Cost in whole currency units.",
        "product_line": "Touring, Mountains, Roads, Other Sales or N/A.",
        "start_date": "Date the current version became valid.",
    },
    "fact_sales": {
        "order_number": "Sales order number.",
        "product_key": "Product surrogate key, null when the product is unknown.",
        "customer_key": "Customer surrogate key, null when the customer is unknown.",
        "order_date": "Order date, null when the raw date was invalid.",
        "shipping_date": "Shipping date, null when invalid.",
        "due_date": "Payment due date, null when invalid.",
        "sales_amount": "Line amount, repaired to quantity times price when inconsistent.",
        "quantity": "Units ordered.",
        "price": "Unit price, derived from the amount when missing or not positive.",
    },
}


def describe_gold_catalog(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Columns of the published business objects with position, type and description.

    Reads the stored objects' schemas from the session catalog (metadata only).
    """
    rows = []
    for obj in gold.GOLD_OBJECTS:
        for pos, field in enumerate(catalog.scan_table("gold", obj).schema.fields, start=1):
            rows.append((obj, pos, field.name, field.dataType.simpleString(),
                         GOLD_COLUMN_DESCRIPTIONS[obj].get(field.name)))
    return spark.createDataFrame(
        rows, "object_name STRING, position INT, column_name STRING, data_type STRING, description STRING")
