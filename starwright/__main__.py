"""Command line: refresh the warehouse from delivered files, check it, and write reports.

    python -m starwright --sources DIR --warehouse ROOT [--prefix P] [--as-of YYYY-MM-DD]
                         [--report NAME ...] [--skip-quality]

``DIR`` holds one comma-separated file or folder of part files per source table,
named after the table (``crm_cust_info``, ``crm_prd_info``, ...). Tables are
stored under ``ROOT``; each ``--report`` is written as Parquet to
``ROOT/reports/NAME``. Run it with ``spark-submit`` on a cluster, where the
session's ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import datetime
import sys

from pyspark.sql import SparkSession

from starwright import schemas
from starwright.plans import jobs, reports
from starwright.plans.warehouse import DEFAULT_AS_OF
from starwright.sources.tables import Catalog

REPORTS = {name: getattr(reports, name) for name in (
    "revenue_by_category_year", "monthly_sales_trend", "running_revenue_by_month", "customer_sales_summary",
    "product_performance", "top_products_by_category", "top_customers_by_country", "category_revenue_share",
    "yearly_category_growth", "order_summary", "sales_by_country_year", "sales_by_product_line_year",
    "new_customers_by_year", "customer_retention_cohort", "sales_by_age_band", "sales_by_gender_marital",
    "shipping_lead_times", "revenue_rollup_country_category", "product_cost_changes", "customer_segments",
    "product_price_history", "customer_lifetime_value",
)}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="starwright", description=__doc__.split("\n\n")[0])
    parser.add_argument("--sources", required=True, help="folder with one delimited source per table")
    parser.add_argument("--warehouse", required=True, help="root folder of the stored layers")
    parser.add_argument("--prefix", default="", help="prefix of the layer namespaces")
    parser.add_argument("--as-of", type=datetime.date.fromisoformat, default=DEFAULT_AS_OF)
    parser.add_argument("--report", action="append", default=[], choices=sorted(REPORTS))
    parser.add_argument("--skip-quality", action="store_true")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("starwright").getOrCreate()
    catalog = Catalog(spark, args.warehouse, args.prefix)
    base = args.sources.rstrip("/")
    paths = {name: f"{base}/{name}" for name in schemas.SOURCES}
    jobs.refresh_warehouse(spark, paths, catalog, args.as_of).show(truncate=False)
    stored = jobs.stored_warehouse(catalog, args.as_of)
    if not args.skip_quality:
        jobs.quality_report(stored, catalog).orderBy("check_no").show(truncate=False)
    for name in args.report:
        REPORTS[name](stored).write.mode("overwrite").parquet(f"{args.warehouse.rstrip('/')}/reports/{name}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
