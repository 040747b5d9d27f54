"""The command line refreshes the warehouse from delivered files and writes the chosen reports."""

from __future__ import annotations

from starwright.__main__ import main
from starwright.plans import reports
from starwright.plans.warehouse import Warehouse, read_sources
from starwright.sources.csv import write_csv
from tests.conftest import data_dir


def test_refresh_and_report_from_files(spark, scratch):
    source = str(data_dir() / "sf0.001")
    for name, df in read_sources(spark, source).items():
        write_csv(df, str(scratch / "src" / name))
    root = str(scratch / "wh")
    assert main(["--sources", str(scratch / "src"), "--warehouse", root, "--prefix", "cli_",
                 "--report", "monthly_sales_trend", "--report", "revenue_by_category_year"]) == 0
    written = spark.read.parquet(f"{root}/reports/monthly_sales_trend")
    expected = reports.monthly_sales_trend(Warehouse.from_dir(spark, source))
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    assert spark.table("cli_gold.fact_sales").count() == Warehouse.from_dir(spark, source).fact_sales.count()
    assert spark.catalog.tableExists("cli_quality.check_fact_orphans")
