"""Jobs that store tables: CSV loading, staged refreshes, layered rebuilds, merges, quality report."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from starwright import schemas
from starwright.plans import checks, jobs
from starwright.plans.warehouse import Warehouse, read_sources
from starwright.sources.csv import read_csv, write_csv
from starwright.sources.tables import Catalog, RefreshError
from tests.conftest import data_dir

D = datetime.date


def _catalog(spark, scratch, prefix):
    return Catalog(spark, str(scratch / "wh"), prefix=prefix)


def test_csv_binds_by_position_keeps_padding_and_sets_bad_lines_aside(spark, scratch):
    path = scratch / "loc.csv"
    # Header names differ from the schema; CRLF line ends; no final newline.
    path.write_bytes(b'CID,COUNTRY\r\nCU1,DE \r\nCU2,\r\n"CU3",x\r\nCU4,a,extra\r\nCU5')
    parsed = read_csv(spark, str(path), schemas.ERP_LOC_A101)
    staged = parsed.frame.collect()
    assert len(staged) == 5
    good = {r["cid"]: r["cntry"] for r in parsed.frame.filter(F.col("_corrupt_record").isNull()).collect()}
    assert good["CU1"] == "DE " and good["CU2"] is None and good['"CU3"'] == "x"
    bad = [r for r in staged if r["_corrupt_record"] is not None]
    assert {r["_corrupt_record"] for r in bad} == {"CU4,a,extra", "CU5"}


def test_csv_rejects_unparsable_integer(spark, scratch):
    path = scratch / "prd.csv"
    path.write_text("a,b,c,d,e,f,g\n1,K,n,10,R ,2024-01-01 00:00:00,\nx,K,n,10,R ,2024-01-01 00:00:00,\n")
    parsed = read_csv(spark, str(path), schemas.CRM_PRD_INFO)
    rows = parsed.frame.collect()
    assert sum(r["_corrupt_record"] is not None for r in rows) == 1
    ok = [r for r in rows if r["_corrupt_record"] is None][0]
    assert ok["prd_start_dt"] == datetime.datetime(2024, 1, 1) and ok["prd_end_dt"] is None


def test_failed_refresh_keeps_previous_table(spark, scratch):
    cat = _catalog(spark, scratch, "keep_")
    cat.ensure_namespaces(["silver"])
    assert cat.full_refresh(spark.range(5).toDF("v"), "silver", "t") == 5
    failing = spark.range(3).toDF("v").select(F.raise_error(F.lit("boom")).cast("long").alias("v"))
    with pytest.raises(RefreshError) as err:
        cat.full_refresh(failing, "silver", "t")
    assert err.value.table == "t" and err.value.layer == "silver"
    assert cat.scan_table("silver", "t").count() == 5


def test_compressed_extracts_read_like_plain_ones(spark, scratch):
    df = spark.createDataFrame([(1, " a "), (2, None), (None, "b")], "id int, name string")
    path = str(scratch / "packed")
    write_csv(df, path, compression="gzip")
    assert list((scratch / "packed").glob("*.csv.gz")) and not list((scratch / "packed").glob("*.csv"))
    read = read_csv(spark, path, "id int, name string").frame.select("id", "name", "_rejected").collect()
    assert sorted(map(tuple, read), key=str) == sorted([(1, " a ", False), (2, None, False), (None, "b", False)], key=str)


def test_bronze_load_round_trips_and_fails_on_many_bad_lines(spark, scratch):
    raw = read_sources(spark, str(data_dir() / "sf0.001"))
    paths = {}
    for name, df in raw.items():
        paths[name] = str(scratch / "src" / name)
        write_csv(df, paths[name])
    cat = _catalog(spark, scratch, "rt_")
    for _ in range(2):
        report = {r["table_name"]: r for r in jobs.load_bronze(spark, paths, cat).collect()}
        for name, df in raw.items():
            assert report[name]["rows_rejected"] == 0
            assert report[name]["rows_loaded"] == df.count()
            # An empty field reads as null, so an empty string in the source comes back null.
            expected = df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                                   if f.dataType.typeName() == "string" else F.col(f.name)
                                   for f in df.schema.fields])
            loaded = cat.scan_table("bronze", name)
            assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0
    # A file with eleven unparsable lines fails its table and keeps the previous contents.
    bad_dir = scratch / "bad"
    bad_dir.mkdir()
    (bad_dir / "part.csv").write_text("id,cat,subcat,maintenance\n" + "".join(f"X{i},a\n" for i in range(11)))
    with pytest.raises(RefreshError) as err:
        jobs.load_bronze(spark, {**paths, "erp_px_cat_g1v2": str(bad_dir)}, cat)
    assert err.value.table == "erp_px_cat_g1v2"
    assert cat.scan_table("bronze", "erp_px_cat_g1v2").count() == raw["erp_px_cat_g1v2"].count()
    assert len([t for t in spark.catalog.listTables("rt_bronze") if t.tableType != "VIEW"]) == len(raw)


def test_bronze_load_stores_each_line_once_and_keeps_rejected_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs.schemas, "SOURCES", {"erp_px_cat_g1v2": jobs.schemas.SOURCES["erp_px_cat_g1v2"]})
    # Made up: one good line and two that don't fit the columns.
    (scratch / "part.csv").write_text("id,cat,subcat,maintenance\nA_B,Bikes,Road,Yes\nX1,a\nX2,b\n")
    cat = _catalog(spark, scratch, "once_")
    cat.full_refresh(spark.range(3), "bronze", "erp_px_cat_g1v2")  # a table of that name gives way to the view, and the other way round
    report = jobs.load_bronze(spark, {"erp_px_cat_g1v2": str(scratch / "part.csv")}, cat).first()
    assert (report["rows_loaded"], report["rows_rejected"]) == (1, 2)
    assert [tuple(r) for r in cat.scan_table("bronze", "erp_px_cat_g1v2").collect()] == [("A_B", "Bikes", "Road", "Yes")]
    rejected = cat.scan_table("bronze", "erp_px_cat_g1v2__rejected").collect()
    assert sorted(r["line"] for r in rejected) == ["X1,a", "X2,b"] and all(r["file_name"].endswith("part.csv") for r in rejected)
    assert len([t for t in spark.catalog.listTables("once_bronze") if t.tableType != "VIEW"]) == 1
    cat.full_refresh(spark.range(3), "bronze", "erp_px_cat_g1v2")
    assert cat.scan_table("bronze", "erp_px_cat_g1v2").count() == 3


def test_silver_and_gold_rebuild_twice_identically(spark, scratch):
    raw = read_sources(spark, str(data_dir() / "sf0.001"))
    cat = _catalog(spark, scratch, "twice_")
    snapshots = []
    for _ in range(2):
        silver = {r["table_name"]: r["rows_written"] for r in jobs.load_silver(spark, raw, cat).collect()}
        gold = {r["object_name"]: r["row_count"] for r in jobs.build_gold(spark, cat).collect()}
        snapshots.append(sorted(cat.scan_table("gold", "fact_sales").collect(), key=repr))
        for name, n in silver.items():
            assert cat.scan_table("silver", name).count() == n
        for name, n in gold.items():
            assert cat.scan_table("gold", name).count() == n
    assert snapshots[0] == snapshots[1]
    fact = cat.scan_table("gold", "fact_sales")
    for dim, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        missing = fact.filter(F.col(key).isNotNull()).join(cat.scan_table("gold", dim), key, "left_anti")
        assert missing.count() == 0


def test_merge_customer_extract_is_idempotent(spark, scratch):
    raw = read_sources(spark, str(data_dir() / "sf0.01"))["crm_cust_info"]
    early = F.col("cust_create_date") < F.lit(D(2023, 1, 1))
    first, second = raw.filter(early), raw.filter(~early | F.col("cust_create_date").isNull())
    cat = _catalog(spark, scratch, "merge_")
    jobs.build_cleaned_customers(cat, first)
    jobs.merge_customer_extract(cat, second)
    once = sorted(cat.scan_table("silver", "crm_cust_info").collect(), key=repr)
    jobs.merge_customer_extract(cat, second)
    twice = sorted(cat.scan_table("silver", "crm_cust_info").collect(), key=repr)
    assert once == twice
    whole = Warehouse({"crm_cust_info": raw}).silver_customers
    # Same ids and, per id, the same newest date as a build over the whole table.
    expect = {r["cust_id"]: r["cust_create_date"] for r in whole.collect()}
    assert {r[0]: r[6] for r in once} == expect


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_checks_that_share_a_scan_keep_the_rows_of_each_check(spark, scratch, sample):
    w = Warehouse.from_dir(spark, str(data_dir() / sample))
    cat = _catalog(spark, scratch, f"qs_{sample.replace('.', '_')}_")
    for _ in range(2):  # a second report replaces the first
        jobs.quality_report(w, cat)
    for name, check, _ in checks.QUALITY_CHECKS:
        kept, alone = cat.scan_table("quality", name), check(w)
        assert kept.columns == alone.columns
        assert sorted(map(repr, kept.collect())) == sorted(map(repr, alone.collect())), name


def test_quality_report_keeps_rows_and_summarises(spark, scratch):
    w = Warehouse.from_dir(spark, str(data_dir() / "sf0.01"))
    cat = _catalog(spark, scratch, "qr_")
    report = jobs.quality_report(w, cat).orderBy("check_no").collect()
    assert [r["check_no"] for r in report] == list(range(1, 20))
    for r in report:
        kept = cat.scan_table("quality", r["check_name"]).count()
        assert kept == r["result_rows"]
        if r["check_name"].startswith("profile_"):
            assert r["status"] == "review"
        else:
            assert r["status"] == ("pass" if kept == 0 else "fail")
    by_name = {r["check_name"]: r for r in report}
    assert by_name["check_fact_orphans"]["result_rows"] > 0
    assert by_name["check_dim_customer_keys"]["result_rows"] == 0


def test_reports_over_stored_layers_match_a_fresh_build(spark, scratch):
    from starwright.plans import reports

    source = str(data_dir() / "sf0.01")
    raw = read_sources(spark, source)
    cat = _catalog(spark, scratch, "stored_")
    for name, df in raw.items():
        cat.full_refresh(df, "bronze", name)
    jobs.load_silver(spark, jobs.stored_tables(cat, "bronze"), cat).collect()
    jobs.build_gold(spark, cat).collect()
    stored = jobs.stored_warehouse(cat)
    fresh = Warehouse(raw)
    for report in (reports.monthly_sales_trend, reports.revenue_by_category_year, reports.sales_by_gender_marital,
                   reports.top_customers_by_country):
        a, b = report(stored), report(fresh)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, report.__name__
    summary = {r["check_name"]: r["result_rows"] for r in jobs.quality_report(stored, cat).collect()}
    assert summary["check_fact_orphans"] == fresh.star.filter(
        F.col("product_key").isNull() | F.col("customer_key").isNull()).count()
    assert summary["check_dim_product_keys"] == 0


def test_failed_gold_build_keeps_all_published_tables(spark, scratch):
    raw = read_sources(spark, str(data_dir() / "sf0.001"))
    cat = _catalog(spark, scratch, "gfail_")
    jobs.load_silver(spark, raw, cat).collect()
    before = {r["object_name"]: r["row_count"] for r in jobs.build_gold(spark, cat).collect()}
    # Replace the cleaned order lines with a view whose rows fail when read.
    sales = cat.qualified("silver", "crm_sales_details")
    spark.sql(f"DROP TABLE {sales}")
    columns = ["CAST(raise_error('unreadable') AS STRING) AS sls_ord_num"] + [
        f"CAST(NULL AS {t}) AS {c}" for c, t in (
            ("sls_prd_key", "STRING"), ("sls_cust_id", "BIGINT"), ("sls_order_dt", "DATE"), ("sls_ship_dt", "DATE"),
            ("sls_due_dt", "DATE"), ("sls_sales", "BIGINT"), ("sls_quantity", "BIGINT"), ("sls_price", "BIGINT"))]
    spark.sql(f"CREATE VIEW {sales} AS SELECT {', '.join(columns)}")
    with pytest.raises(RefreshError) as err:
        jobs.build_gold(spark, cat).collect()
    assert err.value.layer == "gold" and err.value.table == "fact_sales"
    for name, rows in before.items():
        assert cat.scan_table("gold", name).count() == rows
    leftovers = [t.name for t in spark.catalog.listTables(cat.namespace("gold")) if "__staging" in t.name]
    assert leftovers == []
