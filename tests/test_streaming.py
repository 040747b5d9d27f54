"""Streams over arriving order-line files: same result as the batch build, across a restart."""

from __future__ import annotations

import shutil

from starwright.plans.silver import silver_sales
from starwright.streaming.sales import daily_revenue, start_daily_revenue_stream, start_silver_sales_stream
from tests.conftest import data_dir


def _land(spark, scratch, rows_per_file=5000):
    raw = spark.read.parquet(str(data_dir() / "sf0.001" / "crm_sales_details.parquet"))
    landing = scratch / "landing"
    raw.repartition(4).write.option("maxRecordsPerFile", rows_per_file).parquet(str(landing))
    files = sorted(p for p in landing.iterdir() if p.suffix == ".parquet")
    assert len(files) >= 2
    return raw, files


def _land_made_up(spark, scratch, files):
    """Made-up order lines, 50 in each of ``files`` files."""
    landing = scratch / "made-up"
    lines = spark.range(files * 50).selectExpr(
        "concat('SO', id div 3) AS sls_ord_num", "concat('PR-', id % 7) AS sls_prd_key", "id % 11 AS sls_cust_id", "int(20240101 + id % 28) AS sls_order_dt",
        "20240201 AS sls_ship_dt", "20240301 AS sls_due_dt", "2 * id AS sls_sales", "2L AS sls_quantity", "id AS sls_price")
    lines.coalesce(1).write.option("maxRecordsPerFile", 50).parquet(str(landing))
    found = sorted(p for p in landing.iterdir() if p.suffix == ".parquet")
    assert len(found) == files
    return found


def _deliver(files, inbox):
    inbox.mkdir(exist_ok=True)
    for f in files:
        shutil.move(str(f), str(inbox / f.name))


def test_silver_stream_survives_restart_without_loss_or_repeat(spark, scratch):
    raw, files = _land(spark, scratch)
    inbox, target, ckpt = scratch / "inbox", str(scratch / "out"), str(scratch / "ckpt")
    half = len(files) // 2
    for wave in (files[:half], files[half:], []):
        _deliver(wave, inbox)
        start_silver_sales_stream(spark, str(inbox), target, ckpt).awaitTermination()
    got = spark.read.parquet(target)
    expected = silver_sales(raw)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_daily_revenue_stream_matches_batch_totals(spark, scratch):
    raw, files = _land(spark, scratch)
    inbox, target, ckpt = scratch / "inbox", str(scratch / "out"), str(scratch / "ckpt")
    for wave in (files[:1], files[1:]):
        _deliver(wave, inbox)
        start_daily_revenue_stream(spark, str(inbox), target, ckpt).awaitTermination()
    got = sorted(spark.read.parquet(target).collect(), key=repr)
    expected = sorted(daily_revenue(raw).collect(), key=repr)
    assert got == expected


def test_a_backlog_of_small_files_takes_few_batches(spark, scratch):
    files = _land_made_up(spark, scratch, 12)
    inbox = scratch / "inbox"
    _deliver(files, inbox)
    for name, start in {"lines": start_silver_sales_stream, "totals": start_daily_revenue_stream}.items():
        query = start(spark, str(inbox), str(scratch / name), str(scratch / f"{name}-progress"))
        query.awaitTermination()
        assert len({p["batchId"] for p in query.recentProgress if p["numInputRows"]}) == 1
    assert spark.read.parquet(str(scratch / "lines")).count() == 12 * 50


def test_a_batch_can_be_limited_to_a_number_of_files(spark, scratch):
    files = _land_made_up(spark, scratch, 3)
    inbox = scratch / "inbox"
    _deliver(files, inbox)
    query = start_silver_sales_stream(spark, str(inbox), str(scratch / "out"), str(scratch / "ckpt"), max_files_per_trigger=1)
    query.awaitTermination()
    assert len({p["batchId"] for p in query.recentProgress if p["numInputRows"]}) == len(files)
