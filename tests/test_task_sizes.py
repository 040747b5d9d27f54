"""Large tables get more tasks, so that what one task holds doesn't grow with the table."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest

from starwright import schemas, session
from starwright.operators import rows
from starwright.plans import checks, reports
from starwright.plans.warehouse import Warehouse

FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
READ_PARTITIONS = "spark.sql.files.minPartitionNum"
MERGED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture()
def source_dir(spark, tmp_path, monkeypatch):
    """Raw tables with 300 made-up order lines of 40 customers, at 10 rows per partition."""
    lines = [(f"SO{n // 3}", f"P-{n % 7}", n % 40, 20240100 + n % 28 + 1, 20240301, 20240302, 10, 1, 10) for n in range(299)]
    made_up = {"crm_sales_details": [*lines, lines[0]], "crm_cust_info": [(c, f"C{c}", "A", "B", "S", "F", None) for c in range(40)]}
    for name, schema in schemas.SOURCES.items():
        spark.createDataFrame(made_up.get(name, []), schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for module in (session, rows):
        monkeypatch.setattr(module, "ROWS_PER_PARTITION", 10)
    yield str(tmp_path)
    for name in (FIRST_PARTITIONS, READ_PARTITIONS, MERGED_BYTES):
        spark.conf.unset(name)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_groupings_start_with_partitions_for_all_order_lines(spark, source_dir):
    repeated = checks.check_repeated_sales_lines(Warehouse.from_dir(spark, source_dir))
    assert ", 30), ENSURE_REQUIREMENTS" in _plan(repeated)
    assert [r["copies"] for r in repeated.collect()] == [2]
    session.size_shuffles(spark, 50)  # a smaller table leaves the larger number
    assert spark.conf.get(FIRST_PARTITIONS) == "30"


def test_reads_and_merged_partitions_hold_a_bounded_part_of_the_lines(spark, source_dir):
    spark.conf.unset(MERGED_BYTES)
    trend = reports.monthly_sales_trend(Warehouse.from_dir(spark, source_dir))
    assert spark.conf.get(READ_PARTITIONS) == "30"
    assert spark.conf.get(MERGED_BYTES) == str(8 << 20)
    assert sum(r["revenue"] for r in trend.collect()) == 3000
    spark.conf.set(MERGED_BYTES, "1m")  # a size that the session names stays
    session.size_shuffles(spark, 300)
    assert spark.conf.get(MERGED_BYTES) == "1m"


def test_customer_reports_deal_lines_by_customer(spark, source_dir):
    w = Warehouse.from_dir(spark, source_dir)
    segments = reports.customer_segments_fixed(w)
    assert "REPARTITION_BY_NUM" in _plan(segments)
    assert sum(r["revenue"] for r in segments.collect()) == 3000
    assert "REPARTITION_BY_NUM" in _plan(reports.customer_lifetime_value(w))


def test_offers_meet_at_their_customer_without_a_shuffle(spark, source_dir):
    made_up = [(f"O{order}", f"P-{(order * order + place * (order % 3 + 1)) % 13}", order % 9) for order in range(200) for place in range(4)]
    lines = spark.createDataFrame(made_up, "sls_ord_num string, sls_prd_key string, sls_cust_id long")
    listed = spark.createDataFrame([(f"p-{n}",) for n in range(12)], "prd_key string")
    w = Warehouse(Warehouse.from_dir(spark, source_dir).raw, cleaned={"crm_sales_details": lines, "crm_prd_info": listed})
    found = reports.recommend_products(w)
    above = _plan(found).split("REPARTITION_BY_COL")[0]
    assert above.count("hashpartitioning") == 1  # that of the products by customer

    orders, has = {}, {}
    for order, product, customer in made_up:
        orders.setdefault(order, set()).add(product)
        has.setdefault(customer, set()).add(product)
    held, both = Counter(p for o in orders.values() for p in o), Counter(x for o in orders.values() for x in permutations(o, 2))
    partners = {p: sorted((-n, b) for (a, b), n in both.items() if a == p and b != "P-12" and n >= 5 and n * len(orders) > held[a] * held[b])[:10] for p in held}
    expected = set()
    for customer, own in has.items():
        scores = Counter()
        for product in own:
            for n, partner in partners[product]:
                scores[partner] -= n
        best = sorted((-n, p) for p, n in scores.items() if p not in own)[:5]
        expected |= {(customer, rank, p, -n) for rank, (n, p) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected and expected
