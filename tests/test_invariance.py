"""Results do not depend on how the input is partitioned or how many buckets number the rows."""

from __future__ import annotations

from starwright.operators.surrogate import surrogate_key
from starwright.plans import reports
from starwright.plans.warehouse import Warehouse, read_sources
from tests.conftest import data_dir


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_dimensions_independent_of_input_partitioning(spark):
    raw = read_sources(spark, str(data_dir() / "odd"))
    shuffled = {name: df.repartition(7) for name, df in raw.items()}
    a, b = Warehouse(raw), Warehouse(shuffled)
    assert _rows(a.dim_customers) == _rows(b.dim_customers)
    assert _rows(a.dim_products) == _rows(b.dim_products)
    assert _rows(reports.revenue_by_category_year(a)) == _rows(reports.revenue_by_category_year(b))


def test_line_numbers_independent_of_bucket_count(spark):
    w = Warehouse.from_dir(spark, str(data_dir() / "odd"))
    s = w.silver_sales
    order = [s[c].asc_nulls_first() for c in s.columns]
    few, n_few = surrogate_key(s, order, "k", num_buckets=3)
    many, n_many = surrogate_key(s, order, "k", num_buckets=29)
    assert n_few == n_many == s.count()
    assert _rows(few) == _rows(many)
    keys = [r[0] for r in few.select("k").orderBy("k").collect()]
    assert keys == list(range(1, n_few + 1))


def test_each_raw_key_has_one_open_version(spark):
    w = Warehouse.from_dir(spark, str(data_dir() / "odd"))
    raw = w.raw["crm_prd_info"]
    open_versions = w.silver_products.filter("prd_end_dt IS NULL").count()
    assert open_versions == raw.select("prd_key").distinct().count()
