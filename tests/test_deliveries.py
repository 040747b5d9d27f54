"""Later deliveries: published keys stay, earlier order lines gain late customers and products, and repeats change nothing."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from starwright.functions.cleanse import int_to_date
from starwright.plans import jobs
from starwright.plans.warehouse import Warehouse, read_sources
from starwright.sources.tables import Catalog
from tests.conftest import data_dir

MEASURES = ["order_number", "customer_id", "product_number", "order_date", "shipping_date", "due_date", "sales_amount", "quantity", "price"]


def _keys(df, entity, key):
    found: dict = {}
    for r in df.collect():
        found.setdefault(tuple(r[c] for c in entity), set()).add(r[key])
    return found


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_deliveries_add_up_to_a_full_build(spark, scratch, sample):
    raw = read_sources(spark, str(data_dir() / sample))
    cut = F.lit(datetime.date(2022, 6, 1))
    early = {"crm_cust_info": F.col("cust_create_date") < cut, "crm_prd_info": F.col("prd_start_dt") < cut, "crm_sales_details": int_to_date("sls_order_dt") < cut}
    first = {name: df.where(early[name]) if name in early else df for name, df in raw.items()}
    second = {name: raw[name].where(~F.coalesce(is_early, F.lit(False))) for name, is_early in early.items()}
    catalog = Catalog(spark, str(scratch / "wh"), prefix=f"deliveries_{sample.replace('.', '_')}_")

    def stored():
        w = jobs.stored_warehouse(catalog)
        star = sorted(map(str, w.star.select("customer_key", "product_key", *MEASURES).collect()))
        return star, _keys(w.dim_customers, ["customer_id"], "customer_key"), _keys(w.dim_products, ["category_id", "product_number"], "product_key")

    jobs.apply_delivery(catalog, first, "first")
    _, *before = stored()
    jobs.apply_delivery(catalog, second, "second")
    star, *after = stored()
    full = Warehouse(raw)
    whole = jobs.stored_warehouse(catalog).star.select(*MEASURES)
    assert whole.exceptAll(full.star.select(*MEASURES)).isEmpty() and full.star.select(*MEASURES).exceptAll(whole).isEmpty()
    for old, new in zip(before, after):
        highest = max(k for keys in old.values() for k in keys)
        given = [k for keys in new.values() for k in keys]
        assert len(given) == len(set(given)) and len(new) > len(old)
        for entity, keys in new.items():
            had = old.get(entity, set())
            assert (keys <= had or had <= keys) and all(k > highest for k in keys - had)
    jobs.apply_delivery(catalog, second, "second")
    assert [star, *after] == list(stored())
