"""Stored monthly summaries of the sales fact, from which any period's distinct customers can be estimated.

A month's summary is one row: its number of fact rows and a HyperLogLog sketch of its
customers. Sketches merge without counting a customer twice, so a dashboard answers for
any set of months from a few kilobytes each and never reads the fact again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.sources.tables import Catalog

SUMMARIES = "customer_months"
#: Binary logarithm of a sketch's registers: 2^14 of them keep the standard error under 1%.
SKETCH_SIZE = 14


def summarise_months(rows: DataFrame) -> DataFrame:
    """One row per calendar month of ``order_date``: ``line_count``, ``customers`` (a sketch) and ``order_month``.

    Rows without a date are left out; those without a ``customer_id`` count as lines only.
    """
    dated = rows.where("order_date IS NOT NULL").groupBy(F.trunc("order_date", "month").alias("order_month"))
    return dated.agg(F.count(F.lit(1)).alias("line_count"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers")).select(
        "line_count", "customers", "order_month")


def renew_months(catalog: Catalog, star: DataFrame, changed: DataFrame | None = None, layer: str = "gold") -> None:
    """Stores the summaries of ``star``'s months, one partition each.

    With ``changed`` (rows with the ``order_date`` of lines that came, went or changed), only
    the months of these are summarised and replaced; repeating it changes nothing. A month
    that has lost all its rows keeps an empty summary.
    """
    if changed is None or not catalog.exists(layer, SUMMARIES):
        catalog.ensure_namespaces([layer])
        summarise_months(star).repartition("order_month").write.mode("overwrite").format("parquet").partitionBy("order_month").saveAsTable(
            catalog.qualified(layer, SUMMARIES))
        return
    months = changed.where("order_date IS NOT NULL").select(F.trunc("order_date", "month").alias("order_month")).distinct()
    touched = [r["order_month"] for r in months.collect()]  # at most one row per calendar month
    found = summarise_months(star.where(F.trunc("order_date", "month").isin(touched)))
    empty = catalog.spark.createDataFrame([(m,) for m in touched], "order_month date").join(found.select("order_month"), "order_month", "left_anti").select(
        F.lit(0).cast("long").alias("line_count"), F.lit(None).cast("binary").alias("customers"), "order_month")
    catalog.replace_parts(found.unionByName(empty).repartition("order_month"), layer, SUMMARIES)


def stored_months(catalog: Catalog, layer: str = "gold") -> DataFrame:
    return catalog.scan_table(layer, SUMMARIES)


def estimated_customers(sketches: str = "customers"):
    """Aggregate: the approximate number of distinct customers in all of a group's summaries."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.lit(0)).cast("long")


def active_customers(months: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """For every month with sales and each length, the lines and approximate customers of the months up to and including it.

    A period has ``months_covered`` calendar months, with or without sales.
    """
    lengths_and_steps = [F.struct(F.lit(n).alias("months_covered"), F.lit(step).alias("step")) for n in lengths for step in range(n)]
    dealt = months.where("line_count > 0").select("*", F.inline(F.array(*lengths_and_steps)))
    periods = dealt.groupBy(F.add_months("order_month", F.col("step")).alias("order_month"), "months_covered").agg(
        F.sum("line_count").alias("line_count"), estimated_customers().alias("approx_customers"), F.min("step").alias("since_sales"))
    return periods.where("since_sales = 0").drop("since_sales")
