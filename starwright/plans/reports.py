"""Analytical reports over the star schema: sales trends, product performance, customer behaviour.

Every report is a grouping over the star rows of one ``Warehouse``. Aggregates
are planned as partial (map-side) plus final hash aggregates, so a hot product
or customer is combined before the shuffle. Top-k reports use a rank filter
that Spark turns into a group limit on both sides of the shuffle.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.cleanse import fold_key, int_to_date, whole_years_between
from starwright.operators.dimensional import Lookup, resolve_keys, valid_versions
from starwright.operators.pairs import frequent_pairs
from starwright.operators.ranks import share_borders, share_score
from starwright.operators.rows import deal_rows
from starwright.operators.surrogate import surrogate_key
from starwright.plans.silver import value_rules
from starwright.plans.warehouse import Warehouse
from starwright.session import Staged


def _year_of(c: Column) -> Column:
    return F.year(c).cast("int")


def _year(c: str) -> Column:
    return _year_of(F.col(c))


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def _sum_or_zero(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def revenue_by_category_year(w: Warehouse) -> DataFrame:
    """Repaired revenue, quantity and line count per product category and order year.

    Each cleaned line joins every current product with its number; unmatched
    lines count once under a null category. Null years and categories are groups.
    Lines are summed per product and year before the join, so a best seller is one
    row per year by then.
    """
    per_product = w.silver_sales.groupBy(fold_key("sls_prd_key").alias("key"), _year("sls_order_dt").alias("order_year")).agg(
        F.sum("sls_sales").alias("revenue"), F.sum("sls_quantity").alias("quantity"), F.count(F.lit(1)).alias("order_lines"))
    products = w.current_products.select(fold_key("product_number").alias("number"), "category")
    rows = per_product.join(products, F.col("key") == F.col("number"), "left")
    return rows.groupBy("category", "order_year").agg(
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("order_lines").alias("order_lines"),
    )


def monthly_sales_trend(w: Warehouse) -> DataFrame:
    """Revenue, quantity, distinct orders and customers per calendar month of order date."""
    return w.sales_rows.groupBy(_month("order_date").alias("order_month")).agg(
        F.sum("sales_amount").cast("bigint").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.countDistinct("order_number").alias("order_count"),
        F.countDistinct("customer_id").alias("customer_count"),
    )


def running_revenue_by_month(w: Warehouse) -> DataFrame:
    """Monthly revenue and its running total within each order year.

    The window runs over the monthly aggregate (12 rows per year), partitioned
    by year.
    """
    monthly = (w.fact_sales.filter(F.col("order_date").isNotNull())
               .groupBy(_month("order_date").alias("order_month"))
               .agg(_sum_or_zero("sales_amount").alias("revenue"))
               .withColumn("order_year", F.year("order_month").cast("int")))
    win = Window.partitionBy("order_year").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("order_year", "order_month", "revenue",
                          F.sum("revenue").over(win).cast("bigint").alias("running_revenue"))


def customer_sales_summary(w: Warehouse) -> DataFrame:
    """Per customer: orders, lines, quantity, revenue, first and last order dates and recency."""
    rows = w.sales_rows.filter(F.col("customer_id").isNotNull())
    out = rows.groupBy("customer_id").agg(
        F.countDistinct("order_number").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        _sum_or_zero("sales_amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return out.withColumn("recency_days",
                          F.datediff(F.lit(w.as_of), F.col("last_order_date")).cast("int"))


def product_performance(w: Warehouse) -> DataFrame:
    """Per sold current product: revenue, quantity, orders, customers and first and last sale dates."""
    rows = w.star.filter(F.col("product_key").isNotNull())
    # product_number and category depend on product_key (a dimension key).
    return rows.groupBy("product_key", "product_number", "category").agg(
        _sum_or_zero("sales_amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.countDistinct("order_number").alias("order_count"),
        F.countDistinct("customer_id").alias("customer_count"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )


def _top_by_rank(df: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """Rows ranked at most ``k`` by descending ``value`` within ``group``, ties kept."""
    win = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn("rank", F.rank().over(win).cast("int")).filter(F.col("rank") <= k)


def top_products_by_category(w: Warehouse, k: int = 3) -> DataFrame:
    """The ``k`` best-selling product numbers by revenue in each category, ties included."""
    per_product = (product_performance(w).groupBy("category", "product_number")
                   .agg(F.sum("revenue").cast("bigint").alias("revenue")))
    return _top_by_rank(per_product, "category", "revenue", k).select("category", "product_number", "revenue", "rank")


def top_customers_by_country(w: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue in each country, ties included."""
    per_customer = (w.sales_rows.filter(F.col("customer_id").isNotNull())
                    .groupBy("country", "customer_id")
                    .agg(_sum_or_zero("sales_amount").alias("revenue")))
    return _top_by_rank(per_customer, "country", "revenue", k).select("country", "customer_id", "revenue", "rank")


def category_revenue_share(w: Warehouse) -> DataFrame:
    """Each category's revenue and its share of the total.

    The share's denominator is a window over the per-category aggregate, a
    table bounded by the category lookup.
    """
    per_cat = w.sales_rows.groupBy("category").agg(_sum_or_zero("sales_amount").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per_cat.select("category", "revenue",
                          F.when(total != 0, F.col("revenue") / total).alias("revenue_share"))


def yearly_category_growth(w: Warehouse) -> DataFrame:
    """Revenue per category and order year, with the prior year's revenue and the relative change."""
    yearly = (w.sales_rows.filter(F.col("order_date").isNotNull())
              .groupBy("category", _year("order_date").alias("order_year"))
              .agg(_sum_or_zero("sales_amount").alias("revenue")))
    win = Window.partitionBy("category").orderBy("order_year")
    prior = F.when(F.lag("order_year").over(win) == F.col("order_year") - 1, F.lag("revenue").over(win))
    out = yearly.withColumn("prior_revenue", prior.cast("bigint"))
    growth = F.when(F.col("prior_revenue") != 0,
                    (F.col("revenue") - F.col("prior_revenue")) / F.col("prior_revenue"))
    return out.select("category", "order_year", "revenue", "prior_revenue", growth.alias("growth"))


def order_summary(w: Warehouse) -> DataFrame:
    """Per order number: lines, units, total amount and earliest order date."""
    return w.silver_sales.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
        F.sum("sls_sales").cast("bigint").alias("total_amount"),
        F.min("sls_order_dt").alias("order_date"),
    )


def sales_by_country_year(w: Warehouse) -> DataFrame:
    """Revenue, orders and customers per customer country and order year."""
    return w.sales_rows.groupBy("country", _year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").cast("bigint").alias("revenue"),
        F.countDistinct("order_number").alias("order_count"),
        F.countDistinct("customer_id").alias("customer_count"),
    )


def sales_by_product_line_year(w: Warehouse) -> DataFrame:
    """Revenue, quantity and fact rows per product line and order year."""
    return w.sales_rows.groupBy("product_line", _year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").cast("bigint").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("line_count"),
    )


def _customer_years(w: Warehouse) -> DataFrame:
    """Distinct (customer_id, order_year) pairs with each customer's first order year."""
    pairs = (w.sales_rows.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .select("customer_id", _year("order_date").alias("order_year")).distinct())
    # At most one row per customer and year, so each window partition is small.
    return pairs.withColumn("cohort_year", F.min("order_year").over(Window.partitionBy("customer_id")))


def new_customers_by_year(w: Warehouse) -> DataFrame:
    """Number of customers whose first dated order falls in each year."""
    firsts = (w.sales_rows.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_id").agg(F.min("order_date").alias("first_date")))
    return firsts.groupBy(_year("first_date").alias("first_year")).agg(F.count(F.lit(1)).alias("new_customers"))


def customer_retention_cohort(w: Warehouse) -> DataFrame:
    """Active customers per first-order cohort year and order year, and the share of the cohort."""
    active = (_customer_years(w).groupBy("cohort_year", "order_year")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("order_year") == F.col("cohort_year"), F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_year"))
    return active.select("cohort_year", "order_year", "active_customers",
                         (F.col("active_customers") / size).alias("retention"))


def sales_by_age_band(w: Warehouse) -> DataFrame:
    """Revenue, customers and rows by ten-year age band at the warehouse's as-of date."""
    age = whole_years_between(F.col("birthdate"), F.lit(w.as_of))
    band = (F.floor(age / 10) * 10).cast("int")
    return w.sales_rows.groupBy(band.alias("age_band")).agg(
        F.sum("sales_amount").cast("bigint").alias("revenue"),
        F.countDistinct("customer_id").alias("customer_count"),
        F.count(F.lit(1)).alias("line_count"),
    )


def sales_by_gender_marital(w: Warehouse) -> DataFrame:
    """Revenue, customers and rows per customer gender and marital status."""
    return w.sales_rows.groupBy("gender", "marital_status").agg(
        F.sum("sales_amount").cast("bigint").alias("revenue"),
        F.countDistinct("customer_id").alias("customer_count"),
        F.count(F.lit(1)).alias("line_count"),
    )


def shipping_lead_times(w: Warehouse) -> DataFrame:
    """Per order year: lines, shipped lines, mean days to ship, late and early shipments."""
    s = w.silver_sales.filter(F.col("sls_order_dt").isNotNull())
    ship_days = F.datediff("sls_ship_dt", "sls_order_dt")
    return s.groupBy(_year("sls_order_dt").alias("order_year")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("sls_ship_dt").alias("shipped_lines"),
        F.avg(ship_days).alias("avg_ship_days"),
        F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"),
        F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("early_lines"),
    )


def revenue_rollup_country_category(w: Warehouse) -> DataFrame:
    """Revenue by country and category, with country subtotals and a grand total (a rollup).

    ``level`` tells a null group apart from a subtotal: 2 per pair, 1 per
    country, 0 for the grand total.
    """
    out = w.sales_rows.rollup("country", "category").agg(
        F.sum("sales_amount").cast("bigint").alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0).cast("int")
    return out.select(level.alias("level"), "country", "category", "revenue", "line_count")


def product_cost_changes(w: Warehouse) -> DataFrame:
    """Each product version with the previous version's cost and the change."""
    p = w.silver_products
    win = Window.partitionBy("cat_id", "prd_key").orderBy(F.col("prd_start_dt").asc_nulls_first(),
                                                           F.col("prd_id").asc_nulls_first())
    prior = F.lag("prd_cost").over(win)
    return p.select("prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_cost",
                    prior.alias("prior_cost"), (F.col("prd_cost") - prior).alias("cost_change"))


def approx_customers_by_month(w: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) and exact fact rows per order month."""
    return w.sales_rows.groupBy(_month("order_date").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_order_value_quantiles(w: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Order count and approximate median and 90th percentile of order totals per order year."""
    orders = order_summary(w).filter(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    out = orders.groupBy(_year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("order_count"), q.alias("__q"))
    return out.select("order_year", "order_count", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def gender_source_counts(w: Warehouse) -> DataFrame:
    """Customer dimension rows by where their gender came from: 'crm', 'erp' fallback or 'none'."""
    rows = w.customer_rows
    source = (F.when(F.col("crm_gender") != "N/A", "crm")
              .when(F.col("erp_matched"), "erp").otherwise("none"))
    return rows.groupBy(source.alias("source"), F.col("gender")).agg(F.count(F.lit(1)).alias("dim_rows"))


def unsold_products(w: Warehouse) -> DataFrame:
    """Current products whose surrogate key appears in no fact row."""
    sold = w.fact_sales.select("product_key").filter(F.col("product_key").isNotNull()).distinct()
    return (w.dim_products.join(sold, "product_key", "left_anti")
            .select("product_number", "product_name", "category", "start_date"))


def customers_without_orders(w: Warehouse) -> DataFrame:
    """Customer ids none of whose dimension rows has a fact row."""
    sold = w.fact_sales.select("customer_key").filter(F.col("customer_key").isNotNull()).distinct()
    dim = w.dim_customers.filter(F.col("customer_id").isNotNull())
    with_sales = dim.join(sold, "customer_key", "left_semi").select("customer_id")
    return (dim.join(with_sales, "customer_id", "left_anti")
            .groupBy("customer_id")
            .agg(F.min("customer_number").alias("customer_number"), F.min("create_date").alias("create_date")))


def fact_sales_point_in_time(w: Warehouse) -> DataFrame:
    """Each cleaned line joined to the product version valid on its order date.

    Product keys compare ignoring letter case and trailing spaces; lines with no valid
    version, or no order date, are kept once with nulls.
    """
    s = w.silver_sales.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_order_dt").alias("order_date"),
        fold_key("sls_prd_key").alias("sold"),
        F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"))
    p = w.silver_products.select(fold_key("prd_key").alias("listed"), "prd_id", "cat_id",
                                 F.col("prd_cost").alias("product_cost"), "prd_start_dt", "prd_end_dt")
    return valid_versions(s, p, ("sold", "listed"), "order_date", ("prd_start_dt", "prd_end_dt")).select(
        "order_number", "order_date", "prd_id", "cat_id", "product_cost", "sales_amount", "quantity")


def _own_lines(w: Warehouse) -> DataFrame:
    """Cleaned order lines of known customers, each once, however many ERP rows its customer has.

    They are dealt by customer, so that what a task groups doesn't grow with the table.
    """
    known = w.silver_customers.select(F.col("cust_id").alias("customer_id")).distinct()
    lines = w.silver_sales.select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_ord_num").alias("order_number"),
                                  F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"))
    return deal_rows(lines.where("customer_id IS NOT NULL"), ["customer_id"], lines.count()).join(known, "customer_id")


def customer_segments(w: Warehouse, as_of: datetime.date | None = None) -> DataFrame:
    """Recency-frequency-monetary segments of every customer in the dimension.

    Scores 1-3 come from tertile thresholds of recency days, order count and
    revenue over customers with orders; the thresholds are one small aggregate
    row (approximate percentiles), applied as literals. Customers without
    orders form their own segment.
    """
    per_order = _own_lines(w).groupBy("customer_id", "order_number").agg(
        _sum_or_zero("sales_amount").alias("amount"), F.max("order_date").alias("order_date"))
    summary = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("revenue"),
        F.datediff(F.lit(as_of or w.as_of), F.max("order_date")).cast("int").alias("recency_days"))
    active = summary.filter(F.col("order_count") > 0)
    t = active.agg(
        F.percentile_approx("recency_days", [1 / 3, 2 / 3], 10000).alias("r"),
        F.percentile_approx("order_count", [1 / 3, 2 / 3], 10000).alias("f"),
        F.percentile_approx("revenue", [1 / 3, 2 / 3], 10000).alias("m"),
    ).first()

    def score(c: str, cuts, low_is_good: bool) -> Column:
        if cuts is None or cuts[0] is None:
            return F.lit(None).cast("int")
        lo, hi = cuts
        if low_is_good:
            return F.when(F.col(c).isNull(), 1).when(F.col(c) <= lo, 3).when(F.col(c) <= hi, 2).otherwise(1)
        return F.when(F.col(c) > hi, 3).when(F.col(c) > lo, 2).otherwise(1)

    scored = summary.select(
        "customer_id", "order_count", "revenue", "recency_days",
        score("recency_days", t["r"], True).alias("r_score"),
        score("order_count", t["f"], False).alias("f_score"),
        score("revenue", t["m"], False).alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when((r == 3) & (f == 3) & (m >= 2), "champions")
               .when((r >= 2) & (f >= 2), "loyal")
               .when((r == 3) & (f == 1), "new")
               .when((r == 1) & ((f >= 2) | (m >= 2)), "at_risk")
               .when(r == 1, "lost")
               .otherwise("occasional"))
    scored = scored.withColumn("segment", segment)
    customers = w.dim_customers.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    out = customers.join(scored, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
        "recency_days", "r_score", "f_score", "m_score",
        F.coalesce("segment", F.lit("no_orders")).alias("segment"),
    )


def number_sales_lines(w: Warehouse) -> DataFrame:
    """Every cleaned order line with a dense ``line_key`` 1..N in a fixed global order.

    The order is all nine columns ascending, nulls first, text in binary order;
    lines equal in all nine are interchangeable, so the result is determined.
    Numbering range-partitions on the full line, so even a hot order or
    product spreads across buckets.
    """
    s = w.silver_sales
    numbered, _ = surrogate_key(s, [F.col(c).asc_nulls_first() for c in s.columns], "line_key")
    return numbered


def product_price_history(w: Warehouse) -> DataFrame:
    """Unit prices per product number and order month, to set price movements beside cost changes.

    Over cleaned lines of a current product and with an order date, each counted once: the
    lines, the lowest, highest and mean unit price (nulls skipped), and the
    mean price weighted by quantity.
    """
    current = w.dim_products.groupBy(fold_key("product_number").alias("key")).agg(F.min("product_number").alias("product_number"))
    lines = w.silver_sales.where("sls_order_dt IS NOT NULL").select(
        fold_key("sls_prd_key").alias("key"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_price").alias("price"), F.col("sls_quantity").alias("quantity"))
    return lines.join(current, "key").groupBy("product_number", _month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        (F.sum(F.col("price") * F.col("quantity"))
         / F.nullif(F.sum(F.when(F.col("price").isNotNull(), F.col("quantity"))), F.lit(0))).alias("weighted_price"),
    )


def customer_lifetime_value(w: Warehouse) -> DataFrame:
    """Value of each first-order cohort: customers, revenue, revenue per customer and order value.

    Customers are grouped by the year of their earliest dated order; their
    revenue and orders count over all their dated order lines, each once.
    """
    rows = _own_lines(w).where("order_date IS NOT NULL")
    per_customer = rows.groupBy("customer_id").agg(
        F.min("order_date").alias("first_date"),
        _sum_or_zero("sales_amount").alias("revenue"),
        F.countDistinct("order_number").alias("orders"),
    )
    out = per_customer.groupBy(_year("first_date").alias("cohort_year")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
    )
    return out.select("cohort_year", "customers", "revenue",
                      (F.col("revenue") / F.col("customers")).alias("revenue_per_customer"),
                      (F.col("revenue") / F.col("orders")).alias("avg_order_value"))


#: Orders that must hold two products together before the pair counts.
LEAST_PAIR_ORDERS = 5


def products_bought_together(w: Warehouse) -> DataFrame:
    """Pairs of products that at least ``LEAST_PAIR_ORDERS`` orders hold together, for placement and offers.

    Product numbers compare ignoring letter case and trailing spaces, and an order holds a
    product once. ``lift`` is how many times more often the two meet than if orders held them
    independently of each other.
    """
    lines = w.silver_sales.select("sls_ord_num", fold_key("sls_prd_key").alias("product"))
    pairs = frequent_pairs(lines, "sls_ord_num", "product", LEAST_PAIR_ORDERS)
    by_chance = F.col("groups_a").cast("double") * F.col("groups_b")
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("pair_groups").alias("pair_orders"),
                        F.col("groups_a").alias("orders_a"), F.col("groups_b").alias("orders_b"),
                        (F.col("pair_groups").cast("double") * F.col("all_groups") / by_chance).alias("lift"))


#: Partners per product that recommendations are drawn from, and recommendations per customer.
PARTNERS_PER_PRODUCT = 10
RECOMMENDATIONS = 5


def recommend_products(w: Warehouse) -> DataFrame:
    """Up to five products for each customer that are bought together with what they have, but that they lack.

    A product's partners are the listed products that most orders hold together with it, more
    often than by chance. Each of a customer's products adds, for its partners, the number of
    those orders to the partner's score. Ties go to the number that comes first.
    """
    pairs = Staged(products_bought_together(w).where("lift > 1").select("product_a", "product_b", "pair_orders"), "pairs").df
    both = pairs.toDF("bought", "partner", "pair_orders").unionByName(pairs.toDF("partner", "bought", "pair_orders"))
    listed = w.silver_products.select(fold_key("prd_key").alias("partner")).distinct()
    best = Window.partitionBy("bought").orderBy(F.desc("pair_orders"), "partner")
    partners = Staged(both.join(listed, "partner", "left_semi").withColumn("place", F.row_number().over(best))
                      .where(F.col("place") <= PARTNERS_PER_PRODUCT).drop("place"), "partners").df
    # Products are numbered in the order of their names: numbers are smaller, and ties among them go the same way.
    names = partners.select(F.col("bought").alias("name")).union(partners.select("partner")).distinct()
    numbered, products = surrogate_key(names, [F.col("name")], "number")
    numbered = numbered.withColumn("number", F.col("number").cast("int"))
    bought, partner = (numbered.toDF(f"{c}_number", c) for c in ("bought", "partner"))
    offers = partners.join(bought, "bought").join(partner, "partner").select("bought_number", "partner_number", "pair_orders")
    # Each product also offers itself, which marks what the customer has.
    offers = Staged(offers.union(numbered.select("number", "number", F.lit(0).cast("long"))), "offers").df
    known = w.silver_customers.select(F.col("cust_id").alias("customer_id"))
    lines = w.silver_sales.select(F.col("sls_cust_id").alias("customer_id"), fold_key("sls_prd_key").alias("product")).dropna()
    has = resolve_keys(lines, [Lookup(numbered, products, "product", "name")]).where("number IS NOT NULL").select("customer_id", "number").distinct()
    # Brought together by customer before each product becomes up to eleven offers, which then need no shuffle.
    own = has.repartition("customer_id").join(known, "customer_id", "left_semi")
    scores = resolve_keys(own, [Lookup(offers, None, "number", "bought_number")]).groupBy("customer_id", "partner_number").agg(
        F.sum("pair_orders").alias("score"), F.bool_or(F.col("number") == F.col("partner_number")).alias("had"))
    ranked = scores.where("NOT had").withColumn("rank", F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "partner_number")))
    best_offers = ranked.where(F.col("rank") <= RECOMMENDATIONS)
    return resolve_keys(best_offers, [Lookup(numbered, products, "partner_number", "number")]).select(
        "customer_id", "rank", F.col("name").alias("product_number"), "score")


def product_margin_by_year(w: Warehouse) -> DataFrame:
    """Revenue, cost and gross margin per product number and order year, at the cost valid on each order date.

    The cost is that of the versions of the number that started last by then, the highest
    if they differ; missing and negative costs are unknown, and so are those of undated lines.
    Lines whose amount, quantity or cost is unknown count in ``revenue`` only. Lines are
    summed per product and day before they meet the costs.
    """
    amount, quantity = F.col("sls_sales"), F.col("sls_quantity")
    whole = amount.isNotNull() & quantity.isNotNull()
    daily = w.silver_sales.where("sls_prd_key IS NOT NULL").groupBy(fold_key("sls_prd_key").alias("product_number"), "sls_order_dt").agg(
        F.sum(amount).alias("amount"), F.sum(F.when(whole, amount)).alias("whole_amount"), F.sum(F.when(whole, quantity)).alias("units"))
    cost = F.col("prd_cost")
    costs = w.silver_products.groupBy(fold_key("prd_key").alias("number"), "prd_start_dt").agg(F.max(F.when(cost >= 0, cost)).alias("unit_cost"))
    until = F.lead("prd_start_dt").over(Window.partitionBy("number").orderBy("prd_start_dt"))
    valid = ((F.col("product_number") == F.col("number")) & (F.col("prd_start_dt") <= F.col("sls_order_dt"))
             & (F.col("until").isNull() | (F.col("sls_order_dt") < F.col("until"))))
    costed = daily.join(costs.withColumn("until", until), valid, "left").select(
        "product_number", _year("sls_order_dt").alias("order_year"), "amount",
        F.when(F.col("unit_cost").isNotNull(), F.col("whole_amount")).alias("costed"), (F.col("units") * F.col("unit_cost")).alias("cost"))
    sums = costed.groupBy("product_number", "order_year").agg(
        _sum_or_zero("amount").alias("revenue"), _sum_or_zero("costed").alias("costed_revenue"), _sum_or_zero("cost").alias("cost"))
    margin = F.col("costed_revenue") - F.col("cost")
    return sums.withColumn("margin", margin).withColumn("margin_rate", F.col("margin").cast("double") / F.nullif(F.col("costed_revenue"), F.lit(0)))


def _missing(value: Column) -> Column:
    text = F.trim(value.cast("string"))
    return text.isNull() | (text == "") | (F.upper(text) == "N/A")


def values_lost_in_cleansing(w: Warehouse) -> DataFrame:
    """Raw values that cleansing turned into null or 'not available', with their number of raw rows.

    They show which codes the code lists lack and which dates and amounts can't be repaired.
    Each raw table is read once for all of its columns.
    """
    parts = []
    for table, rules in value_rules(w.as_of).items():
        lost = [F.when(_missing(cleaned) & ~_missing(F.col(name)), F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("raw_value")))
                for name, cleaned in rules.items()]
        found = w.raw[table].select(F.inline(F.array_compact(F.array(*lost))))
        parts.append(found.groupBy(F.lit(table).alias("table_name"), "column_name", "raw_value").agg(F.count(F.lit(1)).alias("lost_rows")))
    return reduce(DataFrame.unionByName, parts)


def customer_segments_fixed(w: Warehouse) -> DataFrame:
    """Customers rated 1 to 3 by their latest order date, number of orders and revenue, each in thirds of all buyers.

    A score is 1 plus the whole thirds of customers that are strictly lower, so equal values
    share it; a missing date is lower than any. ``segment`` joins the three scores, '333' being
    the recent, frequent and valuable customers. Every order line counts once.
    """
    per_order = _own_lines(w).groupBy("customer_id", "order_number").agg(F.sum("sales_amount").alias("amount"), F.max("order_date").alias("order_date"))
    summary = per_order.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count("order_number").alias("order_count"), _sum_or_zero("amount").alias("revenue"))
    rated = summary.withColumn("last_day", F.unix_date("last_order_date"))
    measures = {"recency_score": "last_day", "frequency_score": "order_count", "monetary_score": "revenue"}
    borders = share_borders(rated, list(measures.values()), 3)
    scores = [share_score(F.col(c), borders[c]).alias(name) for name, c in measures.items()]
    return rated.select("customer_id", "last_order_date", "order_count", "revenue", *scores).withColumn("segment", F.concat(*measures))


def reconcile_sales_revenue(w: Warehouse) -> DataFrame:
    """Ties the fact's revenue to the raw order lines, per year of the cleaned order date.

    What lies between them is explained by two causes: amounts repaired in cleansing, and
    lines that the joins repeat because several dimension rows match. Repeats are worked out
    from the number of dimension rows per key, without joining any row; fact rows and
    amount come from the fact itself. ``unexplained`` is 0 unless the fact was built wrongly.
    """
    def per_year(df: DataFrame, **sums: Column) -> DataFrame:
        named = {c: F.coalesce(sums[c], F.lit(0)).cast("bigint") if c in sums else F.lit(0).cast("bigint") for c in parts}
        return df.select("order_year", *[value.alias(c) for c, value in named.items()])

    parts = ["raw_lines", "raw_amount", "clean_amount", "product_repeats", "customer_repeats", "fact_rows", "fact_amount"]
    raw = w.raw["crm_sales_details"].groupBy(_year_of(int_to_date("sls_order_dt")).alias("order_year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sls_sales").alias("amount"))
    sums = w.silver_sales.groupBy(_year("sls_order_dt").alias("order_year"), fold_key("sls_prd_key").alias("product"), F.col("sls_cust_id").alias("customer")).agg(
        F.sum("sls_sales").alias("amount"))
    products = w.dim_products.groupBy(fold_key("product_number").alias("number")).agg(F.count(F.lit(1)).alias("p"))
    customers = w.dim_customers.groupBy(F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias("c"))
    matched = resolve_keys(sums, [Lookup(products, None, "product", "number"), Lookup(customers, None, "customer", "id")])
    p, c, amount = F.coalesce("p", F.lit(1)), F.coalesce("c", F.lit(1)), F.col("amount")
    fact = w.fact_sales.groupBy(_year("order_date").alias("order_year")).agg(F.count(F.lit(1)).alias("n"), F.sum("sales_amount").alias("amount"))
    together = (per_year(raw, raw_lines=F.col("n"), raw_amount=amount)
                .unionByName(per_year(matched, clean_amount=amount, product_repeats=amount * (p - 1), customer_repeats=amount * p * (c - 1)))
                .unionByName(per_year(fact, fact_rows=F.col("n"), fact_amount=amount)))
    total = together.groupBy("order_year").agg(*[F.sum(x).alias(x) for x in parts])
    return total.select("order_year", "raw_lines", "raw_amount", (F.col("clean_amount") - F.col("raw_amount")).alias("repair_change"),
                        "product_repeats", "customer_repeats", "fact_rows", "fact_amount",
                        (F.col("fact_amount") - F.col("clean_amount") - F.col("product_repeats") - F.col("customer_repeats")).alias("unexplained"))


def stored_star_reports(w: Warehouse) -> DataFrame:
    """The monthly sales trend and the customer summary in one table, told apart by ``report``.

    Meant for a warehouse over stored business tables, which both reports read as they are.
    """
    trend = monthly_sales_trend(w).withColumn("report", F.lit("monthly_sales_trend"))
    customers = customer_sales_summary(w).withColumn("report", F.lit("customer_sales_summary"))
    return trend.unionByName(customers, allowMissingColumns=True).select(
        "report", "order_month", "customer_id", "revenue", "quantity", "order_count", "customer_count", "line_count",
        "first_order_date", "last_order_date", "recency_days")
