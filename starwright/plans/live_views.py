"""The star schema as lasting SQL views over the stored cleaned tables.

Unlike the stored star schema, the views are computed on each read, so they follow every
reload of the cleaned tables. Their keys are hashes of what tells a dimension's rows apart:
the fact finds the same keys at any time, and no read has to number a whole table.
"""

from __future__ import annotations

from starwright.sources.tables import Catalog

DIM_CUSTOMERS = """
SELECT xxhash64(c.cust_id, coalesce(l.cntry, ''), coalesce(d.bdate, DATE'0001-01-01'), coalesce(d.gen, '')) AS customer_key,
       c.cust_id AS customer_id, c.cust_key AS customer_number, c.cust_firstname AS first_name, c.cust_lastname AS last_name,
       l.cntry AS country,
       concat_ws('', upper(substr(c.cust_marital_status, 1, 1)), lower(substr(c.cust_marital_status, 2))) AS marital_status,
       CASE WHEN upper(c.cust_gndr) <> 'N/A' THEN concat_ws('', upper(substr(c.cust_gndr, 1, 1)), lower(substr(c.cust_gndr, 2)))
            ELSE coalesce(d.gen, 'n/a') END AS gender,
       d.bdate AS birthdate, c.cust_create_date AS create_date
FROM {silver}.crm_cust_info c
LEFT JOIN {silver}.erp_loc_a101 l ON upper(rtrim(c.cust_key)) = upper(rtrim(l.cid))
LEFT JOIN {silver}.erp_cust_az12 d ON upper(rtrim(c.cust_key)) = upper(rtrim(d.cid))"""

DIM_PRODUCTS = """
SELECT xxhash64(coalesce(p.prd_id, 0), p.cat_id, p.prd_key, p.prd_start_dt) AS product_key,
       p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
       c.cat AS category, c.subcat AS sub_category, c.maintenance, p.prd_cost AS product_cost, p.prd_line AS product_line,
       p.prd_start_dt AS start_date
FROM {silver}.crm_prd_info p
LEFT JOIN {silver}.erp_px_cat_g1v2 c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
WHERE p.prd_end_dt IS NULL"""

FACT_SALES = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date,
       s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM {silver}.crm_sales_details s
LEFT JOIN {views}.dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
LEFT JOIN {views}.dim_customers c ON s.sls_cust_id = c.customer_id"""

VIEWS = {"dim_customers": DIM_CUSTOMERS, "dim_products": DIM_PRODUCTS, "fact_sales": FACT_SALES}
LAYER = "live"


def publish_live_views(catalog: Catalog) -> list[str]:
    """Creates or replaces the three views in the namespace of ``LAYER`` and returns their names.

    They belong to the session's metastore, not to the session: any other session reads them
    by name, also after this one has ended if the metastore lasts. A session that has read a
    view before a reload remembers its files, and must ``REFRESH TABLE`` the view to read on.
    """
    catalog.ensure_namespaces([LAYER])
    names = []
    for view, query in VIEWS.items():
        catalog.replace_view(LAYER, view, query.strip().format(silver=catalog.namespace("silver"), views=catalog.namespace(LAYER)))
        names.append(catalog.qualified(LAYER, view))
    return names
