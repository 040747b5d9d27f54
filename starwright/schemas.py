"""Fixed schemas of the six source extracts and of the cleaned and gold tables.

Schemas are Spark DDL strings, applied on read and never inferred. Identifiers, keys and measures are 64-bit.
"""

CRM_CUST_INFO = (
    "cust_id BIGINT, cust_key STRING, cust_firstname STRING, cust_lastname STRING, "
    "cust_marital_status STRING, cust_gndr STRING, cust_create_date DATE"
)
CRM_PRD_INFO = (
    "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost BIGINT, prd_line STRING, "
    "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
)
CRM_SALES_DETAILS = (
    "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
    "sls_ship_dt INT, sls_due_dt INT, sls_sales BIGINT, sls_quantity BIGINT, sls_price BIGINT"
)
ERP_CUST_AZ12 = ("cid STRING, bdate DATE, gen STRING")
ERP_LOC_A101 = ("cid STRING, cntry STRING")
ERP_PX_CAT_G1V2 = ("id STRING, cat STRING, subcat STRING, maintenance STRING")

# Source tables in load order: CRM first, then ERP.
SOURCES = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

SILVER_PRD_INFO = (
    "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost BIGINT, "
    "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE"
)
SILVER_SALES_DETAILS = (
    "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
    "sls_ship_dt DATE, sls_due_dt DATE, sls_sales BIGINT, sls_quantity BIGINT, sls_price BIGINT"
)

DIM_CUSTOMERS = (
    "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
    "last_name STRING, country STRING, marital_status STRING, gender STRING, birthdate DATE, "
    "create_date DATE"
)
DIM_PRODUCTS = (
    "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
    "category_id STRING, category STRING, sub_category STRING, maintenance STRING, "
    "product_cost BIGINT, product_line STRING, start_date DATE"
)
FACT_SALES = (
    "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
    "shipping_date DATE, due_date DATE, sales_amount BIGINT, quantity BIGINT, price BIGINT"
)

GOLD = {"dim_customers": DIM_CUSTOMERS, "dim_products": DIM_PRODUCTS, "fact_sales": FACT_SALES}
