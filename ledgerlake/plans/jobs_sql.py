"""DuckDB SQL for the drop merges and the warehouse jobs whose output is fixed."""


from ledgerlake.plans.gold_sql import STAR_CTE
from ledgerlake.plans.alternate_sql import ALT_CLEAN_CTE
from ledgerlake.plans.silver_sql import SILVER_CUSTOMERS_SQL, SILVER_SALES_SQL
from ledgerlake.sources.extracts_sql import PARSE_CUSTOMER_EXTRACT_SQL, PARSE_SALES_EXTRACT_SQL

SALES_COLUMNS = "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price"
CUSTOMER_COLUMNS = "cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date"

APPEND_SALES_FROM_DROP_SQL = f"""
WITH all_sales AS (
  SELECT {SALES_COLUMNS} FROM crm_sales_details
  UNION ALL SELECT {SALES_COLUMNS} FROM ({PARSE_SALES_EXTRACT_SQL})
)
SELECT {SALES_COLUMNS} FROM ({SILVER_SALES_SQL.replace('FROM crm_sales_details', 'FROM all_sales')})"""

UPSERT_CUSTOMERS_FROM_DROP_SQL = f"""
WITH all_customers AS (
  SELECT {CUSTOMER_COLUMNS} FROM crm_cust_info
  UNION ALL SELECT {CUSTOMER_COLUMNS} FROM ({PARSE_CUSTOMER_EXTRACT_SQL})
)
SELECT {CUSTOMER_COLUMNS} FROM ({SILVER_CUSTOMERS_SQL.replace('FROM crm_cust_info', 'FROM all_customers')})"""

REFRESH_WAREHOUSE_SQL = f"""WITH {STAR_CTE}
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS rows
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)"""

ALT_BUILD_WAREHOUSE_SQL = f"""WITH {ALT_CLEAN_CTE}
SELECT 'alt_silver_customers' AS object_name, (SELECT count(*) FROM alt_silver_customers) AS rows
UNION ALL SELECT 'alt_silver_products', (SELECT count(*) FROM alt_silver_products)
UNION ALL SELECT 'alt_silver_sales', (SELECT count(*) FROM alt_silver_sales)
UNION ALL SELECT 'alt_silver_demographics', (SELECT count(*) FROM alt_silver_demographics)
UNION ALL SELECT 'alt_silver_locations', (SELECT count(*) FROM alt_silver_locations)
UNION ALL SELECT 'alt_silver_categories', (SELECT count(*) FROM alt_silver_categories)
UNION ALL SELECT 'alt_dim_customers', (SELECT count(*) FROM alt_silver_customers c
    LEFT JOIN alt_silver_demographics d ON TRY_CAST(d.id_customer AS BIGINT) = c.cst_id
    LEFT JOIN alt_silver_locations l ON TRY_CAST(l.customer_id AS BIGINT) = c.cst_id)
UNION ALL SELECT 'alt_dim_products', (SELECT count(*) FROM alt_silver_products p
    LEFT JOIN alt_silver_categories c ON trim(p.crm_product_key_erp_product) = replace(trim(c.ID), '_', '-'))
UNION ALL SELECT 'alt_fact_sales', (SELECT count(*) FROM alt_silver_sales)"""
