"""DuckDB SQL for the final results of the streaming jobs."""

from ledgerlake.plans.silver_sql import SILVER_SALES_SQL

SALES_COLUMNS = "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price"

STREAM_SILVER_SALES_SQL = f"SELECT {SALES_COLUMNS} FROM ({SILVER_SALES_SQL})"

STREAM_DAILY_REVENUE_SQL = f"""
SELECT sls_order_dt AS order_date, CAST(sum(sls_sales) AS BIGINT) AS revenue, count(*) AS lines
FROM ({SILVER_SALES_SQL}) GROUP BY sls_order_dt"""
