"""DuckDB SQL stating what each clean-layer table holds.

Tables are read as views named after the raw source tables.  The tests run these
statements on DuckDB and compare their rows with the Spark results.  DuckDB sorts
NULLs last by default, so every ORDER BY states its NULL order.
"""

LOAD_TIME_SQL = "TIMESTAMP '2026-01-01 00:00:00'"
AS_OF_SQL = "DATE '2026-01-01'"


def compact_date_sql(c: str) -> str:
    """DuckDB expression: yyyyMMdd integer to DATE, NULL when not an 8-digit calendar day."""
    return (
        f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
        f"THEN try_strptime(CAST({c} AS VARCHAR), '%Y%m%d')::DATE END"
    )


SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date, {LOAD_TIME_SQL} AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
               cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
) WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS DATE) - 1
         AS prd_end_dt,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM crm_prd_info
"""

SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {compact_date_sql('sls_order_dt')} AS sls_order_dt,
       {compact_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {compact_date_sql('sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR sls_sales != sls_quantity::BIGINT * abs(sls_price::BIGINT)
                 THEN sls_quantity::BIGINT * abs(sls_price::BIGINT) ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN CASE WHEN sls_quantity != 0 THEN trunc(sls_sales::DOUBLE / sls_quantity) END
                 ELSE sls_price END AS INTEGER) AS sls_price,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > {AS_OF_SQL} THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
            WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry) END AS cntry,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {LOAD_TIME_SQL} AS dwh_create_date FROM erp_px_cat_g1v2
"""

# All six clean tables as common table expressions, for statements over the clean layer.
CLEAN_TABLES_CTE = f"""
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_sales AS ({SILVER_SALES_SQL}),
silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),
silver_locations AS ({SILVER_LOCATIONS_SQL}),
silver_categories AS ({SILVER_CATEGORIES_SQL})
"""
