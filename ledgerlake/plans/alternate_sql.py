"""DuckDB SQL for the alternate warehouse load."""

from ledgerlake.plans.silver_sql import AS_OF_SQL, compact_date_sql


def dmy_sql(c: str) -> str:
    """DuckDB expression: decimal text of ``c`` rearranged as last 2 / chars 5-6 / first 4 characters."""
    t = f"CAST({c} AS VARCHAR)"
    return f"(right({t}, 2) || '/' || substr({t}, 5, 2) || '/' || left({t}, 4))"


ALT_SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname) AS frist_name, trim(cst_lastname) AS last_name,
       CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS gender,
       CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Marriage' ELSE 'n/a' END
         AS marital_status,
       cst_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
               cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_create_date IS NOT NULL
) WHERE rn = 1
"""

ALT_SILVER_PRODUCTS_SQL = """
SELECT prd_id AS product_id, prd_key AS product_key, left(prd_key, 5) AS crm_product_key_erp_product,
       right(trim(prd_key), 7) AS crm_product_key_sales_info, prd_nm AS product_name, prd_cost AS product_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Sport'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS product_line,
       CASE WHEN prd_end_dt IS NOT NULL AND CAST(prd_start_dt AS DATE) > CAST(prd_end_dt AS DATE)
            THEN CAST(prd_end_dt AS DATE) ELSE CAST(prd_start_dt AS DATE) END AS product_start_date,
       CASE WHEN prd_end_dt IS NOT NULL AND CAST(prd_start_dt AS DATE) > CAST(prd_end_dt AS DATE)
            THEN CAST(prd_start_dt AS DATE) END AS product_end_date
FROM crm_prd_info WHERE prd_cost IS NOT NULL
"""

ALT_SILVER_SALES_SQL = f"""
WITH kept AS (
  SELECT * FROM crm_sales_details WHERE length(CAST(sls_order_dt AS VARCHAR)) = 8
),
multi AS (
  SELECT * FROM kept WHERE upper(rtrim(sls_ord_num)) IN (
    SELECT upper(rtrim(sls_ord_num)) FROM kept WHERE sls_ord_num IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
)
SELECT sls_prd_key, right(sls_prd_key, 7) AS PK_KEY_SALES_INFO, sls_cust_id,
       {dmy_sql('sls_order_dt')} AS sls_order_dt, {dmy_sql('sls_ship_dt')} AS sls_ship_dt,
       {dmy_sql('sls_ship_dt')} AS sls_due_dt, sls_quantity,
       CAST(coalesce(sls_price, sls_quantity::BIGINT * sls_sales) AS INTEGER) AS sls_price_fomarted,
       CAST(coalesce(sls_sales, sls_quantity::BIGINT * sls_price) AS INTEGER) AS sls_sales_fomarted
FROM multi
"""

ALT_SILVER_SALES_CORRECTED_SQL = f"""
SELECT sls_ord_num, sls_prd_key, right(sls_prd_key, 7) AS PK_KEY_SALES_INFO, sls_cust_id,
       {compact_date_sql('sls_order_dt')} AS sls_order_dt, {compact_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {compact_date_sql('sls_due_dt')} AS sls_due_dt, sls_quantity,
       CAST(coalesce(sls_price, CASE WHEN sls_quantity != 0 THEN trunc(sls_sales::DOUBLE / sls_quantity) END)
            AS INTEGER) AS sls_price_fomarted,
       CAST(coalesce(sls_sales, sls_quantity::BIGINT * sls_price) AS INTEGER) AS sls_sales_fomarted
FROM crm_sales_details WHERE length(CAST(sls_order_dt AS VARCHAR)) = 8
"""

ALT_SILVER_DEMOGRAPHICS_SQL = """
SELECT cid AS CID, right(cid, 5) AS id_customer, bdate AS bird_date,
       CASE WHEN gen IS NULL OR trim(gen) = '' THEN 'n/a'
            WHEN upper(trim(gen)) = 'F' THEN 'Female'
            WHEN upper(trim(gen)) IN ('FEMALE', 'M', 'MALE') THEN 'Male' ELSE 'n/a' END AS Genre
FROM erp_cust_az12
"""

ALT_SILVER_LOCATIONS_SQL = """
SELECT cid AS CID, right(cid, 5) AS customer_id,
       CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
            WHEN upper(trim(cntry)) IN ('DE', 'GERMANY') THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN upper(trim(cntry)) = 'AUSTRALIA' THEN 'Australia'
            WHEN upper(trim(cntry)) = 'UNITED KINGDOM' THEN 'United Kingdom'
            WHEN upper(trim(cntry)) = 'CANADA' THEN 'Canada'
            WHEN upper(trim(cntry)) = 'FRANCE' THEN 'France' END AS COUNTRY
FROM erp_loc_a101
"""

ALT_SILVER_PRODUCTS_CORRECTED_SQL = """
SELECT prd_id AS product_id, prd_key AS product_key, left(prd_key, 5) AS crm_product_key_erp_product,
       right(trim(prd_key), 7) AS crm_product_key_sales_info, prd_nm AS product_name, prd_cost AS product_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Sport'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS product_line,
       CASE WHEN prd_end_dt IS NULL THEN CAST(prd_start_dt AS DATE)
            ELSE least(CAST(prd_start_dt AS DATE), CAST(prd_end_dt AS DATE)) END AS product_start_date,
       CASE WHEN prd_end_dt IS NOT NULL
            THEN greatest(CAST(prd_start_dt AS DATE), CAST(prd_end_dt AS DATE)) END AS product_end_date
FROM crm_prd_info WHERE prd_cost IS NOT NULL
"""

ALT_SILVER_DEMOGRAPHICS_CORRECTED_SQL = """
SELECT cid AS CID, right(cid, 5) AS id_customer, bdate AS bird_date,
       CASE upper(trim(gen)) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS Genre
FROM erp_cust_az12
"""

ALT_SILVER_LOCATIONS_CORRECTED_SQL = f"""
SELECT l.CID, l.customer_id, coalesce(l.COUNTRY, trim(l.cntry)) AS COUNTRY
FROM ({ALT_SILVER_LOCATIONS_SQL.replace("SELECT cid AS CID,", "SELECT cntry, cid AS CID,")}) l
"""

SALES_WITH_PRODUCT_VERSIONS_SQL = """
SELECT s.*, p.prd_id, p.prd_key, p.prd_nm, p.prd_start_dt
FROM crm_sales_details s JOIN crm_prd_info p ON upper(right(trim(s.sls_prd_key), 7)) = upper(right(trim(p.prd_key), 7))
"""

PRODUCTS_WITH_CATEGORY_PREFIX_SQL = """
SELECT p.*, c.* FROM crm_prd_info p JOIN erp_px_cat_g1v2 c
  ON upper(rtrim(left(trim(p.prd_key), 5))) = upper(replace(trim(c.id), '_', '-'))
"""

ALT_SILVER_CATEGORIES_SQL = """
SELECT row_number() OVER (ORDER BY id NULLS FIRST, cat NULLS FIRST, subcat NULLS FIRST, maintenance NULLS FIRST)
         AS id_table,
       id AS ID, cat AS CAT, subcat AS SUBCAT, maintenance AS MAINTENANCE
FROM erp_px_cat_g1v2
"""

ALT_CLEAN_CTE = f"""
alt_silver_customers AS ({ALT_SILVER_CUSTOMERS_SQL}),
alt_silver_products AS ({ALT_SILVER_PRODUCTS_SQL}),
alt_silver_sales AS ({ALT_SILVER_SALES_SQL}),
alt_silver_demographics AS ({ALT_SILVER_DEMOGRAPHICS_SQL}),
alt_silver_locations AS ({ALT_SILVER_LOCATIONS_SQL}),
alt_silver_categories AS ({ALT_SILVER_CATEGORIES_SQL})
"""

ALT_DIM_CUSTOMERS_SQL = f"""WITH {ALT_CLEAN_CTE}
SELECT c.cst_id AS customer_id, c.frist_name, c.last_name,
       CASE WHEN c.gender != 'n/a' THEN c.gender ELSE d.Genre END AS Gender,
       c.marital_status, c.cst_create_date AS create_at, d.bird_date,
       CAST(year({AS_OF_SQL}) - year(d.bird_date) AS INTEGER) AS Age, l.COUNTRY AS Country
FROM alt_silver_customers c
LEFT JOIN alt_silver_demographics d ON TRY_CAST(d.id_customer AS BIGINT) = c.cst_id
LEFT JOIN alt_silver_locations l ON TRY_CAST(l.customer_id AS BIGINT) = c.cst_id
"""

ALT_DIM_PRODUCTS_SQL = f"""WITH {ALT_CLEAN_CTE}
SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, categori NULLS FIRST, sub_categori NULLS FIRST,
                                   support_maintenance NULLS FIRST) AS ID, *
FROM (
  SELECT p.product_id, p.crm_product_key_erp_product AS PK_ERP_PRODUCT, p.crm_product_key_sales_info AS PK_SALES_INFO,
         p.product_name, p.product_cost, p.product_line, c.CAT AS categori, c.SUBCAT AS sub_categori,
         p.product_start_date, p.product_end_date, c.MAINTENANCE AS support_maintenance
  FROM alt_silver_products p
  LEFT JOIN alt_silver_categories c ON trim(p.crm_product_key_erp_product) = replace(trim(c.ID), '_', '-')
)
"""

ALT_FACT_SALES_SQL = f"""WITH {ALT_CLEAN_CTE}
SELECT row_number() OVER (ORDER BY PK_ID_SALES NULLS FIRST, PK_KEY_PRODUCT_INFO NULLS FIRST,
                                   FK_CUSTOMER_ID NULLS FIRST, created_at NULLS FIRST, ship_date NULLS FIRST,
                                   due_date NULLS FIRST, quantity NULLS FIRST, price_un NULLS FIRST,
                                   total NULLS FIRST) AS ID, *
FROM (
  SELECT sls_prd_key AS PK_ID_SALES, PK_KEY_SALES_INFO AS PK_KEY_PRODUCT_INFO, sls_cust_id AS FK_CUSTOMER_ID,
         sls_order_dt AS created_at, sls_ship_dt AS ship_date, sls_due_dt AS due_date, sls_quantity AS quantity,
         sls_sales_fomarted AS price_un, sls_price_fomarted AS total
  FROM alt_silver_sales
)
"""

ALT_DIM_CUSTOMERS_CORRECTED_SQL = f"""WITH customers AS ({ALT_SILVER_CUSTOMERS_SQL}),
d AS (
  SELECT TRY_CAST(regexp_extract(cid, '[0-9]+$') AS BIGINT) AS id, bdate,
         CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female' WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
  FROM erp_cust_az12
),
l AS (
  SELECT TRY_CAST(regexp_extract(cid, '[0-9]+$') AS BIGINT) AS id,
         CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a' WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States' ELSE trim(cntry) END AS country
  FROM erp_loc_a101
)
SELECT c.cst_id AS customer_id, c.frist_name, c.last_name, CASE WHEN c.gender != 'n/a' THEN c.gender ELSE d.gen END AS Gender,
       c.marital_status, c.cst_create_date AS create_at, d.bdate AS bird_date,
       CAST(year({AS_OF_SQL}) - year(d.bdate) AS INTEGER) AS Age, l.country AS Country
FROM customers c LEFT JOIN d ON d.id = c.cst_id LEFT JOIN l ON l.id = c.cst_id
"""

ALT_DIM_PRODUCTS_CORRECTED_SQL = f"""WITH categories AS ({ALT_SILVER_CATEGORIES_SQL})
SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, categori NULLS FIRST, sub_categori NULLS FIRST, support_maintenance NULLS FIRST) AS ID, *
FROM (
  SELECT p.prd_id AS product_id, left(p.prd_key, 5) AS PK_ERP_PRODUCT, right(trim(p.prd_key), 7) AS PK_SALES_INFO, p.prd_nm AS product_name,
         coalesce(p.prd_cost, 0) AS product_cost,
         CASE upper(trim(p.prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Sport' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS product_line,
         c.CAT AS categori, c.SUBCAT AS sub_categori,
         CAST(CASE WHEN p.prd_start_dt > p.prd_end_dt THEN p.prd_end_dt ELSE p.prd_start_dt END AS DATE) AS product_start_date,
         CAST(CASE WHEN p.prd_start_dt > p.prd_end_dt THEN p.prd_start_dt ELSE p.prd_end_dt END AS DATE) AS product_end_date,
         c.MAINTENANCE AS support_maintenance
  FROM crm_prd_info p LEFT JOIN categories c ON trim(left(p.prd_key, 5)) = replace(trim(c.ID), '_', '-')
)
"""

ALT_FACT_SALES_CORRECTED_SQL = f"""WITH sales AS ({ALT_SILVER_SALES_CORRECTED_SQL})
SELECT row_number() OVER (ORDER BY PK_ID_SALES NULLS FIRST, PK_KEY_PRODUCT_INFO NULLS FIRST, FK_CUSTOMER_ID NULLS FIRST, created_at NULLS FIRST,
         ship_date NULLS FIRST, due_date NULLS FIRST, quantity NULLS FIRST, price_un NULLS FIRST, total NULLS FIRST) AS ID, *
FROM (
  SELECT sls_prd_key AS PK_ID_SALES, PK_KEY_SALES_INFO AS PK_KEY_PRODUCT_INFO, sls_cust_id AS FK_CUSTOMER_ID,
         sls_order_dt AS created_at, sls_ship_dt AS ship_date, sls_due_dt AS due_date, sls_quantity AS quantity,
         sls_price_fomarted AS price_un, sls_sales_fomarted AS total
  FROM sales
)
"""

RAW_SALES_WITH_PRODUCTS_SQL = SALES_WITH_PRODUCT_VERSIONS_SQL.replace("p.prd_id, p.prd_key, p.prd_nm, p.prd_start_dt", "p.*")
