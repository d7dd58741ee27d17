"""DuckDB SQL for the data-quality checks and probes."""

from ledgerlake.plans.gold_sql import STAR_CTE
from ledgerlake.plans.profiles import ASKED_BACK
from ledgerlake.plans.silver_sql import AS_OF_SQL, CLEAN_TABLES_CTE
from ledgerlake.sources.schemas import BRONZE, SOURCE_TABLES

CHECK_PRIMARY_KEYS_SQL = f"""WITH {CLEAN_TABLES_CTE},
sets AS (
  SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, cst_id AS k FROM crm_cust_info
  UNION ALL SELECT 'silver', 'crm_cust_info', cst_id FROM silver_customers
  UNION ALL SELECT 'bronze', 'crm_prd_info', prd_id FROM crm_prd_info
  UNION ALL SELECT 'silver', 'crm_prd_info', prd_id FROM silver_products
)
SELECT layer, table_name, CAST(k AS VARCHAR) AS key_value, count(*) AS rows
FROM sets GROUP BY layer, table_name, k HAVING count(*) > 1 OR k IS NULL"""

CHECK_UNTRIMMED_VALUES_SQL = f"""WITH {CLEAN_TABLES_CTE},
vals AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM silver_customers
  UNION ALL SELECT 'crm_cust_info', 'cst_firstname', cst_firstname FROM silver_customers
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM silver_customers
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM silver_products
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM silver_categories
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM silver_categories
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM silver_categories
)
SELECT table_name, column_name, value, count(*) AS rows FROM vals
WHERE starts_with(value, ' ') AND trim(value, ' ') != '' GROUP BY ALL"""

CHECK_PRODUCT_COST_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT prd_id, prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL"""

CHECK_PRODUCT_DATE_ORDER_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_end_dt < prd_start_dt"""

CHECK_SALES_DATE_ORDER_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"""

CHECK_BRONZE_DUE_DATES_SQL = """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) != 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101"""

CHECK_SALES_AMOUNTS_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales != sls_quantity::BIGINT * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL
   OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST"""

CHECK_BIRTHDATES_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF_SQL}"""

CHECK_CREATION_DATES_SQL = """
SELECT cst_create_date, count(*) AS rows FROM crm_cust_info
WHERE cst_create_date IS NULL OR year(cst_create_date) > 2025 GROUP BY cst_create_date"""

CHECK_DIMENSION_KEYS_SQL = f"""WITH {STAR_CTE},
keys AS (
  SELECT 'dim_customers' AS table_name, 'customer_key' AS key_column, CAST(customer_key AS VARCHAR) AS k
  FROM dim_customers
  UNION ALL SELECT 'dim_customers', 'customer_id', CAST(customer_id AS VARCHAR) FROM dim_customers
  UNION ALL SELECT 'dim_products', 'product_key', CAST(product_key AS VARCHAR) FROM dim_products
  UNION ALL SELECT 'dim_products', 'product_number', product_number FROM dim_products
)
SELECT table_name, key_column, k AS key_value, count(*) AS rows FROM keys GROUP BY ALL HAVING count(*) > 1"""

CHECK_ERP_IDS_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT 'erp_cust_az12' AS table_name, min(cid) AS cid, count(*) AS rows,
       count(DISTINCT row(cid, bdate, gen)) AS distinct_rows
FROM silver_demographics GROUP BY upper(rtrim(cid)) HAVING count(*) > 1
UNION ALL
SELECT 'erp_loc_a101', min(cid), count(*), count(DISTINCT row(cid, cntry))
FROM silver_locations GROUP BY upper(rtrim(cid)) HAVING count(*) > 1"""

CHECK_FACT_REFERENCES_SQL = f"""WITH {STAR_CTE}
SELECT order_number, order_date, sales_amount, customer_key IS NULL AS missing_customer,
       product_key IS NULL AS missing_product
FROM fact_sales WHERE customer_key IS NULL OR product_key IS NULL"""

PRODUCTS_WITHOUT_CATEGORY_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT prd_id, cat_id, prd_key FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_categories c WHERE upper(rtrim(c.id)) = upper(rtrim(p.cat_id)))"""

DUPLICATE_CUSTOMER_ROWS_SQL = """
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY cst_id) AS id_rows FROM crm_cust_info WHERE cst_id IS NOT NULL)
WHERE id_rows >= 2"""

REPEATED_SALES_LINES_SQL = """
SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) >= 2"""

ORDER_DATE_RANGE_SQL = f"""WITH {CLEAN_TABLES_CTE}
SELECT min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
       count(*) FILTER (WHERE sls_order_dt IS NULL) AS lines_without_date
FROM silver_sales"""

PROFILE_PADDED_VALUES_SQL = """
WITH vals AS (
  SELECT DISTINCT 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
  UNION SELECT 'cst_lastname', cst_lastname FROM crm_cust_info
)
SELECT column_name, value, trim(value) AS trimmed, CAST(length(rtrim(value)) AS INTEGER) AS value_length,
       CAST(length(trim(value)) AS INTEGER) AS trimmed_length
FROM vals WHERE length(rtrim(value)) != length(trim(value))"""

INCOMPLETE_CUSTOMERS_SQL = """
SELECT *, concat_ws(',', CASE WHEN cst_id IS NULL THEN 'cst_id' END, CASE WHEN cst_key IS NULL THEN 'cst_key' END,
                    CASE WHEN cst_firstname IS NULL THEN 'cst_firstname' END,
                    CASE WHEN cst_lastname IS NULL THEN 'cst_lastname' END,
                    CASE WHEN cst_create_date IS NULL THEN 'cst_create_date' END) AS missing
FROM crm_cust_info
WHERE cst_id IS NULL OR cst_key IS NULL OR cst_firstname IS NULL OR cst_lastname IS NULL OR cst_create_date IS NULL"""

INCOMPLETE_PRODUCTS_SQL = """
SELECT *, concat_ws(',', CASE WHEN prd_id IS NULL THEN 'prd_id' END, CASE WHEN prd_key IS NULL THEN 'prd_key' END,
                    CASE WHEN prd_nm IS NULL THEN 'prd_nm' END, CASE WHEN prd_cost IS NULL THEN 'prd_cost' END,
                    CASE WHEN prd_start_dt IS NULL THEN 'prd_start_dt' END) AS missing
FROM crm_prd_info
WHERE prd_id IS NULL OR prd_key IS NULL OR prd_nm IS NULL OR prd_cost IS NULL OR prd_start_dt IS NULL"""

FIND_DATE_SENTINELS_SQL = """
WITH cells AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
)
SELECT column_name, value, count(*) AS rows FROM cells WHERE value IN (0, 20302013) GROUP BY ALL"""

INVALID_CALENDAR_DATES_SQL = """
WITH cells AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
)
SELECT column_name, value AS raw_value, count(*) AS lines FROM cells
WHERE value BETWEEN 10000000 AND 99999999 AND try_strptime(CAST(value AS VARCHAR), '%Y%m%d') IS NULL
GROUP BY ALL"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE trim({f.name}) = '') AS blanks, " if f.dataType.typeName() == "string" else "0 AS blanks, ")
    + f"count(*) AS rows FROM {table}"
    for table in SOURCE_TABLES
    for f in BRONZE[table].fields
)

# (layer, table, column) of each coded column; the clean side reads the clean-table expressions.
_CODED = [
    ("crm_cust_info", "cst_marital_status", "silver_customers"),
    ("crm_cust_info", "cst_gndr", "silver_customers"),
    ("crm_prd_info", "prd_line", "silver_products"),
    ("erp_cust_az12", "gen", "silver_demographics"),
    ("erp_loc_a101", "cntry", "silver_locations"),
    ("erp_px_cat_g1v2", "maintenance", "silver_categories"),
]

PROFILE_CODE_DOMAINS_SQL = f"WITH {CLEAN_TABLES_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{table}' AS table_name, '{column}' AS column_name, "
    f"CAST({column} AS VARCHAR) AS value, count(*) AS rows FROM {source} GROUP BY {column}"
    for table, column, clean in _CODED
    for layer, source in (("bronze", table), ("silver", clean))
)

# (column, raw table, label of the main load, label of the alternate load) as expressions on raw_value.
_MAPPINGS = [
    ("cst_marital_status", "crm_cust_info",
     "CASE upper(trim(raw_value)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END",
     "CASE upper(trim(raw_value)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Marriage' ELSE 'n/a' END"),
    ("cst_gndr", "crm_cust_info",
     "CASE upper(trim(raw_value)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END",
     "CASE upper(trim(raw_value)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END"),
    ("prd_line", "crm_prd_info",
     "CASE upper(trim(raw_value)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' "
     "WHEN 'T' THEN 'Touring' ELSE 'n/a' END",
     "CASE upper(trim(raw_value)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Sport' "
     "WHEN 'T' THEN 'Touring' ELSE 'n/a' END"),
    ("gen", "erp_cust_az12",
     "CASE WHEN upper(trim(raw_value)) IN ('F', 'FEMALE') THEN 'Female' "
     "WHEN upper(trim(raw_value)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END",
     "CASE WHEN upper(trim(raw_value)) = 'F' THEN 'Female' "
     "WHEN upper(trim(raw_value)) IN ('FEMALE', 'M', 'MALE') THEN 'Male' ELSE 'n/a' END"),
    ("cntry", "erp_loc_a101",
     "CASE WHEN raw_value IS NULL OR trim(raw_value) = '' THEN 'n/a' WHEN upper(trim(raw_value)) = 'DE' THEN 'Germany' "
     "WHEN upper(trim(raw_value)) IN ('US', 'USA') THEN 'United States' ELSE trim(raw_value) END",
     "CASE WHEN raw_value IS NULL OR trim(raw_value) = '' THEN 'n/a' "
     "WHEN upper(trim(raw_value)) IN ('DE', 'GERMANY') THEN 'Germany' "
     "WHEN upper(trim(raw_value)) IN ('US', 'USA', 'UNITED STATES') THEN 'United States' "
     "WHEN upper(trim(raw_value)) = 'AUSTRALIA' THEN 'Australia' "
     "WHEN upper(trim(raw_value)) = 'UNITED KINGDOM' THEN 'United Kingdom' "
     "WHEN upper(trim(raw_value)) = 'CANADA' THEN 'Canada' WHEN upper(trim(raw_value)) = 'FRANCE' THEN 'France' END"),
]

PROFILE_CODE_MAPPING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{column}' AS column_name, raw_value, {label_a} AS label_a, {label_b} AS label_b, rows "
    f"FROM (SELECT {column} AS raw_value, count(*) AS rows FROM {table} GROUP BY {column})"
    for column, table, label_a, label_b in _MAPPINGS
)


# (check_name, table_name, statement of the check, condition selecting that table's rows)
_REPORT_PARTS = [
    ("check_primary_keys", "bronze.crm_cust_info", CHECK_PRIMARY_KEYS_SQL,
     "layer = 'bronze' AND table_name = 'crm_cust_info'"),
    ("check_primary_keys", "silver.crm_cust_info", CHECK_PRIMARY_KEYS_SQL,
     "layer = 'silver' AND table_name = 'crm_cust_info'"),
    ("check_primary_keys", "bronze.crm_prd_info", CHECK_PRIMARY_KEYS_SQL,
     "layer = 'bronze' AND table_name = 'crm_prd_info'"),
    ("check_primary_keys", "silver.crm_prd_info", CHECK_PRIMARY_KEYS_SQL,
     "layer = 'silver' AND table_name = 'crm_prd_info'"),
    ("check_untrimmed_values", "crm_cust_info", CHECK_UNTRIMMED_VALUES_SQL, "table_name = 'crm_cust_info'"),
    ("check_untrimmed_values", "crm_prd_info", CHECK_UNTRIMMED_VALUES_SQL, "table_name = 'crm_prd_info'"),
    ("check_untrimmed_values", "erp_px_cat_g1v2", CHECK_UNTRIMMED_VALUES_SQL, "table_name = 'erp_px_cat_g1v2'"),
    ("check_product_cost", "crm_prd_info", CHECK_PRODUCT_COST_SQL, "TRUE"),
    ("check_product_date_order", "crm_prd_info", CHECK_PRODUCT_DATE_ORDER_SQL, "TRUE"),
    ("products_without_category", "crm_prd_info", PRODUCTS_WITHOUT_CATEGORY_SQL, "TRUE"),
    ("check_sales_date_order", "crm_sales_details", CHECK_SALES_DATE_ORDER_SQL, "TRUE"),
    ("check_bronze_due_dates", "crm_sales_details", CHECK_BRONZE_DUE_DATES_SQL, "TRUE"),
    ("check_sales_amounts", "crm_sales_details", CHECK_SALES_AMOUNTS_SQL, "TRUE"),
    ("check_birthdates", "erp_cust_az12", CHECK_BIRTHDATES_SQL, "TRUE"),
    ("check_erp_ids", "erp_cust_az12", CHECK_ERP_IDS_SQL, "table_name = 'erp_cust_az12'"),
    ("check_erp_ids", "erp_loc_a101", CHECK_ERP_IDS_SQL, "table_name = 'erp_loc_a101'"),
    ("check_dimension_keys", "dim_customers", CHECK_DIMENSION_KEYS_SQL, "table_name = 'dim_customers'"),
    ("check_dimension_keys", "dim_products", CHECK_DIMENSION_KEYS_SQL, "table_name = 'dim_products'"),
    ("check_fact_references", "fact_sales", CHECK_FACT_REFERENCES_SQL, "TRUE"),
]

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{check}' AS check_name, '{table}' AS table_name, v AS violations, v = 0 AS passed "
    f"FROM (SELECT count(*) AS v FROM ({sql}) q WHERE {cond})"
    for check, table, sql, cond in _REPORT_PARTS
)


def _text_sql(column: str, value: str | None = None) -> str:
    value = value or column
    return f"strftime({value}, '%Y-%m-%d')" if column.endswith(("start_dt", "end_dt")) else f"CAST({value} AS VARCHAR)"


ROWS_WITH_MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
    + " || ',' || ".join(f"coalesce({_text_sql(f.name)}, '')" for f in BRONZE[table].fields)
    + f" AS record FROM {table} WHERE {column} IS NULL"
    for table, columns in ASKED_BACK.items() for column in columns
)

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{f.name}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS filled, count(*) AS distinct_values,
  count(*) FILTER (n > 1) AS repeated_values, coalesce(max(n), 0) AS most_rows, {_text_sql(f.name, f"min({f.name})")} AS smallest,
  {_text_sql(f.name, f"max({f.name})")} AS largest
FROM (SELECT {f.name}, count(*) AS n FROM {table} WHERE {f.name} IS NOT NULL GROUP BY ALL)"""
    for table in SOURCE_TABLES for f in BRONZE[table].fields
)
