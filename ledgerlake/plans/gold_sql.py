"""DuckDB SQL for the star schema and the sales reports.

Each statement is self-contained: it builds the clean tables and the star from
the raw source views, then computes one result.
"""

from ledgerlake.plans.silver_sql import AS_OF_SQL, CLEAN_TABLES_CTE

STAR_CTE = f"""
{CLEAN_TABLES_CTE},
dim_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, country NULLS FIRST, gender NULLS FIRST,
                                     birthdate NULLS FIRST) AS customer_key, *
  FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
           d.bdate AS birthdate, c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(d.cid)) = upper(rtrim(c.cst_key))
    LEFT JOIN silver_locations l ON upper(rtrim(l.cid)) = upper(rtrim(c.cst_key))
  )
),
dim_products AS (
  SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                                     category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST)
           AS product_key, *
  FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
           p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories c ON upper(rtrim(c.id)) = upper(rtrim(p.cat_id))
    WHERE p.prd_end_dt IS NULL
  )
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
         s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
         s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
"""

# Rows that tie on a dimension's numbering order are equal in every column, so the
# surrogate keys of these statements are exact.
DIM_CUSTOMERS_SQL = f"WITH {STAR_CTE} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {STAR_CTE} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {STAR_CTE} SELECT * FROM fact_sales"

_MEASURES = """CAST(sum(f.sales_amount) AS BIGINT) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
  CAST(count(DISTINCT f.order_number) AS BIGINT) AS orders"""

REVENUE_BY_COUNTRY_AND_CATEGORY_SQL = f"""WITH {STAR_CTE}
SELECT c.country, p.category, {_MEASURES}
FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key) LEFT JOIN dim_products p USING (product_key)
GROUP BY ALL"""

SALES_BY_CUSTOMER_SQL = f"""WITH {STAR_CTE}
SELECT f.customer_key, c.customer_id, {_MEASURES}
FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key) GROUP BY ALL"""

SALES_BY_COUNTRY_SQL = f"""WITH {STAR_CTE}
SELECT c.country, {_MEASURES}
FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key) GROUP BY ALL"""

SALES_BY_MARITAL_STATUS_SQL = f"""WITH {STAR_CTE}
SELECT c.marital_status, {_MEASURES}
FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key) GROUP BY ALL"""

SALES_BY_PRODUCT_LINE_SQL = f"""WITH {STAR_CTE}
SELECT p.product_line, {_MEASURES}
FROM fact_sales f LEFT JOIN dim_products p USING (product_key) GROUP BY ALL"""

SALES_BY_CATEGORY_SQL = f"""WITH {STAR_CTE}
SELECT p.category, p.subcategory, {_MEASURES}
FROM fact_sales f LEFT JOIN dim_products p USING (product_key) GROUP BY ALL"""

SALES_BY_PRODUCT_SQL = f"""WITH {STAR_CTE}
SELECT f.product_key, p.product_number, p.product_name, {_MEASURES},
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact_sales f LEFT JOIN dim_products p USING (product_key) GROUP BY ALL"""

MONTHLY_SALES_SQL = f"""WITH {STAR_CTE}
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, {_MEASURES},
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact_sales f GROUP BY ALL"""

MONTHLY_SALES_BY_DATE_KIND_SQL = f"""WITH {STAR_CTE},
kinds AS (
  SELECT 'order' AS date_kind, order_date AS d, sales_amount, quantity FROM fact_sales
  UNION ALL SELECT 'shipping', shipping_date, sales_amount, quantity FROM fact_sales
  UNION ALL SELECT 'due', due_date, sales_amount, quantity FROM fact_sales
)
SELECT date_kind, CAST(date_trunc('month', d) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS lines
FROM kinds GROUP BY ALL"""

CUSTOMER_DEMOGRAPHICS_SQL = f"""WITH {STAR_CTE},
groups AS (
  SELECT customer_key, customer_id, CAST(year({AS_OF_SQL}) - year(birthdate) AS INTEGER) AS age, gender, country
  FROM dim_customers
)
SELECT g.age, g.gender, g.country, CAST(count(DISTINCT g.customer_id) AS BIGINT) AS customers,
       (SELECT CAST(sum(f.sales_amount) AS BIGINT) FROM fact_sales f JOIN groups h USING (customer_key)
        WHERE h.age IS NOT DISTINCT FROM g.age AND h.gender IS NOT DISTINCT FROM g.gender
          AND h.country IS NOT DISTINCT FROM g.country) AS revenue,
       (SELECT CAST(count(DISTINCT f.order_number) AS BIGINT) FROM fact_sales f JOIN groups h USING (customer_key)
        WHERE h.age IS NOT DISTINCT FROM g.age AND h.gender IS NOT DISTINCT FROM g.gender
          AND h.country IS NOT DISTINCT FROM g.country) AS orders
FROM groups g GROUP BY g.age, g.gender, g.country"""

REPORT_CUSTOMERS_SQL = f"""WITH {STAR_CTE}
SELECT c.customer_key, c.customer_number, c.country,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS orders,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM dim_customers c LEFT JOIN fact_sales f USING (customer_key)
GROUP BY c.customer_key, c.customer_number, c.country"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {STAR_CTE},
per_product AS (
  SELECT f.product_key, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
  FROM fact_sales f WHERE f.product_key IS NOT NULL GROUP BY f.product_key
),
ranked AS (
  SELECT p.category, CAST(row_number() OVER (PARTITION BY p.category
                                              ORDER BY r.revenue DESC NULLS LAST, r.product_key) AS INTEGER)
           AS product_rank,
         r.product_key, p.product_number, r.revenue
  FROM per_product r JOIN dim_products p USING (product_key)
)
SELECT * FROM ranked WHERE product_rank <= 5"""

YEARLY_SALES_BY_COUNTRY_SQL = f"""WITH {STAR_CTE},
yearly AS (
  SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS year, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
         CAST(count(DISTINCT f.order_number) AS BIGINT) AS orders
  FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key) GROUP BY ALL
)
SELECT y.country, y.year, y.revenue, y.orders, p.revenue AS prev_revenue
FROM yearly y LEFT JOIN yearly p
  ON p.country IS NOT DISTINCT FROM y.country AND p.year = y.year - 1"""

REPORT_PRODUCTS_SQL = f"""WITH {STAR_CTE}
SELECT p.product_key, p.product_number, p.product_name, p.category, p.subcategory,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM dim_products p LEFT JOIN fact_sales f USING (product_key)
GROUP BY p.product_key, p.product_number, p.product_name, p.category, p.subcategory"""

SALES_BY_SHIP_DELAY_SQL = f"""WITH {STAR_CTE}
SELECT CAST(datediff('day', order_date, shipping_date) AS INTEGER) AS ship_delay_days, count(*) AS lines,
       CAST(sum(sales_amount) AS BIGINT) AS revenue, CAST(count(DISTINCT order_number) AS BIGINT) AS orders
FROM fact_sales GROUP BY ALL"""

PUBLISHED_LINES_SQL = f"""WITH {STAR_CTE}
SELECT f.order_number, f.order_date, c.customer_number, c.country, p.product_number, p.category, f.sales_amount, f.quantity
FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key) LEFT JOIN dim_products p USING (product_key)
"""
