"""DuckDB SQL for the analyses, over the raw source views."""

from ledgerlake.plans.gold_sql import STAR_CTE
from ledgerlake.plans.silver_sql import CLEAN_TABLES_CTE

MONTHLY_MARGIN_BY_CATEGORY_SQL = f"""WITH {CLEAN_TABLES_CTE},
numbered AS (SELECT row_number() OVER () AS line, * FROM silver_sales),
versions AS (
  SELECT n.*, p.prd_cost, p.cat_id, p.prd_id,
         row_number() OVER (PARTITION BY line ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST) AS newest
  FROM numbered n LEFT JOIN silver_products p
    ON upper(rtrim(n.sls_prd_key)) = upper(rtrim(p.prd_key)) AND n.sls_order_dt >= p.prd_start_dt
   AND (p.prd_end_dt IS NULL OR n.sls_order_dt <= p.prd_end_dt)
),
lines AS (
  SELECT date_trunc('month', sls_order_dt)::DATE AS month, sls_sales, sls_quantity, prd_cost,
         (SELECT min(cat) FROM silver_categories c WHERE upper(rtrim(c.id)) = upper(rtrim(v.cat_id))) AS category,
         prd_id IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS costed
  FROM versions v WHERE newest = 1
)
SELECT month, category, coalesce(sum(sls_sales) FILTER (costed), 0) AS revenue,
       coalesce(sum(sls_quantity::BIGINT * prd_cost) FILTER (costed), 0) AS cost, revenue - cost AS margin,
       count(*) FILTER (NOT costed) AS uncosted_lines
FROM lines GROUP BY month, category"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH baskets AS (
  SELECT DISTINCT upper(rtrim(sls_ord_num)) AS o, upper(rtrim(sls_prd_key)) AS p FROM crm_sales_details WHERE sls_prd_key IS NOT NULL
),
singles AS (SELECT p, count(*) AS n FROM baskets GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM baskets) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p JOIN singles x ON x.p = a.p JOIN singles y ON y.p = b.p
GROUP BY a.p, b.p"""

CUSTOMER_RETENTION_SQL = f"""WITH {STAR_CTE},
months AS (
  SELECT DISTINCT c.customer_id, date_trunc('month', f.order_date)::DATE AS month
  FROM fact_sales f JOIN dim_customers c ON c.customer_key = f.customer_key WHERE f.order_date IS NOT NULL
),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_number, any_value(cohort_size) AS cohort_size,
       count(*) AS customers, count(*)::DOUBLE / any_value(cohort_size) AS retention
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY cohort_month, month"""

CHECK_MULTIPLIED_ORDERS_SQL = f"""WITH {STAR_CTE},
clean AS (SELECT sls_ord_num AS o, count(*) AS n, sum(sls_sales) AS revenue FROM silver_sales GROUP BY 1),
fact AS (SELECT order_number AS o, count(*) AS n, sum(sales_amount) AS revenue FROM fact_sales GROUP BY 1),
matches AS (
  SELECT sls_ord_num AS o, max((SELECT count(*) FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)) AS c,
         max((SELECT count(*) FROM dim_products p WHERE upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key)))) AS p
  FROM silver_sales s GROUP BY 1
)
SELECT o AS order_number, clean.n AS clean_lines, fact.n AS fact_lines, clean.revenue AS clean_revenue,
       fact.revenue AS fact_revenue, matches.c AS customer_rows, matches.p AS product_rows
FROM clean JOIN fact USING (o) JOIN matches USING (o) WHERE fact.n > clean.n"""

CUSTOMER_SOURCE_GAPS_SQL = f"""WITH {CLEAN_TABLES_CTE},
numbers AS (
  SELECT upper(rtrim(cst_key)) AS k, 1 AS crm, 0 AS demo, 0 AS loc FROM silver_customers
  UNION ALL SELECT upper(rtrim(cid)), 0, 1, 0 FROM silver_demographics
  UNION ALL SELECT upper(rtrim(cid)), 0, 0, 1 FROM silver_locations
)
SELECT k AS customer_number, max(crm) = 1 AS in_crm, max(demo) = 1 AS in_demographics, max(loc) = 1 AS in_locations
FROM numbers WHERE k IS NOT NULL GROUP BY k HAVING max(crm) + max(demo) + max(loc) < 3"""

RECONCILE_REVENUE_SQL = f"""WITH {STAR_CTE},
lines AS (
  SELECT r.sls_sales AS source, s.* FROM crm_sales_details r POSITIONAL JOIN silver_sales s
),
matched AS (
  SELECT l.*, greatest(1, (SELECT count(*) FROM dim_customers c WHERE c.customer_id = l.sls_cust_id))
            * greatest(1, (SELECT count(*) FROM dim_products p WHERE upper(rtrim(p.product_number)) = upper(rtrim(l.sls_prd_key)))) AS times
  FROM lines l
),
reasons AS (
  SELECT date_trunc('month', sls_order_dt)::DATE AS month,
         CASE WHEN source IS NULL THEN 'missing' WHEN source <= 0 THEN 'not_positive'
              WHEN source IS DISTINCT FROM sls_sales THEN 'replaced' ELSE 'kept' END AS reason, 1 AS n, source, sls_sales AS clean FROM matched
  UNION ALL
  SELECT date_trunc('month', sls_order_dt)::DATE, 'multiplied', times - 1, 0, sls_sales * (times - 1) FROM matched WHERE times > 1
)
SELECT month, reason, CAST(sum(n) AS BIGINT) AS lines, CAST(coalesce(sum(source), 0) AS BIGINT) AS source_amount,
       CAST(coalesce(sum(clean), 0) AS BIGINT) AS warehouse_amount
FROM reasons GROUP BY ALL
"""
