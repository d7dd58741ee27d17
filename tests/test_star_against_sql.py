"""Clean tables, star schema and reports agree with their DuckDB SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_for, sf_dir
from ledgerlake import entrypoints as ep
from ledgerlake.plans import gold_sql, silver_sql

CASES = {
    "silver_customers": silver_sql.SILVER_CUSTOMERS_SQL,
    "silver_products": silver_sql.SILVER_PRODUCTS_SQL,
    "silver_sales": silver_sql.SILVER_SALES_SQL,
    "silver_demographics": silver_sql.SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": silver_sql.SILVER_LOCATIONS_SQL,
    "silver_categories": silver_sql.SILVER_CATEGORIES_SQL,
    "dim_customers": gold_sql.DIM_CUSTOMERS_SQL,
    "dim_products": gold_sql.DIM_PRODUCTS_SQL,
    "fact_sales": gold_sql.FACT_SALES_SQL,
    "revenue_by_country_and_category": gold_sql.REVENUE_BY_COUNTRY_AND_CATEGORY_SQL,
    "sales_by_customer": gold_sql.SALES_BY_CUSTOMER_SQL,
    "sales_by_country": gold_sql.SALES_BY_COUNTRY_SQL,
    "sales_by_marital_status": gold_sql.SALES_BY_MARITAL_STATUS_SQL,
    "sales_by_product_line": gold_sql.SALES_BY_PRODUCT_LINE_SQL,
    "sales_by_category": gold_sql.SALES_BY_CATEGORY_SQL,
    "sales_by_product": gold_sql.SALES_BY_PRODUCT_SQL,
    "monthly_sales": gold_sql.MONTHLY_SALES_SQL,
    "monthly_sales_by_date_kind": gold_sql.MONTHLY_SALES_BY_DATE_KIND_SQL,
    "customer_demographics": gold_sql.CUSTOMER_DEMOGRAPHICS_SQL,
    "report_customers": gold_sql.REPORT_CUSTOMERS_SQL,
    "report_products": gold_sql.REPORT_PRODUCTS_SQL,
    "sales_by_ship_delay": gold_sql.SALES_BY_SHIP_DELAY_SQL,
    "top_products_per_category": gold_sql.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "yearly_sales_by_country": gold_sql.YEARLY_SALES_BY_COUNTRY_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    source = sf_dir(scale)
    df = getattr(ep, name)(spark, source)
    rows = duck_for(source).execute(CASES[name]).fetchall()
    assert_same_rows(df, rows)
