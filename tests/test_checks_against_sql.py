"""Quality checks, probes and the alternate load agree with their DuckDB SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_for, sf_dir
from ledgerlake import entrypoints as ep
from ledgerlake.plans import alternate_sql, checks_sql, gold_sql

CASES = {
    "check_primary_keys": checks_sql.CHECK_PRIMARY_KEYS_SQL,
    "check_untrimmed_values": checks_sql.CHECK_UNTRIMMED_VALUES_SQL,
    "check_product_cost": checks_sql.CHECK_PRODUCT_COST_SQL,
    "check_product_date_order": checks_sql.CHECK_PRODUCT_DATE_ORDER_SQL,
    "check_sales_date_order": checks_sql.CHECK_SALES_DATE_ORDER_SQL,
    "check_bronze_due_dates": checks_sql.CHECK_BRONZE_DUE_DATES_SQL,
    "check_sales_amounts": checks_sql.CHECK_SALES_AMOUNTS_SQL,
    "check_birthdates": checks_sql.CHECK_BIRTHDATES_SQL,
    "check_creation_dates": checks_sql.CHECK_CREATION_DATES_SQL,
    "check_dimension_keys": checks_sql.CHECK_DIMENSION_KEYS_SQL,
    "check_erp_ids": checks_sql.CHECK_ERP_IDS_SQL,
    "check_fact_references": checks_sql.CHECK_FACT_REFERENCES_SQL,
    "products_without_category": checks_sql.PRODUCTS_WITHOUT_CATEGORY_SQL,
    "duplicate_customer_rows": checks_sql.DUPLICATE_CUSTOMER_ROWS_SQL,
    "repeated_sales_lines": checks_sql.REPEATED_SALES_LINES_SQL,
    "null_counts": checks_sql.NULL_COUNTS_SQL,
    "order_date_range": checks_sql.ORDER_DATE_RANGE_SQL,
    "profile_padded_values": checks_sql.PROFILE_PADDED_VALUES_SQL,
    "profile_code_domains": checks_sql.PROFILE_CODE_DOMAINS_SQL,
    "profile_code_mapping": checks_sql.PROFILE_CODE_MAPPING_SQL,
    "find_date_sentinels": checks_sql.FIND_DATE_SENTINELS_SQL,
    "invalid_calendar_dates": checks_sql.INVALID_CALENDAR_DATES_SQL,
    "incomplete_customers": checks_sql.INCOMPLETE_CUSTOMERS_SQL,
    "incomplete_products": checks_sql.INCOMPLETE_PRODUCTS_SQL,
    "alt_silver_products_corrected": alternate_sql.ALT_SILVER_PRODUCTS_CORRECTED_SQL,
    "alt_silver_demographics_corrected": alternate_sql.ALT_SILVER_DEMOGRAPHICS_CORRECTED_SQL,
    "alt_silver_locations_corrected": alternate_sql.ALT_SILVER_LOCATIONS_CORRECTED_SQL,
    "sales_with_product_versions": alternate_sql.SALES_WITH_PRODUCT_VERSIONS_SQL,
    "products_with_category_prefix": alternate_sql.PRODUCTS_WITH_CATEGORY_PREFIX_SQL,
    "quality_report": checks_sql.QUALITY_REPORT_SQL,
    "alt_silver_customers": alternate_sql.ALT_SILVER_CUSTOMERS_SQL,
    "alt_silver_products": alternate_sql.ALT_SILVER_PRODUCTS_SQL,
    "alt_silver_sales": alternate_sql.ALT_SILVER_SALES_SQL,
    "alt_silver_sales_corrected": alternate_sql.ALT_SILVER_SALES_CORRECTED_SQL,
    "alt_silver_demographics": alternate_sql.ALT_SILVER_DEMOGRAPHICS_SQL,
    "alt_silver_locations": alternate_sql.ALT_SILVER_LOCATIONS_SQL,
    "alt_silver_categories": alternate_sql.ALT_SILVER_CATEGORIES_SQL,
    "alt_dim_customers": alternate_sql.ALT_DIM_CUSTOMERS_SQL,
    "alt_dim_products": alternate_sql.ALT_DIM_PRODUCTS_SQL,
    "alt_fact_sales": alternate_sql.ALT_FACT_SALES_SQL,
    "alt_dim_customers_corrected": alternate_sql.ALT_DIM_CUSTOMERS_CORRECTED_SQL,
    "alt_dim_products_corrected": alternate_sql.ALT_DIM_PRODUCTS_CORRECTED_SQL,
    "alt_build_warehouse_corrected": alternate_sql.ALT_FACT_SALES_CORRECTED_SQL,
    "rows_with_missing_values": checks_sql.ROWS_WITH_MISSING_VALUES_SQL,
    "profile_columns": checks_sql.PROFILE_COLUMNS_SQL,
    "raw_sales_with_products": alternate_sql.RAW_SALES_WITH_PRODUCTS_SQL,
    "publish_gold_views": gold_sql.PUBLISHED_LINES_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    source = sf_dir(scale)
    df = getattr(ep, name)(spark, source)
    rows = duck_for(source).execute(CASES[name]).fetchall()
    assert_same_rows(df, rows)


def test_sorted_check_keeps_its_order(spark):
    source = sf_dir("odd")
    got = [tuple(r) for r in ep.check_sales_amounts(spark, source).collect()]
    want = duck_for(source).execute(checks_sql.CHECK_SALES_AMOUNTS_SQL).fetchall()
    assert got == [tuple(r) for r in want]


def test_every_planted_check_finds_something(spark):
    """The odd tables carry each kind of defect, so these checks must not pass there."""
    report = {(r.check_name, r.table_name): r.violations for r in ep.quality_report(spark, sf_dir("odd")).collect()}
    assert len(report) == 19
    for pair in [
        ("check_primary_keys", "bronze.crm_cust_info"),
        ("check_sales_amounts", "crm_sales_details"),
        ("check_bronze_due_dates", "crm_sales_details"),
        ("check_fact_references", "fact_sales"),
    ]:
        assert report[pair] > 0
