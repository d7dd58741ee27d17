"""Named jobs: each takes a SparkSession and the folder holding the source tables.

These are the functions a scheduler or notebook calls.  Each reads the source
tables it needs from ``source_dir`` and returns its result as a DataFrame; the
jobs that write (loads, refreshes, streams) write under the warehouse folder of
the session (``spark.sql.warehouse.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import alternate, analyses, approx, checks, gold, jobs, profiles, reports, silver
from ledgerlake.session import default_warehouse_root
from ledgerlake.sinks.warehouse import new_run_id
from ledgerlake.sources import extracts
from ledgerlake.sources.schemas import SOURCE_TABLES
from ledgerlake.sources.tables import read_landing_lines, read_sources, read_table, table_path
from ledgerlake.streaming import jobs as streams


def clean_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return silver.build_all(read_sources(spark, source_dir))


def star(spark: SparkSession, source_dir: str) -> gold.Star:
    return gold.build_star(clean_tables(spark, source_dir))


# Clean layer ---------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_customers(read_table(spark, source_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_products(read_table(spark, source_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_sales(read_table(spark, source_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_demographics(read_table(spark, source_dir, "erp_cust_az12"))


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_locations(read_table(spark, source_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_categories(read_table(spark, source_dir, "erp_px_cat_g1v2"))


# Star schema -----------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_tables(spark, source_dir)
    return gold.dim_customers(clean["crm_cust_info"], clean["erp_cust_az12"], clean["erp_loc_a101"])


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_tables(spark, source_dir)
    return gold.dim_products(clean["crm_prd_info"], clean["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).fact


# Reports -------------------------------------------------------------------


def revenue_by_country_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_country_and_category(star(spark, source_dir))


def sales_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_customer(star(spark, source_dir))


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_country(star(spark, source_dir))


def sales_by_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_marital_status(star(spark, source_dir))


def sales_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_product_line(star(spark, source_dir))


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_category(star(spark, source_dir))


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_product(star(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales(star(spark, source_dir))


def monthly_sales_by_date_kind(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales_by_date_kind(star(spark, source_dir))


def sales_by_ship_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_ship_delay(star(spark, source_dir))


def customer_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_demographics(star(spark, source_dir))


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_customers(star(spark, source_dir))


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_products(star(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_per_category(star(spark, source_dir))


def yearly_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_sales_by_country(star(spark, source_dir))


# Quality checks ----------------------------------------------------------------


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_sources(spark, source_dir)
    return checks.check_primary_keys(raw, silver.build_all(raw))


def check_untrimmed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_untrimmed_values(clean_tables(spark, source_dir))


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_cost(silver_products(spark, source_dir))


def check_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_date_order(silver_products(spark, source_dir))


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_date_order(silver_sales(spark, source_dir))


def check_bronze_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_bronze_due_dates(read_table(spark, source_dir, "crm_sales_details"))


def check_sales_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_amounts(silver_sales(spark, source_dir))


def check_birthdates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_birthdates(silver_demographics(spark, source_dir))


def check_creation_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_creation_dates(read_table(spark, source_dir, "crm_cust_info"))


def check_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_dimension_keys(star(spark, source_dir))


def check_erp_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_erp_ids(clean_tables(spark, source_dir))


def check_fact_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_fact_references(star(spark, source_dir))


def products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.products_without_category(clean_tables(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_sources(spark, source_dir)
    clean = silver.build_all(raw)
    return checks.quality_report(raw, clean, gold.build_star(clean))


# Probes ----------------------------------------------------------------------


def duplicate_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.duplicate_customer_rows(read_table(spark, source_dir, "crm_cust_info"))


def repeated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.repeated_sales_lines(read_table(spark, source_dir, "crm_sales_details"))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.null_counts(read_sources(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.order_date_range(silver_sales(spark, source_dir))


def profile_padded_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.profile_padded_values(read_table(spark, source_dir, "crm_cust_info"))


def profile_code_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_sources(spark, source_dir)
    return profiles.profile_code_domains(raw, silver.build_all(raw))


def profile_code_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.profile_code_mapping(read_sources(spark, source_dir))


def rows_with_missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.rows_with_missing_values(read_sources(spark, source_dir))


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.profile_columns(read_sources(spark, source_dir))


def incomplete_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.incomplete_customers(read_table(spark, source_dir, "crm_cust_info"))


def incomplete_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.incomplete_products(read_table(spark, source_dir, "crm_prd_info"))


def find_date_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.find_date_sentinels(read_table(spark, source_dir, "crm_sales_details"))


def invalid_calendar_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.invalid_calendar_dates(read_table(spark, source_dir, "crm_sales_details"))


# Alternate load ------------------------------------------------------------------


def alt_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_silver_customers(read_table(spark, source_dir, "crm_cust_info"))


def alt_silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_silver_products(read_table(spark, source_dir, "crm_prd_info"))


def alt_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_silver_sales(read_table(spark, source_dir, "crm_sales_details"))


def alt_silver_sales_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_silver_sales_corrected(read_table(spark, source_dir, "crm_sales_details"))


def alt_silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_silver_demographics(read_table(spark, source_dir, "erp_cust_az12"))


def alt_silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_silver_locations(read_table(spark, source_dir, "erp_loc_a101"))


def alt_silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_silver_categories(read_table(spark, source_dir, "erp_px_cat_g1v2"))


def alt_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_dim_customers(
        alt_silver_customers(spark, source_dir),
        alt_silver_demographics(spark, source_dir),
        alt_silver_locations(spark, source_dir),
    )


def alt_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_dim_products(alt_silver_products(spark, source_dir), alt_silver_categories(spark, source_dir))


def sales_with_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.sales_with_product_versions(
        read_table(spark, source_dir, "crm_sales_details"), read_table(spark, source_dir, "crm_prd_info")
    )


def raw_sales_with_products(spark: SparkSession, source_dir: str) -> DataFrame:
    products = read_table(spark, source_dir, "crm_prd_info")
    return alternate.sales_with_product_versions(read_table(spark, source_dir, "crm_sales_details"), products, products.columns)


def products_with_category_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.products_with_category_prefix(
        read_table(spark, source_dir, "crm_prd_info"), read_table(spark, source_dir, "erp_px_cat_g1v2")
    )


def alt_silver_products_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_silver_products_corrected(read_table(spark, source_dir, "crm_prd_info"))


def alt_silver_demographics_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_silver_demographics_corrected(read_table(spark, source_dir, "erp_cust_az12"))


def alt_silver_locations_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_silver_locations_corrected(read_table(spark, source_dir, "erp_loc_a101"))


def alt_dim_customers_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_dim_customers(
        alt_silver_customers(spark, source_dir),
        alternate.own_demographics(read_table(spark, source_dir, "erp_cust_az12")),
        alternate.own_locations(read_table(spark, source_dir, "erp_loc_a101")),
    )


def alt_dim_products_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_dim_products(
        alternate.all_products(read_table(spark, source_dir, "crm_prd_info")), alt_silver_categories(spark, source_dir)
    )


def alt_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return alternate.alt_fact_sales(alt_silver_sales(spark, source_dir))


# Analyses --------------------------------------------------------------------------


def monthly_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.monthly_margin_by_category(
        silver_sales(spark, source_dir), silver_products(spark, source_dir), silver_categories(spark, source_dir)
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.products_bought_together(read_table(spark, source_dir, "crm_sales_details"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.customer_retention(star(spark, source_dir))


def check_multiplied_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_multiplied_orders(silver_sales(spark, source_dir), star(spark, source_dir))


def customer_source_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.customer_source_gaps(clean_tables(spark, source_dir))


def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.reconcile_revenue(read_table(spark, source_dir, "crm_sales_details"), star(spark, source_dir))


# Approximate reports -------------------------------------------------------------


def approx_customers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_customers_per_month(silver_sales(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(star(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products(read_table(spark, source_dir, "crm_sales_details"))


# Extract readers -------------------------------------------------------------------


def parse_customer_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.parse_extract(read_landing_lines(spark, source_dir), "crm_cust_info")


def parse_product_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.parse_extract(read_landing_lines(spark, source_dir), "crm_prd_info")


def parse_sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.parse_extract(read_landing_lines(spark, source_dir), "crm_sales_details")


def parse_demographics_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.parse_extract(read_landing_lines(spark, source_dir), "erp_cust_az12")


def parse_location_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.parse_extract(read_landing_lines(spark, source_dir), "erp_loc_a101")


def parse_category_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.parse_extract(read_landing_lines(spark, source_dir), "erp_px_cat_g1v2")


def quarantine_malformed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.quarantine(read_landing_lines(spark, source_dir))


# Jobs that write -------------------------------------------------------------------
#
# Loads replace the tables of the warehouse at ``root``, by default the session's; read them with
# ``Warehouse(spark, root)``.  Drop merges and streams show their work on tables of their own.


def _run_root(spark: SparkSession, job: str) -> str:
    return f"{default_warehouse_root(spark)}/{job}/{new_run_id()}"


def load_bronze(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return jobs.load_bronze(spark, read_landing_lines(spark, source_dir), root or default_warehouse_root(spark))


def load_silver(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    _, audit = jobs.load_silver(spark, read_sources(spark, source_dir), root or default_warehouse_root(spark))
    return audit


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return jobs.refresh_warehouse(spark, read_sources(spark, source_dir), root or default_warehouse_root(spark))


def refresh_warehouse_from_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _run_root(spark, "refresh_warehouse_from_drop")
    jobs.store_raw(spark, read_sources(spark, source_dir), root)
    return jobs.refresh_warehouse_from_drop(spark, read_landing_lines(spark, source_dir), root)


def refresh_reports(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return jobs.refresh_reports(spark, star(spark, source_dir), root or default_warehouse_root(spark))


def define_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty tables of both layers, typed as the stored source tables are."""
    stored = {name: spark.read.parquet(table_path(source_dir, name)) for name in SOURCE_TABLES}
    return jobs.define_layer_tables(spark, stored)


def alt_build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    namespace = "alt_silver_" + new_run_id().replace("-", "_").lower()
    return jobs.alt_build_warehouse(spark, read_sources(spark, source_dir), namespace)


def alt_build_warehouse_corrected(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return jobs.alt_build_warehouse_corrected(spark, read_sources(spark, source_dir), root or default_warehouse_root(spark))


def publish_gold_views(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return jobs.publish_gold_views(spark, read_sources(spark, source_dir), root or default_warehouse_root(spark))


def append_sales_from_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _run_root(spark, "append_sales_from_drop")
    raw = read_sources(spark, source_dir)
    jobs.load_silver(spark, raw, root)
    table = jobs.append_sales_from_drop(spark, read_landing_lines(spark, source_dir), root)
    return table.drop("dwh_create_date")


def upsert_customers_from_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _run_root(spark, "upsert_customers_from_drop")
    raw = read_sources(spark, source_dir)
    jobs.load_silver(spark, raw, root)
    table = jobs.upsert_customers_from_drop(spark, raw["crm_cust_info"], read_landing_lines(spark, source_dir), root)
    return table.drop("dwh_create_date")


# Streams ---------------------------------------------------------------------------


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _run_root(spark, "stream_silver_sales")
    return streams.stream_silver_sales(
        spark, table_path(source_dir, "crm_sales_details"), f"{root}/out", f"{root}/checkpoint"
    )


def stream_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _run_root(spark, "stream_fact_sales")
    built = star(spark, source_dir)
    return streams.stream_fact_sales(
        spark, table_path(source_dir, "crm_sales_details"), built, f"{root}/out", f"{root}/checkpoint"
    )


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _run_root(spark, "stream_daily_revenue")
    return streams.stream_daily_revenue(
        spark, table_path(source_dir, "crm_sales_details"), root, f"{root}/checkpoint"
    )


def stream_quarantine_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _run_root(spark, "stream_quarantine_lines")
    return streams.stream_quarantine_lines(
        spark, table_path(source_dir, "landing_lines"), root, f"{root}/checkpoint"
    )
