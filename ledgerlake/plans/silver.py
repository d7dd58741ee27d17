"""Clean layer of the main warehouse load: one function per source table.

Each function takes the raw DataFrame and returns the clean one, stamped with the
run's load time in ``dwh_create_date``.  Only the customer table shuffles (top-1
per customer id) and the product table (validity dates per product key); the
sales, demographics, location and category tables are pure row-wise projections
that run in the scan's stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import codes, keys
from ledgerlake.functions.amounts import repaired_amounts
from ledgerlake.functions.dates import compact_to_date
from ledgerlake.operators.ranking import close_validity, latest_per_key
from ledgerlake.session import DEFAULT_AS_OF, as_date, load_time_literal

CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def _stamp(as_of):
    return load_time_literal(as_of).alias("dwh_create_date")


def newest_customer_revisions(raw: DataFrame) -> DataFrame:
    """Latest revision per ``cst_id``: newest create date (NULL dates last), ties to the smallest raw values."""
    return latest_per_key(
        raw,
        ["cst_id"],
        [F.col("cst_create_date").desc_nulls_last()],
        CUSTOMER_TIEBREAK,
    )


def clean_customer_columns(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return df.select(
        F.col("cst_id").cast("bigint"),
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        codes.marital_status(F.col("cst_marital_status")).alias("cst_marital_status"),
        codes.crm_gender(F.col("cst_gndr")).alias("cst_gndr"),
        "cst_create_date",
        _stamp(as_of),
    )


def silver_customers(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers without an id are dropped; the newest revision of each id is kept, trimmed and decoded."""
    return clean_customer_columns(newest_customer_revisions(raw.filter(F.col("cst_id").isNotNull())), as_of)


def silver_products(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every product version, with the key split and end dates rebuilt from the next version's start."""
    prd_key = F.col("prd_key")
    return raw.select(
        F.col("prd_id").cast("bigint"),
        keys.category_id_of_product_key(prd_key).alias("cat_id"),
        keys.product_number_of_product_key(prd_key).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        codes.product_line(F.col("prd_line")).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        close_validity(raw, prd_key, F.col("prd_start_dt"), ["prd_id"]).alias("prd_end_dt"),
        _stamp(as_of),
    )


def clean_sales_columns(raw: DataFrame) -> list:
    """Clean sales columns (without the load stamp), all computed from the raw row."""
    amount, price = repaired_amounts(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"))
    return [
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        compact_to_date(F.col("sls_order_dt")).alias("sls_order_dt"),
        compact_to_date(F.col("sls_ship_dt")).alias("sls_ship_dt"),
        compact_to_date(F.col("sls_due_dt")).alias("sls_due_dt"),
        amount.alias("sls_sales"),
        F.col("sls_quantity").cast("int").alias("sls_quantity"),
        price.alias("sls_price"),
    ]


def silver_sales(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every order line, with dates parsed (impossible days become NULL) and amounts repaired."""
    return raw.select(*clean_sales_columns(raw), _stamp(as_of))


def silver_demographics(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics with the NAS prefix removed, future birth dates nulled and gender decoded."""
    run_date = F.lit(as_date(as_of))
    return raw.select(
        keys.strip_nas_prefix(F.col("cid")).alias("cid"),
        F.when(F.col("bdate") > run_date, F.lit(None).cast("date")).otherwise(F.col("bdate")).alias("bdate"),
        codes.erp_gender(F.col("gen")).alias("gen"),
        _stamp(as_of),
    )


def silver_locations(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """ERP customer countries with hyphen-free customer numbers and country names."""
    return raw.select(
        keys.remove_hyphens(F.col("cid")).alias("cid"),
        codes.country(F.col("cntry")).alias("cntry"),
        _stamp(as_of),
    )


def silver_categories(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The category list, unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance", _stamp(as_of))


BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_all(raw: dict[str, DataFrame], as_of: dt.date | dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All six clean tables from the six raw ones."""
    return {name: build(raw[name], as_of) for name, build in BUILDERS.items()}
