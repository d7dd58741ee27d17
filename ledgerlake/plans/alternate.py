"""The second (alternate) warehouse load, built from the same operators.

It applies its own rules, which differ from the main load and are kept as that
load defines them: undated customers are dropped instead of id-less ones, a full
``Female`` gender reads as ``Male``, product line ``S`` is ``Sport``, countries
outside a closed list become NULL, sales dates become ``dd/MM/yyyy`` text with the
due date copied from the ship date, a missing price is quantity *times* amount,
and only orders with two or more lines survive.  The ``*_corrected`` tables follow
the documented intent instead.

Its dimensions join on five-character customer ids read as integers, keep every
product version, and number rows without joining the fact to them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import codes, keys
from ledgerlake.functions.amounts import imputed_amounts, imputed_amounts_as_written
from ledgerlake.functions.dates import calendar_year_difference, compact_text_length, compact_to_date, format_compact_as_dmy
from ledgerlake.operators.joins import skew_aware_left_join
from ledgerlake.operators.quality import with_key_count
from ledgerlake.operators.ranking import latest_per_key, number_rows
from ledgerlake.plans.silver import CUSTOMER_TIEBREAK
from ledgerlake.session import DEFAULT_AS_OF, as_date, run_concurrently


def alt_silver_customers(raw: DataFrame) -> DataFrame:
    """Dated revisions only; the newest per id (NULL ids form one group), trimmed and decoded."""
    dated = raw.filter(F.col("cst_create_date").isNotNull())
    latest = latest_per_key(dated, ["cst_id"], [F.col("cst_create_date").desc_nulls_last()], CUSTOMER_TIEBREAK)
    return latest.select(
        F.col("cst_id").cast("bigint"),
        "cst_key",
        F.trim("cst_firstname").alias("frist_name"),
        F.trim("cst_lastname").alias("last_name"),
        codes.crm_gender(F.col("cst_gndr")).alias("gender"),
        codes.alt_marital_status(F.col("cst_marital_status")).alias("marital_status"),
        "cst_create_date",
    )


def alt_silver_products(raw: DataFrame, keep_valid_end: bool = False) -> DataFrame:
    """Costed versions with prefix and suffix keys; inverted validity dates swapped.

    Other end dates are erased unless ``keep_valid_end``.
    """
    s = F.col("prd_start_dt").cast("date")
    e = F.col("prd_end_dt").cast("date")
    inverted = e.isNotNull() & (s > e)
    return raw.filter(F.col("prd_cost").isNotNull()).select(
        F.col("prd_id").cast("bigint").alias("product_id"),
        F.col("prd_key").alias("product_key"),
        keys.first_chars(F.col("prd_key"), 5).alias("crm_product_key_erp_product"),
        keys.last_chars(F.trim(F.col("prd_key")), 7).alias("crm_product_key_sales_info"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_cost").cast("int").alias("product_cost"),
        codes.alt_product_line(F.col("prd_line")).alias("product_line"),
        F.when(inverted, e).otherwise(s).alias("product_start_date"),
        F.when(inverted, s).when(F.lit(keep_valid_end), e).alias("product_end_date"),
    )


def _eight_character_order_dates(raw: DataFrame) -> DataFrame:
    return raw.filter(compact_text_length(F.col("sls_order_dt")) == 8)


def alt_silver_sales(raw: DataFrame) -> DataFrame:
    """Lines with 8-character order dates from orders that keep two or more such lines, reformatted."""
    kept = _eight_character_order_dates(raw)
    multi_line = with_key_count(kept, keys.match_key(F.col("sls_ord_num")), "__order_lines", min_count=2)
    price, amount = imputed_amounts_as_written(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"))
    return multi_line.select(
        "sls_prd_key",
        keys.last_chars(F.col("sls_prd_key"), 7).alias("PK_KEY_SALES_INFO"),
        F.col("sls_cust_id").cast("bigint"),
        format_compact_as_dmy(F.col("sls_order_dt")).alias("sls_order_dt"),
        format_compact_as_dmy(F.col("sls_ship_dt")).alias("sls_ship_dt"),
        format_compact_as_dmy(F.col("sls_ship_dt")).alias("sls_due_dt"),
        F.col("sls_quantity").cast("int"),
        price.alias("sls_price_fomarted"),
        amount.alias("sls_sales_fomarted"),
    )


def alt_silver_sales_corrected(raw: DataFrame) -> DataFrame:
    """The alternate sales table as documented: single-line orders kept, real dates, divided prices."""
    kept = _eight_character_order_dates(raw)
    price, amount = imputed_amounts(F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price"))
    return kept.select(
        "sls_ord_num",
        "sls_prd_key",
        keys.last_chars(F.col("sls_prd_key"), 7).alias("PK_KEY_SALES_INFO"),
        F.col("sls_cust_id").cast("bigint"),
        compact_to_date(F.col("sls_order_dt")).alias("sls_order_dt"),
        compact_to_date(F.col("sls_ship_dt")).alias("sls_ship_dt"),
        compact_to_date(F.col("sls_due_dt")).alias("sls_due_dt"),
        F.col("sls_quantity").cast("int"),
        price.alias("sls_price_fomarted"),
        amount.alias("sls_sales_fomarted"),
    )


def alt_silver_demographics(raw: DataFrame, gender: Callable[[Column], Column] = codes.alt_erp_gender) -> DataFrame:
    """ERP demographics with a five-character customer id; birth dates unchecked."""
    return raw.select(
        F.col("cid").alias("CID"),
        keys.last_chars(F.col("cid"), 5).alias("id_customer"),
        F.col("bdate").alias("bird_date"),
        gender(F.col("gen")).alias("Genre"),
    )


def alt_silver_locations(raw: DataFrame, country: Callable[[Column], Column] = codes.alt_country) -> DataFrame:
    """ERP countries with a five-character customer id, mapped by a closed list."""
    return raw.select(
        F.col("cid").alias("CID"),
        keys.last_chars(F.col("cid"), 5).alias("customer_id"),
        country(F.col("cntry")).alias("COUNTRY"),
    )


def alt_silver_categories(raw: DataFrame) -> DataFrame:
    """The category list numbered 1..N by category id."""
    rows = raw.select(
        F.col("id").alias("ID"), F.col("cat").alias("CAT"), F.col("subcat").alias("SUBCAT"),
        F.col("maintenance").alias("MAINTENANCE"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("ID", "CAT", "SUBCAT", "MAINTENANCE")]
    return number_rows(rows, order, "id_table").select("id_table", "ID", "CAT", "SUBCAT", "MAINTENANCE")


def alt_dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Customers joined to ERP rows whose five-character id, read as an integer, equals the customer id."""
    demo = demographics.select(F.col("id_customer").try_cast("bigint").alias("__demo_id"), "bird_date", "Genre")
    loc = locations.select(F.col("customer_id").try_cast("bigint").alias("__loc_id"), "COUNTRY")
    joined = customers.join(demo, F.col("cst_id") == F.col("__demo_id"), "left").join(
        loc, F.col("cst_id") == F.col("__loc_id"), "left"
    )
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        "frist_name",
        "last_name",
        F.when(F.col("gender") != F.lit(codes.NOT_AVAILABLE), F.col("gender")).otherwise(F.col("Genre")).alias("Gender"),
        "marital_status",
        F.col("cst_create_date").alias("create_at"),
        "bird_date",
        calendar_year_difference(F.lit(as_date(as_of)), F.col("bird_date")).alias("Age"),
        F.col("COUNTRY").alias("Country"),
    )


def alt_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its category, numbered by product id."""
    cats = categories.select(
        F.replace(F.trim(F.col("ID")), F.lit("_"), F.lit("-")).alias("__cat_key"), "CAT", "SUBCAT", "MAINTENANCE"
    )
    joined = products.join(cats, F.trim(F.col("crm_product_key_erp_product")) == F.col("__cat_key"), "left")
    rows = joined.select(
        "product_id",
        F.col("crm_product_key_erp_product").alias("PK_ERP_PRODUCT"),
        F.col("crm_product_key_sales_info").alias("PK_SALES_INFO"),
        "product_name",
        "product_cost",
        "product_line",
        F.col("CAT").alias("categori"),
        F.col("SUBCAT").alias("sub_categori"),
        "product_start_date",
        "product_end_date",
        F.col("MAINTENANCE").alias("support_maintenance"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("product_id", "categori", "sub_categori", "support_maintenance")]
    return number_rows(rows, order, "ID").select("ID", *rows.columns)


def _own_number(cid: str) -> Column:
    """The customer id that the digits ending an ERP customer number spell."""
    return F.regexp_extract(cid, r"[0-9]+\z", 0).try_cast("bigint")


def own_demographics(raw: DataFrame) -> DataFrame:
    """ERP demographics with the whole id of their customer, genders as written."""
    return raw.select(F.col("cid").alias("CID"), _own_number("cid").alias("id_customer"), F.col("bdate").alias("bird_date"), codes.erp_gender(F.col("gen")).alias("Genre"))


def own_locations(raw: DataFrame) -> DataFrame:
    """ERP countries with the whole id of their customer, unlisted countries kept."""
    return raw.select(F.col("cid").alias("CID"), _own_number("cid").alias("customer_id"), codes.country(F.col("cntry")).alias("COUNTRY"))


def all_products(raw: DataFrame) -> DataFrame:
    """Every product version, a missing cost read as 0, with its valid end date."""
    return alt_silver_products(raw.withColumn("prd_cost", F.coalesce("prd_cost", F.lit(0))), keep_valid_end=True)


def alt_silver_products_corrected(raw: DataFrame) -> DataFrame:
    """The alternate products with their valid end dates kept."""
    return alt_silver_products(raw, keep_valid_end=True)


def alt_silver_demographics_corrected(raw: DataFrame) -> DataFrame:
    """The alternate demographics with the full word ``Female`` read as female."""
    return alt_silver_demographics(raw, gender=codes.erp_gender)


def alt_silver_locations_corrected(raw: DataFrame) -> DataFrame:
    """The alternate locations with countries outside the closed list kept, trimmed."""
    return alt_silver_locations(raw, country=lambda c: codes.decode(c, codes.ALT_COUNTRY, unknown=codes.KEEP_TRIMMED))


def sales_with_product_versions(
    sales: DataFrame, products: DataFrame, columns: Sequence[str] = ("prd_id", "prd_key", "prd_nm", "prd_start_dt")
) -> DataFrame:
    """Raw sales lines with every product version whose key ends in the same seven characters.

    Lines without such a version are left out.  Versions are few for each key, and the lines of
    best-selling products don't gather in one task.
    """
    suffix = lambda c: keys.match_key(keys.last_chars(F.trim(F.col(c)), 7))
    versions = products.select(suffix("prd_key").alias("__suffix"), *columns, F.lit(True).alias("__met"))
    joined = skew_aware_left_join(sales, versions, suffix("sls_prd_key"), "__suffix")
    return joined.filter("__met").drop("__met")


def products_with_category_prefix(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Raw product versions with the categories whose id, ``_`` read as ``-``, starts their key."""
    prefix = keys.match_key(keys.first_chars(F.trim("prd_key"), 5))
    category = keys.match_key(F.replace(F.trim("id"), F.lit("_"), F.lit("-")))
    return products.withColumn("__prefix", prefix).join(categories.withColumn("__prefix", category), "__prefix").drop("__prefix")


ALT_FACT_COLUMNS = (
    "PK_ID_SALES",
    "PK_KEY_PRODUCT_INFO",
    "FK_CUSTOMER_ID",
    "created_at",
    "ship_date",
    "due_date",
    "quantity",
    "price_un",
    "total",
)


def alt_fact_sales(sales: DataFrame, price: str = "sls_sales_fomarted", amount: str = "sls_price_fomarted") -> DataFrame:
    """Clean alternate sales lines renamed (amount and price names swapped as that load has them) and numbered."""
    rows = sales.select(
        F.col("sls_prd_key").alias("PK_ID_SALES"),
        F.col("PK_KEY_SALES_INFO").alias("PK_KEY_PRODUCT_INFO"),
        F.col("sls_cust_id").alias("FK_CUSTOMER_ID"),
        F.col("sls_order_dt").alias("created_at"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_quantity").alias("quantity"),
        F.col(price).alias("price_un"),
        F.col(amount).alias("total"),
    )
    order = [F.col(c).asc_nulls_first() for c in ALT_FACT_COLUMNS]
    return number_rows(rows, order, "ID").select("ID", *ALT_FACT_COLUMNS)


ALT_SILVER_BUILDERS = {
    "alt_silver_customers": ("crm_cust_info", alt_silver_customers),
    "alt_silver_products": ("crm_prd_info", alt_silver_products),
    "alt_silver_sales": ("crm_sales_details", alt_silver_sales),
    "alt_silver_demographics": ("erp_cust_az12", alt_silver_demographics),
    "alt_silver_locations": ("erp_loc_a101", alt_silver_locations),
    "alt_silver_categories": ("erp_px_cat_g1v2", alt_silver_categories),
}


def alt_gold(clean: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The alternate load's three gold objects from its six clean tables; products and sales are numbered concurrently."""
    products, sales = run_concurrently(
        [
            ("alt_dim_products", lambda: alt_dim_products(clean["alt_silver_products"], clean["alt_silver_categories"])),
            ("alt_fact_sales", lambda: alt_fact_sales(clean["alt_silver_sales"])),
        ]
    )
    customers = alt_dim_customers(clean["alt_silver_customers"], clean["alt_silver_demographics"], clean["alt_silver_locations"], as_of)
    return {"alt_dim_customers": customers, "alt_dim_products": products, "alt_fact_sales": sales}


#: Clean tables of the load as documented, by name: their raw table and builder.
CORRECTED_BUILDERS = {
    "customers": ("crm_cust_info", alt_silver_customers),
    "products": ("crm_prd_info", all_products),
    "sales": ("crm_sales_details", alt_silver_sales_corrected),
    "demographics": ("erp_cust_az12", own_demographics),
    "locations": ("erp_loc_a101", own_locations),
    "categories": ("erp_px_cat_g1v2", alt_silver_categories),
}


def corrected_gold(clean: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The gold objects of the load as documented, from its six clean tables."""
    return {
        "dim_customers": alt_dim_customers(clean["customers"], clean["demographics"], clean["locations"], as_of),
        "dim_products": alt_dim_products(clean["products"], clean["categories"]),
        "fact_sales": alt_fact_sales(clean["sales"], price="sls_price_fomarted", amount="sls_sales_fomarted"),
    }
