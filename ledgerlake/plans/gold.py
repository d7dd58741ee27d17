"""Star schema of the main warehouse: customer and product dimensions and the sales fact.

Dimensions carry gap-free surrogate keys (``number_rows``), so they are
materialised once per build; the fact then attaches those keys to every clean
sales line with two left joins.  Unmatched lines stay, with NULL keys.

Join strategy: lines without a key skip the lookups, hot keys (one account can
hold a tenth of all lines) join a broadcast of their own dimension rows, and the
rest are broadcast only when the planner measures the dimension under
``spark.sql.autoBroadcastJoinThreshold``; otherwise it is a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import match_key
from ledgerlake.operators.joins import DEFAULT_HOT_SHARE, hot_keys_of, skew_aware_left_join
from ledgerlake.operators.ranking import number_rows
from ledgerlake.session import run_concurrently

NOT_AVAILABLE = "n/a"

FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
)


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, staging: str | None = None
) -> DataFrame:
    """Clean customers with birth date, ERP gender fallback and country; numbered by customer id.

    Text keys match ignoring case and trailing spaces.  Every matching ERP row
    yields a row, so a repeated ERP row repeats the customer (reported by the
    dimension-key check).
    """
    demo = demographics.select(match_key(F.col("cid")).alias("__demo_key"), "bdate", "gen")
    loc = locations.select(match_key(F.col("cid")).alias("__loc_key"), "cntry")
    cust = customers.withColumn("__cust_key", match_key(F.col("cst_key")))
    joined = cust.join(demo, F.col("__cust_key") == F.col("__demo_key"), "left").join(
        loc, F.col("__cust_key") == F.col("__loc_key"), "left"
    )
    rows = joined.select(
        F.col("cst_id").cast("bigint").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.when(F.col("cst_gndr") != F.lit(NOT_AVAILABLE), F.col("cst_gndr"))
        .otherwise(F.coalesce(F.col("gen"), F.lit(NOT_AVAILABLE)))
        .alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("customer_id", "country", "gender", "birthdate")]
    numbered = number_rows(rows, order, "customer_key", staging=staging)
    return numbered.select(
        "customer_key",
        "customer_id",
        "customer_number",
        "first_name",
        "last_name",
        "country",
        "marital_status",
        "gender",
        "birthdate",
        "create_date",
    )


def current_products_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no rebuilt end date) left-joined to every matching category row."""
    cats = categories.select(match_key(F.col("id")).alias("__cat_key"), "cat", "subcat", "maintenance")
    current = products.filter(F.col("prd_end_dt").isNull())
    return current.join(cats, match_key(F.col("cat_id")) == F.col("__cat_key"), "left").select(
        F.col("prd_id").cast("bigint").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame, staging: str | None = None) -> DataFrame:
    """Current product versions with category, numbered by start date and product number."""
    rows = current_products_with_category(products, categories)
    order = [
        F.col(c).asc_nulls_first()
        for c in ("start_date", "product_number", "product_id", "category", "subcategory", "maintenance")
    ]
    numbered = number_rows(rows, order, "product_key", staging=staging)
    return numbered.select(
        "product_key",
        "product_id",
        "product_number",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
        "start_date",
    )


def fact_with_attributes(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_columns: Sequence[str] = (),
    customer_columns: Sequence[str] = (),
    hot_share: float | None = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """The sales fact, plus chosen dimension attributes taken in the same join.

    Because each surrogate key names exactly one dimension row, carrying
    attributes through the key lookup equals joining the finished fact back to
    the dimension on its surrogate key, without a second pass over the fact.
    Both lookups are skew-aware: lines without a key skip the join and hot keys
    (one account can hold a large share of all lines) join a broadcast of their
    own dimension rows.  ``hot_share=None`` turns that off (streaming input).
    """
    prod = products.select(
        match_key(F.col("product_number")).alias("__prd_match"), "product_key", *product_columns
    )
    cust = customers.select(F.col("customer_id").alias("__cust_match"), "customer_key", *customer_columns)
    product_key, customer_key = match_key(F.col("sls_prd_key")), F.col("sls_cust_id")
    # Hot values of both keys come from one pass over the clean sales.
    hot_products, hot_customers = hot_keys_of(sales, [product_key, customer_key], hot_share) if hot_share else ([], [])
    with_product = skew_aware_left_join(sales, prod, product_key, "__prd_match", hot=hot_products)
    joined = skew_aware_left_join(with_product, cust, customer_key, "__cust_match", hot=hot_customers)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *product_columns,
        *customer_columns,
    )


def fact_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame, hot_share: float | None = DEFAULT_HOT_SHARE
) -> DataFrame:
    """Every clean sales line with its product and customer surrogate keys."""
    return fact_with_attributes(sales, products, customers, hot_share=hot_share)


@dataclass(frozen=True)
class Star:
    """A star schema: two dimensions and either the clean sales they key or a stored fact.

    Built in one run (``build_star``) the fact is derived from the clean sales;
    read from a published warehouse (``from_tables``) it is the stored fact, and
    attributes are looked up through its surrogate keys.
    """

    dim_customers: DataFrame
    dim_products: DataFrame
    sales: DataFrame | None = None
    stored_fact: DataFrame | None = None

    @classmethod
    def from_tables(cls, dim_customers: DataFrame, dim_products: DataFrame, fact: DataFrame) -> "Star":
        return cls(dim_customers=dim_customers, dim_products=dim_products, stored_fact=fact)

    @property
    def fact(self) -> DataFrame:
        if self.stored_fact is not None:
            return self.stored_fact.select(*FACT_COLUMNS)
        return fact_sales(self.sales, self.dim_products, self.dim_customers)

    def fact_with(self, product_columns: Sequence[str] = (), customer_columns: Sequence[str] = ()) -> DataFrame:
        if self.stored_fact is None:
            return fact_with_attributes(
                self.sales, self.dim_products, self.dim_customers, product_columns, customer_columns
            )
        fact = self.fact
        if product_columns:
            fact = fact.join(self.dim_products.select("product_key", *product_columns), "product_key", "left")
        if customer_columns:
            fact = fact.join(self.dim_customers.select("customer_key", *customer_columns), "customer_key", "left")
        return fact.select(*FACT_COLUMNS, *product_columns, *customer_columns)


def build_star(clean: dict[str, DataFrame]) -> Star:
    """Dimensions and fact from the six clean tables; the two dimensions are numbered concurrently."""
    customers, products = run_concurrently(
        [
            ("dim_customers", lambda: dim_customers(clean["crm_cust_info"], clean["erp_cust_az12"], clean["erp_loc_a101"])),
            ("dim_products", lambda: dim_products(clean["crm_prd_info"], clean["erp_px_cat_g1v2"])),
        ]
    )
    return Star(dim_customers=customers, dim_products=products, sales=clean["crm_sales_details"])
