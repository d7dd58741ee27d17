"""Sales reports over the star schema.

Measures are the same everywhere: revenue is the sum of non-NULL sales amounts,
units the sum of non-NULL quantities, orders the number of distinct order
numbers.  All reports left-join, so lines without a customer or product land in a
NULL group and revenue always reconciles with the fact.

Every aggregation is partial-then-final: each map task pre-aggregates before the
shuffle, so a hot group (one large account) costs one row per task, not its lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import calendar_year_difference
from ledgerlake.plans.gold import Star
from ledgerlake.session import DEFAULT_AS_OF, as_date


def revenue(c: str = "sales_amount") -> Column:
    return F.sum(c).cast("bigint").alias("revenue")


def units(c: str = "quantity") -> Column:
    return F.sum(c).cast("bigint").alias("units")


def orders(c: str = "order_number") -> Column:
    return F.countDistinct(c).cast("bigint").alias("orders")


def _measures() -> list[Column]:
    return [revenue(), units(), orders()]


def revenue_by_country_and_category(star: Star) -> DataFrame:
    fact = star.fact_with(product_columns=["category"], customer_columns=["country"])
    return fact.groupBy("country", "category").agg(*_measures())


def sales_by_customer(star: Star) -> DataFrame:
    fact = star.fact_with(customer_columns=["customer_id"])
    return fact.groupBy("customer_key", "customer_id").agg(*_measures())


def sales_by_country(star: Star) -> DataFrame:
    return star.fact_with(customer_columns=["country"]).groupBy("country").agg(*_measures())


def sales_by_marital_status(star: Star) -> DataFrame:
    return star.fact_with(customer_columns=["marital_status"]).groupBy("marital_status").agg(*_measures())


def sales_by_product_line(star: Star) -> DataFrame:
    return star.fact_with(product_columns=["product_line"]).groupBy("product_line").agg(*_measures())


def sales_by_category(star: Star) -> DataFrame:
    fact = star.fact_with(product_columns=["category", "subcategory"])
    return fact.groupBy("category", "subcategory").agg(*_measures())


def sales_by_product(star: Star) -> DataFrame:
    fact = star.fact_with(product_columns=["product_number", "product_name"])
    return fact.groupBy("product_key", "product_number", "product_name").agg(
        *_measures(), F.countDistinct("customer_key").cast("bigint").alias("customers")
    )


def monthly_sales(star: Star) -> DataFrame:
    fact = star.fact
    return (
        fact.groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(*_measures(), F.countDistinct("customer_key").cast("bigint").alias("customers"))
    )


def monthly_sales_by_date_kind(star: Star) -> DataFrame:
    """Each line counted three times, once per date kind, in one pass over the fact."""
    fact = star.fact
    kinds = F.array(
        F.struct(F.lit("order").alias("date_kind"), F.trunc("order_date", "month").alias("month")),
        F.struct(F.lit("shipping").alias("date_kind"), F.trunc("shipping_date", "month").alias("month")),
        F.struct(F.lit("due").alias("date_kind"), F.trunc("due_date", "month").alias("month")),
    )
    exploded = fact.select(F.inline(kinds), "sales_amount", "quantity")
    return exploded.groupBy("date_kind", "month").agg(
        revenue(), units(), F.count(F.lit(1)).cast("bigint").alias("lines")
    )


def sales_by_ship_delay(star: Star) -> DataFrame:
    """Lines, revenue and orders per shipping delay in days (ship date minus order date).

    Negative delays are lines shipped before they were ordered; lines missing
    either date form the NULL group.  Revenue sums to the fact's total.
    """
    delay = F.datediff("shipping_date", "order_date").cast("int").alias("ship_delay_days")
    return star.fact.groupBy(delay).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), revenue(), orders()
    )


def customer_demographics(star: Star, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers and their sales per (age, gender, country) of the customer dimension.

    Sales lines take the three attributes in the key lookup.  Customers and sales are then
    grouped apart and only their groups meet, so one account with many lines holds up no task.
    """
    age = calendar_year_difference(F.lit(as_date(as_of)), F.col("birthdate")).alias("age")
    group = ("age", "gender", "country")
    customers = star.dim_customers.groupBy(age, "gender", "country").agg(F.countDistinct("customer_id").alias("customers"))
    sales = (
        star.fact_with(customer_columns=["birthdate", "gender", "country"])
        .filter(F.col("customer_key").isNotNull())
        .groupBy(age, "gender", "country")
        .agg(revenue(), orders())
    )
    return (
        customers.unionByName(sales, allowMissingColumns=True)
        .groupBy(*group)
        .agg(
            F.max("customers").cast("bigint").alias("customers"),
            F.max("revenue").cast("bigint").alias("revenue"),
            F.coalesce(F.max("orders"), F.lit(0)).cast("bigint").alias("orders"),
        )
    )


def report_customers(star: Star) -> DataFrame:
    """Per customer dimension row: revenue, units, orders and first and last order date (0 / NULL without sales)."""
    per_customer = (
        star.fact.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            revenue(),
            units(),
            orders(),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    dims = star.dim_customers.select("customer_key", "customer_number", "country")
    return dims.join(per_customer, "customer_key", "left").select(
        "customer_key",
        "customer_number",
        "country",
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "first_order_date",
        "last_order_date",
    )


def report_products(star: Star) -> DataFrame:
    """Per product dimension row: revenue, units, orders, distinct customers and first and last order date.

    Products without sales are included with zero measures and NULL dates.  The
    fact is aggregated per product key before it meets the dimension.
    """
    per_product = (
        star.fact.filter(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            revenue(),
            units(),
            orders(),
            F.countDistinct("customer_key").cast("bigint").alias("customers"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    dims = star.dim_products.select("product_key", "product_number", "product_name", "category", "subcategory")
    return dims.join(per_product, "product_key", "left").select(
        "product_key",
        "product_number",
        "product_name",
        "category",
        "subcategory",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("revenue", "units", "orders", "customers")],
        "first_order_date",
        "last_order_date",
    )


def top_products_per_category(star: Star, top: int = 5) -> DataFrame:
    """The ``top`` products by revenue in each category (NULL revenue last, ties by product key)."""
    per_product = (
        star.fact.filter(F.col("product_key").isNotNull()).groupBy("product_key").agg(revenue())
    )
    products = star.dim_products.select("product_key", "product_number", "category")
    ranked = per_product.join(products, "product_key")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_key").asc())
    return (
        ranked.withColumn("product_rank", F.row_number().over(w))
        .filter(F.col("product_rank") <= top)
        .select("category", F.col("product_rank").cast("int"), "product_key", "product_number", "revenue")
    )


def yearly_sales_by_country(star: Star) -> DataFrame:
    """Revenue and orders per (country, order year), with the same country's revenue a year earlier."""
    fact = star.fact_with(customer_columns=["country"])
    yearly = fact.groupBy("country", F.year("order_date").cast("int").alias("year")).agg(revenue(), orders())
    w = Window.partitionBy("country").orderBy(F.col("year").asc_nulls_first())
    prev_year = F.lag("year").over(w)
    prev_revenue = F.lag("revenue").over(w)
    return yearly.select(
        "country",
        "year",
        "revenue",
        "orders",
        F.when(F.col("year").isNotNull() & (prev_year == F.col("year") - 1), prev_revenue)
        .cast("bigint")
        .alias("prev_revenue"),
    )
