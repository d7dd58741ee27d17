"""Analyses on top of the clean tables and the star: margins, market baskets and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.keys import match_key
from ledgerlake.plans.checks import with_dimension_rows
from ledgerlake.plans.gold import Star
from ledgerlake.plans.silver import clean_sales_columns

#: Products of one order that a task pairs with others at a time; larger orders are spread over tasks.
BASKET_SLICE = 500


def monthly_margin_by_category(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, cost and margin per month and category, each line at the cost in force on its order date.

    A line has a cost if a version of its product holds its date (the latest start counts, then the
    greatest id) and its amount and quantity are known; the others are counted as uncosted.
    Lines are summed per product and day before they meet the versions, so a product
    with a large share of all lines has one row per day.
    """
    known = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.groupBy(match_key(F.col("sls_prd_key")).alias("product"), F.col("sls_order_dt").alias("day")).agg(
        F.sum(F.when(known, F.col("sls_sales").cast("bigint"))).alias("revenue"),
        F.sum(F.when(known, F.col("sls_quantity").cast("bigint"))).alias("units"),
        F.count_if(known).alias("lines"),
        F.count_if(~known).alias("unknown"),
    )
    versions = products.select(
        match_key(F.col("prd_key")).alias("sold"), F.col("prd_end_dt").alias("end"), F.col("prd_start_dt").alias("start"),
        F.struct("prd_start_dt", "prd_id", "prd_cost", "cat_id").alias("version"),
    )
    in_force = (F.col("product") == F.col("sold")) & (F.col("start") <= F.col("day")) & (F.col("end").isNull() | (F.col("day") <= F.col("end")))
    costed = days.join(versions, in_force, "left").groupBy("product", "day", "revenue", "units", "lines", "unknown").agg(F.max("version").alias("version"))
    names = categories.groupBy(match_key(F.col("id")).alias("category_key")).agg(F.min("cat").alias("category"))
    has_cost = F.col("version").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(has_cost, value)), F.lit(0)).cast("bigint")
    revenue, cost = total(F.col("revenue")), total(F.col("units") * F.col("version.prd_cost"))
    return (
        costed.join(names, match_key(F.col("version.cat_id")) == F.col("category_key"), "left")
        .groupBy(F.trunc("day", "month").alias("month"), "category")
        .agg(
            revenue.alias("revenue"), cost.alias("cost"), (revenue - cost).alias("margin"),
            F.sum(F.col("unknown") + F.when(has_cost, 0).otherwise(F.col("lines"))).cast("bigint").alias("uncosted_lines"),
        )
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """How often two products share an order, and how far that exceeds chance (lift), for every two that do.

    Every two products of an order make a pair, so an order with very many products is cut into slices; each
    slice meets the whole order in a task of its own.
    """
    baskets = sales.where(F.col("sls_prd_key").isNotNull()).select(match_key(F.col("sls_ord_num")).alias("order"), match_key(F.col("sls_prd_key")).alias("product")).distinct()
    sizes = baskets.groupBy("order").agg(F.count("*").alias("size"))
    slices = F.ceil(F.col("size") / BASKET_SLICE).cast("int")
    sized = baskets.join(sizes.where("size > 1"), "order")
    left = sized.select("order", F.pmod(F.xxhash64("product"), slices).cast("int").alias("slice"), F.col("product").alias("product_a"))
    right = sized.select("order", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"), F.col("product").alias("product_b"))
    pairs = left.join(right, ["order", "slice"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    orders = baskets.groupBy("product").agg(F.count("*").alias("n"))
    one = lambda end: orders.select(F.col("product").alias(f"product_{end}"), F.col("n").alias(f"orders_{end}"))
    all_orders = sizes.count()
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(one("a"), "product_a").join(one("b"), "product_b").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", (F.col("orders").cast("double") * all_orders / chance).alias("lift")
    )


def customer_retention(star: Star) -> DataFrame:
    """Customers of each first-order month who order again in each later month, and their share.

    Only distinct customers and months meet, so an account with very many lines costs no more than others.
    """
    lines = star.fact_with(customer_columns=["customer_id"]).where("customer_key is not null and order_date is not null")
    months = lines.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    number = F.months_between("month", "cohort_month").cast("int").alias("month_number")
    counts = months.join(first, "customer_id").groupBy("cohort_month", number).agg(F.count("*").alias("customers"))
    # All customers of a cohort order in its first month.
    size = F.max(F.when(F.col("month_number") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "month_number", size.alias("cohort_size"), "customers", (F.col("customers") / size).alias("retention"))


def reconcile_revenue(raw_sales: DataFrame, star: Star) -> DataFrame:
    """Per month, how amounts of the source system became those of the fact, and why they differ.

    Raw amounts that are missing or not positive were filled, others kept or replaced; ``multiplied`` stands for
    the further fact rows of lines whose customer or product has several dimension rows.
    """
    lines = with_dimension_rows(raw_sales.select(*clean_sales_columns(raw_sales), F.col("sls_sales").alias("source")), star, repeated_only=True)
    source, clean = F.col("source").cast("bigint"), F.col("sls_sales").cast("bigint")
    further = F.coalesce("c", F.lit(1)) * F.coalesce("p", F.lit(1)) - 1
    reason = (
        F.when(source.isNull(), "missing").when(source <= 0, "not_positive").when(source.eqNullSafe(clean), "kept").otherwise("replaced")
    )
    amounts = lambda reason, lines, source, clean: F.struct(reason.alias("reason"), lines.alias("n"), source.alias("source"), clean.alias("clean"))
    both = F.array(amounts(reason, F.lit(1).cast("bigint"), source, clean), amounts(F.lit("multiplied"), further, F.lit(0).cast("bigint"), clean * further))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return (
        lines.select(F.trunc("sls_order_dt", "month").alias("month"), F.inline(both)).where("n > 0").groupBy("month", "reason")
        .agg(total("n").alias("lines"), total("source").alias("source_amount"), total("clean").alias("warehouse_amount"))
    )
