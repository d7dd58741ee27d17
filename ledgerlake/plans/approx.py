"""Approximate reports: cheap answers over the whole sales history with a stated error bound.

* distinct customers per month use HyperLogLog++ sketches, merged across tasks,
  so no task ever holds a month's customer ids;
* order-value quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``), whose rank error is 1 / accuracy of the group size;
* best-selling products are counted exactly with partial aggregation, which is
  already cheap (one row per product per task) and so meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import match_key
from ledgerlake.plans.gold import Star

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error is 5 sigma.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / 10000, well inside 1% of n.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_customers_per_month(clean_sales: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per order month (NULL month for lines without a date)."""
    return clean_sales.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.approx_count_distinct("sls_cust_id", DISTINCT_RSD).cast("double").alias("customers_estimate")
    )


def approx_order_value_quantiles(star: Star) -> DataFrame:
    """Median, 90th and 99th percentile of order value per customer country, with the exact order count."""
    fact = star.fact_with(customer_columns=["country"])
    orders = (
        fact.groupBy("country", "order_number")
        .agg(F.sum("sales_amount").alias("order_value"))
        .filter(F.col("order_value").isNotNull())
    )
    q = F.percentile_approx("order_value", list(QUANTILES), QUANTILE_ACCURACY)
    return orders.groupBy("country").agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("__q")).select(
        "country",
        "orders",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
        F.col("__q")[2].cast("bigint").alias("p99"),
    )


def approx_top_products(raw_sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Product numbers on at least ``share`` of all sales lines, with their line counts.

    Keys compare ignoring case and trailing spaces and are shown without trailing
    spaces.  The threshold needs the total line count, taken first as one scalar.
    """
    threshold = raw_sales.count() * share
    per_key = (
        raw_sales.filter(F.col("sls_prd_key").isNotNull())
        .groupBy(match_key(F.col("sls_prd_key")).alias("__key"))
        .agg(F.min(F.rtrim("sls_prd_key")).alias("sls_prd_key"), F.count(F.lit(1)).alias("__lines"))
    )
    return per_key.filter(F.col("__lines") >= F.lit(threshold)).select(
        "sls_prd_key", F.col("__lines").cast("double").alias("lines_estimate")
    )
