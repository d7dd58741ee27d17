"""Approximate reports stay within their stated error bounds (checked against exact answers)."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from conftest import sf_dir
from ledgerlake import entrypoints as ep
from ledgerlake.plans import approx, gold, silver
from ledgerlake.sources.tables import read_sources, read_table


def test_customers_per_month_within_five_percent(spark):
    source = sf_dir("sf0.01")
    sales = ep.silver_sales(spark, source)
    exact = {
        r.month: r.n
        for r in sales.groupBy(F.trunc("sls_order_dt", "month").alias("month"))
        .agg(F.countDistinct("sls_cust_id").alias("n"))
        .collect()
    }
    estimate = {r.month: r.customers_estimate for r in approx.approx_customers_per_month(sales).collect()}
    assert set(estimate) == set(exact)
    for month, n in exact.items():
        assert abs(estimate[month] - n) <= 0.05 * n, month


def test_order_value_quantiles_within_one_percent_of_rank(spark):
    source = sf_dir("sf0.01")
    star = gold.build_star(silver.build_all(read_sources(spark, source)))
    fact = star.fact_with(customer_columns=["country"])
    values: dict = {}
    for r in (
        fact.groupBy("country", "order_number").agg(F.sum("sales_amount").alias("v")).filter("v IS NOT NULL").collect()
    ):
        values.setdefault(r.country, []).append(r.v)
    for r in approx.approx_order_value_quantiles(star).collect():
        vs = sorted(values[r.country])
        n = len(vs)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, (r.country, q)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (r.country, q)


def test_top_products_threshold(spark):
    source = sf_dir("sf0.01")
    raw = read_table(spark, source, "crm_sales_details")
    rows = raw.select("sls_prd_key").collect()
    n = len(rows)
    counts = Counter(r.sls_prd_key.rstrip(" ").upper() for r in rows if r.sls_prd_key is not None)
    got = {r.sls_prd_key.upper(): r.lines_estimate for r in approx.approx_top_products(raw).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.005 * n
