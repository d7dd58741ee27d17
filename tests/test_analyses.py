"""Margins, baskets, retention and source gaps: against SQL, and against small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duck_for, normalized, sf_dir
from ledgerlake import entrypoints as ep
from ledgerlake.plans import analyses, analyses_sql, checks, gold

CASES = {
    "monthly_margin_by_category": analyses_sql.MONTHLY_MARGIN_BY_CATEGORY_SQL,
    "products_bought_together": analyses_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_retention": analyses_sql.CUSTOMER_RETENTION_SQL,
    "check_multiplied_orders": analyses_sql.CHECK_MULTIPLIED_ORDERS_SQL,
    "reconcile_revenue": analyses_sql.RECONCILE_REVENUE_SQL,
    "customer_source_gaps": analyses_sql.CUSTOMER_SOURCE_GAPS_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    rounded = lambda rows: normalized([round(v, 9) if isinstance(v, float) else v for v in r] for r in rows)
    source = sf_dir(scale)
    assert rounded(getattr(ep, name)(spark, source).collect()) == rounded(duck_for(source).execute(CASES[name]).fetchall())


def day(month, number=1):
    return dt.date(2024, month, number)


def test_margin_takes_the_cost_in_force(spark):
    products = [
        (1, "AA_BB", "p1", 10, day(1), day(1, 31)), (2, "AA_BB", "P1 ", 20, day(2), None), (3, "CC_DD", "p1", 30, day(2), None), (4, "XX_YY", "p2", 1, day(1), None),
    ]
    sales = [
        ("p1", day(1, 31), 100, 2), ("P1", day(2), 100, 2), ("p1", day(2), None, 1), ("p1", dt.date(2023, 1, 1), 7, 1), ("p2", day(2), 5, 1), ("p1", None, 5, 1), (None, day(2), 5, 1),
    ]
    got = analyses.monthly_margin_by_category(
        spark.createDataFrame(sales, "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int"),
        spark.createDataFrame(products, "prd_id long, cat_id string, prd_key string, prd_cost int, prd_start_dt date, prd_end_dt date"),
        spark.createDataFrame([("AA_BB", "Bikes"), ("cc_dd ", "Parts"), ("CC_DD", "Clothes")], "id string, cat string"),
    )
    assert normalized(got.collect()) == normalized([
        (day(1), "Bikes", 100, 20, 80, 0), (day(2), "Clothes", 100, 60, 40, 1), (day(2), None, 5, 1, 4, 1), (dt.date(2023, 1, 1), None, 0, 0, 0, 1), (None, None, 0, 0, 0, 1),
    ])


def test_baskets_in_slices(spark, monkeypatch):
    monkeypatch.setattr(analyses, "BASKET_SLICE", 2)
    lines = [("1", "a"), ("1", "B"), ("1 ", "c"), ("1", "d"), ("1", "e"), ("2", "A"), ("2", "b "), ("2", "b"), ("3", "a"), ("4", None)]
    got = {(r.product_a, r.product_b): r[2:] for r in analyses.products_bought_together(spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")).collect()}
    assert len(got) == 10 and got["A", "B"] == (2, 3, 2, 1.0) and got["D", "E"] == (1, 1, 1, 3.0)


def test_retention_and_repeated_customers(spark):
    customers = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, 30)], "customer_key long, customer_id long")
    fact = [("o1", 1, day(1)), ("o1", 2, day(1)), ("o2", 1, day(3, 9)), ("o3", 3, day(1, 30)), ("o4", 4, day(2)), ("o5", None, day(1)), ("o6", 4, None)]
    columns = {"product_key": "long", "shipping_date": "date", "due_date": "date", "sales_amount": "int", "quantity": "int", "price": "int"}
    fact = spark.createDataFrame(fact, "order_number string, customer_key long, order_date date").selectExpr("*", *[f"cast(null as {t}) {c}" for c, t in columns.items()])
    got = analyses.customer_retention(gold.Star.from_tables(customers, None, fact)).collect()
    assert normalized(got) == normalized([(day(1), 0, 2, 2, 1.0), (day(1), 2, 2, 1, 0.5), (day(2), 0, 1, 1, 1.0)])


def test_orders_counted_more_than_once(spark):
    star = gold.Star.from_tables(
        spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "customer_key long, customer_id long"),
        spark.createDataFrame([(1, "p"), (2, "P "), (3, "q"), (4, None)], "product_key long, product_number string"), None,
    )
    sales = spark.createDataFrame([("o1", 10, "p", 5), ("o1", 99, None, None), ("o2", 20, "q", 5), ("o3", None, "p", None)], "sls_ord_num string, sls_cust_id long, sls_prd_key string, sls_sales int")
    assert normalized(checks.check_multiplied_orders(sales, star).collect()) == normalized([("o1", 2, 5, 5, 20, 2, 2), ("o3", 1, 2, None, None, 0, 2)])


def test_revenue_explained(spark):
    star = gold.Star.from_tables(
        spark.createDataFrame([(1, 10), (2, 10)], "customer_key long, customer_id long"),
        spark.createDataFrame([(1, "p"), (2, "P "), (3, "q")], "product_key long, product_number string"), None,
    )
    #        order, product, customer, dates, amount, quantity, price
    raw = [("o1", "p", 10, 20240105, None, 2, 5), ("o2", "q", 99, 20240131, -3, 1, 4), ("o3", "q", 10, 20240201, 99, 1, 4), ("o4", None, None, 0, 8, 2, 4)]
    raw = [(o, p, c, d, d, d, s, q, u) for o, p, c, d, s, q, u in raw]
    columns = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    got = analyses.reconcile_revenue(spark.createDataFrame(raw, columns), star).collect()
    assert normalized(got) == normalized([
        (day(1), "missing", 1, 0, 10), (day(1), "multiplied", 3, 0, 30), (day(1), "not_positive", 1, -3, 4),
        (day(2), "replaced", 1, 99, 4), (day(2), "multiplied", 1, 0, 4), (None, "kept", 1, 8, 8),
    ])


def test_revenue_is_reconciled_without_moving_the_sales_lines(spark, monkeypatch):
    reconciled = lambda: ep.reconcile_revenue(spark, sf_dir("sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for dimensions too large to send
    try:
        kept = reconciled()
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan
        # Too many repeated keys to send: the lines are shuffled, with the same result.
        monkeypatch.setattr(checks, "SENT_KEYS", -1)
        assert normalized(reconciled().collect()) == normalized(kept.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
