"""Plan shape: no Python UDFs, no Cartesian products, no single-partition window over table rows,
and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from conftest import sf_dir
from ledgerlake import entrypoints as ep

QUERIES = [
    "revenue_by_country_and_category",
    "fact_sales",
    "customer_demographics",
    "yearly_sales_by_country",
    "top_products_per_category",
    "quality_report",
    "alt_silver_sales",
    "quarantine_malformed_lines",
    "duplicate_customer_rows",
    "approx_order_value_quantiles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_stays_in_the_jvm_and_distributed(spark, name):
    plan = _plan(getattr(ep, name)(spark, sf_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden
    for line in plan.splitlines():
        # A window without partition keys (printed as "], [], [") runs in one task; it is
        # allowed only over the per-partition count table of the gap-free numbering.
        if "Window [" in line and "], [], [" in line:
            assert "__nr_rows" in line, line


def test_top_one_per_customer_limits_before_the_shuffle(spark):
    plan = _plan(ep.silver_customers(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def test_clean_sales_scan_reads_only_needed_columns(spark):
    plan = _plan(ep.check_bronze_due_dates(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<sls_due_dt:int>" in plan


def test_column_profile_does_not_sort_the_values_it_counts(spark):
    plan = _plan(ep.profile_columns(spark, sf_dir("sf0.001")))
    assert "HashAggregate(keys=[column" in plan
    assert "SortAggregate(key=[]" in plan and plan.count("SortAggregate(key=[") == plan.count("SortAggregate(key=[]")


def test_columns_of_empty_and_small_tables(spark):
    from ledgerlake.plans import profiles
    from ledgerlake.sources.schemas import BRONZE

    raw = {t: spark.createDataFrame([], schema) for t, schema in BRONZE.items()}
    raw["erp_loc_a101"] = spark.createDataFrame([("b", None), ("b", None), ("", None), (None, None)], BRONZE["erp_loc_a101"])
    raw["crm_sales_details"] = spark.createDataFrame([(None,) * 6 + (9, 10, 0), (None,) * 6 + (10, 10, None)], BRONZE["crm_sales_details"])
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profiles.profile_columns(raw).collect()}
    assert len(got) == sum(len(s.fields) for s in BRONZE.values())
    assert got["erp_loc_a101", "cid"] == (3, 2, 1, 2, "", "b")
    assert got["erp_loc_a101", "cntry"] == got["erp_cust_az12", "bdate"] == (0, 0, 0, 0, None, None)
    assert got["crm_sales_details", "sls_sales"] == (2, 2, 0, 1, "9", "10")
    missing = profiles.rows_with_missing_values(raw).collect()
    assert [tuple(r) for r in missing] == [("crm_sales_details", "sls_price", ",,,,,,10,10,")]
