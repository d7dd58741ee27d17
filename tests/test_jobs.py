"""Writing jobs: repeatable loads, publication only on success, idempotent drop merges."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for, normalized, sf_dir
from ledgerlake.plans import gold_sql, jobs, jobs_sql, silver_sql
from ledgerlake.sources import extracts_sql
from ledgerlake.sinks.warehouse import Warehouse
from ledgerlake.sources.tables import read_landing_lines, read_sources


class Stop(Exception):
    """Stops a job part-way for the test."""


def _root(scratch, name):
    return os.path.join(scratch, "jobs", f"{name}-{uuid.uuid4().hex[:8]}")


def _stop_at(step_name):
    def hook(step):
        if step == step_name:
            raise Stop(step)

    return hook


def test_load_bronze_twice_gives_same_tables(spark, scratch):
    root = _root(scratch, "bronze")
    lines = read_landing_lines(spark, sf_dir("sf0.001"))
    first = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in jobs.load_bronze(spark, lines, root).collect()}
    wh = Warehouse(spark, root)
    before = normalized(wh.read("bronze", "crm_sales_details").collect())
    second = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in jobs.load_bronze(spark, lines, root).collect()}
    assert first == second
    assert normalized(wh.read("bronze", "crm_sales_details").collect()) == before
    audit = wh.audit_log().filter(F.col("layer") == "bronze")
    assert audit.count() == 12


def test_failed_silver_load_keeps_previous_tables(spark, scratch):
    root = _root(scratch, "silver")
    raw = read_sources(spark, sf_dir("sf0.001"))
    wh = Warehouse(spark, root)
    run_id, audit = jobs.load_silver(spark, raw, root)
    counts = {r.table_name: (r.rows_in, r.rows_out) for r in audit.collect()}
    assert counts["crm_cust_info"][1] < counts["crm_cust_info"][0]
    assert all(i == o for t, (i, o) in counts.items() if t != "crm_cust_info")
    with pytest.raises(Stop):
        jobs.load_silver(spark, raw, root, on_step=_stop_at("silver.crm_sales_details"))
    for table in counts:
        assert wh.current_run("silver", table) == run_id
    assert wh.audit_log().filter(F.col("status") == "failed").count() == 1


def test_refresh_twice_publishes_identical_star_and_a_stop_changes_nothing(spark, scratch):
    root = _root(scratch, "refresh")
    raw = read_sources(spark, sf_dir("odd"))
    wh = Warehouse(spark, root)
    out = {r.table_name: r.rows for r in jobs.refresh_warehouse(spark, raw, root).collect()}
    fact = normalized(wh.read("gold", "fact_sales").collect())
    dims = normalized(wh.read("gold", "dim_customers").collect())
    assert out["fact_sales"] == len(fact)
    published = wh.current_run("gold", "fact_sales")
    with pytest.raises(Stop):
        jobs.refresh_warehouse(spark, raw, root, on_step=_stop_at("gold.fact_sales"))
    assert wh.current_run("gold", "fact_sales") == published
    jobs.refresh_warehouse(spark, raw, root)
    assert wh.current_run("gold", "fact_sales") != published
    assert normalized(wh.read("gold", "fact_sales").collect()) == fact
    assert normalized(wh.read("gold", "dim_customers").collect()) == dims
    assert_same_rows(wh.read("gold", "fact_sales"), duck_for(sf_dir("odd")).execute(gold_sql.FACT_SALES_SQL).fetchall())
    report = wh.read("gold", "quality_report")
    assert report.count() == 19
    assert_same_rows(wh.read("gold", "report_customers"), duck_for(sf_dir("odd")).execute(gold_sql.REPORT_CUSTOMERS_SQL).fetchall())
    assert_same_rows(wh.read("gold", "report_sales_monthly"), duck_for(sf_dir("odd")).execute(gold_sql.MONTHLY_SALES_SQL).fetchall())


def test_append_sales_twice_adds_each_drop_line_once(spark, scratch):
    root = _root(scratch, "append")
    source = sf_dir("odd")
    raw = read_sources(spark, source)
    jobs.load_silver(spark, raw, root)
    lines = read_landing_lines(spark, source)
    jobs.append_sales_from_drop(spark, lines, root)
    again = jobs.append_sales_from_drop(spark, lines, root).drop("dwh_create_date")
    assert_same_rows(again, duck_for(source).execute(jobs_sql.APPEND_SALES_FROM_DROP_SQL).fetchall())


def test_upsert_customers_twice_gives_the_same_table(spark, scratch):
    root = _root(scratch, "upsert")
    source = sf_dir("odd")
    raw = read_sources(spark, source)
    jobs.load_silver(spark, raw, root)
    lines = read_landing_lines(spark, source)
    jobs.upsert_customers_from_drop(spark, raw["crm_cust_info"], lines, root)
    again = jobs.upsert_customers_from_drop(spark, raw["crm_cust_info"], lines, root).drop("dwh_create_date")
    assert_same_rows(again, duck_for(source).execute(jobs_sql.UPSERT_CUSTOMERS_FROM_DROP_SQL).fetchall())


def test_define_layer_tables_twice(spark):
    raw = read_sources(spark, sf_dir("sf0.001"))
    layers = {"bronze": "test_bronze", "silver": "test_silver"}
    first = normalized(jobs.define_layer_tables(spark, raw, layers).collect())
    second = normalized(jobs.define_layer_tables(spark, raw, layers).collect())
    assert first == second and len(first) == 71
    assert spark.table("test_silver.crm_prd_info").columns[:3] == ["prd_id", "cat_id", "prd_key"]
    assert spark.table("test_bronze.crm_sales_details").count() == 0
    types = {(r[0], r[1], r[3]): r[4] for r in first}
    assert types[("silver", "crm_sales_details", "sls_order_dt")] == "DATE"
    assert types[("bronze", "crm_prd_info", "prd_start_dt")] == "TIMESTAMP_NTZ"


def test_alt_build_refuses_to_overwrite(spark):
    raw = read_sources(spark, sf_dir("sf0.001"))
    namespace = f"alt_test_{uuid.uuid4().hex[:8]}"
    out = {r.object_name: r.rows for r in jobs.alt_build_warehouse(spark, raw, namespace).collect()}
    assert len(out) == 9 and out["alt_fact_sales"] == out["alt_silver_sales"]
    with pytest.raises(RuntimeError):
        jobs.alt_build_warehouse(spark, raw, namespace)
    assert spark.table(f"{namespace}.alt_silver_sales").count() == out["alt_silver_sales"]
    assert spark.newSession().table(f"{namespace}.alt_fact_sales").count() == out["alt_fact_sales"]


def test_loads_replace_the_tables_of_the_given_warehouse(spark, scratch):
    from ledgerlake import entrypoints as ep

    root, source = _root(scratch, "loads"), sf_dir("odd")
    wh = Warehouse(spark, root)
    for load, layer in ((ep.load_bronze, "bronze"), (ep.load_silver, "silver")):
        first = load(spark, sf_dir("sf0.001"), root).count()
        run = wh.current_run(layer, "crm_cust_info")
        assert first == load(spark, source, root).count() == 6
        assert wh.current_run(layer, "crm_cust_info") != run
    assert_same_rows(
        wh.read("silver", "erp_loc_a101").drop("dwh_create_date"),
        [r[:2] for r in duck_for(source).execute(silver_sql.SILVER_LOCATIONS_SQL).fetchall()],
    )


def test_csv_drop_round_trip(spark, scratch, tmp_path_factory):
    """Write the extract lines of a drop as real CSV files, load them, and compare with the line reader."""
    import pyarrow.parquet as pq

    source = sf_dir("sf0.001")
    table = pq.read_table(os.path.join(source, "landing_lines.parquet")).to_pylist()
    drop = str(tmp_path_factory.mktemp("drop"))
    by_file: dict = {}
    for row in table:
        by_file.setdefault(row["file_name"], []).append((row["line_no"], row["line"]))
    for name, numbered in by_file.items():
        rel = "/".join(name.split("/")[-2:])
        path = os.path.join(drop, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(numbered)) + "\n")
    root = _root(scratch, "csv")
    per_file = jobs.load_bronze_from_files(spark, drop, root).collect()
    out = {t: tuple(sum(r[i] for r in per_file if r.table_name == t) for i in (2, 3)) for t in {r.table_name for r in per_file}}
    lines = read_landing_lines(spark, source)
    ref = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in jobs.load_bronze(spark, lines, _root(scratch, "ref")).collect()}
    assert out == ref
    from_files = Warehouse(spark, root).read("bronze", "crm_sales_details")
    assert_same_rows(from_files, duck_for(source).execute(
        "SELECT * EXCLUDE (file_name, line_no) FROM (" + extracts_sql.PARSE_SALES_EXTRACT_SQL + ")"
    ).fetchall())


def test_reports_over_the_published_star_match_the_built_star(spark, scratch):
    from ledgerlake.plans import reports
    from ledgerlake.sinks.warehouse import published_star

    root = _root(scratch, "reports")
    raw = read_sources(spark, sf_dir("sf0.001"))
    jobs.refresh_warehouse(spark, raw, root)
    stored = published_star(spark, root)
    source = sf_dir("sf0.001")
    for report, sql in (
        (reports.revenue_by_country_and_category, gold_sql.REVENUE_BY_COUNTRY_AND_CATEGORY_SQL),
        (reports.sales_by_product, gold_sql.SALES_BY_PRODUCT_SQL),
        (reports.customer_demographics, gold_sql.CUSTOMER_DEMOGRAPHICS_SQL),
        (reports.top_products_per_category, gold_sql.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ):
        assert_same_rows(report(stored), duck_for(source).execute(sql).fetchall())


def test_refresh_removes_its_own_staging_folders(spark, scratch):
    root = _root(scratch, "staging")
    jobs.refresh_warehouse(spark, read_sources(spark, sf_dir("sf0.001")), root)
    staging = os.path.join(root, "_staging")
    assert not os.path.exists(staging) or os.listdir(staging) == []
    assert Warehouse(spark, root).read("gold", "dim_customers").count() > 0


def test_upsert_rewrites_only_the_buckets_it_touches(spark, scratch):
    from ledgerlake.sinks.warehouse import BUCKET_COLUMN

    root = _root(scratch, "buckets")
    source = sf_dir("odd")
    raw = read_sources(spark, source)
    jobs.load_silver(spark, raw, root, buckets=16)
    wh = Warehouse(spark, root)
    folder = wh.table_path("silver", "crm_cust_info", wh.current_run("silver", "crm_cust_info")).replace("file:", "")

    def listing():
        return {
            d: sorted(f for f in os.listdir(os.path.join(folder, d)) if f.endswith(".parquet"))
            for d in os.listdir(folder)
            if d.startswith(BUCKET_COLUMN)
        }

    before = listing()
    lines = read_landing_lines(spark, source)
    jobs.upsert_customers_from_drop(spark, raw["crm_cust_info"], lines, root)
    after = listing()
    assert set(before) == set(after)
    changed = {d for d in before if before[d] != after[d]}
    assert changed and len(changed) <= len(before)
    drop_ids = {r.cst_id for r in jobs.extracts.parse_extract(lines, "crm_cust_info").collect() if r.cst_id is not None}
    from ledgerlake.sinks.warehouse import bucket_of
    from pyspark.sql import functions as F

    touched = {
        f"{BUCKET_COLUMN}={r[0]}"
        for r in spark.createDataFrame([(i,) for i in drop_ids], "cst_id BIGINT")
        .select(bucket_of(F.col("cst_id"), 16))
        .distinct()
        .collect()
    }
    assert changed == touched


def test_appended_lines_and_quarantine_can_be_read(spark, scratch):
    root, source = _root(scratch, "append-read"), sf_dir("sf0.001")
    jobs.load_silver(spark, read_sources(spark, source), root)
    wh = Warehouse(spark, root)
    before = wh.read("silver", "crm_sales_details").count()
    lines = read_landing_lines(spark, source)
    for _ in range(2):
        returned = jobs.append_sales_from_drop(spark, lines, root).count()
        parsed = jobs.extracts.parse_extract(lines, "crm_sales_details").count()
        assert wh.read("silver", "crm_sales_details").count() == returned == before + parsed
        rejected = jobs.extracts.quarantine(lines).filter("file_name LIKE '%sales_details.csv'").count()
        assert wh.read("quarantine", "crm_sales_details_from_drops").count() == rejected > 0


def test_older_revision_in_a_later_drop_does_not_win(spark, scratch):
    root = _root(scratch, "revisions")
    raw = read_sources(spark, sf_dir("sf0.001"))
    jobs.load_silver(spark, raw, root, buckets=5)

    def merge(drop, day, name):  # one made-up revision of one made-up customer
        text = ["cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
                f"987654321,CU987654321,{name},Test,S,F,{day}"]
        rows = [(f"{drop}/source_crm/cust_info.csv", i, line) for i, line in enumerate(text, 1)]
        lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
        return jobs.upsert_customers_from_drop(spark, raw["crm_cust_info"], lines, root)

    merge("drop1", "2025-12-01", "New")
    table = merge("drop2", "2025-01-01", "Old")
    assert [r.cst_firstname for r in table.filter("cst_id = 987654321").collect()] == ["New"]
    assert table.groupBy("cst_id").count().filter("count > 1").count() == 0


def test_stopped_refresh_leaves_every_published_table(spark, scratch):
    root = _root(scratch, "stopped")
    raw = read_sources(spark, sf_dir("sf0.001"))
    jobs.refresh_warehouse(spark, raw, root)
    wh = Warehouse(spark, root)
    tables = [("silver", t) for t in raw] + [("gold", t) for t in ("dim_customers", "dim_products", "fact_sales")]
    before = [wh.current_run(*t) for t in tables]
    for step in ("silver.crm_cust_info", "gold.dim_products", "gold.fact_sales", "gold.quality_report"):

        def stop(name, step=step):
            if name == step:
                raise RuntimeError("stopped")

        with pytest.raises(RuntimeError):
            jobs.refresh_warehouse(spark, raw, root, on_step=stop)
        assert [wh.current_run(*t) for t in tables] == before


def test_files_split_anywhere_keep_all_lines(spark, scratch):
    """Empty lines, a header alone and a file cut into many splits; the rows are made up."""
    drop = os.path.join(scratch, f"all-files-{uuid.uuid4().hex}", "files")
    rows = ["CID,CNTRY", *[f"CU-{i},Land {i}" for i in range(500)], "", "a,b,c", "", "CU-7,X\r"]
    texts = {"one/source_erp/loc_a101.csv": rows, "two/source_erp/loc_a101.csv": ["CID,CNTRY"], "two/notes.txt": ["not an extract"], "two/source_erp/PX_CAT_G1V2.csv": ["", "A,B,C,D"]}
    for name, lines in texts.items():
        os.makedirs(os.path.dirname(f"{drop}/{name}"), exist_ok=True)
        with open(f"{drop}/{name}", "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    root = _root(scratch, "splits")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        got = jobs.load_bronze_from_files(spark, drop, root)
        assert sorted(map(tuple, got.collect())) == [
            ("one/source_erp/loc_a101.csv", "erp_loc_a101", 501, 3), ("two/source_erp/PX_CAT_G1V2.csv", "erp_px_cat_g1v2", 1, 0), ("two/source_erp/loc_a101.csv", "erp_loc_a101", 0, 0),
        ]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    wh = Warehouse(spark, root)
    assert {r.cntry for r in wh.read("bronze", "erp_loc_a101").where("cid = 'CU-7'").collect()} == {"Land 7", "X"}
    assert sorted(r.reason for r in wh.read("bronze", "_quarantine").collect()) == ["empty", "empty", "field_count"]


def _small_warehouse(spark, scratch, name):
    """Raw tables of a few made-up rows, and a drop that changes them."""
    from ledgerlake.sources.schemas import BRONZE

    rows = {
        "crm_cust_info": [(1, "CU1", "Ann", "Old", "S", "F", None)],
        "crm_prd_info": [(1, "AA-BB-P1", "one", 5, "M ", None, None), (2, "AA-BB-P2", "two", 6, "M ", None, None)],
        "crm_sales_details": [("SO1", "P1", 1, 20240101, 20240102, 20240103, 10, 1, 10)],
        "erp_cust_az12": [("NASCU1", None, "F"), ("nascu1 ", None, "M"), ("CU9", None, None)],
        "erp_loc_a101": [("CU-1", "DE")],
        "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road", "Yes")],
    }
    root = _root(scratch, name)
    jobs.store_raw(spark, {t: spark.createDataFrame(r, BRONZE[t]) for t, r in rows.items()}, root)
    files = {
        "d1/source_crm/cust_info.csv": ["h", "1,CU1,Ann,New,M,F,2024-05-01", "2,CU2,Bo,Two,M,M,2024-05-01", "too,few"],
        "d1/source_crm/prd_info.csv": ["h", "2,AA-BB-P2,first,7,M,2024-01-01,", "2,AA-BB-P2,last,8,M,2024-01-01,"],
        "d1/source_crm/sales_details.csv": ["h", "SO2,P2,2,20240201,20240202,20240203,8,1,8", "SO2,P2,2,20240201,20240202,20240203,8,1,8"],
        "d1/source_erp/cust_az12.csv": ["h", "CU1,1990-01-01,F"],
        "d1/source_erp/loc_a101.csv": ["h", "CU2,US"],
    }
    lines = [(f, n, line) for f, texts in files.items() for n, line in enumerate(texts, 1)]
    return root, spark.createDataFrame(lines, "file_name string, line_no int, line string")


def _fact(df):
    return sorted((r.order_number, r.product_key, r.customer_key, r.sales_amount) for r in df.collect())


def test_a_drop_is_taken_in_once(spark, scratch):
    root, lines = _small_warehouse(spark, scratch, "drop")
    wh = Warehouse(spark, root)
    want = [("SO1", 1, 1, 10), ("SO2", 2, 2, 8), ("SO2", 2, 2, 8)]
    for _ in range(2):
        assert _fact(jobs.refresh_warehouse_from_drop(spark, lines, root)) == want
        read = lambda t, *c: sorted(tuple(r) for r in wh.read("bronze", t).select(*c).collect())
        assert read("crm_cust_info", "cst_id", "cst_lastname") == [(1, "New"), (1, "Old"), (2, "Two")]
        assert read("crm_prd_info", "prd_id", "prd_nm") == [(1, "one"), (2, "last")]
        assert read("erp_cust_az12", "cid") == [("CU1",), ("CU9",)] and read("erp_loc_a101", "cid") == [("CU-1",), ("CU2",)]
        assert [r.line for r in wh.read("bronze", "rejected_lines").collect()] == ["too,few"] and wh.read("bronze", "drop_files").count() == 5
    assert wh.read("quality", "check_primary_keys__bronze.crm_cust_info").count() == 1
    later = spark.createDataFrame([("d2/source_crm/sales_details.csv", 1, "h"), ("d2/source_crm/sales_details.csv", 2, "SO3,P1,1,20240301,,,9,1,9")], lines.schema)
    assert _fact(jobs.refresh_warehouse_from_drop(spark, lines.union(later), root)) == [*want, ("SO3", 1, 1, 9)]


@pytest.mark.parametrize("step", ["bronze.drop", "bronze.drop_files", "silver.crm_prd_info", "gold.fact_sales", "gold.quality_report"])
def test_a_stopped_drop_leaves_everything_as_it_was(spark, scratch, step):
    root, lines = _small_warehouse(spark, scratch, "stopped")
    wh = Warehouse(spark, root)
    with pytest.raises(Stop):
        jobs.refresh_warehouse_from_drop(spark, lines, root, on_step=_stop_at(step))
    assert wh.read("bronze", "crm_sales_details").count() == 1 and wh.current_run("gold", "fact_sales") is None
    assert _fact(jobs.refresh_warehouse_from_drop(spark, lines, root)) == [("SO1", 1, 1, 10), ("SO2", 2, 2, 8), ("SO2", 2, 2, 8)]


def test_reports_are_stored_together(spark, scratch):
    from ledgerlake import entrypoints as ep

    root = _root(scratch, "stored-reports")
    got = {r.table_name: r for r in ep.refresh_reports(spark, sf_dir("sf0.001"), root).collect()}
    fact = ep.fact_sales(spark, sf_dir("sf0.001"))
    total = fact.agg(F.sum("sales_amount"), F.sum(F.when(F.col("customer_key").isNotNull(), F.col("sales_amount")))).first()
    assert (got["report_sales_monthly"].revenue, got["report_customers"].revenue) == tuple(total)
    assert Warehouse(spark, root).read("gold", "report_customers").count() == got["report_customers"].rows
