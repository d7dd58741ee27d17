"""Warehouse jobs that write: loads, refreshes, drop merges and the catalog layout.

Every job writes new table versions through ``Warehouse`` and makes them visible
with one publication at the end, so a failure or a stop part-way leaves the
previous tables in place.  Each table load appends an audit row with its row
counts (taken during the write, without a second pass) and its duration.
"""

from __future__ import annotations

import time
import traceback
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import keys
from ledgerlake.operators.ranking import latest_per_key
from ledgerlake.plans import alternate, checks, gold, reports, silver
from ledgerlake.session import DEFAULT_AS_OF, load_time_literal, run_concurrently
from ledgerlake.sinks.warehouse import ADDED, BUCKET_COLUMN, DROP_COLUMN, FULL_LOAD, Warehouse, bucket_of, new_run_id
from ledgerlake.sources import extracts, files
from ledgerlake.sources.schemas import SOURCE_TABLES

StepHook = Callable[[str], None]
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
#: Reports kept as tables of the gold layer.
STORED_REPORTS = {"report_customers": reports.report_customers, "report_sales_monthly": reports.monthly_sales}
CUSTOMER_KEY = "cst_id"
#: Raw tables whose rows a drop replaces, and the key that tells which; the others only grow.
REPLACED_BY_KEY = {
    "crm_prd_info": lambda: F.col("prd_id"),
    "erp_cust_az12": lambda: keys.match_key(keys.strip_nas_prefix(F.col("cid"))),
    "erp_loc_a101": lambda: keys.match_key(keys.remove_hyphens(F.col("cid"))),
    "erp_px_cat_g1v2": lambda: keys.match_key(F.col("id")),
}


def _noop(_: str) -> None:
    return None


def _audit_failure(wh: Warehouse, run_id: str, layer: str, table: str, started: float) -> None:
    wh.audit(
        [
            {
                "run_id": run_id,
                "layer": layer,
                "table_name": table,
                "seconds": time.monotonic() - started,
                "status": "failed",
                "error": traceback.format_exc(),
            }
        ]
    )


def _load_raw_tables(spark: SparkSession, classified: DataFrame, root: str, on_step: StepHook) -> tuple[list[tuple], list[tuple]]:
    """Replace the six raw tables and their quarantine, all at once, by classified extract lines.

    Returns (table, rows loaded, rows rejected, seconds) per table and (file, table, rows loaded,
    rows rejected) per file with data lines.
    """
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    # Eight passes read the classified lines; keep them so the lines are scanned once.
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    table = "_quarantine"
    started = time.monotonic()
    try:
        wh.write(extracts.rejected_lines(classified), "bronze", "_quarantine", run_id)
        accepted = F.col("reason").isNull()
        files = [tuple(r) for r in classified.groupBy("file_name", "source_table").agg(F.count_if(accepted), F.count_if(~accepted)).collect()]
        on_step("bronze._quarantine")

        def load(table: str):
            begun = time.monotonic()
            w = wh.write(extracts.accepted_rows(classified, table, keep_position=False), "bronze", table, run_id)
            on_step(f"bronze.{table}")
            return (table, w.rows, sum(f[3] for f in files if f[1] == table), time.monotonic() - begun)

        results = run_concurrently([(t, lambda t=t: load(t)) for t in SOURCE_TABLES])
    except Exception as exc:
        _audit_failure(wh, run_id, "bronze", getattr(exc, "failed_table", table), started)
        raise
    finally:
        classified.unpersist()
    wh.publish("bronze", run_id, list(SOURCE_TABLES) + ["_quarantine"])
    wh.audit(
        {
            "run_id": run_id,
            "layer": "bronze",
            "table_name": t,
            "rows_in": loaded + rej,
            "rows_out": loaded,
            "rows_rejected": rej,
            "seconds": secs,
            "status": "ok",
        }
        for t, loaded, rej, secs in results
    )
    return results, files


def load_bronze(spark: SparkSession, lines: DataFrame, root: str, on_step: StepHook = _noop) -> DataFrame:
    """Replace the six raw tables with the accepted rows of a drop's extract lines.

    Rejected lines go to the quarantine table of the same run.  Output: one row
    per raw table with rows loaded, rows rejected and seconds.
    """
    results, _ = _load_raw_tables(spark, extracts.classify_lines(lines), root, on_step)
    return spark.createDataFrame(results, "table_name STRING, rows_loaded BIGINT, rows_rejected BIGINT, seconds DOUBLE")


def load_bronze_from_files(spark: SparkSession, drop_dir: str, root: str, on_step: StepHook = _noop) -> DataFrame:
    """Replace the six raw tables from the CSV extract files of a drop folder.

    Every line after a file's header is loaded or quarantined with its file and reason, empty lines
    too.  Output: one row per file with its table, rows loaded and rows rejected.  If any file fails, all
    tables keep their previous content.
    """
    lines = files.read_drop_files(spark, drop_dir)
    data = lines.where(~F.col("is_header")).select("file_name", F.lit(None).cast("int").alias("line_no"), "line")
    headers = lines.where("is_header").select("file_name", extracts.extract_kind(F.col("file_name")).alias("table_name"))
    # One row per file of the folder.
    found = {tuple(r): (0, 0) for r in headers.where("table_name is not null").distinct().collect()}
    _, counts = _load_raw_tables(spark, extracts.classify_data_lines(data), root, on_step)
    found |= {(name, table): (loaded, rejected) for name, table, loaded, rejected in counts}
    return spark.createDataFrame([(*k, *v) for k, v in found.items()], "file_name STRING, table_name STRING, rows_loaded BIGINT, rows_rejected BIGINT")


def load_silver(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    root: str,
    as_of=DEFAULT_AS_OF,
    on_step: StepHook = _noop,
    buckets: int = 64,
    publish: bool = True,
) -> tuple[str, DataFrame]:
    """Replace the six clean tables, stamped with ``as_of`` as load time.

    The clean customer table is stored in ``buckets`` hash buckets of the customer
    id, so drop merges rewrite only the buckets they touch.  The new tables hold what the raw
    tables hold: drops merged into the old ones must be merged again, or be in the raw tables.
    With ``publish=False`` the caller publishes the run.  Returns the run id and
    (table_name, rows_in, rows_out, seconds) per table.
    """
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    started = time.monotonic()

    def load(table: str):
        begun = time.monotonic()
        obs_in = Observation(f"silver_in_{table}_{run_id[-8:]}")
        observed = raw[table].observe(obs_in, F.count(F.lit(1)).alias("rows"))
        bucket_key = CUSTOMER_KEY if table == "crm_cust_info" else None
        built, parts = silver.BUILDERS[table](observed, as_of), ()
        if table == "crm_sales_details":  # drop files are added as partitions of their own
            built, parts = built.withColumn(DROP_COLUMN, F.lit(FULL_LOAD)), (DROP_COLUMN,)
        w = wh.write(built, "silver", table, run_id, parts, bucket_key=bucket_key, buckets=buckets)
        on_step(f"silver.{table}")
        return (table, int(obs_in.get["rows"]), w.rows, time.monotonic() - begun)

    try:
        results = run_concurrently([(t, lambda t=t: load(t)) for t in SOURCE_TABLES])
    except Exception as exc:
        _audit_failure(wh, run_id, "silver", getattr(exc, "failed_table", ""), started)
        raise
    if publish:
        wh.publish("silver", run_id, SOURCE_TABLES)
    wh.audit(
        {
            "run_id": run_id,
            "layer": "silver",
            "table_name": t,
            "rows_in": rows_in,
            "rows_out": rows_out,
            "seconds": secs,
            "status": "ok",
        }
        for t, rows_in, rows_out, secs in results
    )
    return run_id, spark.createDataFrame(results, "table_name STRING, rows_in BIGINT, rows_out BIGINT, seconds DOUBLE")


def refresh_warehouse(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    root: str,
    as_of=DEFAULT_AS_OF,
    on_step: StepHook = _noop,
    along: Sequence[tuple[str, str, Sequence[str]]] = (),
) -> DataFrame:
    """Refresh the clean tables, the star schema, its stored reports and the quality report together.

    The dimensions are written first and the fact is keyed from the written
    dimensions, so stored keys always agree.  Offending rows of each failed check
    are published with the report, in layer ``quality`` as ``<check>__<table>``.  Clean tables and star are published together, and
    only if every step succeeds; ``along`` names versions (layer, run id, tables) to publish with them.
    """
    wh = Warehouse(spark, root)
    silver_run, _ = load_silver(spark, raw, root, as_of, on_step, publish=False)
    clean = {t: wh.read_version("silver", t, silver_run) for t in SOURCE_TABLES}
    run_id = new_run_id()
    staging = f"{wh.root}/_staging/run={run_id}"
    counts: dict[str, int] = {}
    table = "dim_customers"
    started = time.monotonic()
    try:
        builders = {
            "dim_customers": lambda: gold.dim_customers(
                clean["crm_cust_info"], clean["erp_cust_az12"], clean["erp_loc_a101"], f"{staging}/dim_customers"
            ),
            "dim_products": lambda: gold.dim_products(
                clean["crm_prd_info"], clean["erp_px_cat_g1v2"], f"{staging}/dim_products"
            ),
        }

        def publish_dimension(name: str) -> int:
            rows = wh.write(builders[name](), "gold", name, run_id).rows
            on_step(f"gold.{name}")
            return rows

        dims = ("dim_customers", "dim_products")
        for name, rows in zip(dims, run_concurrently([(d, lambda d=d: publish_dimension(d)) for d in dims])):
            counts[name] = rows
        stored = gold.Star(
            dim_customers=spark.read.parquet(wh.table_path("gold", "dim_customers", run_id)),
            dim_products=spark.read.parquet(wh.table_path("gold", "dim_products", run_id)),
            sales=clean["crm_sales_details"],
        )
        table = "fact_sales"
        started = time.monotonic()
        counts[table] = wh.write(stored.fact, "gold", table, run_id).rows
        on_step("gold.fact_sales")
        # Reports and checks read the fact as it was written.
        stored = gold.Star.from_tables(
            stored.dim_customers, stored.dim_products, spark.read.parquet(wh.table_path("gold", table, run_id))
        )
        run_concurrently([(n, lambda n=n, r=r: wh.write(r(stored), "gold", n, run_id)) for n, r in STORED_REPORTS.items()])
        on_step("gold.reports")
        table = "quality_report"
        started = time.monotonic()
        wh.write(checks.quality_report(raw, clean, stored, as_of), "gold", table, run_id)
        report = spark.read.parquet(wh.table_path("gold", table, run_id))
        failed = {(r.check_name, r.table_name) for r in report.filter(~F.col("passed")).collect()}
        keep = [
            (f"{check}__{checked_table}", offending)
            for check, checked_table, offending in checks.violations(raw, clean, stored, as_of)
            if (check, checked_table) in failed
        ]
        run_concurrently([(n, lambda n=n, df=df: wh.write(df, "quality", n, run_id)) for n, df in keep])
        on_step("gold.quality_report")
    except Exception as exc:
        _audit_failure(wh, run_id, "gold", getattr(exc, "failed_table", table), started)
        raise
    finally:
        # The numbering staging folders were made by this run; the stored dimensions replace them.
        wh.remove(staging)
    wh.publish_together([
        *along, ("silver", silver_run, SOURCE_TABLES), ("gold", run_id, [*GOLD_TABLES, *STORED_REPORTS, "quality_report"]),
        ("quality", run_id, [name for name, _ in keep]),
    ])
    wh.audit(
        {"run_id": run_id, "layer": "gold", "table_name": t, "rows_out": n, "status": "ok"} for t, n in counts.items()
    )
    return spark.createDataFrame([(t, counts[t]) for t in GOLD_TABLES], "table_name STRING, rows BIGINT")


def store_raw(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> None:
    """Store raw tables as the warehouse's own, for drops to be added to."""
    wh, run_id = Warehouse(spark, root), new_run_id()
    run_concurrently([(t, lambda t=t: wh.write(raw[t], "bronze", t, run_id)) for t in SOURCE_TABLES])
    wh.publish("bronze", run_id, SOURCE_TABLES)


def refresh_warehouse_from_drop(spark: SparkSession, lines: DataFrame, root: str, as_of=DEFAULT_AS_OF, on_step: StepHook = _noop) -> DataFrame:
    """Take the files of a drop into the raw tables, each file once, and refresh the warehouse from them.

    Customer revisions and sales lines are added.  In the other tables a drop row replaces all earlier
    rows with its key, and of several drop rows with one key only the last counts (greatest file name,
    then line); rows without a key are added.  Raw tables, the record of the files taken in (``drop_files``), rejected
    lines (``rejected_lines``), clean tables and star are published together at the end, so after a stop
    at any step the same call does the whole work again, and a second call changes nothing.
    Returns the published fact.
    """
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    if wh.current_run("bronze", "crm_sales_details") is None:
        raise LookupError("the raw tables have not been loaded")
    known = wh.read("bronze", "drop_files") if wh.current_run("bronze", "drop_files") else None
    if known is not None:
        lines = lines.join(known, "file_name", "left_anti")
    if known is not None and lines.isEmpty():
        return wh.read("gold", "fact_sales")
    classified = extracts.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    raw = {t: wh.read("bronze", t) for t in SOURCE_TABLES}

    def take_in(table: str) -> DataFrame:
        rows = extracts.accepted_rows(classified, table)
        if table not in REPLACED_BY_KEY:
            wh.write(rows.select(raw[table].columns), "bronze", table, run_id)
            return raw[table].unionByName(wh.read_version("bronze", table, run_id))
        key = REPLACED_BY_KEY[table]()
        last = latest_per_key(rows.where(key.isNotNull()), [key], [F.desc("file_name"), F.desc("line_no")]).union(rows.where(key.isNull()))
        kept = raw[table].join(rows.where(key.isNotNull()).select(key.alias("__taken")).distinct(), key == F.col("__taken"), "left_anti")
        wh.write(kept.unionByName(last.select(raw[table].columns)), "bronze", table, run_id)
        return wh.read_version("bronze", table, run_id)

    try:
        raw = dict(zip(SOURCE_TABLES, run_concurrently([(t, lambda t=t: take_in(t)) for t in SOURCE_TABLES])))
        on_step("bronze.drop")
        wh.write(extracts.rejected_lines(classified), "bronze", "rejected_lines", run_id)
        wh.write(lines.select("file_name").distinct(), "bronze", "drop_files", run_id)
        on_step("bronze.drop_files")
        # Tables that only grow keep their earlier versions and add this one.
        grown = [f"{t}{ADDED}" for t in (*SOURCE_TABLES, "rejected_lines", "drop_files") if t not in REPLACED_BY_KEY]
        refresh_warehouse(spark, raw, root, as_of, on_step, along=[("bronze", run_id, [*REPLACED_BY_KEY, *grown])])
    finally:
        classified.unpersist()
    return wh.read("gold", "fact_sales")


def refresh_reports(spark: SparkSession, star: gold.Star, root: str) -> DataFrame:
    """Store the reports of the gold layer from one star and publish them together.

    Output: one row per stored report with its rows, revenue and units, read from the stored table.
    """
    wh, run_id = Warehouse(spark, root), new_run_id()
    run_concurrently([(n, lambda n=n, r=r: wh.write(r(star), "gold", n, run_id)) for n, r in STORED_REPORTS.items()])
    wh.publish("gold", run_id, STORED_REPORTS)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    stored = [
        wh.read_version("gold", n, run_id).agg(F.count("*").alias("rows"), total("revenue"), total("units")).select(F.lit(n).alias("table_name"), "rows", "revenue", "units")
        for n in STORED_REPORTS
    ]
    return reduce(DataFrame.union, stored)


def define_layer_tables(
    spark: SparkSession, raw: dict[str, DataFrame], layers: dict[str, str] | None = None
) -> DataFrame:
    """Create the raw and clean namespaces with empty typed tables, replacing any that exist.

    Raw tables take the source tables' columns; clean tables take the columns the
    clean-layer builders produce from them.  Every column is nullable.  ``layers``
    maps each layer to its catalog namespace (default: the layer's own name).
    Output: one row per declared column (layer, table_name, ordinal, column_name, data_type).
    """
    layers = layers or {"bronze": "bronze", "silver": "silver"}
    declared = {
        "bronze": {t: raw[t].schema for t in SOURCE_TABLES},
        "silver": {t: silver.BUILDERS[t](raw[t]).schema for t in SOURCE_TABLES},
    }
    rows = []
    for layer, namespace in layers.items():
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        for table in SOURCE_TABLES:
            name = f"{namespace}.{table}"
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in declared[layer][table].fields])
            spark.catalog.createTable(name, schema=schema, source="parquet")
            for i, field in enumerate(spark.table(name).schema.fields, start=1):
                rows.append((layer, table, i, field.name, field.dataType.simpleString().upper()))
    return spark.createDataFrame(
        rows, "layer STRING, table_name STRING, ordinal INT, column_name STRING, data_type STRING"
    )


def alt_build_warehouse(
    spark: SparkSession, raw: dict[str, DataFrame], silver_namespace: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Create the alternate load's six clean tables and publish its three gold views.

    Fails before writing anything if any of the six tables already exists.
    Gold objects are numbered once and stored as ``<name>_rows``; the views over them, named
    after their builders, stand in the same namespace and outlive the session.
    """
    names = list(alternate.ALT_SILVER_BUILDERS)
    existing = [n for n in names if spark.catalog.tableExists(f"{silver_namespace}.{n}")]
    if existing:
        raise RuntimeError(f"clean tables already exist: {', '.join(existing)}")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {silver_namespace}")

    def store(df: DataFrame, name: str, table: str, mode: str) -> tuple[str, int]:
        obs = Observation(f"alt_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).saveAsTable(f"{silver_namespace}.{table}")
        return name, int(obs.get["rows"])

    counts = run_concurrently(
        [(n, lambda n=n, t=t, build=build: store(build(raw[t]), n, n, "errorifexists")) for n, (t, build) in alternate.ALT_SILVER_BUILDERS.items()]
    )
    clean = {n: spark.table(f"{silver_namespace}.{n}") for n in names}
    objects = alternate.alt_gold(clean, as_of)
    counts += run_concurrently([(n, lambda n=n, df=df: store(df, n, f"{n}_rows", "overwrite")) for n, df in objects.items()])
    for name in objects:
        spark.sql(f"CREATE OR REPLACE VIEW {silver_namespace}.{name} AS SELECT * FROM {silver_namespace}.{name}_rows")
    return spark.createDataFrame(counts, "object_name STRING, rows BIGINT")


def alt_build_warehouse_corrected(
    spark: SparkSession, raw: dict[str, DataFrame], root: str, namespace: str = "alt_gold", as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Store the alternate load's tables as documented and publish its gold objects as views of ``namespace``.

    Clean tables and gold objects are replaced together.  Returns the sales fact, read through its view.
    """
    wh, run_id = Warehouse(spark, root), new_run_id()
    builders = alternate.CORRECTED_BUILDERS
    run_concurrently([(n, lambda n=n, t=t, build=build: wh.write(build(raw[t]), "alt_silver", n, run_id)) for n, (t, build) in builders.items()])
    objects = alternate.corrected_gold({n: wh.read_version("alt_silver", n, run_id) for n in builders}, as_of)
    run_concurrently([(n, lambda n=n, df=df: wh.write(df, "alt_gold", n, run_id)) for n, df in objects.items()])
    wh.publish_together([("alt_silver", run_id, builders), ("alt_gold", run_id, objects)])
    wh.create_views(namespace, "alt_gold", list(objects))
    return spark.table(f"{namespace}.fact_sales")


def publish_gold_views(
    spark: SparkSession, raw: dict[str, DataFrame], root: str, namespace: str = "gold", as_of=DEFAULT_AS_OF, on_step: StepHook = _noop
) -> DataFrame:
    """Refresh the warehouse and show its star as the views dim_customers, dim_products and fact_sales of ``namespace``.

    The views always show the newest complete publication, also after later refreshes of the same warehouse.
    Returns the sales lines with their customer and product, read through the views.
    """
    refresh_warehouse(spark, raw, root, as_of, on_step)
    Warehouse(spark, root).create_views(namespace, "gold", GOLD_TABLES)
    star = gold.Star.from_tables(*[spark.table(f"{namespace}.{t}") for t in GOLD_TABLES])
    return star.fact_with(["product_number", "category"], ["customer_number", "country"]).select(
        "order_number", "order_date", "customer_number", "country", "product_number", "category", "sales_amount", "quantity"
    )


# Drops merged into existing clean tables -------------------------------------------


def _quarantine_drop(wh: Warehouse, classified: DataFrame, table: str) -> None:
    """Keep a drop's rejected lines, once per file; read them as ``quarantine.<table>_from_drops``."""
    name = f"{table}_from_drops"
    if wh.replace_drops(extracts.rejected_lines(classified), "quarantine", name, "drops"):
        wh.publish("quarantine", "drops", [name])


def append_sales_from_drop(spark: SparkSession, lines: DataFrame, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append the parsed sales lines of each drop file to the current clean sales table, once per file.

    Each drop file lands in its own partition of the table's current version, so
    ``Warehouse.read`` shows its lines, and the rerun of a stopped run replaces that
    partition instead of adding lines twice.  Files recorded as appended are skipped.
    Rejected lines are quarantined.  Returns the whole clean sales table.
    """
    wh = Warehouse(spark, root)
    run_id = wh.current_run("silver", "crm_sales_details")
    if run_id is None:
        raise LookupError("the clean sales table has not been loaded")
    started = time.monotonic()
    lines = lines.filter(F.col("file_name").endswith("source_crm/sales_details.csv"))
    log_path = f"{wh.drops_path('silver', 'crm_sales_details')}/run={run_id}"
    if wh._exists(log_path):
        lines = lines.join(spark.read.parquet(log_path).select("file_name").distinct(), "file_name", "left_anti")
    classified = extracts.classify_lines(lines)
    _quarantine_drop(wh, classified, "crm_sales_details")
    parsed = extracts.accepted_rows(classified, "crm_sales_details")
    cleaned = parsed.select(
        *silver.clean_sales_columns(parsed), load_time_literal(as_of).alias("dwh_create_date"), "file_name"
    )
    rows = wh.replace_drops(cleaned, "silver", "crm_sales_details", run_id, keep_name=False)
    lines.select("file_name").distinct().withColumn("appended_at", F.current_timestamp()).write.mode("append").parquet(log_path)
    wh.audit([{"run_id": run_id, "layer": "silver", "table_name": "crm_sales_details", "rows_out": rows,
               "seconds": time.monotonic() - started, "status": "appended"}])
    return wh.read("silver", "crm_sales_details")


def upsert_customers_from_drop(
    spark: SparkSession, raw_customers: DataFrame, lines: DataFrame, root: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Merge the customer revisions of a drop into the clean customer table, in place, by customer id.

    Only ids present in the drop are recomputed: their revisions in the raw table and in
    all drops merged so far, which are stored, are ranked together with the clean-load
    rules.  So an older revision in a later drop never wins.  Only the hash buckets
    holding those ids are rewritten (dynamic partition overwrite of the current version);
    every other bucket's files stay untouched.  The new bucket contents are staged
    first, since a folder cannot be overwritten while it is being read.  Merging the
    same drop again gives the same table.
    """
    wh = Warehouse(spark, root)
    run_id = wh.current_run("silver", "crm_cust_info")
    if run_id is None:
        raise LookupError("the clean customer table has not been loaded")
    classified = extracts.classify_lines(lines.filter(F.col("file_name").endswith("source_crm/cust_info.csv")))
    _quarantine_drop(wh, classified, "crm_cust_info")
    accepted = extracts.accepted_rows(classified, "crm_cust_info").drop("line_no")
    if not wh.replace_drops(accepted, "revisions", "crm_cust_info", run_id, keep_name=False):
        return wh.read("silver", "crm_cust_info")
    touched = accepted.select(CUSTOMER_KEY).filter(F.col(CUSTOMER_KEY).isNotNull()).distinct()
    buckets = wh.bucket_count("silver", "crm_cust_info", run_id) or 64
    # At most ``buckets`` values, so this small list is safe to bring to the driver.
    touched_buckets = [
        r[0] for r in touched.select(bucket_of(F.col(CUSTOMER_KEY), buckets)).distinct().collect()
    ]
    stored = spark.read.parquet(wh.table_path("silver", "crm_cust_info", run_id))
    kept = (
        stored.filter(F.col(BUCKET_COLUMN).isin(touched_buckets))
        .drop(BUCKET_COLUMN)
        .join(touched, CUSTOMER_KEY, "left_anti")
    )
    merged = wh.read_version("revisions", "crm_cust_info", run_id)
    recomputed = silver.silver_customers(raw_customers.unionByName(merged).join(touched, CUSTOMER_KEY, "left_semi"), as_of)
    staging = f"{wh.root}/_staging/run={new_run_id()}"
    try:
        kept.unionByName(recomputed).write.parquet(f"{staging}/crm_cust_info")
        wh.replace_buckets(
            spark.read.parquet(f"{staging}/crm_cust_info"), "silver", "crm_cust_info", run_id, CUSTOMER_KEY, buckets
        )
    finally:
        wh.remove(staging)
    return wh.read("silver", "crm_cust_info")
