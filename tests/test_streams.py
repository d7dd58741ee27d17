"""Streaming jobs: same results as the batch jobs, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import uuid

from conftest import assert_same_rows, duck_for, normalized, sf_dir
from ledgerlake.plans import gold
from ledgerlake.plans import gold_sql
from ledgerlake.plans import silver
from ledgerlake.sources import extracts_sql
from ledgerlake.sources.tables import read_sources, read_table
from ledgerlake.streaming import jobs as streams
from ledgerlake.streaming import jobs_sql


def _root(scratch, name):
    return os.path.join(scratch, "streams", f"{name}-{uuid.uuid4().hex[:8]}")


def _split_sales(spark, source, folder, parts):
    """Write the raw sales table as ``parts`` files in ``folder``; returns the file-group folders."""
    raw = read_table(spark, source, "crm_sales_details")
    pieces = raw.randomSplit([1.0] * parts, seed=7)
    groups = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"group{i}")
        piece.coalesce(1).write.parquet(path)
        groups.append(path)
    return groups


def _land(group, landing):
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(group):
        if name.endswith(".parquet"):
            os.link(os.path.join(group, name), os.path.join(landing, f"{os.path.basename(group)}-{name}"))


def test_clean_sales_stream_resumes_without_loss_or_repeats(spark, scratch):
    source = sf_dir("odd")
    root = _root(scratch, "silver")
    groups = _split_sales(spark, source, os.path.join(root, "staged"), 3)
    landing = os.path.join(root, "landing")
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    _land(groups[0], landing)
    first = streams.stream_silver_sales(spark, landing, out, checkpoint).count()
    _land(groups[1], landing)
    _land(groups[2], landing)
    streams.stream_silver_sales(spark, landing, out, checkpoint)
    result = streams.stream_silver_sales(spark, landing, out, checkpoint)
    assert 0 < first < result.count()
    assert_same_rows(result, duck_for(source).execute(jobs_sql.STREAM_SILVER_SALES_SQL).fetchall())


def test_daily_revenue_stream_counts_late_lines(spark, scratch):
    source = sf_dir("odd")
    root = _root(scratch, "daily")
    groups = _split_sales(spark, source, os.path.join(root, "staged"), 2)
    landing = os.path.join(root, "landing")
    checkpoint = os.path.join(root, "checkpoint")
    _land(groups[0], landing)
    streams.stream_daily_revenue(spark, landing, root, checkpoint)
    _land(groups[1], landing)
    result = streams.stream_daily_revenue(spark, landing, root, checkpoint)
    assert_same_rows(result, duck_for(source).execute(jobs_sql.STREAM_DAILY_REVENUE_SQL).fetchall())


def test_fact_stream_equals_batch_fact(spark, scratch):
    source = sf_dir("sf0.001")
    root = _root(scratch, "fact")
    star = gold.build_star(silver.build_all(read_sources(spark, source)))
    result = streams.stream_fact_sales(
        spark, os.path.join(source, "crm_sales_details.parquet"), star, f"{root}/out", f"{root}/checkpoint"
    )
    assert_same_rows(result, duck_for(source).execute(gold_sql.FACT_SALES_SQL).fetchall())


def test_landing_stream_routes_lines(spark, scratch):
    source = sf_dir("odd")
    root = _root(scratch, "landing")
    path = os.path.join(source, "landing_lines.parquet")
    quarantine = streams.stream_quarantine_lines(spark, path, root, f"{root}/checkpoint")
    again = streams.stream_quarantine_lines(spark, path, root, f"{root}/checkpoint")
    want = duck_for(source).execute(extracts_sql.QUARANTINE_MALFORMED_LINES_SQL).fetchall()
    assert normalized(quarantine.collect()) == normalized(again.collect())
    assert_same_rows(again, want)
    sales = streams.streamed_raw_table(spark, root, "crm_sales_details")
    parsed = duck_for(source).execute(extracts_sql.PARSE_SALES_EXTRACT_SQL).fetchall()
    assert sales.count() == len(parsed)
