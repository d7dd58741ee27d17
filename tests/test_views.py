"""Catalog views over the newest publication: other sessions read them, and all of them switch together."""

from __future__ import annotations

import uuid

import pytest

from conftest import normalized, sf_dir
from ledgerlake.plans import jobs
from ledgerlake.sinks.warehouse import Warehouse
from ledgerlake.sources.tables import read_sources


def test_views_switch_together(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/views-{uuid.uuid4().hex}")
    numbers = lambda n: spark.range(n)
    for run, n in (("1", 2), ("2", 3)):
        for table in ("a", "b"):
            wh.write(numbers(n), "shown", table, run)
        if run == "1":
            wh.publish("shown", run, ["a", "b"])
            wh.create_views("shown_views", "shown", ["a", "b"])
    other = spark.newSession()
    seen = lambda: [other.table(f"shown_views.{t}").count() for t in ("a", "b")]
    assert seen() == [2, 2]  # the second run is written, not published
    wh.publish("shown", "2", ["a"])
    assert seen() == [2, 2]  # no publication of both yet
    wh.publish("shown", "2", ["a", "b"])
    assert seen() == [3, 3]
    assert other.table("shown_views.a").columns == ["id"]


def test_failed_refresh_leaves_the_star_views(spark, scratch):
    root, raw = f"{scratch}/star-{uuid.uuid4().hex}", read_sources(spark, sf_dir("odd"))
    before = normalized(jobs.publish_gold_views(spark, raw, root, "star_views").collect())

    def stop(step):
        if step == "gold.fact_sales":
            raise RuntimeError(step)

    with pytest.raises(RuntimeError):
        jobs.publish_gold_views(spark, {**raw, "crm_sales_details": raw["crm_sales_details"].limit(3)}, root, "star_views", on_step=stop)
    fact = spark.newSession().table("star_views.fact_sales")
    assert fact.count() == len(before) > 3
    for key, dimension in (("customer_key", "dim_customers"), ("product_key", "dim_products")):
        assert fact.where(f"{key} is not null").join(spark.newSession().table(f"star_views.{dimension}"), key).count() == fact.where(f"{key} is not null").count()
