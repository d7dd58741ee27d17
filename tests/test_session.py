"""Where the jobs of a session write by default."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from ledgerlake import session


def _on_cluster(spark, warehouse, executors=None):
    """The test's session as a cluster's would look, with ``warehouse`` as its SQL warehouse folder."""
    context = SimpleNamespace(master="spark://host:7077", defaultParallelism=4, parallelize=executors or spark.sparkContext.parallelize)
    return SimpleNamespace(conf={"spark.sql.warehouse.dir": f"file:{warehouse}"}, sparkContext=context)


def test_spark_default_folder_serves_a_cluster_that_shares_it(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    folder = os.path.join(os.getcwd(), "spark-warehouse")
    assert session.default_warehouse_root(_on_cluster(spark, folder)) == f"file:{folder}/ledgerlake"
    assert os.listdir(folder) == []


def test_a_folder_that_executors_do_not_see_is_an_error(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    elsewhere = lambda rows, n: SimpleNamespace(map=lambda seen: SimpleNamespace(collect=lambda: [True, False]))
    with pytest.raises(RuntimeError, match="shared folder"):
        session.default_warehouse_root(_on_cluster(spark, os.path.join(os.getcwd(), "spark-warehouse"), elsewhere))
