"""Session helpers: where checkpoints and warehouse files go, and the defaults a run uses."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import SparkSession

# Default run date of the loads: birth dates after it are nulled, ages count up to its year,
# and it stamps clean rows as their load time.
DEFAULT_AS_OF = dt.date(2026, 1, 1)


def load_time(as_of: dt.date | dt.datetime) -> dt.datetime:
    """The load timestamp of a run dated ``as_of`` (midnight for a bare date)."""
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime(as_of.year, as_of.month, as_of.day)


def load_time_literal(as_of: dt.date | dt.datetime):
    """The load timestamp as a TIMESTAMP_NTZ literal, independent of any session time zone."""
    from pyspark.sql import functions as F

    return F.lit(load_time(as_of).isoformat(sep=" ")).cast("timestamp_ntz")


def as_date(as_of: dt.date | dt.datetime) -> dt.date:
    return as_of.date() if isinstance(as_of, dt.datetime) else as_of


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taking it from ``spark.checkpoint.dir``.

    On a cluster this must be a shared folder, so an unset value is an error.  Only
    a local-mode session without the setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints")


def executors_see(spark: SparkSession, folder: str) -> bool:
    """Whether tasks find what this machine writes to a local path, as they do on a shared mount."""
    os.makedirs(folder, exist_ok=True)
    probe = tempfile.mkdtemp(prefix=".probe-", dir=folder)
    try:
        tasks = spark.sparkContext.defaultParallelism
        return all(spark.sparkContext.parallelize(range(tasks), tasks).map(lambda _: os.path.isdir(probe)).collect())
    finally:
        os.rmdir(probe)


def default_warehouse_root(spark: SparkSession) -> str:
    """Folder for the warehouse's layer tables: ``ledgerlake`` under the SQL warehouse folder.

    On a cluster that must be a shared folder.  Spark's default, a folder where the session was
    started, may be one or not, so there the executors are asked; it is an error if they don't see it.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    own_folder = os.path.join(os.getcwd(), "spark-warehouse")
    is_default = base.removeprefix("file:").replace("//", "/") == own_folder
    if is_default and not spark.sparkContext.master.startswith("local") and not executors_see(spark, own_folder):
        raise RuntimeError("spark.sql.warehouse.dir must name a shared folder for the warehouse")
    return f"{base}/ledgerlake"


def run_concurrently(tasks: list[tuple[str, Callable[[], object]]]) -> list:
    """Run independent Spark actions side by side and return their results in task order.

    Each action is its own Spark job; submitting them from several threads lets the
    scheduler run their stages together instead of one after another.  The first
    failure is re-raised once the others have finished, with the failing task's
    name in its ``failed_table`` attribute.
    """
    results: dict[str, object] = {}
    failure: Exception | None = None
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {pool.submit(fn): name for name, fn in tasks}
        for future in as_completed(futures):
            name = futures[future]
            try:
                results[name] = future.result()
            except Exception as exc:
                if failure is None:
                    exc.failed_table = name
                    failure = exc
    if failure is not None:
        raise failure
    return [results[name] for name, _ in tasks]
