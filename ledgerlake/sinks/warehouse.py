"""Versioned warehouse storage with all-or-nothing publication.

Layout under a root folder (a shared file system path on a cluster)::

    <root>/<layer>/<table>/run=<run_id>/     Parquet files of one table version
    <root>/_publications/                    one row per published run (layer, run_id, tables)
    <root>/_audit/                           one row per table load (counts, seconds, status)
    <root>/_drops/<layer>/<table>/           drop files already appended to a table
    <root>/_staging/run=<run_id>/            scratch of one run, removed by that run when it is done

A run writes new folders only; nothing it writes is visible until it appends its
publication row.  That append is a single-file Spark job commit, so readers see
either the whole previous publication or the whole new one, and a run that stops
half-way leaves only unreferenced folders, which later runs ignore.  Run ids sort
in time order, so the current version of a table is the newest published run that
covers it.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition column of tables stored in hash buckets of their key; readers never see it.
BUCKET_COLUMN = "key_bucket"

PUBLICATION_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


#: Partition column of tables that grow by drop files: a digest of the file's name.
DROP_COLUMN = "_drop"
#: Its value for rows of the full load.
FULL_LOAD = "load"


def bucket_of(key, buckets: int):
    """Hash bucket of a key column, written ``<buckets>_<number>`` so that a table tells its own count."""
    return F.concat(F.lit(f"{buckets}_"), F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"))


#: Ends the name of a published table whose rows are added to its earlier versions.
ADDED = "+"


@dataclass
class TableWrite:
    table: str
    rows: int
    seconds: float


class Warehouse:
    """Reads and writes layer tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths ------------------------------------------------------------------

    def table_path(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{table}/run={run_id}"

    @property
    def publications_path(self) -> str:
        return f"{self.root}/_publications"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit"

    def drops_path(self, layer: str, table: str) -> str:
        return f"{self.root}/_drops/{layer}/{table}"

    # writing ----------------------------------------------------------------

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        run_id: str,
        partition_by: Sequence[str] = (),
        bucket_key: str | None = None,
        buckets: int = 64,
    ) -> TableWrite:
        """Write one table version, counting its rows during the write itself.

        With ``bucket_key`` the rows are stored in ``buckets`` hash buckets of that
        key (one folder each), so later merges can rewrite only the buckets they touch.
        """
        if bucket_key is not None:
            df = df.withColumn(BUCKET_COLUMN, bucket_of(F.col(bucket_key), buckets))
            partition_by = [*partition_by, BUCKET_COLUMN]
        obs = Observation(f"write_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        started = time.monotonic()
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(layer, table, run_id))
        return TableWrite(table, int(obs.get["rows"]), time.monotonic() - started)

    def replace_buckets(self, df: DataFrame, layer: str, table: str, run_id: str, bucket_key: str, buckets: int) -> int:
        """Replace, in place, the buckets of a stored table version that ``df``'s rows fall in.

        ``df`` must hold the complete new content of each bucket it touches and must
        not read the target folder (stage it first).  Dynamic partition overwrite
        replaces exactly those bucket folders; the others stay as they are.
        """
        obs = Observation(f"buckets_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        (
            df.withColumn(BUCKET_COLUMN, bucket_of(F.col(bucket_key), buckets))
            .observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET_COLUMN)
            .parquet(self.table_path(layer, table, run_id))
        )
        return int(obs.get["rows"])

    def replace_drops(self, df: DataFrame, layer: str, table: str, run_id: str, keep_name: bool = True) -> int:
        """Add the rows of drop files to a stored table, or replace them if they are there already.

        ``df`` has the name of each row's file in ``file_name``, which is stored with
        ``keep_name``.  Every file has its own partition.
        """
        obs = Observation(f"drops_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        (
            df.withColumn(DROP_COLUMN, F.sha2("file_name", 256))
            .drop(*([] if keep_name else ["file_name"]))
            .observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DROP_COLUMN)
            .parquet(self.table_path(layer, table, run_id))
        )
        return int(obs.get["rows"])

    def bucket_count(self, layer: str, table: str, run_id: str) -> int | None:
        """In how many hash buckets a table version was written; None for an empty one."""
        row = self.spark.read.parquet(self.table_path(layer, table, run_id)).select(BUCKET_COLUMN).first()
        return int(row[0].split("_")[0]) if row else None

    def publish(self, layer: str, run_id: str, tables: Iterable[str]) -> None:
        """Make ``tables`` of ``run_id`` the current version of ``layer``, all at once."""
        self.publish_together([(layer, run_id, tables)])

    def publish_together(self, versions: Iterable[tuple[str, str, Iterable[str]]]) -> None:
        """Publish versions of several layers, each (layer, run id, tables), in one written file."""
        rows = [(layer, run_id, list(tables), dt.datetime.now()) for layer, run_id, tables in versions]
        self.spark.createDataFrame(rows, PUBLICATION_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.publications_path
        )

    def audit(self, rows: Iterable[dict]) -> None:
        """Append audit rows (missing fields become NULL)."""
        now = dt.datetime.now()
        records = [tuple({**r, "logged_at": now}.get(f.name) for f in AUDIT_SCHEMA.fields) for r in rows]
        if records:
            self.spark.createDataFrame(records, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(
                self.audit_path
            )

    def remove(self, path: str) -> None:
        """Delete a folder under the root; only for folders the calling run created itself."""
        if not path.startswith(f"{self.root}/_staging/"):
            raise ValueError(f"refusing to remove {path}: not a staging folder of this warehouse")
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)

    # reading ----------------------------------------------------------------

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def publications(self) -> DataFrame:
        if not self._exists(self.publications_path):
            return self.spark.createDataFrame([], PUBLICATION_SCHEMA)
        return self.spark.read.schema(PUBLICATION_SCHEMA).parquet(self.publications_path)

    def current_runs(self, layer: str, table: str) -> list[str]:
        """Run ids that make up a table: the newest version of ``layer`` that covers it and what was added since."""
        covers, adds = F.array_contains("tables", table), F.array_contains("tables", f"{table}{ADDED}")
        of_table = self.publications().filter((F.col("layer") == layer) & (covers | adds))
        whole = of_table.filter(covers).agg(F.max("run_id")).first()[0]
        # One row per publication since the newest whole version.
        return sorted(r.run_id for r in of_table.filter(F.col("run_id") >= (whole or "")).select("run_id").distinct().collect())

    def current_run(self, layer: str, table: str) -> str | None:
        """Run id of the newest publication of ``layer`` that covers ``table`` or adds to it."""
        return max(self.current_runs(layer, table), default=None)

    def read(self, layer: str, table: str) -> DataFrame:
        """The current published version of a table."""
        runs = self.current_runs(layer, table)
        if not runs:
            raise LookupError(f"{layer}.{table} has never been published under {self.root}")
        return reduce(DataFrame.unionByName, [self.read_version(layer, table, run) for run in runs])

    def read_version(self, layer: str, table: str, run_id: str) -> DataFrame:
        """One stored version of a table, without its storage-only partition columns."""
        return self.spark.read.parquet(self.table_path(layer, table, run_id)).drop(BUCKET_COLUMN, DROP_COLUMN)

    def create_views(self, namespace: str, layer: str, tables: Sequence[str]) -> None:
        """Catalog views named after ``tables`` that show their newest common publication.

        Each view looks up that publication whenever it is read and then reads only its folder.  So one
        written publication switches all views together, and a run that fails leaves them as they were.
        Tables with storage-only columns show these too.
        """
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        common = " AND ".join(f"array_contains(tables, '{t}')" for t in tables)
        newest = f"SELECT max(run_id) FROM parquet.`{self.publications_path}` WHERE layer = '{layer}' AND {common}"
        for table in tables:
            columns = ", ".join(f"`{c}`" for c in self.read(layer, table).columns)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.{table} AS SELECT {columns} FROM parquet.`{self.root}/{layer}/{table}` WHERE run = ({newest})"
            )

    def audit_log(self) -> DataFrame:
        if not self._exists(self.audit_path):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)


def published_star(spark: SparkSession, root: str):
    """The star schema of the current gold publication under ``root``."""
    from ledgerlake.plans.gold import Star

    wh = Warehouse(spark, root)
    return Star.from_tables(
        wh.read("gold", "dim_customers"), wh.read("gold", "dim_products"), wh.read("gold", "fact_sales")
    )
