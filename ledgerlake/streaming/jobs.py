"""Structured Streaming versions of the sales load and the landing-drop reader.

Each job reads its source files as a file stream (new files are picked up as they
land, up to ``max_files_per_trigger`` per micro-batch; drop files one at a time), applies the same column rules as the
batch jobs, and keeps its progress in a checkpoint folder, so a stopped job
restarted with the same checkpoint resumes without losing or repeating rows:

* clean sales and the sales fact go to a Parquet file sink, whose commit log
  makes each micro-batch land exactly once;
* daily revenue is a running aggregation whose state lives in the checkpoint;
  every micro-batch publishes the complete table as a new version;
* the landing reader routes every micro-batch to the six raw tables and the
  quarantine, each write keyed by the batch id, so a replayed batch overwrites
  its own output instead of adding to it.

``run_until_caught_up`` drives a query with ``availableNow`` and waits for it:
the scheduled form processes whatever has landed and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.plans import gold, reports, silver
from ledgerlake.sinks.warehouse import Warehouse
from ledgerlake.sources import extracts
from ledgerlake.sources.schemas import BRONZE, SOURCE_TABLES

LANDING_SCHEMA = "file_name STRING, line_no INT, line STRING"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Path for a file stream source: folders as they are, a single file as a glob matching only itself.

    The file source lists a folder (or glob) for new files; a plain file path is
    not a folder, so it is written as a glob whose last character is a class.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 100) -> DataFrame:
    source = stream_source_path(spark, path)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def clean_sales_stream(raw_sales: DataFrame) -> DataFrame:
    """Streaming clean sales: each raw line cleaned on its own, by the clean-load rules."""
    return raw_sales.select(*silver.clean_sales_columns(raw_sales))


def stream_silver_sales(spark: SparkSession, sales_path: str, out: str, checkpoint: str) -> DataFrame:
    """Clean every raw sales line that has landed into the Parquet table at ``out``; returns that table."""
    stream = clean_sales_stream(read_stream(spark, sales_path, BRONZE["crm_sales_details"]))
    run_until_caught_up(stream.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def stream_fact_sales(
    spark: SparkSession, sales_path: str, star: gold.Star, out: str, checkpoint: str
) -> DataFrame:
    """Attach the (fixed, batch-built) dimension keys to sales lines as they land; returns the fact table."""
    sales = clean_sales_stream(read_stream(spark, sales_path, BRONZE["crm_sales_details"]))
    # Hot-key detection needs a pass over the input, which a stream does not have.
    fact = gold.fact_sales(sales, star.dim_products, star.dim_customers, hot_share=None)
    run_until_caught_up(fact.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def stream_daily_revenue(spark: SparkSession, sales_path: str, root: str, checkpoint: str) -> DataFrame:
    """Running revenue and line count per clean order date; late lines update their own day."""
    sales = clean_sales_stream(read_stream(spark, sales_path, BRONZE["crm_sales_details"]))
    daily = sales.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        reports.revenue("sls_sales"), F.count(F.lit(1)).cast("bigint").alias("lines")
    )
    wh = Warehouse(spark, root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        wh.write(batch, "stream", "daily_revenue", version)
        wh.publish("stream", version, ["daily_revenue"])

    run_until_caught_up(daily.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return wh.read("stream", "daily_revenue")


def stream_quarantine_lines(spark: SparkSession, lines_path: str, root: str, checkpoint: str) -> DataFrame:
    """Route landing lines to the six raw tables and the quarantine as drop files land; returns the quarantine."""
    lines = read_stream(spark, lines_path, LANDING_SCHEMA, max_files_per_trigger=1)
    base = root.rstrip("/")

    def route(batch: DataFrame, batch_id: int) -> None:
        classified = extracts.classify_lines(batch).persist()
        try:
            outputs = [(f"{base}/quarantine", extracts.rejected_lines(classified).drop("source_table"))]
            outputs += [
                (f"{base}/raw/{t}", extracts.accepted_rows(classified, t, keep_position=False)) for t in SOURCE_TABLES
            ]
            for path, df in outputs:
                (
                    df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(path)
                )
        finally:
            classified.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(route), checkpoint)
    return spark.read.parquet(f"{base}/quarantine").drop("batch_id")


def streamed_raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows the landing stream has appended to one raw table."""
    return spark.read.parquet(f"{root.rstrip('/')}/raw/{table}").drop("batch_id")
