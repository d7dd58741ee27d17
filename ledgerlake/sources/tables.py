"""Readers for the source tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.schemas import BRONZE, SOURCE_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table; raw source tables are cast to their declared schema, in declared order."""
    df = spark.read.parquet(table_path(source_dir, name))
    schema = BRONZE.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six raw source tables by name."""
    return {name: read_table(spark, source_dir, name) for name in SOURCE_TABLES}


def read_landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "landing_lines")).select(
        F.col("file_name").cast("string"), F.col("line_no").cast("int"), F.col("line").cast("string")
    )
