"""Generic data-quality operators.  Each returns offending rows or a profile, so an
empty result is a pass.

Counting is done with grouped aggregation (partial counts before the shuffle),
never with a window over the key: a key that holds a third of the table costs one
row per map task, not one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.joins import skew_aware_left_join


def repeated_or_missing_keys(df: DataFrame, key: str) -> DataFrame:
    """(key_value as text, rows) for each key value on more than one row, plus one row for NULL keys."""
    counts = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter((F.col("rows") > 1) | F.col("__key").isNull()).select(
        F.col("__key").cast("string").alias("key_value"), F.col("rows").cast("bigint")
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """(key_value as text, rows) for each key value held by more than one row."""
    counts = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1).select(
        F.col("__key").cast("string").alias("key_value"), F.col("rows").cast("bigint")
    )


def present_per_key(df: DataFrame, key: str, name: str = "present") -> DataFrame:
    """How many rows hold each value of ``key``; missing keys form a group of their own that counts 0."""
    return df.groupBy(key).agg(F.count(key).alias(name))


def rows_with_missing(df: DataFrame, columns: Sequence[str], name: str = "missing") -> DataFrame:
    """Every row with a NULL in any of ``columns``, and the names of those columns in ``name``."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.withColumn(name, F.array_join(missing, ",")).filter(F.col(name) != "")


def with_key_count(df: DataFrame, key: Column, name: str, min_count: int = 1) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``key`` occurs at least ``min_count`` times, with that count in ``name``.

    The count is an aggregate (partial counts before the shuffle) joined back on the
    key with a skew-aware join, so the rows of a hot key are not sent to one task.
    """
    keyed = df.withColumn("__count_key", key).filter(F.col("__count_key").isNotNull())
    counts = (
        keyed.groupBy(F.col("__count_key").alias("__counted_key"))
        .agg(F.count(F.lit(1)).alias(name))
        .filter(F.col(name) >= min_count)
    )
    joined = skew_aware_left_join(keyed, counts, F.col("__count_key"), "__counted_key")
    return joined.filter(F.col(name).isNotNull()).drop("__count_key")


def duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Each distinct full row occurring at least twice, with its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("bigint").alias(copies)).filter(F.col(copies) >= 2)


def leading_space_values(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value, rows) for values beginning with a space.

    Trailing spaces alone pass, and so do values made only of spaces, as the source systems ignore
    trailing spaces when comparing text.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    exploded = df.select(F.inline(pairs)).filter(F.col("value").startswith(" ") & (F.trim("value") != ""))
    return exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(table).alias("table_name"), "column_name", "value", "rows"
    )


def null_and_blank_counts(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, nulls, blanks, rows) for every column, from one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs.append(F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"__n{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.sum(F.when(F.trim(c) == F.lit(""), 1).otherwise(0)).alias(f"__b{i}"))
        else:
            aggs.append(F.lit(0).alias(f"__b{i}"))
    totals = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.coalesce(F.col(f"__n{i}"), F.lit(0)).cast("bigint").alias("nulls"),
                F.coalesce(F.col(f"__b{i}"), F.lit(0)).cast("bigint").alias("blanks"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
    )
    return totals.select(F.lit(table).alias("table_name"), F.inline(per_column), F.col("__rows").cast("bigint").alias("rows"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(value as text, rows) for each distinct value of ``column``, NULL included."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def count_rows() -> Column:
    """Row count aggregate, as BIGINT."""
    return F.count(F.lit(1)).cast("bigint")
