"""Probes of the raw and clean tables: duplicates, missing values, code domains, odd dates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import codes
from ledgerlake.functions.dates import is_invalid_compact_date
from ledgerlake.operators import quality
from ledgerlake.sources.schemas import SOURCE_TABLES

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
# Placeholder dates seen in the sales extract: 0 (missing) and 20302013 (impossible month 20).
DATE_SENTINELS = (0, 20302013)


def duplicate_customer_rows(raw_customers: DataFrame) -> DataFrame:
    """Every raw customer row whose non-NULL id occurs on two or more rows, with that count."""
    counted = quality.with_key_count(raw_customers, F.col("cst_id"), "id_rows", min_count=2)
    return counted.select(*raw_customers.columns, F.col("id_rows").cast("bigint"))


def repeated_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Distinct raw order lines that arrive more than once, with the number of copies."""
    return quality.duplicate_rows(raw_sales, "copies")


def incomplete_customers(raw_customers: DataFrame) -> DataFrame:
    """Raw customer rows without an id, key, name or create date, and which of these are missing."""
    needed = ("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_create_date")
    return quality.rows_with_missing(raw_customers, needed)


def incomplete_products(raw_products: DataFrame) -> DataFrame:
    """Raw product versions without an id, key, name, cost or start date, and which of these are missing."""
    return quality.rows_with_missing(raw_products, ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_start_dt"))


#: Columns whose missing values are sent back to the source, by raw table.
ASKED_BACK = {
    "crm_cust_info": ("cst_create_date",),
    "crm_prd_info": ("prd_cost", "prd_start_dt"),
    "crm_sales_details": ("sls_sales", "sls_price"),
    "erp_cust_az12": ("cid",),
    "erp_px_cat_g1v2": ("id", "cat", "subcat", "maintenance"),
}


def rows_with_missing_values(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw row and column to ask back about, with the row as a line of its extract file."""
    parts = []
    for table, columns in ASKED_BACK.items():
        df = raw[table]
        record = F.concat_ws(",", *[F.coalesce(_as_text(f), F.lit("")) for f in df.schema.fields])
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
        parts.append(df.select(F.lit(table).alias("table_name"), F.explode(missing).alias("column_name"), record.alias("record")))
    return reduce(DataFrame.union, parts)


def _as_text(field: T.StructField) -> Column:
    """A raw value as its extract file has it."""
    value = F.col(field.name)
    return value.cast("date").cast("string") if isinstance(field.dataType, T.TimestampNTZType) else value.cast("string")


def profile_columns(raw: dict[str, DataFrame]) -> DataFrame:
    """Of every raw column: values present, distinct and repeated, rows of the most frequent one, smallest and largest.

    All columns of all tables are counted together, each value once per map task before the shuffle.  A value is
    kept with its column's number only, and smallest and largest ones come from a pass of their own, so
    no task has to sort the values it counts.
    """
    number = {(t, c): i for i, (t, c) in enumerate((t, c) for t in SOURCE_TABLES for c in raw[t].columns)}

    def values(table: str) -> DataFrame:
        def entry(field: T.StructField) -> Column:
            value, whole, text = F.col(field.name), F.lit(None), F.lit(None)
            if isinstance(field.dataType, T.IntegralType):
                whole = value
            elif isinstance(field.dataType, (T.DateType, T.TimestampNTZType)):
                whole = F.unix_date(value.cast("date"))
            else:
                text = _as_text(field)
            return F.struct(F.lit(number[table, field.name]).alias("column"), whole.cast("bigint").alias("whole"), text.cast("string").alias("text"))

        return raw[table].select(F.inline(F.array(*[entry(f) for f in raw[table].schema.fields])))

    def ends(table: str) -> DataFrame:
        """One row per column, also of an empty table."""
        fields = raw[table].schema.fields
        found = raw[table].agg(*[end(f.name).alias(f"{name}_{f.name}") for f in fields for name, end in (("min", F.min), ("max", F.max))])
        text = lambda f, name: _as_text(T.StructField(f"{name}_{f.name}", f.dataType))
        return found.select(F.inline(F.array(*[
            F.struct(
                F.lit(number[table, f.name]).alias("column"), F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                text(f, "min").alias("smallest"), text(f, "max").alias("largest"),
            )
            for f in fields
        ])))

    counts = reduce(DataFrame.union, [values(t) for t in SOURCE_TABLES]).groupBy("column", "whole", "text").agg(F.count(F.lit(1)).alias("n"))
    found = counts.where("whole is not null or text is not null").groupBy("column").agg(
        F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values"),
        F.count_if(F.col("n") > 1).alias("repeated_values"), F.max("n").alias("most_rows"),
    )
    totals = ["filled", "distinct_values", "repeated_values", "most_rows"]
    return reduce(DataFrame.union, [ends(t) for t in SOURCE_TABLES]).join(found, "column", "left").fillna(0, totals).select(
        "table_name", "column_name", *totals, "smallest", "largest"
    )


def null_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL and blank counts of every column of the six raw tables."""
    parts = [quality.null_and_blank_counts(raw[name], name) for name in SOURCE_TABLES]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def order_date_range(clean_sales: DataFrame) -> DataFrame:
    """First and last order date, compared as dates, and the number of lines without one."""
    d = F.col("sls_order_dt")
    return clean_sales.agg(
        F.min(d).alias("first_order_date"),
        F.max(d).alias("last_order_date"),
        F.count(F.when(d.isNull(), 1)).cast("bigint").alias("lines_without_date"),
    )


def profile_padded_values(raw_customers: DataFrame, columns: Sequence[str] = ("cst_firstname", "cst_lastname")) -> DataFrame:
    """Distinct names with leading spaces, with trimmed form and lengths (trailing spaces not counted)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = raw_customers.select(F.inline(pairs)).distinct()
    value_length = F.length(F.rtrim(F.col("value")))
    trimmed_length = F.length(F.trim(F.col("value")))
    return values.filter(value_length != trimmed_length).select(
        "column_name",
        "value",
        F.trim(F.col("value")).alias("trimmed"),
        value_length.cast("int").alias("value_length"),
        trimmed_length.cast("int").alias("trimmed_length"),
    )


CODED_COLUMNS = (
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
)


def profile_code_domains(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Distinct values of each coded column, raw and clean, with row counts."""
    parts = []
    for layer, tables in (("bronze", raw), ("silver", clean)):
        for table, column in CODED_COLUMNS:
            parts.append(
                quality.value_counts(tables[table], column).select(
                    F.lit(layer).alias("layer"),
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    "value",
                    "rows",
                )
            )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# (raw table, column, decoder of the main load, decoder of the alternate load)
DICTIONARIES = (
    ("crm_cust_info", "cst_marital_status", codes.marital_status, codes.alt_marital_status),
    ("crm_cust_info", "cst_gndr", codes.crm_gender, codes.crm_gender),
    ("crm_prd_info", "prd_line", codes.product_line, codes.alt_product_line),
    ("erp_cust_az12", "gen", codes.erp_gender, codes.alt_erp_gender),
    ("erp_loc_a101", "cntry", codes.country, codes.alt_country),
)


def profile_code_mapping(raw: dict[str, DataFrame]) -> DataFrame:
    """Each distinct raw code with the label both loads give it, and its row count."""
    parts = []
    for table, column, decode_a, decode_b in DICTIONARIES:
        counted = raw[table].groupBy(F.col(column).alias("raw_value")).agg(quality.count_rows().alias("rows"))
        parts.append(
            counted.select(
                F.lit(column).alias("column_name"),
                "raw_value",
                decode_a(F.col("raw_value")).alias("label_a"),
                decode_b(F.col("raw_value")).alias("label_b"),
                "rows",
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _date_cells(raw_sales: DataFrame) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SALES_DATE_COLUMNS])
    return raw_sales.select(F.inline(cells))


def find_date_sentinels(raw_sales: DataFrame, values: Sequence[int] = DATE_SENTINELS) -> DataFrame:
    """Counts of placeholder values per sales date column, over every raw row."""
    cells = _date_cells(raw_sales).filter(F.col("value").isin(*values))
    return cells.groupBy("column_name", F.col("value").cast("int").alias("value")).agg(
        quality.count_rows().alias("rows")
    )


def invalid_calendar_dates(raw_sales: DataFrame) -> DataFrame:
    """8-digit sales date numbers that name no calendar day, with the number of lines holding them."""
    cells = _date_cells(raw_sales).filter(is_invalid_compact_date(F.col("value")))
    return cells.groupBy("column_name", F.col("value").cast("int").alias("raw_value")).agg(
        quality.count_rows().alias("lines")
    )
