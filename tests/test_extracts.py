"""Typed extract readers and the quarantine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for, sf_dir
from ledgerlake import entrypoints as ep
from ledgerlake.sources import extracts_sql
from ledgerlake.sources.tables import read_landing_lines

CASES = {
    "parse_customer_extract": extracts_sql.PARSE_CUSTOMER_EXTRACT_SQL,
    "parse_product_extract": extracts_sql.PARSE_PRODUCT_EXTRACT_SQL,
    "parse_sales_extract": extracts_sql.PARSE_SALES_EXTRACT_SQL,
    "parse_demographics_extract": extracts_sql.PARSE_DEMOGRAPHICS_EXTRACT_SQL,
    "parse_location_extract": extracts_sql.PARSE_LOCATION_EXTRACT_SQL,
    "parse_category_extract": extracts_sql.PARSE_CATEGORY_EXTRACT_SQL,
    "quarantine_malformed_lines": extracts_sql.QUARANTINE_MALFORMED_LINES_SQL,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    source = sf_dir(scale)
    assert_same_rows(getattr(ep, name)(spark, source), duck_for(source).execute(CASES[name]).fetchall())


def test_every_data_line_is_parsed_or_quarantined_once(spark):
    lines = read_landing_lines(spark, sf_dir("sf0.01"))
    data_lines = lines.filter(F.col("line_no") > 1).count()
    accepted = sum(
        getattr(ep, n)(spark, sf_dir("sf0.01")).count() for n in CASES if n.startswith("parse_")
    )
    rejected = ep.quarantine_malformed_lines(spark, sf_dir("sf0.01")).count()
    assert accepted + rejected == data_lines


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING")
