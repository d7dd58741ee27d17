"""DuckDB SQL for the typed extract readers and the quarantine."""

from pyspark.sql import types as T

from ledgerlake.sources.schemas import BRONZE, EXTRACT_FILES, SOURCE_TABLES


def _typed_sql(field: str, data_type: T.DataType) -> tuple[str, str]:
    """(typed value, does-not-convert condition) for a DuckDB text field expression."""
    if isinstance(data_type, T.StringType):
        return f"nullif({field}, '')", "FALSE"
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        sql_type = "INTEGER" if isinstance(data_type, T.IntegerType) else "BIGINT"
        value = f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS {sql_type}) END"
    else:
        value = (
            f"CASE WHEN regexp_full_match({field}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({field}, '%Y-%m-%d') AS DATE) END"
        )
        if isinstance(data_type, T.TimestampNTZType):
            value = f"CAST({value} AS TIMESTAMP)"
    return f"CASE WHEN {field} != '' THEN {value} END", f"({field} != '' AND ({value}) IS NULL)"


def _lines_cte(table: str) -> str:
    return f"""lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS body,
         string_split(regexp_replace(line, '\\r$', ''), ',') AS fields
  FROM landing_lines WHERE ends_with(file_name, '{EXTRACT_FILES[table]}') AND line_no > 1
)"""


def _classified(table: str) -> str:
    fields = BRONZE[table].fields
    typed = [_typed_sql(f"fields[{i + 1}]", f.dataType) for i, f in enumerate(fields)]
    bad = " OR ".join(b for _, b in typed)
    cols = ", ".join(f"{v} AS {f.name}" for (v, _), f in zip(typed, fields))
    return f"""WITH {_lines_cte(table)},
classified AS (
  SELECT *, CASE WHEN body = '' THEN 'empty' WHEN len(fields) != {len(fields)} THEN 'field_count'
                 WHEN {bad} THEN 'bad_value' END AS reason
  FROM lines
)
SELECT file_name, line_no, line, reason, {cols} FROM classified"""


def parse_extract_sql(table: str) -> str:
    cols = ", ".join(f.name for f in BRONZE[table].fields)
    return f"SELECT file_name, line_no, {cols} FROM ({_classified(table)}) WHERE reason IS NULL"


PARSE_CUSTOMER_EXTRACT_SQL = parse_extract_sql("crm_cust_info")
PARSE_PRODUCT_EXTRACT_SQL = parse_extract_sql("crm_prd_info")
PARSE_SALES_EXTRACT_SQL = parse_extract_sql("crm_sales_details")
PARSE_DEMOGRAPHICS_EXTRACT_SQL = parse_extract_sql("erp_cust_az12")
PARSE_LOCATION_EXTRACT_SQL = parse_extract_sql("erp_loc_a101")
PARSE_CATEGORY_EXTRACT_SQL = parse_extract_sql("erp_px_cat_g1v2")

QUARANTINE_MALFORMED_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, line_no, line, reason FROM ({_classified(table)}) WHERE reason IS NOT NULL"
    for table in SOURCE_TABLES
)
