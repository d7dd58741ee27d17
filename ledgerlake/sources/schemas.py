"""Declared schemas of the six source extracts (raw layer) and their clean versions.

Columns are listed in file order.  Every column is nullable and no key is declared:
uniqueness is verified by the quality checks, not assumed.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name](), True))
    return T.StructType(fields)


_TYPES = {
    "BIGINT": T.LongType,
    "INT": T.IntegerType,
    "STRING": T.StringType,
    "DATE": T.DateType,
    "TIMESTAMP_NTZ": T.TimestampNTZType,
}

BRONZE = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, sls_ship_dt INT, "
        "sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING"),
    "erp_px_cat_g1v2": _schema("id STRING, cat STRING, subcat STRING, maintenance STRING"),
}

SILVER = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, sls_ship_dt DATE, "
        "sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, dwh_create_date TIMESTAMP_NTZ"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_px_cat_g1v2": _schema(
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ"
    ),
}

# File of each source inside a drop folder.  Matching is case-sensitive.
EXTRACT_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/cust_az12.csv",
    "erp_loc_a101": "source_erp/loc_a101.csv",
    "erp_px_cat_g1v2": "source_erp/PX_CAT_G1V2.csv",
}
