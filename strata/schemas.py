"""Declared schemas of the raw, cleaned and star-schema tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw layer, in extract field order. Integer ids are 64-bit.
RAW = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", TS), ("prd_end_dt", TS),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I), ("sls_price", I),
    ),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# Load order: CRM extracts first, then ERP.
RAW_TABLES = list(RAW)

# Where each raw table's extract files live, by file-name prefix.
EXTRACT_PREFIX = {
    "crm_cust_info": "source_crm/cust_info",
    "crm_prd_info": "source_crm/prd_info",
    "crm_sales_details": "source_crm/sales_details",
    "erp_loc_a101": "source_erp/loc_a101",
    "erp_cust_az12": "source_erp/cust_az12",
    "erp_px_cat_g1v2": "source_erp/px_cat_g1v2",
}

# Longest string a raw field may hold.
MAX_STRING_LENGTH = 50

LOAD_STAMP = ("dwh_create_date", TS)


def _pairs(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema.fields]

# Cleaned layer; every table ends with the load stamp.
CLEAN = {
    "crm_cust_info": _schema(*_pairs(RAW["crm_cust_info"]), LOAD_STAMP),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("cat_id", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", D), ("prd_end_dt", D), LOAD_STAMP,
    ),
    "crm_sales_details": _schema(
        ("sls_order_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I), ("sls_price", I),
        LOAD_STAMP,
    ),
    "erp_loc_a101": _schema(*_pairs(RAW["erp_loc_a101"]), LOAD_STAMP),
    "erp_cust_az12": _schema(*_pairs(RAW["erp_cust_az12"]), LOAD_STAMP),
    "erp_px_cat_g1v2": _schema(*_pairs(RAW["erp_px_cat_g1v2"]), LOAD_STAMP),
}

# Star schema.
DIM_CUSTOMERS = _schema(
    ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S), ("last_name", S),
    ("country", S), ("marital_status", S), ("gender", S), ("create_date", D), ("birthdate", D),
)
DIM_PRODUCTS = _schema(
    ("product_key", L), ("product_id", L), ("product_number", S), ("category_id", S), ("product_name", S),
    ("category", S), ("subcategory", S), ("maintenance", S), ("cost", I), ("product_line", S),
    ("start_date", D),
)
FACT_SALES = _schema(
    ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", D), ("ship_date", D),
    ("due_date", D), ("sales_amount", I), ("quantity", I), ("price", I),
)

EXTRACT_LINES = _schema(("file_name", S), ("line_no", L), ("line", S))
