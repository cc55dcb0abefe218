"""Cleaning load: one raw table in, one cleaned table out, no cross-table logic.

Only the customer table shuffles (newest record per id) and the product table
range-partitions once (validity intervals); the other four are projections that
Catalyst fuses into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import AS_OF
from ..functions import codes
from ..operators import cleanse, windows
from ..schemas import CLEAN, RAW
from ..sources.raw import read_table, require_declared
from ..sources.store import TableStore, new_run_id


def clean_customers(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One current record per customer id, names trimmed, codes decoded, load time stamped."""
    df = cleanse.drop_null_keys(raw, ["cst_id"])
    return decode_customers(windows.latest_per_key(df, ["cst_id"], newest="cst_create_date"), as_of)


def decode_customers(df: DataFrame, as_of: str = AS_OF, schema: StructType = CLEAN["crm_cust_info"]) -> DataFrame:
    """Customer records with names trimmed, codes decoded and the load time stamped; no row is added or dropped."""
    df = cleanse.trim_columns(df, ["cst_firstname", "cst_lastname"])
    df = cleanse.decode_values(df, "cst_marital_status", codes.MARITAL_STATUS, codes.MARITAL_STATUS_UNKNOWN)
    df = cleanse.decode_values(df, "cst_gndr", codes.CRM_GENDER, codes.CRM_GENDER_UNKNOWN)
    return cleanse.conform_schema(cleanse.stamp_load_time(df, as_of), schema)


def clean_products(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Every version kept: key split, cost filled, line decoded, validity intervals rebuilt.

    Intervals are rebuilt on the raw, unsplit key before it is split; the source's
    end date is discarded.
    """
    df = windows.close_intervals(
        raw.drop("prd_end_dt"), key="prd_key", start="prd_start_dt",
        tie_break=["prd_id", "prd_nm", "prd_cost", "prd_line"], end_out="prd_end_dt",
    )
    df = cleanse.split_composite_key(df, "prd_key", prefix_out="cat_id", rest_out="prd_key")
    df = cleanse.fill_missing(df, {"prd_cost": 0})
    df = cleanse.decode_values(df, "prd_line", codes.PRODUCT_LINE, codes.PRODUCT_LINE_UNKNOWN)
    df = df.withColumn("prd_start_dt", F.col("prd_start_dt").cast("date"))
    df = cleanse.stamp_load_time(df, as_of)
    return cleanse.conform_schema(df, CLEAN["crm_prd_info"])


def clean_sales(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Every line kept: integer dates parsed, amount and price repaired from each other."""
    df = raw.withColumnRenamed("sls_ord_num", "sls_order_num")
    df = cleanse.parse_int_dates(df, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    df = cleanse.repair_amount_and_price(df, "sls_sales", "sls_quantity", "sls_price")
    df = cleanse.stamp_load_time(df, as_of)
    return cleanse.conform_schema(df, CLEAN["crm_sales_details"])


def clean_demographics(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Key prefix 'NAS' removed, future birth dates nulled, gender decoded."""
    df = cleanse.strip_prefix(raw, "cid", "NAS")
    df = cleanse.null_future_dates(df, ["bdate"], as_of)
    df = cleanse.decode_values(df, "gen", codes.ERP_GENDER, codes.ERP_GENDER_UNKNOWN)
    df = cleanse.stamp_load_time(df, as_of)
    return cleanse.conform_schema(df, CLEAN["erp_cust_az12"])


def clean_locations(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Key hyphens removed, country names standardised."""
    df = cleanse.strip_separators(raw, "cid", "-")
    df = cleanse.standardize_values(df, "cntry", codes.COUNTRY_ALIASES, codes.COUNTRY_BLANK)
    df = cleanse.stamp_load_time(df, as_of)
    return cleanse.conform_schema(df, CLEAN["erp_loc_a101"])


def copy_categories(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Categories copied unchanged, with the load time."""
    return cleanse.conform_schema(cleanse.stamp_load_time(raw, as_of), CLEAN["erp_px_cat_g1v2"])


# Cleaning rule of each raw table, in load order.
CLEANERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_loc_a101": clean_locations,
    "erp_cust_az12": clean_demographics,
    "erp_px_cat_g1v2": copy_categories,
}


def conform_raw(df: DataFrame, table: str) -> DataFrame:
    """A raw table given its declared columns, order and types."""
    return cleanse.conform_schema(df, RAW[table])


def cleaned(spark: SparkSession, raw_dir: str, table: str, as_of: str = AS_OF) -> DataFrame:
    """The cleaned form of one raw table, unwritten; a table that is not as declared is refused."""
    raw = read_table(spark, raw_dir, table)
    require_declared(table, raw.schema)
    return CLEANERS[table](conform_raw(raw, table), as_of)


def _refresh(spark: SparkSession, raw_dir: str, table: str, as_of: str, store: TableStore | None) -> DataFrame:
    store = store or TableStore(spark)
    store.write("silver", table, cleaned(spark, raw_dir, table, as_of), new_run_id())
    return store.read("silver", table)


def silver_customers(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Refresh the cleaned customer table from ``raw_dir`` and return it."""
    return _refresh(spark, raw_dir, "crm_cust_info", as_of, store)


def silver_products(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Refresh the cleaned product table from ``raw_dir`` and return it."""
    return _refresh(spark, raw_dir, "crm_prd_info", as_of, store)


def silver_sales(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Refresh the cleaned sales table from ``raw_dir`` and return it."""
    return _refresh(spark, raw_dir, "crm_sales_details", as_of, store)


def silver_demographics(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Refresh the cleaned demographics table from ``raw_dir`` and return it."""
    return _refresh(spark, raw_dir, "erp_cust_az12", as_of, store)


def silver_locations(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Refresh the cleaned location table from ``raw_dir`` and return it."""
    return _refresh(spark, raw_dir, "erp_loc_a101", as_of, store)


def silver_categories(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Refresh the cleaned category table from ``raw_dir`` and return it."""
    return _refresh(spark, raw_dir, "erp_px_cat_g1v2", as_of, store)


# Reference SQL (DuckDB dialect) stating what each cleaned table holds, over the raw
# tables registered as views under their own names; the tests compare against it.
_LOAD_TIME = "TIMESTAMP '2025-01-01 00:00:00'"


def _int_date_sql(col: str) -> str:
    return (f"CASE WHEN length(CAST({col} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END")


CLEAN_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       cst_create_date, {_LOAD_TIME} AS dwh_create_date
FROM (SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                 cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
WHERE rn = 1
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT prd_id, substr(prd_key, 7) AS prd_key, prd_nm, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
            PARTITION BY prd_key
            ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
                     prd_line NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
       {_LOAD_TIME} AS dwh_create_date
FROM crm_prd_info
"""

CLEAN_SALES_SQL = f"""
SELECT sls_ord_num AS sls_order_num, sls_prd_key, sls_cust_id,
       {_int_date_sql('sls_order_dt')} AS sls_order_dt,
       {_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_int_date_sql('sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price > 0 THEN sls_price
                 ELSE CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0) END AS INTEGER) AS sls_price,
       {_LOAD_TIME} AS dwh_create_date
FROM crm_sales_details
"""

CLEAN_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN lower(substr(cid, 1, 3)) = 'nas' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       {_LOAD_TIME} AS dwh_create_date
FROM erp_cust_az12
"""

CLEAN_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry,
       {_LOAD_TIME} AS dwh_create_date
FROM erp_loc_a101
"""

COPY_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {_LOAD_TIME} AS dwh_create_date FROM erp_px_cat_g1v2
"""

# The six cleaned tables as common table expressions, for queries built on them.
CLEANED_CTES_SQL = f"""
silver_customers AS ({CLEAN_CUSTOMERS_SQL}),
silver_products AS ({CLEAN_PRODUCTS_SQL}),
silver_sales AS ({CLEAN_SALES_SQL}),
silver_demographics AS ({CLEAN_DEMOGRAPHICS_SQL}),
silver_locations AS ({CLEAN_LOCATIONS_SQL}),
silver_categories AS ({COPY_CATEGORIES_SQL})
"""
