"""Data-quality checks over the raw, cleaned and star-schema tables.

Violation checks return offending rows (none expected); profiling checks list
values for a person to read. Every check is one aggregate, filter or anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..functions import codes, dates
from ..operators import joins, quality, windows
from ..functions.text import key_prefix, match_key
from ..schemas import RAW_TABLES
from ..sources.raw import read_raw
from ..sources.store import Snapshot, TableStore, new_run_id
from . import gold
from .gold import star_sql

# --- raw customers -----------------------------------------------------------


def dup_customer_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw customer ids held by several rows, plus the NULL id whenever present."""
    return quality.key_violations(read_raw(spark, raw_dir, "crm_cust_info"), ["cst_id"], report_null="always")


def untrimmed_customer_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw customers whose first or last name starts or ends with a space."""
    raw = read_raw(spark, raw_dir, "crm_cust_info")
    return quality.untrimmed_rows(raw, ["cst_firstname", "cst_lastname"]).select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname")


def customer_code_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every distinct raw gender and marital-status code, exactly as stored."""
    raw = read_raw(spark, raw_dir, "crm_cust_info")
    return quality.labelled_distinct_values(raw, ["cst_gndr", "cst_marital_status"])


# --- products ----------------------------------------------------------------


def dup_product_ids(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Cleaned product version ids held by several rows, plus the NULL id whenever present."""
    return quality.key_violations(gold.star_schema(spark, raw_dir, as_of).products, ["prd_id"], report_null="always")


def untrimmed_product_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw product versions whose name starts or ends with a space."""
    raw = read_raw(spark, raw_dir, "crm_prd_info")
    return quality.untrimmed_rows(raw, ["prd_nm"]).select("prd_id", "prd_key", "prd_nm")


def invalid_product_costs(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Cleaned product versions with a negative or missing cost."""
    products = gold.star_schema(spark, raw_dir, as_of).products
    return quality.invalid_measures(products, ["prd_cost"]).select("prd_id", "prd_key", "prd_cost")


def product_line_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every distinct raw product-line code, exactly as stored."""
    return quality.distinct_values(read_raw(spark, raw_dir, "crm_prd_info"), ["prd_line"])


def product_interval_violations(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Cleaned product versions whose end date is before their start date."""
    products = gold.star_schema(spark, raw_dir, as_of).products
    return quality.date_order_violations(products, [("prd_start_dt", "prd_end_dt")])


def unknown_product_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw product versions whose category prefix is missing from the category extract."""
    products = read_raw(spark, raw_dir, "crm_prd_info").withColumn("cat_id", key_prefix(F.col("prd_key"), 5))
    categories = read_raw(spark, raw_dir, "erp_px_cat_g1v2")
    return joins.missing_references(products, "cat_id", categories, "id").select("prd_id", "prd_key", "cat_id")


def product_end_date_rebuild(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each raw version's source end date beside the one rebuilt from the next version's start."""
    raw = read_raw(spark, raw_dir, "crm_prd_info")
    rebuilt = windows.close_intervals(
        raw, key="prd_key", start="prd_start_dt",
        tie_break=["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"], end_out="prd_end_dt_test",
    )
    return rebuilt.select("prd_id", "prd_key", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt", "prd_end_dt_test")


# --- sales -------------------------------------------------------------------


def sales_date_order_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw sales lines ordered after their ship or due date (raw integers compared)."""
    raw = read_raw(spark, raw_dir, "crm_sales_details")
    return quality.date_order_violations(raw, [("sls_order_dt", "sls_ship_dt"), ("sls_order_dt", "sls_due_dt")])


def inconsistent_sales_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct raw amount, quantity and price triples that disagree or are missing or not positive."""
    raw = read_raw(spark, raw_dir, "crm_sales_details")
    return quality.inconsistent_amounts(raw, "sls_sales", "sls_quantity", "sls_price")


def sales_repair_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inconsistent raw triples beside the amount and price the cleaning rules give them."""
    raw = read_raw(spark, raw_dir, "crm_sales_details")
    return quality.repair_preview(raw, "sls_sales", "sls_quantity", "sls_price")


def repeated_sales_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw sales lines delivered more than once, identical in every column, with their copies."""
    raw = read_raw(spark, raw_dir, "crm_sales_details")
    return quality.key_violations(joins.deal_by_key(raw, raw.columns), raw.columns, report_null="repeated", count_name="copies")


# --- ERP ---------------------------------------------------------------------


def birthdate_out_of_range(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct cleaned birth dates before 1924 or after the load date."""
    demographics = gold.star_schema(spark, raw_dir, as_of).demographics
    return quality.out_of_range_dates(demographics, "bdate", "1924-01-01", dates.as_of_date(as_of))


def demographic_gender_mapping(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct raw ERP gender beside its cleaned label."""
    raw = read_raw(spark, raw_dir, "erp_cust_az12")
    return quality.decode_preview(raw, "gen", codes.ERP_GENDER, codes.ERP_GENDER_UNKNOWN)


def demographic_gender_labels(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct gender labels of the cleaned demographics."""
    return quality.distinct_values(gold.star_schema(spark, raw_dir, as_of).demographics, ["gen"])


def location_country_mapping(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct raw ERP country beside its standardised name."""
    raw = read_raw(spark, raw_dir, "erp_loc_a101")
    return quality.mapping_preview(raw, "cntry", codes.standardize(F.col("cntry"), codes.COUNTRY_ALIASES, codes.COUNTRY_BLANK))


def untrimmed_category_fields(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Cleaned categories with a space at either end of category, subcategory or maintenance."""
    categories = gold.star_schema(spark, raw_dir, as_of).categories
    return quality.untrimmed_rows(categories, ["cat", "subcat", "maintenance"]).select("id", "cat", "subcat", "maintenance")


def maintenance_values(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct maintenance flags of the cleaned categories, exactly as stored."""
    return quality.distinct_values(gold.star_schema(spark, raw_dir, as_of).categories, ["maintenance"])


def customers_missing_erp_data(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Cleaned customers with no ERP demographics record or no ERP location record."""
    star = gold.star_schema(spark, raw_dir, as_of)
    out = star.customers.select("cst_id", "cst_key").withColumn("_k", match_key(F.col("cst_key")))
    for name, table in (("missing_demographics", star.demographics), ("missing_location", star.locations)):
        keys = table.where(F.col("cid").isNotNull()).select(match_key(F.col("cid")).alias("_e")).distinct()
        out = (out.join(keys.withColumn("_hit", F.lit(True)), F.col("_k") == F.col("_e"), "left")
               .withColumn(name, F.col("_hit").isNull()).drop("_e", "_hit"))
    return out.where(F.col("missing_demographics") | F.col("missing_location")).drop("_k")


def customer_erp_conflicts(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Cleaned customers whose ERP records disagree: several birth dates or several countries.

    Repeated ERP records multiply dimension rows; this shows which customers carry
    conflicting values rather than plain copies. Keys match ignoring letter case
    and trailing spaces; NULL values are not counted.
    """
    star = gold.star_schema(spark, raw_dir, as_of)
    births = star.demographics.groupBy(match_key(F.col("cid")).alias("_k")).agg(
        F.count_distinct("bdate").alias("birthdates"))
    countries = star.locations.groupBy(match_key(F.col("cid")).alias("_k")).agg(
        F.count_distinct("cntry").alias("countries"))
    out = (star.customers.select("cst_id", "cst_key", match_key(F.col("cst_key")).alias("_k"))
           .join(births, "_k", "left").join(countries, "_k", "left"))
    out = out.select("cst_id", "cst_key", F.coalesce("birthdates", F.lit(0)).alias("birthdates"),
                     F.coalesce("countries", F.lit(0)).alias("countries"))
    return out.where((F.col("birthdates") > 1) | (F.col("countries") > 1))


# --- raw tables --------------------------------------------------------------


def raw_table_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count of each raw table, repeats and all-NULL rows included."""
    parts = [quality.row_count(read_raw(spark, raw_dir, t)).select(F.lit(t).alias("table_name"), "row_count")
             for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- star schema -------------------------------------------------------------


def dim_customer_key_duplicates(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customer surrogate keys held by more than one dimension row (empty when numbering is right)."""
    return quality.key_violations(gold.star_schema(spark, raw_dir, as_of).dim_customers, ["customer_key"], "repeated")


def dim_product_key_duplicates(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Product surrogate keys held by more than one dimension row (empty when numbering is right)."""
    return quality.key_violations(gold.star_schema(spark, raw_dir, as_of).dim_products, ["product_key"], "repeated")


def dim_customer_id_duplicates(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers with several dimension rows because ERP records repeat."""
    return quality.key_violations(gold.star_schema(spark, raw_dir, as_of).dim_customers, ["customer_id"], "repeated")


def dim_product_number_duplicates(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Product numbers with more than one current row in the product dimension."""
    return quality.key_violations(gold.star_schema(spark, raw_dir, as_of).dim_products, ["product_number"], "repeated")


def orphan_fact_sales(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Fact rows that connect to no product or no customer dimension row."""
    star = gold.star_schema(spark, raw_dir, as_of)
    return joins.orphan_facts(star.fact_sales, [
        ("product_key", star.dim_products, "product_key"),
        ("customer_key", star.dim_customers, "customer_key"),
    ])


# --- the standard suite ------------------------------------------------------

# The standard checks, in the order they run: raw, cleaned, then star schema.
SUITE = {
    "dup_customer_ids": dup_customer_ids,
    "untrimmed_customer_names": untrimmed_customer_names,
    "customer_code_values": customer_code_values,
    "dup_product_ids": dup_product_ids,
    "untrimmed_product_names": untrimmed_product_names,
    "invalid_product_costs": invalid_product_costs,
    "product_line_codes": product_line_codes,
    "raw_table_row_counts": raw_table_row_counts,
    "product_interval_violations": product_interval_violations,
    "unknown_product_categories": unknown_product_categories,
    "product_end_date_rebuild": product_end_date_rebuild,
    "sales_date_order_violations": sales_date_order_violations,
    "inconsistent_sales_amounts": inconsistent_sales_amounts,
    "sales_repair_preview": sales_repair_preview,
    "birthdate_out_of_range": birthdate_out_of_range,
    "demographic_gender_mapping": demographic_gender_mapping,
    "demographic_gender_labels": demographic_gender_labels,
    "untrimmed_category_fields": untrimmed_category_fields,
    "maintenance_values": maintenance_values,
    "dim_customer_key_duplicates": dim_customer_key_duplicates,
    "dim_product_key_duplicates": dim_product_key_duplicates,
    "orphan_fact_sales": orphan_fact_sales,
}


def quality_check_suite(spark: SparkSession, raw_dir: str | Snapshot, store: TableStore | None = None) -> DataFrame:
    """Run the standard checks, keep each one's rows in the store and report how many each returned.

    They run on the raw tables in a folder and what is built from them, or on the published tables of a snapshot.
    """
    store = store or TableStore(spark)
    planned = {name: check(spark, raw_dir) for name, check in SUITE.items()}
    written = store.write_all("quality", planned, new_run_id())
    return spark.createDataFrame([(w.table_name, w.row_count) for w in written], "check_name string, result_rows bigint")


# --- reference SQL (DuckDB dialect) over the raw tables -----------------------

DUP_CUSTOMER_IDS_SQL = """
SELECT cst_id, count(*) AS duplicate_count FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
"""

UNTRIMMED_CUSTOMER_NAMES_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname FROM crm_cust_info
WHERE starts_with(cst_firstname, ' ') OR ends_with(cst_firstname, ' ')
   OR starts_with(cst_lastname, ' ') OR ends_with(cst_lastname, ' ')
"""

CUSTOMER_CODE_VALUES_SQL = """
SELECT DISTINCT 'cst_gndr' AS column_name, cst_gndr AS raw_value FROM crm_cust_info
UNION
SELECT DISTINCT 'cst_marital_status', cst_marital_status FROM crm_cust_info
"""

DUP_PRODUCT_IDS_SQL = star_sql("""
SELECT prd_id, count(*) AS duplicate_count FROM silver_products GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
""")

UNTRIMMED_PRODUCT_NAMES_SQL = """
SELECT prd_id, prd_key, prd_nm FROM crm_prd_info WHERE starts_with(prd_nm, ' ') OR ends_with(prd_nm, ' ')
"""

INVALID_PRODUCT_COSTS_SQL = star_sql("""
SELECT prd_id, prd_key, prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL
""")

PRODUCT_LINE_CODES_SQL = "SELECT DISTINCT prd_line FROM crm_prd_info"

RAW_TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)

PRODUCT_INTERVAL_VIOLATIONS_SQL = star_sql("SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt")

UNKNOWN_PRODUCT_CATEGORIES_SQL = """
SELECT prd_id, prd_key, cat_id
FROM (SELECT prd_id, prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id FROM crm_prd_info) p
WHERE cat_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 g
                  WHERE g.id IS NOT NULL AND lower(rtrim(g.id)) = lower(rtrim(p.cat_id)))
"""

PRODUCT_END_DATE_REBUILD_SQL = """
SELECT prd_id, prd_key, prd_cost, prd_line, prd_start_dt, prd_end_dt,
       CAST(lead(prd_start_dt) OVER (
            PARTITION BY prd_key
            ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
                     prd_line NULLS FIRST, prd_end_dt NULLS FIRST) AS DATE) - 1 AS prd_end_dt_test
FROM crm_prd_info
"""

SALES_DATE_ORDER_VIOLATIONS_SQL = """
SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

_DISAGREES_SQL = """
    CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
    OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
    OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
"""

INCONSISTENT_SALES_AMOUNTS_SQL = f"""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details
WHERE {_DISAGREES_SQL}
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
"""

SALES_REPAIR_PREVIEW_SQL = f"""
SELECT DISTINCT sls_sales AS old_sls_sales, sls_quantity, sls_price AS old_sls_price,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 ELSE sls_sales END AS INTEGER) AS sls_sales,
       CAST(CASE WHEN sls_price > 0 THEN sls_price
                 ELSE CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0) END AS INTEGER) AS sls_price
FROM crm_sales_details
WHERE {_DISAGREES_SQL}
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
"""

REPEATED_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""

BIRTHDATE_OUT_OF_RANGE_SQL = star_sql("""
SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
""")

DEMOGRAPHIC_GENDER_MAPPING_SQL = """
SELECT DISTINCT gen AS raw_value,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS mapped_value
FROM erp_cust_az12
"""

DEMOGRAPHIC_GENDER_LABELS_SQL = star_sql("SELECT DISTINCT gen FROM silver_demographics")

LOCATION_COUNTRY_MAPPING_SQL = """
SELECT DISTINCT cntry AS raw_value,
       CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS mapped_value
FROM erp_loc_a101
"""

UNTRIMMED_CATEGORY_FIELDS_SQL = star_sql("""
SELECT id, cat, subcat, maintenance FROM silver_categories
WHERE starts_with(cat, ' ') OR ends_with(cat, ' ') OR starts_with(subcat, ' ') OR ends_with(subcat, ' ')
   OR starts_with(maintenance, ' ') OR ends_with(maintenance, ' ')
""")

MAINTENANCE_VALUES_SQL = star_sql("SELECT DISTINCT maintenance FROM silver_categories")

CUSTOMERS_MISSING_ERP_DATA_SQL = star_sql("""
SELECT * FROM (
  SELECT c.cst_id, c.cst_key,
         NOT EXISTS (SELECT 1 FROM silver_demographics d WHERE lower(rtrim(d.cid)) = lower(rtrim(c.cst_key)))
           AS missing_demographics,
         NOT EXISTS (SELECT 1 FROM silver_locations l WHERE lower(rtrim(l.cid)) = lower(rtrim(c.cst_key)))
           AS missing_location
  FROM silver_customers c) flagged
WHERE missing_demographics OR missing_location
""")

CUSTOMER_ERP_CONFLICTS_SQL = star_sql("""
SELECT * FROM (
  SELECT c.cst_id, c.cst_key, coalesce(b.birthdates, 0) AS birthdates, coalesce(n.countries, 0) AS countries
  FROM silver_customers c
  LEFT JOIN (SELECT lower(rtrim(cid)) AS k, count(DISTINCT bdate) AS birthdates FROM silver_demographics GROUP BY 1) b
    ON b.k = lower(rtrim(c.cst_key))
  LEFT JOIN (SELECT lower(rtrim(cid)) AS k, count(DISTINCT cntry) AS countries FROM silver_locations GROUP BY 1) n
    ON n.k = lower(rtrim(c.cst_key))) x
WHERE birthdates > 1 OR countries > 1
""")

DIM_CUSTOMER_KEY_DUPLICATES_SQL = star_sql("""
SELECT customer_key, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
""")

DIM_PRODUCT_KEY_DUPLICATES_SQL = star_sql("""
SELECT product_key, count(*) AS duplicate_count FROM dim_products GROUP BY product_key HAVING count(*) > 1
""")

DIM_CUSTOMER_ID_DUPLICATES_SQL = star_sql("""
SELECT customer_id, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
""")

DIM_PRODUCT_NUMBER_DUPLICATES_SQL = star_sql("""
SELECT product_number, count(*) AS duplicate_count FROM dim_products GROUP BY product_number HAVING count(*) > 1
""")

ORPHAN_FACT_SALES_SQL = star_sql("""
SELECT f.* FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
   OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
""")

# Rows each standard check returns.
QUALITY_CHECK_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({globals()[name.upper() + '_SQL']}) q) AS result_rows"
    for name in SUITE
)
