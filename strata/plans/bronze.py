"""Raw load: delivered extract files to the six raw tables, with rejected lines kept aside.

One scan of the lines feeds all seven tables.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schemas import RAW, RAW_TABLES
from ..sources import extract
from ..sources.store import TableStore, Written, new_run_id

REJECTS_TABLE = "extract_rejects"


def extract_parsed(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return extract.parse_extract(extract.read_extract_lines(spark, raw_dir), table)


def extract_parsed_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed raw customer rows parsed from the CRM customer extract files."""
    return extract_parsed(spark, raw_dir, "crm_cust_info")


def extract_parsed_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed raw product versions parsed from the CRM product extract files."""
    return extract_parsed(spark, raw_dir, "crm_prd_info")


def extract_parsed_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed raw sales lines parsed from the CRM sales extract files."""
    return extract_parsed(spark, raw_dir, "crm_sales_details")


def extract_parsed_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw location rows parsed from the ERP location extract files."""
    return extract_parsed(spark, raw_dir, "erp_loc_a101")


def extract_parsed_demographics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed raw demographics rows parsed from the ERP demographics extract files."""
    return extract_parsed(spark, raw_dir, "erp_cust_az12")


def extract_parsed_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw category rows parsed from the ERP category extract files."""
    return extract_parsed(spark, raw_dir, "erp_px_cat_g1v2")


def extract_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every extract data line that cannot be loaded into its raw table, with its file and line."""
    return extract.extract_rejects(extract.read_extract_lines(spark, raw_dir))


def write_extracts(lines: DataFrame, store: TableStore, run_id: str) -> list[tuple[Written, int]]:
    """Write the six raw tables and the rejects from one scan of the extract lines, without publishing them.

    The scan is written partitioned by table, with rejected lines as a seventh part, and rows
    are counted on the way. Returns each version with its number of rejected lines, the rejects last.
    """
    found = extract.classify_all(lines)
    part = F.when(F.col("_valid"), F.col("table_name")).otherwise(REJECTS_TABLE)
    folder, started = f"{store.root}/bronze/v={run_id}", time.monotonic()
    counts = [F.count(F.when((F.col("table_name") == t) & (F.col("_valid") == ok), 1)).alias(f"{t}_{ok}".lower())
              for t in RAW_TABLES for ok in (True, False)]
    seen = Observation(f"bronze.{run_id}")
    try:
        (found.observe(seen, *counts).withColumn("part", part).drop("_valid")
         .write.partitionBy("part").mode("errorifexists").parquet(folder))
    except Exception as exc:
        raise RuntimeError(f"load of bronze.{', bronze.'.join(RAW_TABLES)} failed: {exc}") from exc
    n, seconds = seen.get, time.monotonic() - started
    version = lambda t, rows, schema: Written("bronze", t, f"{folder}/part={t}", rows, seconds, schema.json())
    loaded = [(version(t, n[f"{t}_true"], RAW[t]), n[f"{t}_false"]) for t in RAW_TABLES]
    rejects = found.select("file_name", "line_no", "line", "table_name").schema
    return loaded + [(version(REJECTS_TABLE, sum(x for _, x in loaded), rejects), 0)]


def load_bronze(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the extract files held in ``raw_dir`` into the raw layer and report rows loaded and rejected."""
    store, run_id = store or TableStore(spark), new_run_id()
    loaded = write_extracts(extract.read_extract_lines(spark, raw_dir), store, run_id)
    store.publish([w for w, _ in loaded], run_id)
    report = [(w.table_name, w.row_count, rejected, w.seconds) for w, rejected in loaded[:-1]]
    return spark.createDataFrame(report, "table_name string, rows_loaded bigint, rows_rejected bigint, seconds double")


# Reference SQL (DuckDB dialect) for the parsed extracts and the rejects.
EXTRACT_PARSED_CUSTOMERS_SQL = extract.parsed_extract_sql("crm_cust_info")
EXTRACT_PARSED_PRODUCTS_SQL = extract.parsed_extract_sql("crm_prd_info")
EXTRACT_PARSED_SALES_SQL = extract.parsed_extract_sql("crm_sales_details")
EXTRACT_PARSED_LOCATIONS_SQL = extract.parsed_extract_sql("erp_loc_a101")
EXTRACT_PARSED_DEMOGRAPHICS_SQL = extract.parsed_extract_sql("erp_cust_az12")
EXTRACT_PARSED_CATEGORIES_SQL = extract.parsed_extract_sql("erp_px_cat_g1v2")
EXTRACT_REJECTS_SQL = extract.rejected_lines_sql()

# Rows loaded and rejected per raw table (the load report without its timings).
LOAD_BRONZE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM ({extract.parsed_extract_sql(t)}) p) AS rows_loaded, "
    f"(SELECT count(*) FROM ({extract.rejected_lines_sql()}) r "
    f"WHERE starts_with(r.file_name, '{extract.EXTRACT_PREFIX[t]}')) AS rows_rejected"
    for t in RAW_TABLES
)
