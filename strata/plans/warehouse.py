"""Whole-warehouse runs: the cleaning load and the full refresh from extract files to star schema.

Every table is written as a new version. A refresh publishes all of them at once, after the
last is complete, so a failed or stopped run leaves the last published warehouse as it was,
and a rerun replaces tables rather than appending to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..schemas import RAW_TABLES
from ..sources import extract
from ..sources.raw import read_raw, read_table, require_conformance, schema_conformance
from ..sources.store import TableStore, Written, new_run_id, run_concurrently
from . import bronze, gold, silver
from .gold import STAR_CTES_SQL


def write_silver(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, run_id: str,
                 as_of: str = AS_OF) -> list[Written]:
    """Check the raw schemas, then write the six cleaned tables with one shared load time, unpublished."""
    require_conformance(schema_conformance(spark, {t: raw[t].schema for t in RAW_TABLES}))
    cleaned = {t: silver.CLEANERS[t](silver.conform_raw(raw[t], t), as_of) for t in RAW_TABLES}
    return store.write_all("silver", cleaned, run_id, publish=False)


def load_silver(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Refresh all six cleaned tables from the raw tables in ``raw_dir``; report rows written per table."""
    store, run_id = store or TableStore(spark), new_run_id()
    written = write_silver(spark, {t: read_table(spark, raw_dir, t) for t in RAW_TABLES}, store, run_id, as_of)
    store.publish(written, run_id)
    return spark.createDataFrame([(w.table_name, w.row_count, w.seconds) for w in written],
                                 "table_name string, rows_written bigint, seconds double")


def write_gold(cleaned: dict[str, DataFrame], store: TableStore, run_id: str) -> list[Written]:
    """Write the star schema of the cleaned tables, unpublished."""
    customers, products = run_concurrently([
        ("dim_customers", lambda: store.write("gold", "dim_customers", gold.build_dim_customers(
            cleaned["crm_cust_info"], cleaned["erp_cust_az12"], cleaned["erp_loc_a101"]), run_id, publish=False)),
        ("dim_products", lambda: store.write("gold", "dim_products", gold.build_dim_products(
            cleaned["crm_prd_info"], cleaned["erp_px_cat_g1v2"]), run_id, publish=False)),
    ])
    fact = store.write("gold", "fact_sales", gold.build_fact_sales(
        cleaned["crm_sales_details"], products.read(store.spark), customers.read(store.spark),
        product_rows=products.row_count, customer_rows=customers.row_count), run_id, publish=False)
    return [customers, products, fact]


def _sizes(spark: SparkSession, written: list[Written]) -> DataFrame:
    return spark.createDataFrame([(w.layer, w.table_name, w.row_count) for w in written],
                                 "layer string, table_name string, row_count bigint")


def _finish_refresh(spark: SparkSession, bronze_tables: list[Written], store: TableStore, run_id: str,
                    as_of: str) -> list[Written]:
    """Write the cleaned tables and the star schema of staged raw tables, then publish everything at once."""
    cleaned = write_silver(spark, {w.table_name: w.read(spark) for w in bronze_tables}, store, run_id, as_of)
    star = write_gold({w.table_name: w.read(spark) for w in cleaned}, store, run_id)
    written = [*bronze_tables, *cleaned, *star]
    store.publish(written, run_id, refresh=run_id)
    store.publish_views()
    return written


def refresh_from_lines(spark: SparkSession, lines: DataFrame, as_of: str = AS_OF,
                       store: TableStore | None = None) -> DataFrame:
    """Refresh all layers from extract lines; report every published table's size, the rejects included.

    Nothing is published before everything is written, and then all tables switch together. The
    first table that fails stops the run, and its name is in the error.
    """
    store, run_id = store or TableStore(spark), new_run_id()
    loaded = [w for w, _ in bronze.write_extracts(lines, store, run_id)]
    return _sizes(spark, _finish_refresh(spark, loaded, store, run_id, as_of))


def refresh_warehouse(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Refresh all layers from the extract lines held in ``raw_dir``; report the tables' sizes."""
    report = refresh_from_lines(spark, extract.read_extract_lines(spark, raw_dir), as_of, store)
    return report.where(F.col("table_name") != bronze.REJECTS_TABLE)


def refresh_from_csv_folder(spark: SparkSession, folder: str, as_of: str = AS_OF,
                            store: TableStore | None = None) -> DataFrame:
    """Refresh all layers from a folder of delivered CSV files, told apart by folder and name."""
    return refresh_from_lines(spark, extract.read_text_lines(spark, folder), as_of, store)


def refresh_from_raw_tables(spark: SparkSession, raw_dir: str, as_of: str = AS_OF,
                            store: TableStore | None = None) -> DataFrame:
    """Refresh all layers from typed raw tables, which are stored as the raw layer."""
    store, run_id = store or TableStore(spark), new_run_id()
    raw = store.write_all("bronze", {t: read_raw(spark, raw_dir, t) for t in RAW_TABLES}, run_id, publish=False)
    return _sizes(spark, _finish_refresh(spark, raw, store, run_id, as_of))


def restore_previous_refresh(spark: SparkSession, store: TableStore | None = None) -> DataFrame:
    """Publish the tables of the refresh before the current one again, all at once, as they were stored.

    Reports each table's size beside the size it had in the withdrawn refresh. Without an
    earlier refresh it raises and changes nothing. Called again, it goes back one refresh further.
    """
    store = store or TableStore(spark)
    now = store.snapshot()
    before = store.refresh_before(now.refresh)
    store.publish(list(before.tables.values()), new_run_id(), refresh=before.refresh)
    store.publish_views()
    rows = [(layer, table, w.row_count, now[layer, table].row_count) for (layer, table), w in sorted(before.tables.items())
            if table != bronze.REJECTS_TABLE]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, withdrawn_row_count bigint")


# Reference SQL (DuckDB dialect): table sizes after a full refresh from extract_lines.
PARSED_RAW_CTES_SQL = ",\n".join(
    f"{t} AS (SELECT * EXCLUDE (source_file, source_line) FROM ({extract.parsed_extract_sql(t)}) p)"
    for t in RAW_TABLES)

SILVER_NAMES = {
    "crm_cust_info": "silver_customers", "crm_prd_info": "silver_products", "crm_sales_details": "silver_sales",
    "erp_loc_a101": "silver_locations", "erp_cust_az12": "silver_demographics", "erp_px_cat_g1v2": "silver_categories",
}

TABLE_SIZES_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES]
    + [f"SELECT 'silver', '{t}', count(*) FROM {SILVER_NAMES[t]}" for t in RAW_TABLES]
    + [f"SELECT 'gold', '{v}', count(*) FROM {v}" for v in ("dim_customers", "dim_products", "fact_sales")]
)

REFRESH_WAREHOUSE_SQL = f"WITH {PARSED_RAW_CTES_SQL},\n{STAR_CTES_SQL}\n{TABLE_SIZES_SQL}"

# Rows written per cleaned table (the load report without its timings).
LOAD_SILVER_COUNTS_SQL = f"WITH {silver.CLEANED_CTES_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM {SILVER_NAMES[t]}" for t in RAW_TABLES)
