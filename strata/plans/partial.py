"""Partial deliveries: extract files that hold only new and changed records, brought into the published warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..functions.text import match_key
from ..operators.joins import without_keys
from ..schemas import RAW_TABLES
from ..session import materialize
from ..sources import extract
from ..sources.store import TableStore, new_run_id
from . import silver
from .warehouse import write_gold

CUSTOMERS = "crm_cust_info"
#: Delivered rows of these cleaned tables replace all stored rows of the same key.
REPLACED_BY = {"crm_prd_info": "prd_key", "crm_sales_details": "sls_order_num", "erp_cust_az12": "cid",
               "erp_loc_a101": "cid", "erp_px_cat_g1v2": "id"}


def replace_keys(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """``stored`` with all rows of each delivered key replaced; keys compare ignoring letter case and trailing spaces.

    Delivered rows without a key are left out. Of the stored table, only rows that may have a delivered key move.
    """
    delivered = delivered.where(F.col(key).isNotNull())
    keys = materialize(delivered.select(match_key(F.col(key)).alias("_dk")).distinct())
    return without_keys(stored, match_key(F.col(key)), keys).unionByName(delivered)


def apply_partial_delivery(spark: SparkSession, lines: DataFrame, as_of: str = AS_OF,
                           store: TableStore | None = None) -> DataFrame:
    """Merge delivered extract lines into the published cleaned tables and rebuild the star schema from them.

    Customers keep their newest record per id, whichever side it comes from; the raw layer takes in the delivered
    customer records for that. In other tables, delivered rows replace the stored rows of the same key. Rows without a
    key are kept in ``bronze.unkeyed_rows``. All tables are published together at the end; the report gives
    their sizes before and after. Applying a delivery again changes nothing.
    """
    store, run_id = store or TableStore(spark), new_run_id()
    before = store.snapshot()
    raw = {t: materialize(extract.parse_extract(lines, t).drop("source_file", "source_line")) for t in RAW_TABLES}
    cleaned = {t: materialize(silver.CLEANERS[t](raw[t], as_of)) for t in REPLACED_BY}

    known = before.read("bronze", CUSTOMERS)
    records = store.write("bronze", CUSTOMERS, known.unionByName(raw[CUSTOMERS].subtract(known)), run_id, publish=False)
    merged = {t: replace_keys(before.read("silver", t), cleaned[t], key) for t, key in REPLACED_BY.items()}
    merged[CUSTOMERS] = silver.clean_customers(records.read(spark), as_of)
    written = store.write_all("silver", {t: merged[t] for t in RAW_TABLES}, run_id, publish=False)

    unkeyed = [df.where(F.col(key).isNull()).select(F.lit(t).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row"))
               for t, key, df in [(CUSTOMERS, "cst_id", raw[CUSTOMERS]), *((t, k, cleaned[t]) for t, k in REPLACED_BY.items())]]
    aside = store.write("bronze", "unkeyed_rows", reduce(DataFrame.unionByName, unkeyed), run_id, publish=False)
    written += write_gold({w.table_name: w.read(spark) for w in written}, store, run_id)
    store.publish([records, aside, *written], run_id)
    store.publish_views()
    return spark.createDataFrame(
        [(w.layer, w.table_name, before[w.layer, w.table_name].row_count, w.row_count) for w in written],
        "layer string, table_name string, rows_before bigint, rows_after bigint")
