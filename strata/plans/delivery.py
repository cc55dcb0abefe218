"""Merging newly delivered customer records into the stored table of cleaned customers.

The cleaned table keeps the current record per customer id. Choosing it compares raw values, so
each stored row carries the raw record that it was made from. Only the buckets of the table that
hold a delivered id are read and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from .. import AS_OF
from ..operators import windows
from ..schemas import CLEAN, RAW
from ..sources import extract
from ..sources.buckets import BucketedTable
from ..sources.raw import read_raw
from ..sources.store import TableStore, new_run_id
from . import silver

_RECORD = RAW["crm_cust_info"]
_STORED = StructType([*CLEAN["crm_cust_info"], StructField("record", _RECORD)])


def customer_table(store: TableStore, table: str = "customers") -> BucketedTable:
    """The stored table of cleaned customers, each with the raw record it was made from."""
    return BucketedTable(store, "merged", table, "cst_id", _STORED)


def merge_customers(table: BucketedTable, delivery: DataFrame, run_id: str, as_of: str = AS_OF,
                    replace: bool = False) -> list[int]:
    """Merge raw customer records into the stored table; returns the buckets that changed.

    The rule is that of the cleaning load: the newest record of an id wins, wherever it comes from.
    Records without an id are left out, and merging the same records again changes no row.
    """
    def newest(stored: DataFrame, delivered: DataFrame) -> DataFrame:
        current = stored.select("record.*").unionByName(delivered)
        current = windows.latest_per_key(current, ["cst_id"], "cst_create_date")
        return silver.decode_customers(current.withColumn("record", F.struct(*_RECORD.names)), as_of, _STORED)

    return table.merge(delivery.select(*_RECORD.names).where("cst_id IS NOT NULL"), newest, run_id, replace)


def cleaned_customers(table: BucketedTable) -> DataFrame:
    """The stored customers in the form of the cleaning load."""
    return table.read().drop("record")


def merge_customer_delivery(spark: SparkSession, raw_dir: str, as_of: str = AS_OF,
                            store: TableStore | None = None) -> DataFrame:
    """Store the cleaned customers of ``raw_dir``'s raw table, then merge its customer extract files into them."""
    table = customer_table(store or TableStore(spark))
    merge_customers(table, read_raw(spark, raw_dir, "crm_cust_info"), new_run_id(), as_of, replace=True)
    delivery = extract.parse_extract(extract.read_extract_lines(spark, raw_dir), "crm_cust_info")
    merge_customers(table, delivery, new_run_id(), as_of)
    return cleaned_customers(table)


# Reference SQL (DuckDB dialect): the cleaning rule over the raw table and the delivery together.
MERGE_CUSTOMER_DELIVERY_SQL = (
    "WITH merged_customers AS (SELECT * FROM crm_cust_info UNION ALL SELECT * EXCLUDE (source_file, source_line) "
    f"FROM ({extract.parsed_extract_sql('crm_cust_info')}) d)\n"
    + silver.CLEAN_CUSTOMERS_SQL.replace("FROM crm_cust_info", "FROM merged_customers")
)
