"""Comparing deliveries and layers: what a new delivery would change, what cleaning and joins changed, what came late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import AS_OF
from ..functions.dates import month_start
from ..functions.text import match_key
from ..operators import cleanse, windows
from ..schemas import LOAD_STAMP, RAW_TABLES
from ..sources import extract
from ..sources.raw import read_raw
from . import silver
from .gold import star_schema, star_sql
from .warehouse import PARSED_RAW_CTES_SQL

#: What identifies a record of each cleaned table.
KEYS = {
    "crm_cust_info": ["cst_id"],
    "crm_prd_info": ["cat_id", "prd_key"],
    "crm_sales_details": ["sls_order_num"],
    "erp_cust_az12": ["cid"],
    "erp_loc_a101": ["cid"],
    "erp_px_cat_g1v2": ["id"],
}


def compare_keys(old: DataFrame, new: DataFrame, keys: list[str], ignore: tuple[str, ...] = ()) -> DataFrame:
    """Count the keys that only one of two tables has, and those whose rows differ or agree.

    A key's rows are compared as a whole, in any order and with repeats counted, by the sum of two
    64-bit hashes of each row. Sums are added up before the shuffle, so a key with very many rows costs
    one row a task. Text keys compare ignoring letter case and trailing spaces; NULL equals NULL.
    """
    values = [c for c in old.columns if c not in (*keys, *ignore)]
    # A hash skips NULL, so each value is hashed with whether it is one.
    parts = [part for c in values for part in (F.col(c), F.col(c).isNull())]
    own = [(match_key(F.col(k)) if isinstance(old.schema[k].dataType, T.StringType) else F.col(k)).alias(f"k{i}")
           for i, k in enumerate(keys)]

    def side(df: DataFrame, sign: int) -> DataFrame:
        hashes = [F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)") * sign for seed in (1, 2)]
        return df.select(*own, F.lit(sign).alias("side"), hashes[0].alias("h1"), hashes[1].alias("h2"))

    found = side(old, -1).unionByName(side(new, 1)).groupBy(*(f"k{i}" for i in range(len(keys)))).agg(
        F.min("side").alias("first"), F.max("side").alias("last"),
        ((F.sum("side") == 0) & (F.sum("h1") == 0) & (F.sum("h2") == 0)).alias("same"))
    both = F.col("first") < F.col("last")
    return found.agg(
        F.count(F.when(F.col("first") == 1, 1)).alias("keys_added"), F.count(F.when(F.col("last") == -1, 1)).alias("keys_removed"),
        F.count(F.when(both & ~F.col("same"), 1)).alias("keys_changed"), F.count(F.when(both & F.col("same"), 1)).alias("keys_unchanged"))


def delivery_change_report(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per table, how many keys the delivered extract files would add, remove, change or leave alone.

    Both sides are cleaned in the same way first, so only changes that reach the warehouse count. Nothing is published.
    """
    lines = extract.read_extract_lines(spark, raw_dir)
    return reduce(DataFrame.unionByName, [
        compare_keys(silver.cleaned(spark, raw_dir, t, as_of),
                     silver.CLEANERS[t](extract.parse_extract(lines, t).drop("source_file", "source_line"), as_of),
                     KEYS[t], ignore=(LOAD_STAMP[0],)).select(F.lit(t).alias("table_name"), "*")
        for t in RAW_TABLES])


def sales_layer_reconciliation(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sales lines and amounts of the raw, cleaned and star-schema layers side by side, per order month."""
    lines = cleanse.parse_int_dates(read_raw(spark, raw_dir, "crm_sales_details"), ["sls_order_dt"])
    lines = cleanse.repair_amount_and_price(lines.withColumn("raw", F.col("sls_sales")), "sls_sales", "sls_quantity", "sls_price")
    none = F.lit(0).cast("long")
    repaired = (~F.col("raw").eqNullSafe(F.col("sls_sales"))).cast("long")
    before = lines.select(month_start(F.col("sls_order_dt")).alias("month_start"), F.lit(1).alias("raw_lines"),
                          F.col("raw").alias("raw_amount"), repaired.alias("repaired_lines"),
                          F.col("sls_sales").alias("cleaned_amount"), none.alias("fact_lines"), none.alias("fact_amount"))
    after = star_schema(spark, raw_dir, as_of).fact_sales.select(
        month_start(F.col("order_date")).alias("month_start"), none.alias("raw_lines"), none.alias("raw_amount"),
        none.alias("repaired_lines"), none.alias("cleaned_amount"), F.lit(1).alias("fact_lines"),
        F.col("sales_amount").alias("fact_amount"))
    measures = [c for c in before.columns if c != "month_start"]
    return before.unionByName(after).groupBy("month_start").agg(
        *(F.coalesce(F.sum(c), none).cast("long").alias(c) for c in measures))


def late_order_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order month, the sales lines that stand behind later-dated lines of their extract file, and how far behind."""
    lines = extract.parse_extract(extract.read_extract_lines(spark, raw_dir), "crm_sales_details")
    lines = cleanse.parse_int_dates(lines, ["sls_order_dt"]).where("sls_order_dt IS NOT NULL")
    seen = windows.running_max(lines.select("source_file", "source_line", "sls_order_dt"), "source_file", "source_line",
                               "sls_order_dt", "latest")
    behind = F.when(F.col("latest") > F.col("sls_order_dt"), F.datediff("latest", "sls_order_dt"))
    return seen.groupBy(month_start(F.col("sls_order_dt")).alias("month_start")).agg(
        F.count("*").alias("line_count"), F.count(behind).alias("late_lines"),
        F.coalesce(F.max(behind), F.lit(0)).alias("max_days_behind"))


# --- reference SQL (DuckDB dialect) -------------------------------------------

_CLEANED = {"crm_cust_info": "silver_customers", "crm_prd_info": "silver_products", "crm_sales_details": "silver_sales",
            "erp_cust_az12": "silver_demographics", "erp_loc_a101": "silver_locations", "erp_px_cat_g1v2": "silver_categories"}


def _key_contents_sql(table: str, ctes: str) -> str:
    """Each key of a cleaned table with the sorted list of its rows."""
    keys = ", ".join(k if k == "cst_id" else f"lower(rtrim({k})) AS {k}" for k in KEYS[table])
    return (f"(WITH {ctes} SELECT {keys}, list_sort(list(r)) AS content FROM (SELECT c, {', '.join(f'c.{k}' for k in KEYS[table])}, "
            f"CAST((SELECT x FROM (SELECT c.* EXCLUDE ({', '.join(KEYS[table])}, dwh_create_date)) x) AS VARCHAR) AS r "
            f"FROM {_CLEANED[table]} c) q GROUP BY ALL)")


DELIVERY_CHANGE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (o.content IS NULL) AS keys_added, "
    f"count(*) FILTER (n.content IS NULL) AS keys_removed, count(*) FILTER (o.content <> n.content) AS keys_changed, "
    f"count(*) FILTER (o.content = n.content) AS keys_unchanged "
    f"FROM {_key_contents_sql(t, silver.CLEANED_CTES_SQL)} o "
    f"FULL JOIN {_key_contents_sql(t, PARSED_RAW_CTES_SQL + ', ' + silver.CLEANED_CTES_SQL)} n ON "
    + " AND ".join(f"o.{k} IS NOT DISTINCT FROM n.{k}" for k in KEYS[t]) for t in RAW_TABLES)

_RAW_AND_CLEANED_SQL = silver.CLEAN_SALES_SQL.replace("SELECT", "SELECT crm_sales_details.sls_sales AS raw_sales,", 1)

SALES_LAYER_RECONCILIATION_SQL = star_sql(f"""
SELECT month_start, CAST(sum(raw_lines) AS BIGINT) AS raw_lines, CAST(coalesce(sum(raw_amount), 0) AS BIGINT) AS raw_amount,
       CAST(sum(repaired) AS BIGINT) AS repaired_lines, CAST(coalesce(sum(cleaned), 0) AS BIGINT) AS cleaned_amount,
       CAST(sum(fact_lines) AS BIGINT) AS fact_lines, CAST(coalesce(sum(fact_amount), 0) AS BIGINT) AS fact_amount
FROM (SELECT CAST(date_trunc('month', s.sls_order_dt) AS DATE) AS month_start, 1 AS raw_lines, s.raw_sales AS raw_amount,
             CAST(s.raw_sales IS DISTINCT FROM s.sls_sales AS INTEGER) AS repaired, s.sls_sales AS cleaned,
             0 AS fact_lines, 0 AS fact_amount
      FROM ({_RAW_AND_CLEANED_SQL}) s
      UNION ALL
      SELECT CAST(date_trunc('month', order_date) AS DATE), 0, 0, 0, 0, 1, sales_amount FROM fact_sales) u
GROUP BY 1
""")

LATE_ORDER_ARRIVALS_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(*) AS line_count,
       count(*) FILTER (latest > d) AS late_lines,
       CAST(coalesce(max(latest - d) FILTER (latest > d), 0) AS INTEGER) AS max_days_behind
FROM (SELECT d, max(d) OVER (PARTITION BY source_file ORDER BY source_line
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM (SELECT source_file, source_line, CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
                   THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS d
            FROM ({extract.parsed_extract_sql('crm_sales_details')}) p) dated
      WHERE d IS NOT NULL) x
GROUP BY 1
"""
