"""Sketch-based profiles: distinct counts with HyperLogLog sketches, quantiles with Greenwald-Khanna.

Sketches are built per partition and merged, so a profile costs one pass over the
data and a shuffle of small sketch buffers instead of the values themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..schemas import RAW_TABLES
from ..sources.raw import read_table
from .gold import star_schema

# log2 of the HyperLogLog sketch size: relative standard error about 1.04 / sqrt(2**14), under 1%.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimated_distinct(c: F.Column) -> F.Column:
    """Estimated number of distinct non-NULL values, compared exactly.

    Values are hashed through their text with a one-character prefix, because the
    sketch skips empty strings, which are values here.
    """
    text = F.concat(F.lit("#"), c.cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(text, HLL_LG_K)).cast("double")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Exact row and NULL counts and estimated distinct non-NULL values of every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}"))
        aggs.append(estimated_distinct(F.col(c)).alias(f"_d{i}"))
    one = df.agg(*aggs)
    cols = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                 F.col(f"_d{i}").alias("distinct_values"))
        for i, c in enumerate(df.columns)
    ])
    return one.select(F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"),
                      F.explode(cols).alias("c")).select(
        "table_name", "c.column_name", "row_count", "c.null_count", "c.distinct_values")


def approx_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile every column of the six raw tables as stored."""
    parts = [column_profile(read_table(spark, raw_dir, t), t) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_customers_by_country(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Estimated distinct buying customers per customer country."""
    rows = star_schema(spark, raw_dir, as_of).sales_per_customer(["customer_id", "country"], how="inner")
    return rows.groupBy("country").agg(estimated_distinct(F.col("customer_id")).alias("buyers"))


def approx_sales_amount_percentiles(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Estimated median, 90th and 99th percentile of cleaned line amounts per order year."""
    sales = star_schema(spark, raw_dir, as_of).sales.where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_sales").isNotNull())
    q = F.percentile_approx("sls_sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = sales.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
    return per.select("order_year", "line_count", *[F.col("_q")[i].cast("int").alias(n)
                                                      for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_products(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, share: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of all fact lines with a known product, with their line counts.

    Counts are pre-aggregated per partition before the shuffle, so each task sends
    at most one row per product; the counts are exact, which meets any error bound.
    """
    fact = star_schema(spark, raw_dir, as_of).fact_sales.where(F.col("product_key").isNotNull())
    counts = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("line_count_est"))
    total = fact.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("line_count_est") >= F.lit(share) * total)
