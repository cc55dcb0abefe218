"""Sales matched to the product version valid on the order date, and margins costed with it.

The version lookup is an equi-join on the product number plus a range condition on
the validity interval. When the product side's measured size allows, it is
broadcast; otherwise each version is listed once per calendar year its interval
touches and the join also matches on the order year, so a sale meets only the
versions valid around its year however many versions its product has, and
adaptive execution splits skewed product keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..functions.text import match_key
from ..operators import joins, windows
from .gold import star_schema, star_sql


def versions_on_order_date(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each cleaned sales line with every product version valid on its order date (left join)."""
    side = products.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull()).select(
        match_key(F.col("prd_key")).alias("_pk"), "prd_start_dt", "prd_end_dt",
        F.col("prd_id").alias("product_id"), F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"), F.col("cat_id").alias("category_id"),
    )
    lines = sales.select(
        F.col("sls_order_num").alias("order_number"), "sls_prd_key", "sls_cust_id",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"),
    ).withColumn("_sk", match_key(F.col("sls_prd_key")))
    in_interval = ((F.col("prd_start_dt") <= F.col("order_date"))
                   & (F.col("prd_end_dt").isNull() | (F.col("order_date") <= F.col("prd_end_dt"))))
    small = joins.bounded_broadcast(side)
    if small is not side:
        joined = lines.join(small, (F.col("_sk") == F.col("_pk")) & in_interval, "left")
    else:
        last = lines.agg(F.max("order_date")).scalar()
        start_year = F.year("prd_start_dt")
        end_year = F.year(F.coalesce(F.col("prd_end_dt"), F.lit(last).cast("date")))
        yearly = side.where(end_year >= start_year).withColumn(
            "_year", F.explode(F.sequence(start_year, end_year)))
        joined = lines.withColumn("_oy", F.year("order_date")).join(
            yearly, (F.col("_sk") == F.col("_pk")) & (F.col("_oy") == F.col("_year")) & in_interval, "left")
    return joined.select("order_number", "sls_prd_key", "sls_cust_id", "order_date", "sales_amount", "quantity",
                         "price", "product_id", "product_cost", "product_line", "category_id")


def fact_sales_point_in_time(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sales lines with the product version that was valid on each order date."""
    star = star_schema(spark, raw_dir, as_of)
    return versions_on_order_date(star.sales, star.products)


def gross_margin_by_category_year(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Revenue, cost and margin per category and order year, costed at the version valid on the order date."""
    rows = fact_sales_point_in_time(spark, raw_dir, as_of).where(F.col("order_date").isNotNull())
    costed = F.col("quantity").isNotNull() & F.col("product_cost").isNotNull()
    per = rows.groupBy("category_id", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("revenue"),
        F.count(F.when(costed, 1)).alias("costed_lines"),
        F.coalesce(F.sum(F.when(costed, F.col("quantity").cast("long") * F.col("product_cost"))), F.lit(0))
        .cast("long").alias("cost"),
    )
    return per.withColumn("margin", F.col("revenue") - F.col("cost"))


def product_version_history(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every cleaned product version with its validity interval, whether it is current, and its
    version number among the versions of the same product number (by start, NULL first, then id)."""
    products = star_schema(spark, raw_dir, as_of).products
    order = ["prd_start_dt", "prd_id", "prd_nm", "cat_id", "prd_cost", "prd_line", "prd_end_dt"]
    numbered = windows.rank_within_groups(products, ["prd_key"], order, "version_no")
    return numbered.select(
        F.col("prd_key").alias("product_number"), F.col("prd_id").alias("product_id"),
        F.col("cat_id").alias("category_id"), F.col("prd_nm").alias("product_name"), F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"), F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"), F.col("prd_end_dt").isNull().alias("is_current"), "version_no",
    )


PRODUCT_VERSION_HISTORY_SQL = star_sql("""
SELECT prd_key AS product_number, prd_id AS product_id, cat_id AS category_id, prd_nm AS product_name,
       prd_cost AS cost, prd_line AS product_line, prd_start_dt AS valid_from, prd_end_dt AS valid_to,
       prd_end_dt IS NULL AS is_current,
       row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST,
                          prd_nm NULLS FIRST, cat_id NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST,
                          prd_end_dt NULLS FIRST) AS version_no
FROM silver_products
""")

FACT_SALES_POINT_IN_TIME_SQL = star_sql("""
SELECT s.sls_order_num AS order_number, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt AS order_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price,
       p.prd_id AS product_id, p.prd_cost AS product_cost, p.prd_line AS product_line, p.cat_id AS category_id
FROM silver_sales s
LEFT JOIN silver_products p
  ON lower(rtrim(s.sls_prd_key)) = lower(rtrim(p.prd_key)) AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
""")

GROSS_MARGIN_BY_CATEGORY_YEAR_SQL = f"""
WITH pit AS ({FACT_SALES_POINT_IN_TIME_SQL})
SELECT category_id, CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS line_count,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
       count(*) FILTER (WHERE quantity IS NOT NULL AND product_cost IS NOT NULL) AS costed_lines,
       CAST(coalesce(sum(CAST(quantity AS BIGINT) * product_cost), 0) AS BIGINT) AS cost,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) - CAST(coalesce(sum(CAST(quantity AS BIGINT) * product_cost), 0)
            AS BIGINT) AS margin
FROM pit WHERE order_date IS NOT NULL GROUP BY 1, 2
"""
