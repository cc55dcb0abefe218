"""Reports over the star schema: sales by period, geography, product and customer.

Each report aggregates the fact first (Spark pre-aggregates per partition before
shuffling, so a hot customer or product costs no single task more than its
share), joins dimension attributes through size-checked broadcasts, and only then
applies windows, whose inputs are already one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import AS_OF
from ..functions.dates import as_of_date, completed_years, month_start
from ..operators import joins
from ..session import materialize
from .gold import star_schema, star_sql



def _total_sales() -> F.Column:
    return F.sum("sales_amount").alias("total_sales")


def _lines() -> F.Column:
    return F.count(F.lit(1)).alias("line_count")


def _added_up() -> list[F.Column]:
    """Lines and revenue of rows that already hold sums of them."""
    return [F.sum("line_count").alias("line_count"), F.sum("total_sales").alias("total_sales")]


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_date").isNotNull())


def sales_by_month(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Orders, lines, units and revenue per calendar month of the order date."""
    fact = star_schema(spark, raw_dir, as_of).fact_sales
    return fact.groupBy(month_start(F.col("order_date")).alias("month_start")).agg(
        F.count_distinct("order_number").alias("order_count"), _lines(),
        F.sum("quantity").alias("total_quantity"), _total_sales(),
    )


def sales_by_country_year(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Revenue and buying customers per customer country and order year."""
    rows = star_schema(spark, raw_dir, as_of).sales_per_customer(
        ["customer_id", "country"], {"order_year": F.year("order_date")})
    return rows.groupBy("country", "order_year").agg(F.count_distinct("customer_id").alias("buyers"), *_added_up())


def sales_by_category(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Lines, units and revenue per product category and subcategory."""
    rows = star_schema(spark, raw_dir, as_of).with_products(["category", "subcategory"])
    return rows.groupBy("category", "subcategory").agg(_lines(), F.sum("quantity").alias("total_quantity"), _total_sales())


def top_customers_by_revenue(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, top: int = 10) -> DataFrame:
    """The customers with the highest total sales amount, ties to the smaller key."""
    star = star_schema(spark, raw_dir, as_of)
    totals = (star.fact_sales.where(F.col("customer_key").isNotNull())
              .groupBy("customer_key").agg(_total_sales(), _lines())
              .where(F.col("total_sales").isNotNull()))
    best = totals.orderBy(F.desc("total_sales"), F.asc("customer_key")).limit(top)
    ranked = best.withColumn("position", F.row_number().over(
        Window.orderBy(F.desc("total_sales"), F.asc("customer_key"))))
    names = star.dim_customers.select("customer_key", "customer_id", "customer_number")
    return ranked.join(names, "customer_key", "left").select(
        F.col("position").cast("int"), "customer_key", "customer_id", "customer_number", "total_sales", "line_count")


def top_products_per_category(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, top: int = 3) -> DataFrame:
    """The best-selling products by revenue within each category, ties to the smaller key."""
    star = star_schema(spark, raw_dir, as_of)
    totals = (star.fact_sales.where(F.col("product_key").isNotNull())
              .groupBy("product_key").agg(_total_sales())
              .where(F.col("total_sales").isNotNull()))
    side = star.dim_products.select("product_key", "category", "product_number", "product_name")
    rows = totals.join(joins.bounded_broadcast(side, star.product_rows), "product_key")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("total_sales"), F.asc("product_key")))
    return rows.withColumn("position", rank).where(F.col("position") <= top).select(
        "category", F.col("position").cast("int"), "product_key", "product_number", "product_name", "total_sales")


def customer_order_summary(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Orders, lines, revenue and first and last order dates per customer."""
    fact = star_schema(spark, raw_dir, as_of).fact_sales
    return fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("order_count"), _lines(), _total_sales(),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
    )


def customers_without_orders(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Dimension customers that no sales line refers to."""
    star = star_schema(spark, raw_dir, as_of)
    dim = star.dim_customers.select("customer_key", "customer_id", "customer_number", "country")
    return joins.unmatched_keys(dim, "customer_key", star.fact_sales, "customer_key")


def products_without_sales(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Current products that no sales line refers to."""
    star = star_schema(spark, raw_dir, as_of)
    dim = star.dim_products.select("product_key", "product_number", "product_name", "category")
    return joins.unmatched_keys(dim, "product_key", star.fact_sales, "product_key")


def monthly_running_total(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Monthly revenue with its running total, restarting each calendar year."""
    fact = _dated(star_schema(spark, raw_dir, as_of).fact_sales)
    monthly = fact.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("monthly_sales"))
    so_far = Window.partitionBy("order_year").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_sales", F.sum("monthly_sales").over(so_far))


def category_revenue_yoy(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Revenue per category and year beside the previous year's and the growth between them."""
    rows = _dated(star_schema(spark, raw_dir, as_of).with_products(["category"]))
    yearly = rows.groupBy("category", F.year("order_date").alias("order_year")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("total_sales"))
    prev = yearly.select(F.col("category").alias("_c"), (F.col("order_year") + 1).alias("_y"),
                         F.col("total_sales").alias("prev_year_sales"))
    joined = yearly.join(prev, F.col("category").eqNullSafe(F.col("_c")) & (F.col("order_year") == F.col("_y")), "left")
    growth = F.when(F.col("prev_year_sales") != 0,
                    (F.col("total_sales") - F.col("prev_year_sales")) / F.col("prev_year_sales"))
    return joined.select("category", "order_year", "total_sales", "prev_year_sales", growth.cast("double").alias("growth"))


def sales_rollup_country_category(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Revenue by country and category with country subtotals and a grand total."""
    star = star_schema(spark, raw_dir, as_of)
    categories = star.dim_products.select(F.col("product_key").alias("_product"), "category")
    rows = joins.join_dimension(star.with_customers(["country"]), "product_key", categories, "_product",
                                side_rows=star.product_rows, counted=(star.fact_sales, F.col("product_key")))
    gid = F.grouping_id()
    level = F.when(gid == 0, "country_category").when(gid == 1, "country").otherwise("total")
    out = rows.rollup("country", "category").agg(level.alias("level"), _lines(), _total_sales())
    return out.select("level", "country", "category", "line_count", "total_sales")


def gender_marital_sales_cube(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Revenue by gender and marital status with every subtotal and the grand total."""
    rows = star_schema(spark, raw_dir, as_of).sales_per_customer(["gender", "marital_status"], how="inner")
    gid = F.grouping_id()
    level = (F.when(gid == 0, "gender_marital").when(gid == 1, "gender").when(gid == 2, "marital")
             .otherwise("total"))
    out = rows.cube("gender", "marital_status").agg(level.alias("level"), *_added_up())
    return out.select("level", "gender", "marital_status", "line_count", "total_sales")


def shipping_lead_times(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per order month: shipped lines, mean days to ship and lines shipped after their due date."""
    fact = _dated(star_schema(spark, raw_dir, as_of).fact_sales)
    return fact.groupBy(month_start(F.col("order_date")).alias("month_start")).agg(
        F.count("ship_date").alias("shipped_lines"),
        F.avg(F.datediff("ship_date", "order_date")).alias("avg_days_to_ship"),
        F.count(F.when(F.col("ship_date") > F.col("due_date"), 1)).alias("late_lines"),
    )


# Age bands of the customer age report: (lowest age, label), the last open-ended.
AGE_BANDS = [(0, "under 30"), (30, "30-39"), (40, "40-49"), (50, "50-59"), (60, "60-69"), (70, "70 and over")]


def customer_age_band_sales(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Buying customers, lines and revenue by customer age band at the load date."""
    rows = star_schema(spark, raw_dir, as_of).sales_per_customer(["customer_id", "birthdate"])
    age = completed_years(F.col("birthdate"), as_of_date(as_of))
    band = F.when(F.col("birthdate").isNull(), "unknown")
    for low, label in reversed(AGE_BANDS):
        band = band.when(age >= low, label)
    return rows.groupBy(band.otherwise("unknown").alias("age_band")).agg(
        F.count_distinct("customer_id").alias("buyers"), *_added_up())


def order_totals(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One row per sales order: lines, units, revenue, order date and customers."""
    fact = star_schema(spark, raw_dir, as_of).fact_sales
    lines = joins.deal_by_key(fact.where(F.col("order_number").isNotNull()), ["order_number", "customer_key"], fact.count())
    return lines.groupBy("order_number").agg(
        _lines(), F.sum("quantity").alias("total_quantity"), _total_sales(),
        F.min("order_date").alias("order_date"), F.count_distinct("customer_key").alias("customer_count"),
    )


def new_customers_by_month(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers created in each month (NULL creation dates form one row)."""
    dim = star_schema(spark, raw_dir, as_of).dim_customers
    return dim.groupBy(month_start(F.col("create_date")).alias("month_start")).agg(
        F.count_distinct("customer_id").alias("new_customers"))


# Order years shown as columns of the category pivot.
PIVOT_YEARS = list(range(2019, 2025))


def category_year_pivot(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Revenue per category with one column per order year."""
    rows = star_schema(spark, raw_dir, as_of).with_products(["category"])
    year = F.year("order_date")
    return rows.groupBy("category").agg(
        *[F.sum(F.when(year == y, F.col("sales_amount"))).alias(f"sales_{y}") for y in PIVOT_YEARS])


def daily_sales_moving_average(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Daily lines and revenue over the whole order span, days without sales included,
    with a trailing seven-day average.

    The calendar comes from the data's first and last order day; the window runs over
    one row per day, so its size is bounded by the span, not by the data volume.
    """
    fact = _dated(star_schema(spark, raw_dir, as_of).fact_sales)
    daily = fact.groupBy("order_date").agg(_lines(), F.sum("sales_amount").alias("_sales"))
    calendar = fact.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("order_date"))
    days = calendar.join(daily, "order_date", "left").select(
        "order_date",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("_sales", F.lit(0)).cast("long").alias("total_sales"),
    )
    trailing = Window.orderBy("order_date").rowsBetween(-6, 0)
    return days.withColumn("avg_7d", F.avg("total_sales").over(trailing))


def customer_order_intervals(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per repeat customer: distinct order days, mean and longest gap, last order day."""
    fact = _dated(star_schema(spark, raw_dir, as_of).fact_sales).where(F.col("customer_key").isNotNull())
    days = fact.select("customer_key", "order_date").distinct()
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date")))
    per = days.withColumn("_gap", gap).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.max("_gap").alias("max_gap_days"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("last_order_date"),
    ).where(F.col("order_days") >= 2)
    return per.select(
        "customer_key", "order_days",
        (F.datediff("last_order_date", "_first") / (F.col("order_days") - 1)).alias("mean_gap_days"),
        F.col("max_gap_days").cast("int"), "last_order_date",
    )


def customer_cohort_retention(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers of each first-purchase month still buying 0, 1, 2, ... months later."""
    fact = _dated(star_schema(spark, raw_dir, as_of).fact_sales).where(F.col("customer_key").isNotNull())
    active = fact.select("customer_key", month_start(F.col("order_date")).alias("month")).distinct()
    cohorts = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.join(cohorts, "customer_key").groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def basket_product_pairs(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, top: int = 20,
                         seed_products: int = 64) -> DataFrame:
    """The product pairs most often bought in the same order, exactly, with support pruning.

    A pair is in no more orders than either product, so once ``top`` pairs among the
    best-selling products reach a count T, only products in at least T orders can
    form a better pair. Pairs are built only among those, order by order. The
    distinct (order, product) baskets are materialised once, as three steps read them.
    """
    fact = star_schema(spark, raw_dir, as_of).fact_sales
    baskets = materialize(fact.where(F.col("order_number").isNotNull() & F.col("product_key").isNotNull())
                          .select("order_number", "product_key").distinct())
    support = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))

    def pair_counts(items: DataFrame) -> DataFrame:
        a = items.select("order_number", F.col("product_key").alias("product_key_a"))
        b = items.select("order_number", F.col("product_key").alias("product_key_b"))
        pairs = a.join(b, "order_number").where(F.col("product_key_a") < F.col("product_key_b"))
        return pairs.groupBy("product_key_a", "product_key_b").agg(F.count(F.lit(1)).alias("orders_together"))

    seed = support.orderBy(F.desc("orders"), F.asc("product_key")).limit(seed_products).select("product_key")
    seed_pairs = pair_counts(baskets.join(F.broadcast(seed), "product_key", "left_semi"))
    kth = seed_pairs.orderBy(F.desc("orders_together")).limit(top).agg(
        F.min("orders_together").alias("t"), F.count(F.lit(1)).alias("n")).first()
    threshold = kth.t if kth.n >= top else 1
    candidates = support.where(F.col("orders") >= threshold).select("product_key")
    pairs = pair_counts(baskets.join(candidates, "product_key", "left_semi"))
    best = pairs.orderBy(F.desc("orders_together"), F.asc("product_key_a"), F.asc("product_key_b")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("orders_together"), F.asc("product_key_a"), F.asc("product_key_b")))
    return best.select(rank.cast("int").alias("position"), "product_key_a", "product_key_b", "orders_together")


# --- reference SQL (DuckDB dialect) ------------------------------------------

SALES_BY_MONTH_SQL = star_sql("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(DISTINCT order_number) AS order_count,
       count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales GROUP BY 1
""")

SALES_BY_COUNTRY_YEAR_SQL = star_sql("""
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year, count(DISTINCT c.customer_id) AS buyers,
       count(*) AS line_count, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2
""")

SALES_BY_CATEGORY_SQL = star_sql("""
SELECT p.category, p.subcategory, count(*) AS line_count, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2
""")

TOP_CUSTOMERS_BY_REVENUE_SQL = star_sql("""
SELECT CAST(row_number() OVER (ORDER BY t.total_sales DESC, t.customer_key) AS INTEGER) AS position,
       t.customer_key, c.customer_id, c.customer_number, t.total_sales, t.line_count
FROM (SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(*) AS line_count
      FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1 HAVING sum(sales_amount) IS NOT NULL
      ORDER BY total_sales DESC, customer_key LIMIT 10) t
LEFT JOIN dim_customers c ON c.customer_key = t.customer_key
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = star_sql("""
SELECT category, position, product_key, product_number, product_name, total_sales FROM (
  SELECT p.category, CAST(row_number() OVER (PARTITION BY p.category ORDER BY t.total_sales DESC, t.product_key)
         AS INTEGER) AS position, t.product_key, p.product_number, p.product_name, t.total_sales
  FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales
        WHERE product_key IS NOT NULL GROUP BY 1 HAVING sum(sales_amount) IS NOT NULL) t
  JOIN dim_products p ON p.product_key = t.product_key) ranked
WHERE position <= 3
""")

CUSTOMER_ORDER_SUMMARY_SQL = star_sql("""
SELECT customer_key, count(DISTINCT order_number) AS order_count, count(*) AS line_count,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1
""")

CUSTOMERS_WITHOUT_ORDERS_SQL = star_sql("""
SELECT customer_key, customer_id, customer_number, country FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_key = c.customer_key)
""")

PRODUCTS_WITHOUT_SALES_SQL = star_sql("""
SELECT product_key, product_number, product_name, category FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.product_key = p.product_key)
""")

MONTHLY_RUNNING_TOTAL_SQL = star_sql("""
SELECT order_year, order_month, monthly_sales,
       CAST(sum(monthly_sales) OVER (PARTITION BY order_year ORDER BY order_month) AS BIGINT) AS running_sales
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monthly_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2) m
""")

CATEGORY_REVENUE_YOY_SQL = star_sql("""
SELECT y.category, y.order_year, y.total_sales, p.total_sales AS prev_year_sales,
       CASE WHEN p.total_sales <> 0 THEN (y.total_sales - p.total_sales) / p.total_sales END AS growth
FROM (SELECT d.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
             CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
      FROM fact_sales f LEFT JOIN dim_products d ON f.product_key = d.product_key
      WHERE f.order_date IS NOT NULL GROUP BY 1, 2) y
LEFT JOIN (SELECT d.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
                  CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales
           FROM fact_sales f LEFT JOIN dim_products d ON f.product_key = d.product_key
           WHERE f.order_date IS NOT NULL GROUP BY 1, 2) p
  ON y.category IS NOT DISTINCT FROM p.category AND p.order_year = y.order_year - 1
""")

SALES_ROLLUP_COUNTRY_CATEGORY_SQL = star_sql("""
SELECT CASE grouping(c.country, p.category) WHEN 0 THEN 'country_category' WHEN 1 THEN 'country' ELSE 'total' END
         AS level,
       c.country, p.category, count(*) AS line_count, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY ROLLUP (c.country, p.category)
""")

GENDER_MARITAL_SALES_CUBE_SQL = star_sql("""
SELECT CASE grouping(c.gender, c.marital_status) WHEN 0 THEN 'gender_marital' WHEN 1 THEN 'gender'
            WHEN 2 THEN 'marital' ELSE 'total' END AS level,
       c.gender, c.marital_status, count(*) AS line_count, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY CUBE (c.gender, c.marital_status)
""")

SHIPPING_LEAD_TIMES_SQL = star_sql("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(ship_date) AS shipped_lines,
       avg(ship_date - order_date) AS avg_days_to_ship, count(*) FILTER (WHERE ship_date > due_date) AS late_lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
""")

CUSTOMER_AGE_BAND_SALES_SQL = star_sql("""
SELECT age_band, count(DISTINCT customer_id) AS buyers, count(*) AS line_count,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM (SELECT f.sales_amount, c.customer_id,
             CASE WHEN c.birthdate IS NULL THEN 'unknown'
                  WHEN age >= 70 THEN '70 and over' WHEN age >= 60 THEN '60-69' WHEN age >= 50 THEN '50-59'
                  WHEN age >= 40 THEN '40-49' WHEN age >= 30 THEN '30-39' ELSE 'under 30' END AS age_band
      FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key,
           LATERAL (SELECT 2025 - year(c.birthdate)
                           - CASE WHEN (1, 1) < (month(c.birthdate), day(c.birthdate)) THEN 1 ELSE 0 END AS age) a
     ) banded
GROUP BY 1
""")

ORDER_TOTALS_SQL = star_sql("""
SELECT order_number, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, min(order_date) AS order_date,
       count(DISTINCT customer_key) AS customer_count
FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1
""")

NEW_CUSTOMERS_BY_MONTH_SQL = star_sql("""
SELECT CAST(date_trunc('month', create_date) AS DATE) AS month_start, count(DISTINCT customer_id) AS new_customers
FROM dim_customers GROUP BY 1
""")

CATEGORY_YEAR_PIVOT_SQL = star_sql("SELECT p.category, " + ", ".join(
    f"CAST(sum(f.sales_amount) FILTER (WHERE year(f.order_date) = {y}) AS BIGINT) AS sales_{y}" for y in PIVOT_YEARS
) + """
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1
""")

DAILY_SALES_MOVING_AVERAGE_SQL = star_sql("""
SELECT order_date, line_count, total_sales,
       avg(total_sales) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM (SELECT CAST(d.day AS DATE) AS order_date, coalesce(x.line_count, 0) AS line_count,
             CAST(coalesce(x.total_sales, 0) AS BIGINT) AS total_sales
      FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day
            FROM fact_sales WHERE order_date IS NOT NULL) d
      LEFT JOIN (SELECT order_date, count(*) AS line_count, sum(sales_amount) AS total_sales
                 FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) x ON x.order_date = CAST(d.day AS DATE)) c
""")

CUSTOMER_ORDER_INTERVALS_SQL = star_sql("""
SELECT customer_key, count(*) AS order_days,
       (max(order_date) - min(order_date)) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days, max(order_date) AS last_order_date
FROM (SELECT customer_key, order_date,
             order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_key, order_date FROM fact_sales
            WHERE customer_key IS NOT NULL AND order_date IS NOT NULL) d) g
GROUP BY 1 HAVING count(*) >= 2
""")

CUSTOMER_COHORT_RETENTION_SQL = star_sql("""
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_customers,
       a.active_customers / s.cohort_size AS retention
FROM (SELECT c.cohort_month,
             CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
             count(*) AS active_customers
      FROM (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales
            WHERE customer_key IS NOT NULL AND order_date IS NOT NULL) m
      JOIN (SELECT customer_key, min(CAST(date_trunc('month', order_date) AS DATE)) AS cohort_month FROM fact_sales
            WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1) c
        ON c.customer_key = m.customer_key
      GROUP BY 1, 2) a
JOIN (SELECT cohort_month, count(*) AS cohort_size
      FROM (SELECT customer_key, min(CAST(date_trunc('month', order_date) AS DATE)) AS cohort_month FROM fact_sales
            WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1) x GROUP BY 1) s
  ON s.cohort_month = a.cohort_month
""")

BASKET_PRODUCT_PAIRS_SQL = star_sql("""
SELECT CAST(row_number() OVER (ORDER BY orders_together DESC, product_key_a, product_key_b) AS INTEGER) AS position,
       product_key_a, product_key_b, orders_together
FROM (SELECT a.product_key AS product_key_a, b.product_key AS product_key_b, count(*) AS orders_together
      FROM (SELECT DISTINCT order_number, product_key FROM fact_sales
            WHERE order_number IS NOT NULL AND product_key IS NOT NULL) a
      JOIN (SELECT DISTINCT order_number, product_key FROM fact_sales
            WHERE order_number IS NOT NULL AND product_key IS NOT NULL) b
        ON a.order_number = b.order_number AND a.product_key < b.product_key
      GROUP BY 1, 2
      ORDER BY orders_together DESC, product_key_a, product_key_b LIMIT 20) t
""")
