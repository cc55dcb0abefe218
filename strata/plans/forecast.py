"""Monthly revenue forecast per product category from the star schema's history.

Each category's monthly revenue is fitted with an ordinary least-squares trend;
the fit needs only five sums per category, which Spark aggregates in one pass,
so the whole history is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..functions.dates import month_start
from .gold import star_schema


def monthly_category_revenue(star) -> DataFrame:
    rows = star.with_products(["category"]).where(F.col("order_date").isNotNull())
    return rows.groupBy("category", month_start(F.col("order_date")).alias("month_start")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("revenue"))


def linear_trend_forecast(monthly: DataFrame, horizon: int) -> DataFrame:
    """Least-squares line through each category's months, extended ``horizon`` months past the last month of all.

    A category's history runs from its first month to the last month of the whole table; months
    without sales count as zero, which needs no rows: only the sums over the months depend on them.
    """
    origin, end = monthly.agg(F.min("month_start").alias("a"), F.max("month_start").alias("z")).first()
    t = F.months_between("month_start", F.lit(origin)).cast("double")
    y = F.col("revenue").cast("double")
    fit = monthly.groupBy("category").agg(
        F.min(t).alias("first_t"), F.sum(y).alias("sy"), F.sum(t * y).alias("sxy"),
    ).withColumn("last_month", F.lit(end)).withColumn("last_t", F.months_between("last_month", F.lit(origin)).cast("double"))
    squares = lambda x: x * (x + 1) * (2 * x + 1) / 6  # 1 + 4 + 9 + ... + x * x
    fit = fit.withColumns({
        "history_months": (F.col("last_t") - F.col("first_t") + 1).cast("long"),
        "sx": (F.col("last_t") + F.col("first_t")) * (F.col("last_t") - F.col("first_t") + 1) / 2,
        "sxx": squares(F.col("last_t")) - squares(F.col("first_t") - 1),
    })
    n = F.col("history_months")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("trend_per_month", slope).withColumn(
        "intercept", (F.col("sy") - F.col("trend_per_month") * F.col("sx")) / n)
    ahead = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        "category",
        F.add_months("last_month", F.col("h")).alias("month_start"),
        F.col("h").alias("months_ahead"),
        (F.col("intercept") + F.col("trend_per_month") * (F.col("last_t") + F.col("h"))).alias("forecast_sales"),
        "trend_per_month", "history_months",
    )


def monthly_sales_forecast(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, horizon: int = 3) -> DataFrame:
    """Forecast revenue per category for the ``horizon`` months after the last month with sales."""
    return linear_trend_forecast(monthly_category_revenue(star_schema(spark, raw_dir, as_of)), horizon)
