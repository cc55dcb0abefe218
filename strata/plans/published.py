"""Jobs over the warehouse as it was last published: checks of its tables and standing reports for dashboards.

Each job takes one snapshot and reads every table from it, so a refresh that is published
meanwhile neither mixes with it nor shows before the next run. Nothing is rebuilt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import TableStore, new_run_id
from . import checks, reports

STANDING_REPORTS = {
    "sales_by_month": reports.sales_by_month,
    "sales_by_country_year": reports.sales_by_country_year,
    "sales_by_category": reports.sales_by_category,
    "category_revenue_yoy": reports.category_revenue_yoy,
    "top_customers_by_revenue": reports.top_customers_by_revenue,
    "top_products_per_category": reports.top_products_per_category,
    "customer_order_summary": reports.customer_order_summary,
}


def check_published_warehouse(spark: SparkSession, store: TableStore | None = None) -> DataFrame:
    """Run the standard checks on the published tables; keep each one's rows and report how many there are."""
    store = store or TableStore(spark)
    return checks.quality_check_suite(spark, store.snapshot(), store)


def publish_sales_reports(spark: SparkSession, store: TableStore | None = None) -> DataFrame:
    """Build the standing reports from the published star schema and publish them as tables, all at once.

    Reports each one's rows and the sum of its ``total_sales``, by which they can be compared with the fact.
    """
    store, run_id = store or TableStore(spark), new_run_id()
    published = store.snapshot()
    written = store.write_all("reports", {name: report(spark, published) for name, report in STANDING_REPORTS.items()}, run_id)
    store.publish_views("reports", "reports")
    totals = [w.read(spark).agg(F.sum("total_sales").cast("long").alias("total_sales")).select(
        F.lit(w.table_name).alias("report_name"), F.lit(w.row_count).cast("long").alias("row_count"), "total_sales")
        for w in written]
    return reduce(DataFrame.unionByName, totals)
