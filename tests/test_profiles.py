"""Sketch-based profiles stay within their stated error of the exact answers."""

import math
import os

import pytest

from pyspark.sql import functions as F

from strata.plans import gold, profile
from strata.schemas import RAW_TABLES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_column_profile_within_five_percent(spark, folder):
    got = {(r.table_name, r.column_name): r for r in profile.approx_column_profile(spark, folder).collect()}
    for t in RAW_TABLES:
        df = spark.read.parquet(f"{folder}/{t}.parquet")
        exact = df.agg(F.count(F.lit(1)).alias("n"), *[F.count_distinct(c).alias(c) for c in df.columns],
                       *[F.count(F.when(F.col(c).isNull(), 1)).alias("null_" + c) for c in df.columns]).first()
        for c in df.columns:
            r = got[(t, c)]
            assert r.row_count == exact.n and r.null_count == exact["null_" + c]
            assert abs(r.distinct_values - exact[c]) <= 0.05 * exact[c], (t, c, r.distinct_values, exact[c])


def test_column_profile_counts_empty_strings(spark):
    df = spark.createDataFrame([("",), ("x",), (None,), ("",)], "v string")
    r = profile.column_profile(df, "t").first()
    assert (r.row_count, r.null_count, r.distinct_values) == (4, 1, 2.0)


def test_percentiles_within_rank_error(spark, folder):
    sales = gold.star_schema(spark, folder).sales.where("sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL")
    by_year = {}
    for r in sales.select(F.year("sls_order_dt").alias("y"), "sls_sales").collect():
        by_year.setdefault(r.y, []).append(r.sls_sales)
    for r in profile.approx_sales_amount_percentiles(spark, folder).collect():
        values = sorted(by_year[r.order_year])
        n = len(values)
        assert r.line_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_products_and_distinct_buyers(spark, folder):
    star = gold.star_schema(spark, folder)
    fact = star.fact_sales.where("product_key IS NOT NULL")
    n = fact.count()
    exact = {r.product_key: r["count"] for r in fact.groupBy("product_key").count().collect()}
    got = {r.product_key: r.line_count_est for r in profile.approx_top_products(spark, folder).collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.001 * n)
    assert all(exact[k] >= 0.9 * 0.001 * n and abs(exact[k] - c) <= 0.0001 * n for k, c in got.items())
    rows = star.with_customers(["customer_id", "country"], how="inner")
    exact_buyers = {r.country: r.b for r in rows.groupBy("country").agg(F.count_distinct("customer_id").alias("b")).collect()}
    est = {r.country: r.buyers for r in profile.approx_distinct_customers_by_country(spark, folder).collect()}
    assert set(est) == set(exact_buyers)
    assert all(abs(est[c] - b) <= 0.05 * b for c, b in exact_buyers.items())
