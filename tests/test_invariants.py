"""Load invariants on the sf0.01 tables, and checks that fire on dirty input but not on cleaned output."""

from pyspark.sql import functions as F

from strata.operators import quality
from strata.plans import gold, silver
from strata.sources.raw import read_raw


def test_cleaning_keeps_row_counts(spark, sf001):
    for table in ("crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        assert silver.cleaned(spark, sf001, table).count() == read_raw(spark, sf001, table).count(), table


def test_one_customer_row_per_id(spark, sf001):
    customers = silver.cleaned(spark, sf001, "crm_cust_info")
    raw_ids = read_raw(spark, sf001, "crm_cust_info").where("cst_id IS NOT NULL").select("cst_id").distinct().count()
    assert customers.count() == customers.select("cst_id").distinct().count() == raw_ids


def test_one_open_version_per_key(spark, sf001):
    raw = read_raw(spark, sf001, "crm_prd_info").where("prd_start_dt IS NOT NULL")
    products = silver.clean_products(raw)
    keys = raw.select("prd_key").distinct().count()
    assert products.where("prd_end_dt IS NULL").count() == keys


def test_fact_keeps_every_sale(spark, sf001):
    star = gold.star_schema(spark, sf001)
    unique_products = star.dim_products.groupBy("product_number").count().where("count > 1").count() == 0
    unique_customers = star.dim_customers.groupBy("customer_id").count().where("count > 1").count() == 0
    if unique_products and unique_customers:
        assert star.fact_sales.count() == star.sales.count()
    else:
        assert star.fact_sales.count() >= star.sales.count()


def test_checks_fire_on_raw_and_pass_on_cleaned(spark, sf001):
    raw = read_raw(spark, sf001, "crm_cust_info")
    cleaned = silver.cleaned(spark, sf001, "crm_cust_info")
    names = ["cst_firstname", "cst_lastname"]
    assert quality.untrimmed_rows(raw, names).count() > 0
    assert quality.untrimmed_rows(cleaned, names).count() == 0
    assert quality.key_violations(raw, ["cst_id"]).count() > 0
    assert quality.key_violations(cleaned, ["cst_id"]).count() == 0
    assert quality.invalid_measures(read_raw(spark, sf001, "crm_prd_info"), ["prd_cost"]).count() > 0
    assert quality.invalid_measures(silver.cleaned(spark, sf001, "crm_prd_info"), ["prd_cost"]).where(
        F.col("prd_cost").isNull()).count() == 0
