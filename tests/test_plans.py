"""Plan shape: projections stay in the scan stage, no Python evaluation, no single-partition sort of a table."""

from strata.plans import gold, reports, silver


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_tables_do_not_shuffle(spark, sf001):
    for table in ("crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        text = plan(silver.cleaned(spark, sf001, table))
        assert "Exchange" not in text, table
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_surrogate_keys_avoid_single_partition(spark, sf001):
    """The only single-partition exchange carries the per-partition row counts (one row per partition)."""
    star = gold.star_schema(spark, sf001)
    for df in (gold.build_dim_customers(star.customers, star.demographics, star.locations),
               gold.build_dim_products(star.products, star.categories)):
        lines = plan(df).splitlines()
        for i, line in enumerate(lines):
            if "SinglePartition" in line:
                assert "keys=[_range_bucket" in lines[i + 1], "\n".join(lines[i:i + 3])


def test_reports_run_in_the_jvm(spark, sf001):
    for fn in (reports.sales_by_month, reports.sales_by_country_year, reports.customer_cohort_retention):
        text = plan(fn(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_prunes_columns(spark, sf001):
    df = silver.cleaned(spark, sf001, "crm_sales_details").select("sls_order_dt", "sls_sales")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "sls_ord_num" not in text.split("ReadSchema")[-1]


def test_extract_filter_reaches_the_scan(spark, sf001):
    from strata.plans import bronze

    df = bronze.extract_parsed_sales(spark, sf001)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scan and "StringStartsWith(file_name" in scan[0]


def test_small_dimensions_are_broadcast(spark, sf001):
    star = gold.star_schema(spark, sf001)
    fact = gold.build_fact_sales(star.sales, star.dim_products, star.dim_customers, star.product_rows,
                                 star.customer_rows)
    text = plan(fact)
    assert text.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in text


def test_newest_record_is_pre_aggregated(spark, sf001):
    """The newest record per customer is reduced per partition before the shuffle, so a hot id stays small."""
    lines = plan(silver.cleaned(spark, sf001, "crm_cust_info")).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(cst_id" in line)
    assert any("partial_min" in line for line in lines[exchange + 1:])


def test_top_per_category_limits_before_the_shuffle(spark, sf001):
    lines = plan(reports.top_products_per_category(spark, sf001)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(category" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])
