"""Loads replace tables whole, are repeatable, and leave the previous version readable on failure."""

import pytest
from pyspark.sql import functions as F

from strata.plans import bronze, gold, silver, warehouse
from strata.schemas import RAW, RAW_TABLES
from strata.sources.raw import raw_schema_conformance, require_conformance, schema_conformance
from strata.sources.store import TableStore, new_run_id


def fresh_store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "wh"))


def tables(store, layer, names):
    return {t: sorted(map(tuple, store.read(layer, t).collect()), key=repr) for t in names}


def test_refresh_twice_gives_same_tables(spark, sf001, tmp_path):
    store = fresh_store(spark, tmp_path)
    first = sorted(warehouse.refresh_warehouse(spark, sf001, store=store).collect())
    snapshot = tables(store, "gold", ["dim_customers", "dim_products", "fact_sales"])
    second = sorted(warehouse.refresh_warehouse(spark, sf001, store=store).collect())
    assert first == second and len(first) == 15
    assert tables(store, "gold", ["dim_customers", "dim_products", "fact_sales"]) == snapshot
    silver_rows = {r.table_name: r.row_count for r in first if r.layer == "silver"}
    bronze_rows = {r.table_name: r.row_count for r in first if r.layer == "bronze"}
    assert all(silver_rows[t] == bronze_rows[t] for t in RAW_TABLES if t != "crm_cust_info")
    gold = {r.table_name: r.row_count for r in first if r.layer == "gold"}
    assert spark.table("fact_sales").count() == gold["fact_sales"]


def test_load_bronze_reports_and_keeps_rejects(spark, sf001, tmp_path):
    store = fresh_store(spark, tmp_path)
    report = {r.table_name: r for r in bronze.load_bronze(spark, sf001, store=store).collect()}
    assert list(report) == RAW_TABLES
    rejects = store.read("bronze", bronze.REJECTS_TABLE)
    assert rejects.count() == sum(r.rows_rejected for r in report.values()) > 0
    for t, r in report.items():
        assert store.read("bronze", t).count() == r.rows_loaded
    again = {r.table_name: r.rows_loaded for r in bronze.load_bronze(spark, sf001, store=store).collect()}
    assert again == {t: r.rows_loaded for t, r in report.items()}


def test_failed_write_keeps_previous_version(spark, tmp_path):
    store = fresh_store(spark, tmp_path)
    good = spark.range(5).withColumn("v", F.col("id") * 2)
    store.write("silver", "t", good, new_run_id())
    bad = spark.range(5).withColumn("v", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(RuntimeError, match="silver.t"):
        store.write("silver", "t", bad, new_run_id())
    assert sorted(r.v for r in store.read("silver", "t").collect()) == [0, 2, 4, 6, 8]


def test_conformance_reports_and_stops(spark, sf001):
    report = raw_schema_conformance(spark, sf001)
    assert {r.status for r in report.collect()} == {"ok"}
    schemas = {t: spark.read.parquet(f"{sf001}/{t}.parquet").schema for t in RAW_TABLES}
    schemas["crm_sales_details"] = spark.read.parquet(f"{sf001}/crm_sales_details.parquet").withColumn(
        "sls_price", F.col("sls_price").cast("string")).withColumn("extra", F.lit(1)).drop("sls_due_dt").schema
    statuses = {(r.column_name, r.status) for r in schema_conformance(spark, schemas).collect()
                if r.table_name == "crm_sales_details" and r.status != "ok"}
    assert statuses == {("sls_price", "type_mismatch"), ("extra", "unexpected"), ("sls_due_dt", "missing")}
    with pytest.raises(ValueError, match="crm_sales_details"):
        require_conformance(schema_conformance(spark, schemas))


def test_unpublished_version_stays_invisible(spark, tmp_path):
    store = fresh_store(spark, tmp_path)
    store.write("gold", "t", spark.range(3), new_run_id())
    staged = store.write("gold", "t", spark.range(7), new_run_id(), publish=False)
    assert store.read("gold", "t").count() == 3
    store.publish([staged], new_run_id())
    assert TableStore(spark, store.root).read("gold", "t").count() == 7


def test_missing_extract_family_loads_empty(spark, sf001, tmp_path):
    """A delivery with only the sales files: the other five raw tables load empty and report zeros."""
    delivery = tmp_path / "delivery"
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet").where(
        F.col("file_name").startswith("source_crm/sales_details"))
    lines.write.parquet(str(delivery / "extract_lines.parquet"))
    store = fresh_store(spark, tmp_path)
    report = {r.table_name: r for r in bronze.load_bronze(spark, str(delivery), store=store).collect()}
    assert report["crm_sales_details"].rows_loaded > 0
    for t in RAW_TABLES:
        if t != "crm_sales_details":
            assert (report[t].rows_loaded, report[t].rows_rejected) == (0, 0)
            assert store.read("bronze", t).count() == 0
            assert store.read("bronze", t).columns == [f.name for f in RAW[t].fields]


def test_failed_star_build_keeps_the_published_star(spark, sf001, tmp_path, monkeypatch):
    """A refresh failing while writing the fact publishes none of the new star tables."""
    store = fresh_store(spark, tmp_path)
    warehouse.refresh_warehouse(spark, sf001, store=store)
    before = {t: store.path_of("gold", t) for t in ("dim_customers", "dim_products", "fact_sales")}
    real = gold.build_fact_sales

    def failing(*args, **kwargs):
        df = real(*args, **kwargs)
        return df.withColumn("quantity", F.when(F.col("quantity") > 0, F.raise_error(F.lit("made-up failure")))
                             .otherwise(F.col("quantity")).cast("int"))

    monkeypatch.setattr(gold, "build_fact_sales", failing)
    with pytest.raises(RuntimeError, match="gold.fact_sales"):
        warehouse.refresh_warehouse(spark, sf001, store=TableStore(spark, store.root))
    after = TableStore(spark, store.root)
    assert {t: after.path_of("gold", t) for t in before} == before


def test_cleaning_refuses_a_table_that_is_not_as_declared(spark, data_root, tmp_path):
    """Also when only one table is cleaned, or the star schema is built."""
    changed = spark.read.parquet(f"{data_root}/sf0.001/crm_sales_details.parquet").withColumn("sls_price", F.lit("7"))
    changed.write.parquet(str(tmp_path / "crm_sales_details.parquet"))
    with pytest.raises(ValueError, match="crm_sales_details.*sls_price"):
        silver.silver_sales(spark, str(tmp_path), store=fresh_store(spark, tmp_path))
    with pytest.raises(ValueError, match="crm_sales_details.*sls_price"):
        gold.star_schema(spark, str(tmp_path)).sales
